"""Training queries on the typed corpus. Queries that output a model save it under ``model``."""

from __future__ import annotations

from dataclasses import asdict, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, sqrt, transform

from windrow.functions.vectors import component_sum
from windrow.jobs.train import publish
from windrow.model.diagnostics import mean_loss
from windrow.model.params import get_latest_model
from windrow.operators.metrics import CLASS_METRICS
from windrow.plans.inputs import read_examples, read_examples_and_model
from windrow.runtime.arrow import create_local_dataframe
from windrow.runtime.scratch import resolve_dir_or_scratch
from windrow.settings import (
    JobSettings,
    SplitSettings,
    TrainingSettings,
    WindowSettings,
)
from windrow.sinks.models import MODEL, RECIPE, save_model
from windrow.sinks.tables import write_table
from windrow.sources.tables import DIM, read_table
from windrow.training import curves, full_batch, regressor, selection
from windrow.training.history import history_frame
from windrow.training.linear import fit_linear
from windrow.training.shard_workers import average_over_shards

CENTERED = TrainingSettings(center=True)
_CENTERED_JOB = JobSettings(training=CENTERED)
LOSS_COLUMNS = (
    "epoch",
    "n_examples",
    "n_train",
    "n_validation",
    "baseline_loss",
    "train_loss",
    "validation_loss",
)
EPOCH_COLUMNS = (*LOSS_COLUMNS, *CLASS_METRICS, "learning_rate")


def _publish_training_results(
    spark: SparkSession,
    progress: regressor.Progress,
    output_dir: str | None,
    used: JobSettings = JobSettings(),
) -> DataFrame:
    publish(spark, progress, resolve_dir_or_scratch(spark, output_dir), used)
    return history_frame(spark, progress.history)


def _resolve_model_dir(spark: SparkSession, output_dir: str | None) -> str:
    return f"{resolve_dir_or_scratch(spark, output_dir)}/{MODEL}"


def train_regressor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a new network with the default settings and return per-epoch metrics."""
    progress = regressor.train_regressor(read_examples(spark, data_dir))
    return _publish_training_results(spark, progress, output_dir).select(*EPOCH_COLUMNS)


def train_centered(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on centered features; the saved model still accepts uncentered features."""
    progress = regressor.train_regressor(read_examples(spark, data_dir), CENTERED)
    return _publish_training_results(spark, progress, output_dir, _CENTERED_JOB).select(
        *EPOCH_COLUMNS
    )


def batch_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loss per averaging round for the first two epochs, with and without centering."""
    return curves.compute_batch_loss_curve(
        read_examples(spark, data_dir), TrainingSettings(epochs=2)
    )


def train_next_token(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train to predict the token after each window, avoiding target leakage."""
    settings = replace(_CENTERED_JOB, window=WindowSettings(predict_next=True))
    examples = read_examples(spark, data_dir, window=settings.window)
    progress = regressor.train_regressor(
        examples, CENTERED, SplitSettings(by_sequence=True)
    )
    return _publish_training_results(spark, progress, output_dir, settings).select(
        *LOSS_COLUMNS
    )


def continue_training(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resume training the latest model from its optimizer state and save it as a new model."""
    model_id, model = get_latest_model(read_table(spark, data_dir, "model_params"))
    examples = read_examples(spark, data_dir)
    start_loss = mean_loss(examples, model)
    progress = regressor.train_regressor(examples, start=model)
    total_loss = expr(
        "n_train * train_loss + n_validation * coalesce(validation_loss, 0)"
    )
    return _publish_training_results(spark, progress, output_dir).select(
        "epoch",
        lit(model_id).cast("bigint").alias("model_id"),
        "n_examples",
        lit(start_loss).alias("start_loss"),
        (total_loss / col("n_examples")).alias("loss"),
        "train_loss",
        "validation_loss",
    )


def train_early_stopping(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train for up to 20 epochs with early stopping on validation loss and save the best model."""
    best, last = selection.train_with_early_stopping(
        read_examples(spark, data_dir), replace(CENTERED, epochs=20)
    )
    progress = regressor.Progress(best.model, last.history)
    history = _publish_training_results(spark, progress, output_dir, _CENTERED_JOB)
    return history.filter(col("epoch") == len(best.history)).select(
        "n_examples",
        "baseline_loss",
        lit(len(last.history)).alias("epochs_run"),
        col("epoch").alias("best_epoch"),
        col("validation_loss").alias("best_loss"),
        lit([record.validation_loss for record in last.history]).alias(
            "validation_losses"
        ),
    )


def settings_sweep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Grid-search two learning rates and two hidden sizes; save the best model and its settings."""
    trials = selection.sweep(
        read_examples(spark, data_dir),
        CENTERED,
        learning_rates=(0.01, 0.001),
        hidden=(64, 32),
    )
    best = min(trials, key=lambda trial: trial.record.validation_loss)
    metadata = {**asdict(best.settings), RECIPE: _CENTERED_JOB.recipe}
    save_model(spark, best.model, _resolve_model_dir(spark, output_dir), metadata)
    rows = (
        dict(
            asdict(trial.record),
            config_id=config_id,
            hidden=trial.settings.hidden,
            best=trial is best,
        )
        for config_id, trial in enumerate(trials, start=1)
    )
    schema = (
        "config_id int, learning_rate double, hidden int, n_examples bigint, "
        "baseline_loss double, train_loss double, validation_loss double, best boolean"
    )
    return create_local_dataframe(spark, rows, schema)


def averaging_frequency_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare validation loss when averaging every 1, 5 or 20 batches, for 3 and 6 workers."""
    trials = selection.sweep_averaging(
        read_examples(spark, data_dir), CENTERED, frequencies=(1, 5, 20), workers=(3, 6)
    )
    sync_loss_by_workers = {
        trial.settings.workers: trial.record.validation_loss
        for trial in trials
        if trial.settings.averaging_frequency == 1
    }
    rows = (
        dict(
            asdict(trial.record),
            averaging_frequency=trial.settings.averaging_frequency,
            n_steps=trial.model.adam_step,
            n_rounds=trial.n_rounds,
            extra_loss=trial.record.validation_loss
            - sync_loss_by_workers[trial.settings.workers],
        )
        for trial in trials
    )
    schema = (
        "averaging_frequency int, workers int, n_examples bigint, n_train bigint, "
        "n_steps bigint, n_rounds bigint, baseline_loss double, train_loss double, "
        "validation_loss double, extra_loss double"
    )
    return create_local_dataframe(spark, rows, schema)


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 3-fold cross-validation, split by sequence to avoid leakage from overlapping windows."""
    records = selection.cross_validate(
        read_examples(spark, data_dir), CENTERED, n_folds=3
    )
    rows = (dict(asdict(record), fold=fold) for fold, record in enumerate(records))
    schema = (
        "fold int, n_train bigint, n_validation bigint, "
        "baseline_loss double, train_loss double, validation_loss double"
    )
    return create_local_dataframe(spark, rows, schema)


def linear_baseline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save ``linear_model`` to assess the hidden layer's benefit and slot importance."""
    linear_model = fit_linear(read_examples(spark, data_dir))
    saved_model = write_table(
        linear_model, resolve_dir_or_scratch(spark, output_dir), "linear_model"
    )

    def l2_norm(weights: Column) -> Column:
        return sqrt(component_sum(transform(weights, lambda weight: weight * weight)))

    return saved_model.select(
        "component",
        "n_examples",
        "loss",
        "baseline_loss",
        l2_norm(col("weights")).alias("weight_norm"),
        l2_norm(F.slice("weights", -DIM, DIM)).alias("last_slot_norm"),
    )


def _save_and_report_trajectory(
    spark: SparkSession,
    waypoints: list[full_batch.ModelSnapshot],
    output_dir: str | None,
) -> DataFrame:
    """Save the final model and return each snapshot's loss and distance from the initial model."""
    if waypoints:
        save_model(spark, waypoints[-1].model, _resolve_model_dir(spark, output_dir))
    rows = (
        {
            "step": step,
            "loss": snapshot.loss,
            "weight_shift": snapshot.distance_from(waypoints[0].model),
        }
        for step, snapshot in enumerate(waypoints)
    )
    return create_local_dataframe(
        spark, rows, "step int, loss double, weight_shift double"
    )


def full_batch_adam(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run five full-batch Adam steps starting from the latest model."""
    snapshots = full_batch.run_full_batch_adam(
        *read_examples_and_model(spark, data_dir)
    )
    return _save_and_report_trajectory(spark, snapshots, output_dir)


def averaging_rounds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run three parameter averaging rounds from the latest model, with one worker per shard."""
    n_workers, snapshots = average_over_shards(
        *read_examples_and_model(spark, data_dir, "shard")
    )
    return _save_and_report_trajectory(spark, snapshots, output_dir).select(
        col("step").alias("round_no"),
        lit(n_workers).cast("bigint").alias("n_workers"),
        "loss",
        "weight_shift",
    )
