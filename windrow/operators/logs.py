"""Evaluation of training runs from their prediction logs.

A log has ``log_id``, ``run_id``, ``epoch``, ``split``, ``example_id``, ``prediction`` and
``label`` columns. An entry may be delivered more than once, so entries are deduplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    get,
    lag,
    max_by,
    min_by,
    posexplode,
    var_pop,
    when,
)

from windrow.functions.vectors import array_length
from windrow.operators.metrics import (
    CLASS_METRICS,
    compute_classification_metrics,
    compute_confusion_matrix,
    score_predictions,
    is_valid_prediction,
)
from windrow.operators.splits import TRAIN, VALIDATION
from windrow.runtime.partitioning import deduplicate

EPOCH_KEYS = ("run_id", "epoch")
TOLERANCE = 1e-12
COLLAPSE_RATIO = 0.01


def score_log(log: DataFrame, *columns: str) -> DataFrame:
    """Return one scored row per log entry, with ``log_id`` and the given columns.

    Vectors are reduced to scores before deduplication, so only narrow rows are shuffled.
    """
    return score_predictions(log).select("log_id", *columns).distinct()


def filter_valid_entries(log: DataFrame, *splits: str) -> DataFrame:
    """Return entries with a valid prediction and label, optionally restricted to ``splits``."""
    entries = log.filter(col("split").isin(*splits)) if splits else log
    return entries.filter(is_valid_prediction())


def compute_validation_confusion(log: DataFrame) -> DataFrame:
    """Compute the validation confusion matrix for each run and epoch."""
    scored = score_predictions(filter_valid_entries(log, VALIDATION))
    entries = scored.select("log_id", *EPOCH_KEYS, "actual", "predicted", "loss")
    return compute_confusion_matrix(deduplicate(entries, ["log_id"]), EPOCH_KEYS)


def compute_epoch_history(log: DataFrame) -> DataFrame:
    """Compute train loss, validation loss and validation class metrics per run and epoch."""
    keys = [*EPOCH_KEYS, "split"]
    scored = score_log(
        filter_valid_entries(log, TRAIN, VALIDATION),
        *keys,
        "actual",
        "predicted",
        "loss",
    )

    def get_split_metric(split: str, metric: str) -> Column:
        return F.max(when(col("split") == split, col(metric)))

    return (
        compute_classification_metrics(compute_confusion_matrix(scored, keys), keys)
        .groupBy(*EPOCH_KEYS)
        .agg(
            get_split_metric(TRAIN, "loss").alias("train_loss"),
            get_split_metric(VALIDATION, "loss").alias("validation_loss"),
            *(
                get_split_metric(VALIDATION, metric).alias(metric)
                for metric in CLASS_METRICS
            ),
        )
    )


def best_epoch(log: DataFrame) -> DataFrame:
    """Find each run's earliest epoch with the lowest validation loss.

    The losses of the first and last epochs are included for comparison.
    """
    epoch_losses = (
        score_log(filter_valid_entries(log, VALIDATION), *EPOCH_KEYS, "loss")
        .groupBy(*EPOCH_KEYS)
        .agg(avg("loss").alias("loss"))
    )
    min_loss_epoch = when(col("loss") <= col("lowest") + TOLERANCE, col("epoch"))
    return (
        epoch_losses.withColumn(
            "lowest", F.min("loss").over(Window.partitionBy("run_id"))
        )
        .groupBy("run_id")
        .agg(
            count("*").cast("int").alias("n_epochs"),
            F.min(min_loss_epoch).alias("best_epoch"),
            min_by("loss", min_loss_epoch).alias("best_loss"),
            F.max("epoch").alias("last_epoch"),
            max_by("loss", "epoch").alias("last_loss"),
            min_by("loss", "epoch").alias("first_loss"),
            (F.min(min_loss_epoch) > F.min("epoch")).alias("improved"),
        )
    )


def flag_collapsed_runs(log: DataFrame) -> DataFrame:
    """Flag epochs whose prediction variance is below 1% of their label variance."""
    entries = filter_valid_entries(log).select(
        "log_id", *EPOCH_KEYS, "prediction", "label"
    )
    component_stats = (
        deduplicate(entries, ["log_id"])
        .select(
            *EPOCH_KEYS, "label", posexplode("prediction").alias("component", "value")
        )
        .groupBy(*EPOCH_KEYS, array_length("label").alias("width"), "component")
        .agg(
            count("*").alias("n"),
            var_pop("value").alias("prediction_variance"),
            var_pop(get("label", "component")).alias("label_variance"),
        )
    )
    pred_var = avg("prediction_variance")
    label_var = avg("label_variance")
    return component_stats.groupBy(*EPOCH_KEYS, "width").agg(
        F.max("n").alias("n"),
        pred_var.alias("prediction_variance"),
        label_var.alias("label_variance"),
        ((label_var > TOLERANCE) & (pred_var < label_var * COLLAPSE_RATIO)).alias(
            "collapsed"
        ),
    )


def compute_prediction_churn(log: DataFrame) -> DataFrame:
    """Count validation predictions that changed class, or became correct or incorrect, per epoch.

    If an example has multiple entries in an epoch, the one with the highest ``log_id`` is used.
    """
    outcomes = (
        score_predictions(
            filter_valid_entries(log, VALIDATION).filter(col("example_id").isNotNull())
        )
        .groupBy(*EPOCH_KEYS, "example_id")
        .agg(
            max_by("predicted", "log_id").alias("predicted"),
            max_by(col("predicted") == col("actual"), "log_id").alias("right"),
        )
    )
    # Each example now has one row per epoch, regardless of how many times it was logged.
    by_epoch = Window.partitionBy("run_id", "example_id").orderBy("epoch")
    lag_cols = {
        f"{c}_before": lag(c).over(by_epoch) for c in ("epoch", "predicted", "right")
    }
    is_correct = col("right")
    was_correct = col("right_before")
    return (
        outcomes.withColumns(lag_cols)
        .filter(col("epoch_before") + 1 == col("epoch"))
        .groupBy(*EPOCH_KEYS)
        .agg(
            count("*").alias("n_pairs"),
            count_if(col("predicted") != col("predicted_before")).alias("n_changed"),
            count_if(is_correct & ~was_correct).alias("n_gained"),
            count_if(was_correct & ~is_correct).alias("n_lost"),
        )
    )
