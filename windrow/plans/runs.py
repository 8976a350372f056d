"""Training run reports built from prediction logs and worker parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windrow.operators import averaging, logs, metrics
from windrow.operators.logs import EPOCH_KEYS
from windrow.runtime.scratch import resolve_dir_or_scratch
from windrow.sinks.metrics import read_run_metrics, write_run_metrics
from windrow.sources.tables import read_table


def _read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_logs")


def argmax_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual class for each valid log entry."""
    return logs.score_log(
        logs.filter_valid_entries(_read_log(spark, data_dir)), "predicted", "actual"
    )


def mse_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean squared error per run, epoch and split."""
    group_keys = [*EPOCH_KEYS, "split"]
    return metrics.compute_mse_loss(
        logs.score_log(_read_log(spark, data_dir), *group_keys, "loss"), group_keys
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation examples by actual and predicted class for each run and epoch."""
    return logs.compute_validation_confusion(_read_log(spark, data_dir)).drop(
        "total_loss"
    )


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class validation metrics to find classes a run never predicts or always misses."""
    confusion_df = logs.compute_validation_confusion(_read_log(spark, data_dir))
    return metrics.compute_per_class_metrics(confusion_df, EPOCH_KEYS).drop(
        "total_loss"
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation accuracy and macro precision, recall and F1 per run and epoch."""
    confusion_df = logs.compute_validation_confusion(_read_log(spark, data_dir))
    return metrics.compute_classification_metrics(confusion_df, EPOCH_KEYS).drop("loss")


def best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run's epoch with the lowest validation loss, with the last epoch for comparison."""
    return logs.best_epoch(_read_log(spark, data_dir))


def collapsed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag runs and epochs whose predictions are nearly constant across inputs."""
    return logs.flag_collapsed_runs(_read_log(spark, data_dir))


def prediction_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count prediction changes between consecutive epochs, which accuracy alone can hide."""
    return logs.compute_prediction_churn(_read_log(spark, data_dir))


def write_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each run's metrics file from its prediction log, then read the files back."""
    metrics_dir = resolve_dir_or_scratch(spark, output_dir)
    history_df = logs.compute_epoch_history(_read_log(spark, data_dir))
    write_run_metrics(history_df, metrics_dir)
    return read_run_metrics(spark, metrics_dir).select(history_df.columns)


def average_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average worker parameters for each round, weighted by each worker's example count."""
    return averaging.average_parameters(read_table(spark, data_dir, "worker_params"))


def worker_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each worker's divergence from the averaged model, to tune the averaging frequency."""
    return averaging.compute_worker_divergence(
        read_table(spark, data_dir, "worker_params")
    )
