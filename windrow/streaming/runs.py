"""Streaming aggregations over the prediction logs and worker parameters of training runs.

Spark's state store deduplicates rows and maintains the running aggregates. Each micro-batch emits
only the updated groups. Counts increase monotonically, so in the output tables the row with the
highest count is the latest for its key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from windrow.functions.vectors import array_length
from windrow.operators.averaging import (
    TENSOR_ROW_KEYS,
    filter_valid_weights,
    compute_weighted_means,
    select_widest_rows,
)
from windrow.operators.logs import EPOCH_KEYS, compute_validation_confusion
from windrow.operators.metrics import compute_classification_metrics
from windrow.runtime.scratch import cached
from windrow.sinks.keyed import KeyedTable, keep_max_per_key
from windrow.streaming.live import StreamingTable, start_stream

CONFUSION = "confusion"
EPOCH_METRICS = "epoch_metrics"
AVERAGED_WEIGHTS = "averaged_weights"


def stream_epoch_metrics(
    logs_df: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingTable:
    """Incrementally update ``confusion`` and ``epoch_metrics`` from a stream of prediction logs."""
    confusion_table = KeyedTable(
        logs_df.sparkSession,
        f"{output_dir}/{CONFUSION}",
        "run_id bigint, epoch int, actual int, predicted int, n bigint, total_loss double",
        keep_max_per_key([*EPOCH_KEYS, "actual", "predicted"], col("n")),
    )
    metrics_table = KeyedTable(
        logs_df.sparkSession,
        f"{output_dir}/{EPOCH_METRICS}",
        "run_id bigint, epoch int, n bigint, validation_loss double, "
        "accuracy double, precision double, recall double, f1 double",
        keep_max_per_key(EPOCH_KEYS, col("n")),
    )

    def upsert_batch(updates_df: DataFrame, _: int) -> None:
        with cached(updates_df):
            confusion_table.upsert(updates_df)
            affected_df = confusion_table.read().join(
                updates_df.select(*EPOCH_KEYS), list(EPOCH_KEYS), "left_semi"
            )
            metrics_df = compute_classification_metrics(affected_df, EPOCH_KEYS)
            metrics_table.upsert(
                metrics_df.withColumnRenamed("loss", "validation_loss")
            )

    query = start_stream(
        compute_validation_confusion(logs_df),
        upsert_batch,
        output_dir,
        EPOCH_METRICS,
        interval,
    )
    return StreamingTable(query, metrics_table.read)


def stream_average_parameters(
    worker_params_df: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingTable:
    """Update ``averaged_weights`` to match `average_parameters` over all weights received."""
    weights_table = KeyedTable(
        worker_params_df.sparkSession,
        f"{output_dir}/{AVERAGED_WEIGHTS}",
        "run_id bigint, round_no bigint, tensor string, row_idx int, "
        "n_workers bigint, total_rows bigint, vals array<double>",
        keep_max_per_key(TENSOR_ROW_KEYS, struct(array_length("vals"), "n_workers")),
    )

    def upsert_batch(updates_df: DataFrame, _: int) -> None:
        weights_table.upsert(select_widest_rows(updates_df))

    means_df = compute_weighted_means(filter_valid_weights(worker_params_df))
    query = start_stream(means_df, upsert_batch, output_dir, AVERAGED_WEIGHTS, interval)
    return StreamingTable(query, weights_table.read)
