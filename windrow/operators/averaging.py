"""Parameter averaging over a table of weights submitted by workers.

Each row holds one tensor row from one worker in ``vals``, along with ``n_rows``, the number of
examples the worker processed. Rows may be duplicated or truncated in transit, so they are
deduplicated and only the longest rows for each tensor row key are used.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    lit,
    max_by,
    sqrt,
    struct,
    transform,
    zip_with,
)

from windrow.functions.vectors import component_sum, is_finite, array_length
from windrow.operators.numbering import id_bucket
from windrow.runtime.partitioning import (
    deduplicate,
    salted_join,
    deduplicate_within_batches,
)

TENSOR_ROW_KEYS = ("run_id", "round_no", "tensor", "row_idx")


def filter_valid_weights(worker_weights: DataFrame) -> DataFrame:
    """Keep non-empty, finite rows based on at least one example, deduplicate and add ``width``.

    ``crew`` is a bounded-size bucket of adjacent worker ids. In a batch query, a bucket's rows for
    a tensor row key share a partition, so one task can deduplicate and aggregate them without
    another shuffle. Map-side deduplication keeps a heavily duplicated row from becoming a hot key.
    """
    valid_df = worker_weights.filter(
        (col("n_rows") > 0) & (array_length("vals") > 0) & is_finite("vals")
    )
    worker_bucket = id_bucket("worker_id").alias("crew")
    valid_df = valid_df.select(
        *TENSOR_ROW_KEYS, "worker_id", "n_rows", "vals", worker_bucket
    )
    if not worker_weights.isStreaming:
        valid_df = deduplicate_within_batches(
            valid_df, [*TENSOR_ROW_KEYS, "worker_id"]
        ).repartition(*TENSOR_ROW_KEYS, "crew")
    deduplicated_df = deduplicate(valid_df, [*TENSOR_ROW_KEYS, "crew", "worker_id"])
    return deduplicated_df.withColumns(
        {"width": array_length("vals"), "n_workers": lit(1)}
    )


def compute_weighted_means(weights: DataFrame, *extra_keys: str) -> DataFrame:
    """Average ``vals`` per tensor row key and width, weighted by ``n_rows``. Supports streaming."""
    mean = Summarizer.mean(array_to_vector(col("vals")), col("n_rows").cast("double"))
    return weights.groupBy(*TENSOR_ROW_KEYS, "width", *extra_keys).agg(
        F.sum("n_workers").alias("n_workers"),
        F.sum("n_rows").alias("n_rows"),
        vector_to_array(mean).alias("vals"),
    )


def select_widest_rows(means: DataFrame) -> DataFrame:
    """Select the widest row per tensor row key from the output of `compute_weighted_means`."""
    row = struct("n_workers", col("n_rows").alias("total_rows"), "vals")
    widest_df = means.groupBy(*TENSOR_ROW_KEYS).agg(
        max_by(row, "width").alias("widest")
    )
    return widest_df.select(*TENSOR_ROW_KEYS, "widest.*")


def average_parameters(worker_weights: DataFrame) -> DataFrame:
    """Average the workers' weights per run and round, weighted by each worker's example count."""
    return _average_weights(filter_valid_weights(worker_weights))


def compute_worker_divergence(worker_weights: DataFrame) -> DataFrame:
    """Compute the RMS and maximum absolute deviation of each worker's weights from the average."""
    weights = filter_valid_weights(worker_weights)
    averaged_df = _average_weights(weights).select(
        *TENSOR_ROW_KEYS,
        array_length("vals").alias("width"),
        col("vals").alias("means"),
    )
    abs_diffs = zip_with("vals", "means", lambda value, mean: F.abs(value - mean))
    squared_diff_sum = component_sum(transform("gaps", lambda diff: diff * diff))
    return (
        salted_join(
            weights, averaged_df, [*TENSOR_ROW_KEYS, "width"], spread_by=["crew"]
        )
        .withColumn("gaps", abs_diffs)
        .groupBy("run_id", "round_no", "worker_id")
        .agg(
            F.sum("width").alias("n_values"),
            sqrt(F.sum(squared_diff_sum) / F.sum("width")).alias("rms_gap"),
            F.max(array_max("gaps")).alias("max_gap"),
        )
    )


def _average_weights(weights: DataFrame) -> DataFrame:
    bucket_means = compute_weighted_means(weights, "crew")
    return select_widest_rows(
        compute_weighted_means(bucket_means.repartition(*TENSOR_ROW_KEYS))
    )
