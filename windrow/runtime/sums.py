"""Tree aggregation that sums one large vector per task while keeping each merge small.

A partial sum is a row of ``part`` (a zero-based index) and ``vector`` (float64 bytes, which may
omit trailing zeros). Partial sums are added in ``part`` order, so results are bitwise
reproducible.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor

from windrow.runtime.broadcast import get_max_broadcast_rows

PARTIAL_SCHEMA = "part long, vector binary"

TermsFn = Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]]


def sum_over_tasks(
    df: DataFrame, terms_fn: TermsFn, size: int, n_tasks: int
) -> np.ndarray:
    """Sum the vectors of length ``size`` yielded by ``terms_fn`` over all partitions of ``df``."""
    partials_df = _merge_partials_to_budget(
        compute_partial_sums(df, terms_fn, size), [], size, n_tasks
    )
    return _sum_partials(partials_df.toArrow(), size)


def compute_partial_sums(df: DataFrame, terms_fn: TermsFn, size: int) -> DataFrame:
    """Sum the vectors from ``terms_fn`` within each partition of ``df``, omitting all-zero sums."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for term in terms_fn(batches):
            total += term
        if total.any():
            partition_id = TaskContext.get().partitionId()
            yield pa.record_batch({"part": [partition_id], "vector": [total.tobytes()]})

    return df.mapInArrow(sum_partition, PARTIAL_SCHEMA)


def sum_by_key(
    partials_df: DataFrame, keys: Sequence[str], size: int, n_partials: int
) -> DataFrame:
    """Sum the vectors for each key, given at most ``n_partials`` partial sums per key."""
    merged_df = _merge_partials_to_budget(partials_df, keys, size, n_partials)
    return _merge(merged_df, keys, size).drop("part")


def _merge_partials_to_budget(
    partials_df: DataFrame, keys: Sequence[str], size: int, n_partials: int
) -> DataFrame:
    """Merge adjacent partial sums until their combined size per key fits the broadcast budget."""
    fan_in = max(2, get_max_broadcast_rows(partials_df.sparkSession, size))
    while n_partials > fan_in:
        grouped_df = partials_df.withColumn("group", floor(col("part") / fan_in))
        merged_df = _merge(grouped_df, [*keys, "group"], size)
        partials_df = merged_df.withColumn("part", col("group")).drop("group")
        n_partials = math.ceil(n_partials / fan_in)
    return partials_df


def _merge(partials_df: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    def merge_group(group: pa.Table) -> pa.Table:
        total = pa.array([_sum_partials(group, size).tobytes()])
        return group.drop_columns("vector").slice(0, 1).append_column("vector", total)

    return partials_df.groupBy(*keys).applyInArrow(merge_group, partials_df.schema)


def _sum_partials(partials: pa.Table, size: int) -> np.ndarray:
    total = np.zeros(size)
    for row_idx in np.argsort(partials["part"].to_numpy()):
        vector = np.frombuffer(partials["vector"][row_idx].as_buffer())
        total[: len(vector)] += vector
    return total
