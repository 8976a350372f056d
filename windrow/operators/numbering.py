"""Global running totals without shuffling the table into a single partition."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from windrow.runtime.broadcast import collect_if_small, prepare_join_side
from windrow.runtime.scratch import ScratchDir

BUCKET_BITS = 12
MAX_FETCHED_BUCKETS = 2**16


def id_bucket(unique_id: Column | str) -> Column:
    """Map unique ids to order-preserving buckets of at most 4,096 rows, regardless of skew."""
    return shiftright(unique_id, BUCKET_BITS)


class RunningTotal:
    """An exclusive prefix sum of row weights, ordered by ``bucket`` and ``order``.

    Each bucket is summed independently and then offset by the total of the preceding buckets. If
    there are too many buckets to collect, their totals are bucketed recursively. The sum restarts
    for each value of the ``within`` columns, which must have low cardinality.

    Attributes:
        totals: The total weight, keyed by tuple of ``within`` values.
    """

    def __init__(
        self,
        rows: DataFrame,
        weight: Column,
        bucket: Column,
        order: Sequence[str],
        within: Sequence[str] = (),
    ) -> None:
        self._rows = rows.withColumns(
            {"_bucket": bucket, "_weight": weight.cast("long")}
        )
        self._order = list(order)
        self._within = list(within)
        bucket_totals = self._rows.groupBy(*within, col("_bucket").alias("_key")).agg(
            F.sum("_weight").alias("_total")
        )
        collected = collect_if_small(bucket_totals, MAX_FETCHED_BUCKETS)
        if collected is None:
            materialized = ScratchDir(rows.sparkSession).pin(bucket_totals)
            parent = RunningTotal(
                materialized, col("_total"), id_bucket("_key"), ["_key"], within
            )
            offsets = parent.rows("_before")
            self.totals = parent.totals
        else:
            offsets_table, self.totals = _compute_bucket_offsets(
                collected, self._within
            )
            offsets = prepare_join_side(rows.sparkSession, offsets_table)
        self._bases = offsets.select(
            *within, col("_key").alias("_bucket"), col("_before").alias("_base")
        )

    def rows(self, name: str, up_to: int | None = None) -> DataFrame:
        """Return the rows with their running total in column ``name``.

        With ``up_to``, rows whose running total exceeds it are dropped. Buckets that start above
        the limit are pruned before the shuffle.
        """
        partition_cols = [*self._within, "_bucket"]
        offsets = (
            self._bases if up_to is None else self._bases.filter(col("_base") <= up_to)
        )
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*self._order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        with_totals = (
            self._rows.join(offsets, partition_cols)
            .withColumn(
                name, col("_base") + F.sum("_weight").over(window) - col("_weight")
            )
            .drop("_bucket", "_weight", "_base")
        )
        return with_totals if up_to is None else with_totals.filter(col(name) <= up_to)


def _compute_bucket_offsets(
    buckets: pa.Table, within: list[str]
) -> tuple[pa.Table, Counter[tuple]]:
    sorted_buckets = buckets.sort_by("_key")
    totals: Counter[tuple] = Counter()
    offsets = []
    for bucket in sorted_buckets.to_pylist():
        group_key = tuple(bucket[name] for name in within)
        offsets.append(totals[group_key])
        totals[group_key] += bucket["_total"]
    return (
        sorted_buckets.append_column("_before", pa.array(offsets, pa.int64())),
        totals,
    )
