"""Partitioning helpers that maintain parallelism for small inputs and skewed keys."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

TASKS_PER_CORE = 4
NUM_SALTS = 1024


def spread(df: DataFrame) -> tuple[DataFrame, int]:
    """Repartition ``df`` across all cores before heavy work; return it with its partition count.

    Spark sizes scan tasks by bytes, but a token id grows about 1000x when expanded to a feature
    vector. Input that already has several partitions per core is returned without a shuffle.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = df.rdd.getNumPartitions()
    if n_partitions >= TASKS_PER_CORE * n_cores:
        return df, n_partitions
    n_partitions = max(n_partitions, n_cores)
    return df.repartition(n_partitions), n_partitions


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[Column | str],
) -> DataFrame:
    """Inner-join ``skewed_df``, where any key may be hot, to ``lookup_df`` (one row per key).

    Rows are salted with a hash of ``spread_by``, and each lookup row is replicated only for the
    salts its key uses. The join is null-safe.
    """
    salted_df = skewed_df.withColumn(
        "_salt", pmod(xxhash64(*spread_by), lit(NUM_SALTS))
    )
    salted_keys = [*join_keys, "_salt"]
    used_salts_df = salted_df.select(
        [col(key).alias(f"_other_{key}") for key in salted_keys]
    ).distinct()

    def build_join_conditions(keys: Sequence[str]) -> list[Column]:
        return [col(name).eqNullSafe(col(f"_other_{name}")) for name in keys]

    replicated_df = used_salts_df.join(
        lookup_df, build_join_conditions(join_keys)
    ).drop(*join_keys)
    return salted_df.join(replicated_df, build_join_conditions(salted_keys)).drop(
        *used_salts_df.columns, "_salt"
    )


def deduplicate(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate ``df`` on ``keys``, avoiding skew from heavily duplicated rows.

    Batch queries already partially deduplicate before the shuffle. Streaming queries would send
    every duplicate to the task holding the key's state, so each Arrow batch is deduplicated first.
    """
    return (
        deduplicate_within_batches(df, keys) if df.isStreaming else df
    ).dropDuplicates(list(keys))


def deduplicate_within_batches(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate on ``keys`` within each Arrow batch, without a shuffle."""
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_table = pa.table(batch).append_column(
                "_row", [np.arange(batch.num_rows)]
            )
            first_rows = indexed_table.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].to_numpy())

    return df.mapInArrow(deduplicate_batches, df.schema)
