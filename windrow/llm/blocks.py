"""Compute corpus-wide key counts and make them available to each document.

Documents are written once to a table bucketed by block, where each block has a bounded size. A
block emits each distinct key once with its local count and receives the corpus-wide totals in the
same order. Texts are therefore never shuffled, and even a hot key costs one record per block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    lit,
    monotonically_increasing_id,
    octet_length,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from windrow.llm import packets
from windrow.llm.arrays import distinct_rows, run_starts
from windrow.llm.frames import pin
from windrow.llm.words import byte_lengths
from windrow.runtime.scratch import ScratchDir

BLOCK_BYTES_SETTING = "spark.windrow.blockBytes"
DEFAULT_BLOCK_BYTES = 8 * 2**20
BYTES_PER_ROW = 64


class KeyCounts:
    """The sorted distinct ``keys`` of a block and their ``counts``.

    Each key is a row of uniform 64-bit hashes. ``index`` maps input keys to positions in ``keys``.
    """

    def __init__(self, keys: np.ndarray, weights: np.ndarray | int = 1) -> None:
        self.keys, self.index = distinct_rows(keys if keys.ndim == 2 else keys[:, None])
        self.counts = np.zeros(len(self.keys), np.int64)
        np.add.at(self.counts, self.index, weights)


class Blocks:
    """Rows with non-null ``text``, materialized in the shared scratch directory until exit.

    Adds a ``block`` id and a unique ``serial`` number to each row.
    """

    def __init__(self, rows: DataFrame) -> None:
        block_bytes = int(
            rows.sparkSession.conf.get(BLOCK_BYTES_SETTING, str(DEFAULT_BLOCK_BYTES))
        )
        sized_df = rows.withColumn(
            "size", octet_length("text").cast("long") + BYTES_PER_ROW
        )
        numbered_df = sized_df.withColumn("block", _block_number(block_bytes))
        numbered_df = numbered_df.withColumn("serial", monotonically_increasing_id())
        n_partitions = rows.rdd.getNumPartitions()
        self._rows = ScratchDir(rows.sparkSession).pin_bucketed(
            numbered_df, ["block"], n_partitions
        )
        # Each bucket receives as many keys as one full block emits, regardless of corpus size.
        self.n_buckets = math.ceil(
            (self._rows.agg(F.sum("size")).first()[0] or 1) / block_bytes
        )

    def schema(self, result_ddl: str) -> StructType:
        """Return a schema of the ``row`` column followed by the columns in ``result_ddl``."""
        return StructType([self._rows.schema["row"], *StructType.fromDDL(result_ddl)])

    def cogroup(
        self,
        other_df: DataFrame,
        func: Callable[[pa.RecordBatch, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Apply ``func`` to each block and its rows in ``other_df``, the only shuffled side."""
        arrow_schema = to_arrow_schema(
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )

        def process_block(block: pa.Table, other_rows: pa.Table) -> pa.Table:
            return func(block.combine_chunks().to_batches()[0], other_rows).cast(
                arrow_schema
            )

        cogrouped = self._rows.groupBy("block").cogroup(other_df.groupBy("block"))
        return cogrouped.applyInArrow(process_block, schema)

    def apply(
        self,
        func: Callable[..., pa.Table],
        schema: StructType | str,
        *totals_dfs: DataFrame,
    ) -> DataFrame:
        """Apply ``func`` to each block, passing one array of key totals per `totals` result."""
        n_totals = len(totals_dfs)

        def apply_with_totals(block: pa.RecordBatch, responses: pa.Table) -> pa.Table:
            responses = responses.sort_by("bucket")
            packed_totals = (
                responses.filter(pc.field("which") == i)["totals"]
                for i in range(n_totals)
            )
            return func(
                block, *(packets.unpack(packed, np.int64) for packed in packed_totals)
            )

        def apply_without_totals(block: pa.Table) -> pa.Table:
            return func(block.combine_chunks().to_batches()[0])

        if not totals_dfs:
            return self._rows.groupBy("block").applyInArrow(
                apply_without_totals, schema
            )
        response_dfs = (
            df.select("block", "bucket", "totals", lit(i).alias("which"))
            for i, df in enumerate(totals_dfs)
        )
        return self.cogroup(
            reduce(DataFrame.union, response_dfs), apply_with_totals, schema
        )

    def totals(
        self, count_keys: Callable[..., KeyCounts], *previous_totals: DataFrame
    ) -> DataFrame:
        """Return the corpus-wide count of every key that ``count_keys`` emits for each block.

        Two columns give corpus statistics when summed: ``corpus_count`` gives the total of all
        counts, and ``corpus_keys`` the number of distinct keys with a nonzero count.
        """
        n_buckets = self.n_buckets

        def build_requests(
            block: pa.RecordBatch, *block_totals: np.ndarray
        ) -> pa.Table:
            key_counts = count_keys(block, *block_totals)
            buckets = packets.assign_buckets(key_counts.keys[:, 0], n_buckets)
            requests = packets.pack_by_bucket(
                buckets, keys=key_counts.keys, counts=key_counts.counts
            )
            return requests.append_column(
                "block", pa.repeat(block["block"][0], len(requests))
            )

        requests_df = self.apply(
            build_requests,
            "bucket long, keys binary, counts binary, block long",
            *previous_totals,
        )
        response_schema = "block long, bucket long, totals binary, corpus_count long, corpus_keys long"
        return pin(
            requests_df.groupBy("bucket").applyInArrow(
                _aggregate_bucket_counts, response_schema
            )
        )


def _aggregate_bucket_counts(asked: pa.Table) -> pa.Table:
    counts = packets.unpack(asked["counts"], np.int64)
    key_counts = KeyCounts(
        packets.unpack(asked["keys"], np.uint64).reshape(len(counts), -1), counts
    )
    totals = packets.to_binary(
        key_counts.counts[key_counts.index], byte_lengths(asked["counts"]) // 8
    )
    is_first_row = np.arange(len(asked)) == 0
    return pa.table(
        {
            "block": asked["block"],
            "bucket": asked["bucket"],
            "totals": totals,
            "corpus_count": is_first_row * counts.sum(),
            "corpus_keys": is_first_row * np.count_nonzero(key_counts.counts),
        }
    )


def _block_number(block_bytes: int) -> Column:
    """Return a block id: the partition id in the high bits, a block counter in the low bits."""

    def assign_block_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        base_id = TaskContext.get().partitionId() << 32
        byte_offset = 0
        for batch in batches:
            sizes = batch.to_numpy()
            yield pa.array(base_id + (byte_offset + run_starts(sizes)) // block_bytes)
            byte_offset += sizes.sum()

    return arrow_udf(assign_block_ids, "long").asNondeterministic()("size")
