"""Tests for data skew handling in the utilities shared by the corpus operators."""

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import desc

from windrow.llm.arrays import distinct_rows
from windrow.llm.blocks import BLOCK_BYTES_SETTING, Blocks, KeyCounts
from windrow.llm.frames import with_row_number, pin
from windrow.llm.words import hash_128


def test_row_numbers_are_consecutive_across_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    numbered = with_row_number(spark.range(1000).repartition(3), desc("id"))
    assert dict(numbered.collect()) == {n: 999 - n for n in range(1000)}


def test_blocks_have_bounded_size_and_global_counts_with_hot_key(spark, configure):
    def count_keys(block):
        return KeyCounts(hash_128(block["text"]))

    def attach_counts(block, totals):
        counts = totals[count_keys(block).index]
        return pa.table(
            {"text": block["text"], "n": counts, "rows": [len(block)] * len(block)}
        )

    configure(BLOCK_BYTES_SETTING, 6500)
    blocks = Blocks(
        spark.range(1500).selectExpr("if(id % 3 = 0, 'hot', string(id)) AS text")
    )
    rows = blocks.apply(
        attach_counts, "text string, n long, rows long", blocks.totals(count_keys)
    ).collect()
    assert len(rows) == 1500 and max(row.rows for row in rows) <= 100
    assert all(row.n == (500 if row.text == "hot" else 1) for row in rows)


def test_hashes_sharing_one_64_bit_half_remain_distinct():
    keys = np.array([[7, 2], [7, 1], [3, 9], [7, 2], [7, 1]], np.uint64)
    distinct, index = distinct_rows(keys)
    assert (
        distinct.tolist() == [[3, 9], [7, 1], [7, 2]]
        and (distinct[index] == keys).all()
    )
