"""Test running totals."""

import itertools
import random

import pytest
from pyspark.sql.functions import col

from windrow.operators import numbering
from windrow.operators.numbering import RunningTotal, id_bucket


@pytest.mark.parametrize("max_fetched", [2**16, 8])
def test_running_totals_with_dense_and_sparse_ids(spark, monkeypatch, max_fetched):
    monkeypatch.setattr(numbering, "MAX_FETCHED_BUCKETS", max_fetched)
    rng = random.Random(1)
    ids = sorted(
        {*range(-50, 5000, 7), *(rng.randrange(-(2**40), 2**40) for _ in range(200))}
    )
    rows = [(key, key % 2, rng.choice([0, 1, 2**33])) for key in ids]
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "key long, side int, weight long"
    )

    running_total = RunningTotal(
        df, col("weight"), id_bucket("key"), ["key"], within=["side"]
    )

    expected = {}
    for side in (0, 1):
        keys, _, weights = zip(*(row for row in rows if row[1] == side))
        expected.update(zip(keys, itertools.accumulate(weights, initial=0)))
        assert running_total.totals[side,] == sum(weights)
    assert (
        dict(running_total.rows("before").select("key", "before").collect()) == expected
    )
    within_limit = {
        key: prefix_sum for key, prefix_sum in expected.items() if prefix_sum <= 2**36
    }
    assert (
        dict(
            running_total.rows("before", up_to=2**36).select("key", "before").collect()
        )
        == within_limit
    )
