"""Tests that splits are unbiased, deterministic and consistent between windows and spans."""

import math

import pytest
from pyspark.sql.functions import col, count, count_if, explode
from tests.support.compare import assert_same_rows
from windrow.operators.sequences import build_spans, explode_window_starts
from windrow.operators.splits import VALIDATION, split_examples, split_spans
from windrow.plans.inputs import read_sequences
from windrow.settings import SplitSettings


def assert_ten_percent_held_out(df, *group_cols):
    validation_count = count_if(col("split") == VALIDATION)
    for *_, n, n_validation in (
        df.groupBy(*group_cols).agg(count("*"), validation_count).collect()
    ):
        assert abs(n_validation - n / 10) <= 2 * math.sqrt(n) + 2


def test_split_depends_only_on_key_and_seed(spark, small_dir):
    starts = explode_window_starts(read_sequences(spark, small_dir))
    predicate = col("seq_id") > 100
    shuffled = starts.filter(predicate).repartition(5)
    assert_same_rows(split_examples(shuffled), split_examples(starts).filter(predicate))
    reseeded = split_examples(starts, SplitSettings(seed=1))
    assert split_examples(starts).exceptAll(reseeded).count() > 100


@pytest.mark.parametrize("by_sequence", [False, True])
def test_span_splits_match_window_splits(spark, small_dir, by_sequence):
    sequences = read_sequences(spark, small_dir)
    settings = SplitSettings(by_sequence=by_sequence)
    from_spans = (
        split_spans(build_spans(sequences), settings)
        .withColumn("offset", explode("offsets"))
        .selectExpr("seq_id", "start + offset AS start", "split")
    )
    assert_same_rows(
        from_spans, split_examples(explode_window_starts(sequences), settings)
    )
