"""Deterministic train/validation splitting, fold assignment and sampling of windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    col,
    create_map,
    explode,
    lit,
    pmod,
    sequence,
    when,
)

from windrow.functions.draws import seeded_uniform
from windrow.functions.vectors import array_length
from windrow.operators.sequences import filter_offsets
from windrow.settings import SplitSettings

TRAIN = "train"
VALIDATION = "validation"


def _is_held_out(start: Column, split: SplitSettings) -> Column:
    keys = ["seq_id"] if split.by_sequence else ["seq_id", start]
    return seeded_uniform(keys, split.seed, "split") < split.validation_share


def _split_name(is_validation: Column) -> Column:
    return when(is_validation, VALIDATION).otherwise(TRAIN)


def split_examples(
    windows: DataFrame, split: SplitSettings = SplitSettings()
) -> DataFrame:
    """Add a ``split`` column, derived deterministically from ``seq_id``, ``start`` and the seed."""
    return windows.withColumn("split", _split_name(_is_held_out(col("start"), split)))


def split_spans(spans: DataFrame, split: SplitSettings = SplitSettings()) -> DataFrame:
    """Apply the same assignment as `split_examples` to spans, with ``fold`` set to 0.

    A span with both training and validation windows becomes two spans, one per ``split``.
    """
    validation_offsets = filter_offsets(lambda start: _is_held_out(start, split))
    offsets_by_split = create_map(
        lit(TRAIN), array_except("offsets", "held_out"), lit(VALIDATION), "held_out"
    )
    return (
        spans.withColumn("held_out", validation_offsets)
        .select(
            *spans.drop("offsets").columns,
            explode(offsets_by_split).alias("split", "offsets"),
        )
        .filter(array_length("offsets") > 0)
        .withColumn("fold", lit(0))
    )


def assign_span_folds(spans: DataFrame, n_folds: int) -> DataFrame:
    """Replicate each span per ``fold``; ``split`` is validation in fold ``seq_id mod n_folds``."""
    folds = explode(sequence(lit(0), lit(n_folds - 1)))
    is_validation = pmod("seq_id", lit(n_folds)) == col("fold")
    return spans.withColumn("fold", folds).withColumn(
        "split", _split_name(is_validation)
    )


def sample_spans(spans: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample each window independently with probability ``fraction``."""
    sampled_offsets = filter_offsets(
        lambda start: seeded_uniform(["seq_id", start], seed, "sample") < fraction
    )
    return spans.withColumn("offsets", sampled_offsets).filter(
        array_length("offsets") > 0
    )
