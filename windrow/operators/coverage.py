"""Lookup coverage statistics for a corpus. Unknown tokens silently become zero vectors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    concat,
    count,
    count_if,
    posexplode,
    posexplode_outer,
    when,
)

from windrow.functions.vectors import is_valid_vector, array_length
from windrow.operators.lookup import Lookup, mark_known
from windrow.operators.sequences import first_label_position
from windrow.settings import WindowSettings


def compute_lookup_coverage(
    sequences: DataFrame,
    lookup: Lookup,
    group_cols: Sequence[str],
    window: WindowSettings = WindowSettings(),
) -> DataFrame:
    """Count sequences, tokens and windows per group, including how many are short or unknown."""
    tokens = sequences.select(
        *group_cols,
        "tokens",
        array_length("tokens").alias("length"),
        first_label_position(window).alias("first_label"),
    ).select(
        *group_cols,
        "length",
        "first_label",
        posexplode_outer("tokens").alias("pos", "token_id"),
    )
    pos, is_unknown = col("pos"), ~col("known")
    is_label = pos >= col("first_label")
    return (
        mark_known(tokens, lookup)
        .groupBy(*group_cols)
        .agg(
            count_if(pos.isNull() | (pos == 0)).alias("n_sequences"),
            count_if(pos.isNull()).alias("n_empty"),
            count_if((pos == 0) & (col("length") < window.size)).alias("n_short"),
            count(pos).alias("n_tokens"),
            count_if(pos.isNotNull() & is_unknown).alias("n_unknown"),
            count_if(is_label).alias("n_windows"),
            count_if(is_label & is_unknown).alias("n_unknown_labels"),
        )
    )


def find_unknown_tokens(
    sequences: DataFrame, vectors: DataFrame, dim: int
) -> DataFrame:
    """Return corpus tokens that have no valid vector, with their frequency and the ``reason``.

    The reason is "absent" if ``vectors`` has no row for the token, and "unsound" if all of its
    vectors are invalid.
    """
    # Append each sequence's distinct tokens so both counts can be computed in a single pass.
    exploded = sequences.select(
        "tokens", array_length("tokens").alias("length")
    ).select(
        "length",
        posexplode(concat("tokens", array_distinct("tokens"))).alias("pos", "token_id"),
    )
    is_occurrence = col("pos") < col("length")
    counts = (
        exploded.filter(col("token_id").isNotNull())
        .groupBy("token_id")
        .agg(
            count_if(is_occurrence).alias("n_occurrences"),
            count_if(~is_occurrence).alias("n_sequences"),
        )
    )
    validity = vectors.groupBy("token_id").agg(
        bool_or(is_valid_vector("embedding", dim)).alias("sound")
    )
    reason = when(col("sound").isNull(), "absent").when(~col("sound"), "unsound")
    return (
        counts.join(validity, "token_id", "left")
        .select(*counts.columns, reason.alias("reason"))
        .filter(col("reason").isNotNull())
    )
