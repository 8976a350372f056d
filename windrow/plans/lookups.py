"""Queries that build and maintain the token embedding lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windrow.functions import vectors
from windrow.operators import positions
from windrow.plans.inputs import read_lookup, read_sequences
from windrow.runtime.scratch import resolve_dir_or_scratch
from windrow.sinks.lookup_table import LookupTable
from windrow.sources.tables import DIM, read_table


def dedupe_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the lookup to one valid vector per token."""
    return read_lookup(spark, data_dir).table


def join_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each vector to the token whose global corpus position equals the vector's id."""
    token_vectors = read_table(spark, data_dir, "token_vectors")
    return positions.join_by_position(
        read_sequences(spark, data_dir), token_vectors, DIM
    )


def position_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup by interpreting vector ids as corpus positions."""
    token_vectors = read_table(spark, data_dir, "token_vectors")
    return positions.position_lookup(
        read_sequences(spark, data_dir), token_vectors, DIM
    )


def lookup_mode_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the position-keyed lookup with the token-keyed lookup."""
    token_vectors = read_table(spark, data_dir, "token_vectors")
    return positions.compare_lookups(
        read_sequences(spark, data_dir), token_vectors, DIM
    )


def fit_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate revisions and pad or truncate their vectors to the standard dimension."""
    revisions = read_table(spark, data_dir, "vector_revisions").select(
        "revision_id", "embedding"
    )
    return revisions.dropDuplicates(["revision_id"]).select(
        "revision_id",
        vectors.array_length("embedding").alias("original_length"),
        vectors.pad_or_truncate("embedding", DIM).alias("embedding"),
    )


def upsert_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the lookup table, upsert the revisions and report the action taken for each token."""
    table = LookupTable(spark, resolve_dir_or_scratch(spark, output_dir), DIM)
    table.seed(read_table(spark, data_dir, "token_vectors"))
    table.revise(read_table(spark, data_dir, "vector_revisions"))
    return table.read().drop("revised_at")
