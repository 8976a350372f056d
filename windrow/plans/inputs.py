"""Input readers shared across queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windrow.model.network import ModelState
from windrow.model.params import get_latest_model
from windrow.operators.examples import Examples
from windrow.operators.lookup import Lookup
from windrow.runtime.concurrency import side_by_side
from windrow.settings import WindowSettings
from windrow.sources.tables import DIM, read_table


def read_sequences(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    """Read ``seq_id``, any extra columns and ``tokens`` from the typed corpus."""
    return read_table(spark, data_dir, "token_seqs").select(
        "seq_id", *extra_cols, "tokens"
    )


def read_lookup(spark: SparkSession, data_dir: str) -> Lookup:
    """Read the embedding lookup for the typed corpus, keyed by token id."""
    return Lookup.from_vectors(read_table(spark, data_dir, "token_vectors"), DIM)


def read_examples(
    spark: SparkSession,
    data_dir: str,
    *extra_cols: str,
    window: WindowSettings = WindowSettings(),
) -> Examples:
    """Read all examples from the typed corpus, retaining ``seq_id`` and any extra columns."""
    return Examples.of(
        read_sequences(spark, data_dir, *extra_cols),
        read_lookup(spark, data_dir),
        window,
    )


def read_latest_model(spark: SparkSession, data_dir: str) -> ModelState:
    """Read the saved model with the highest id."""
    return get_latest_model(read_table(spark, data_dir, "model_params"))[1]


def read_examples_and_model(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> tuple[Examples, ModelState]:
    """Run `read_examples` and `read_latest_model` concurrently and return both results."""
    examples, model = side_by_side(
        spark,
        lambda: read_examples(spark, data_dir, *extra_cols),
        lambda: read_latest_model(spark, data_dir),
    )
    return examples, model
