"""Export a table of materialized examples from token and embedding files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windrow.jobs.corpus import open_examples
from windrow.operators.examples import build_examples, concat_slot_columns
from windrow.settings import JobSettings
from windrow.sinks.tables import get_slot_parquet_format, write_table

EXAMPLES = "examples"


def export_examples_from_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: JobSettings = JobSettings(),
) -> DataFrame:
    """Create or overwrite the ``examples`` Parquet table in ``output_dir`` and return it.

    Each row stores all of its features, with one column per slot. See `build_examples`.
    """
    with open_examples(spark, input_dir, output_dir, settings) as examples:
        examples_df = build_examples(examples, checksums=True, by_slot=True)
        file_format = get_slot_parquet_format(spark, settings.window.size)
        return concat_slot_columns(
            write_table(examples_df, output_dir, EXAMPLES, file_format)
        )


def load_examples(spark: SparkSession, output_dir: str) -> DataFrame:
    """Load the examples in ``output_dir`` with the schema `export_examples_from_files` returns."""
    return concat_slot_columns(spark.read.parquet(f"{output_dir}/{EXAMPLES}"))
