"""Validate input before a long-running job, reporting every invalid line, not just the first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windrow.jobs.corpus import EMBEDDINGS, TOKENS
from windrow.operators.lines import (
    find_faults,
    parse_embedding_lines,
    parse_token_lines,
)
from windrow.runtime.scratch import ScratchDir, cached
from windrow.sinks.tables import QUARANTINE, write_table
from windrow.sources.text import read_lines

FAULTS = "faults"


def validate_lines(
    token_lines: DataFrame, embedding_lines: DataFrame, output_dir: str
) -> DataFrame:
    """Create or overwrite ``quarantine/faults`` with the result of `find_faults` and return it."""
    with cached(parse_embedding_lines(embedding_lines)) as vectors:
        faults = find_faults(parse_token_lines(token_lines), vectors)
        return write_table(faults, f"{output_dir}/{QUARANTINE}", FAULTS)


def validate_files(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Run `validate_lines` on the token and embedding files in ``input_dir``."""
    with ScratchDir(spark) as scratch:
        token_lines = read_lines(spark, f"{input_dir}/{TOKENS}", scratch)
        embedding_lines = read_lines(spark, f"{input_dir}/{EMBEDDINGS}", scratch)
        return validate_lines(token_lines, embedding_lines, output_dir)
