"""Schemas and readers for the standard tables, stored as ``<name>.parquet`` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Dimension of valid vectors in the standard tables, and therefore of the model labels.
DIM = 50

SCHEMAS = {
    "token_lines": "shard string, line_no bigint, line string",
    "embedding_lines": "line_no bigint, line string",
    "token_seqs": "seq_id bigint, shard string, tokens array<bigint>, created_at timestamp",
    "token_vectors": "token_id bigint, embedding array<double>",
    "vector_revisions": (
        "revision_id bigint, token_id bigint, embedding array<double>, revised_at timestamp"
    ),
    "model_params": (
        "model_id bigint, tensor string, row_idx int, vals array<double>, "
        "adam_m array<double>, adam_v array<double>, adam_step bigint"
    ),
    "worker_params": (
        "run_id bigint, round_no bigint, worker_id bigint, tensor string, row_idx int, "
        "n_rows bigint, vals array<double>, sent_at timestamp"
    ),
    "prediction_logs": (
        "log_id bigint, run_id bigint, epoch int, split string, example_id bigint, "
        "prediction array<double>, label array<double>, scored_at timestamp"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table. The explicit schema avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a standard table as a file stream, including files added later.

    A backlog is processed ``files_per_batch`` files at a time, so a restart loses little progress.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source requires a directory or a glob; a glob also matches single-file tables.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
