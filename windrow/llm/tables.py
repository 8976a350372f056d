"""Schemas and readers for the corpus tables, stored as ``<name>.parquet`` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, including any columns beyond those listed in `SCHEMAS`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it has too few partitions to give every core a task."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= parallelism else df.repartition(parallelism)
    )
