"""Input profiling and data quality checks to run before expensive cluster jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from windrow.jobs.validate import validate_lines
from windrow.operators import coverage, lines, shapes, statistics
from windrow.plans.inputs import read_lookup, read_sequences
from windrow.runtime.scratch import resolve_dir_or_scratch
from windrow.sources.tables import DIM, read_table


def validate_input_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine and return all lines that would fail a job or make its lookup unreliable."""
    return validate_lines(
        read_table(spark, data_dir, "token_lines"),
        read_table(spark, data_dir, "embedding_lines").withColumn("shard", lit("")),
        resolve_dir_or_scratch(spark, output_dir),
    )


def vector_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the dimension and the missing and ragged vectors for each embedding source."""
    parsed_lines = lines.parse_embedding_lines(
        read_table(spark, data_dir, "embedding_lines")
    )
    sources = {
        "token_vectors": read_table(spark, data_dir, "token_vectors"),
        "vector_revisions": read_table(spark, data_dir, "vector_revisions"),
        "embedding_lines": parsed_lines.filter("well_formed"),
    }
    shape_reports = (
        shapes.vector_shape(df).select(lit(name).alias("source"), "*")
        for name, df in sources.items()
    )
    return reduce(DataFrame.union, shape_reports)


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct token count per shard and overall, for sizing the lookup."""
    return lines.approx_vocabulary_size(read_table(spark, data_dir, "token_lines"))


def lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report example counts, padding and unknown token statistics per shard."""
    sequences = read_sequences(spark, data_dir, "shard")
    return coverage.compute_lookup_coverage(
        sequences, read_lookup(spark, data_dir), ["shard"]
    )


def unknown_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """List tokens that silently default to zero vectors, with occurrence counts and reasons."""
    token_vectors = read_table(spark, data_dir, "token_vectors")
    return coverage.find_unknown_tokens(
        read_sequences(spark, data_dir), token_vectors, DIM
    )


def feature_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's mean, standard deviation and range, for centering the examples."""
    return statistics.compute_feature_moments(
        read_sequences(spark, data_dir), read_lookup(spark, data_dir)
    )


def label_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the label class distribution, including unknown tokens assigned to class 0."""
    sequences = read_sequences(spark, data_dir)
    return statistics.compute_label_class_balance(
        sequences, read_lookup(spark, data_dir)
    )


def mean_label_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics for always predicting the mean label, as a baseline for trained models."""
    sequences = read_sequences(spark, data_dir)
    return statistics.compute_mean_label_baseline(
        sequences, read_lookup(spark, data_dir)
    )
