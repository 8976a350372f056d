"""Label validation and size-limited training samples for the classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, exp

from windrow.functions.draws import seeded_uniform


def get_valid_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping null ids and ids with both labels."""
    valid = labels.filter(col("label").isin(0, 1) & col("doc_id").isNotNull())
    means = valid.groupBy("doc_id").agg(avg("label").alias("mean"))
    consistent = means.filter(col("mean").isin(0, 1))
    return consistent.select("doc_id", col("mean").cast("int").alias("label"))


def sample_labelled(
    df: DataFrame, labels: DataFrame, value_col: str, per_label: int, seed: int
) -> DataFrame:
    """Draw a stratified sample of at most ``per_label`` ids per label.

    Selects the ids with the smallest seeded hash, ``lot``. Returns ``doc_id``, ``label``, ``lot``
    and ``value_col``, with duplicate ids reduced to one row.
    """
    hashed = get_valid_labels(labels).withColumn(
        "lot", seeded_uniform(["doc_id"], seed, "labelled sample")
    )
    neg, pos = (
        hashed.filter(col("label") == n).orderBy("lot").limit(per_label) for n in (0, 1)
    )
    sampled = df.select("doc_id", value_col).join(broadcast(neg.union(pos)), "doc_id")
    return sampled.groupBy("doc_id", "label", "lot").agg(
        F.min(value_col).alias(value_col)
    )


def with_prediction(docs: DataFrame, log_odds: Column) -> DataFrame:
    """Add ``score``, the sigmoid of ``log_odds``, and ``predicted``: 1 if score >= 0.5, else 0."""
    scored = docs.withColumn("score", 1 / (1 + exp(-log_odds)))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))
