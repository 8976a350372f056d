"""Queries that apply each corpus operator to a full table, returning one row per input row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, crc32, lit, lower, lpad, sha2

from windrow.llm import (
    bpe,
    embedding_dedup,
    exact_dedup,
    language_model,
    line_dedup,
    mixing,
    quality,
    simhash,
    substrings,
    toxicity,
)
from windrow.llm.frames import pin
from windrow.llm.tables import ensure_min_partitions, read_table
from windrow.llm.words import count_words, text_or_empty


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sampled word count per document, with source weights cycling through 1, 2, 3."""
    docs = read_table(spark, sf_dir, "documents")
    sizes_df = pin(docs.select("doc_id", "source", count_words().alias("size")))
    plan_df = mixing.plan_mix(sizes_df, mixing.cyclic_weights(sizes_df), col("size"))
    n_sampled = (col("size") * col("copies")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", n_sampled, "source", "rate", "copies"
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality, holding out the labels of a third of the documents."""
    docs = ensure_min_partitions(_texts(spark, sf_dir))
    held_out = in_fold(1, of=3)
    model = quality.fit_quality(
        docs, load_training_labels(spark, sf_dir, "quality", held_out)
    )
    scored_df = quality.score_quality(docs, model)
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of a fifth of the documents."""
    docs = _texts(spark, sf_dir)
    held_out = in_fold(0, of=5)
    model = toxicity.fit_toxicity(
        docs, load_training_labels(spark, sf_dir, "toxic", held_out)
    )
    scored_df = toxicity.score_toxicity(ensure_min_partitions(docs), model)
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's likelihood under models trained on four fifths of the corpus."""
    docs = ensure_min_partitions(_texts(spark, sf_dir)).withColumn(
        "held_out", in_fold(1, of=5)
    )
    return language_model.score_documents(docs, train=~col("held_out"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated 35-word passages; return word counts and a hash of the remaining text."""
    cleaned_df = substrings.remove_repeated_passages(
        ensure_min_partitions(_texts(spark, sf_dir)), window=35
    )
    return cleaned_df.select("doc_id", "n_words", "n_removed", _kept_sha256())


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's repeated lines, their classes and links, and the cleaned text hash."""
    cleaned_df = line_dedup.remove_repeated_lines(
        ensure_min_partitions(_texts(spark, sf_dir))
    )
    n_links = aggregate("repeats.n_links", lit(0).cast("long"), lambda acc, n: acc + n)
    count_cols = "n_lines", "n_removed", n_links.alias("n_links")
    return cleaned_df.select("doc_id", *count_cols, _kept_sha256(), "repeats")


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's link count and connected component at cosine similarity >= 0.9."""
    vectors = read_table(spark, sf_dir, "embeddings").select("vec_id", "embedding")
    return embedding_dedup.mark_similar_vectors(vectors, threshold=0.9)


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the largest id among the documents with identical text."""
    docs = _texts(spark, sf_dir).withColumn("text_sha256", sha2(text_or_empty(), 256))
    marked_df = exact_dedup.mark_exact_duplicates(docs, keep="largest")
    return marked_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and connected component at Hamming distance <= 2."""
    marked_df = simhash.mark_near_duplicates(
        ensure_min_partitions(_texts(spark, sf_dir))
    )
    fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return marked_df.select("doc_id", fingerprint, "component_id")


def token_round_trip(
    spark: SparkSession, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Return hashes of each document's BPE token ids and of the text they decode to."""
    vocabulary = bpe.Vocabulary.load(bpe.vocabulary_path(folder))
    return bpe.encode_and_decode(
        ensure_min_partitions(_texts(spark, sf_dir)), vocabulary
    ).select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def in_fold(fold: int, of: int) -> Column:
    """Test whether ``crc32(str(doc_id)) % of`` equals ``fold``. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def load_training_labels(
    spark: SparkSession, sf_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    """Load ``doc_id`` and ``label_col`` (aliased to ``label``), excluding held-out rows."""
    labels = read_table(spark, sf_dir, "labels").filter(~held_out)
    return labels.select("doc_id", col(label_col).alias("label"))


def _kept_sha256() -> Column:
    return sha2("text", 256).alias("kept_sha256")


def _texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents").select("doc_id", "text")
