"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes the Spark session, the previous stage's output and the data directory.
Intermediate results are checkpointed to shared storage, so losing an executor never recomputes
an earlier stage.

Every stage processes texts of any length without truncation and treats null text as empty.
Other columns pass through unchanged, including nulls and regardless of name. Empty input
produces empty output.
"""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from windrow.llm import bpe, exact_dedup, mixing, quality, simhash
from windrow.llm.frames import unwrap_columns, wrap_columns
from windrow.llm.queries import in_fold, load_training_labels
from windrow.llm.tables import ensure_min_partitions, read_table
from windrow.llm.words import text_or_empty
from windrow.runtime.scratch import ScratchDir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labels table.

    Identical texts get the same prediction regardless of id. Documents scoring exactly at the
    threshold are kept. If either class is missing from the labels, all documents are kept.
    """
    docs = ensure_min_partitions(docs)
    labels = load_training_labels(spark, sf_dir, "quality", held_out=in_fold(1, of=3))
    model = quality.fit_quality(docs, labels)
    scored = quality.score_quality(wrap_columns(docs, text=col("text")), model)
    return unwrap_columns(scored.filter(col("predicted") == 1))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, keeping the one with the smallest id.

    Null ids sort last. Exactly one row is kept when rows are identical or tie on id.
    """
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each SimHash cluster.

    Texts with no words form one cluster. Null ids and ties are handled as in exact deduplication.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match source weights that cycle through 1, 2, 3.

    Upsampled rows keep their id. The null source sorts last, and duplicate input rows are
    sampled identically.
    """
    return mixing.mix_sources(docs, mixing.cyclic_weights(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as BPE token ids and flag whether they decode back to the original text.

    Rows are encoded independently. ``text`` is replaced by ``n_tokens``, ``packed_ids`` and
    ``lossless``. These names and ``decoded`` are reserved; all other columns pass through.
    """
    vocabulary = bpe.Vocabulary.load(bpe.vocabulary_path())
    encoded = bpe.encode_and_decode(ensure_min_partitions(docs), vocabulary)
    lossless = col("decoded") == text_or_empty()
    return encoded.withColumn("lossless", lossless).drop("text", "decoded")


STAGES = [
    ("quality", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the documents table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    scratch_dir = nullcontext()
    for _, stage in intermediate_stages:
        # Delete each stage's checkpoint once the next one has been written.
        with scratch_dir:
            scratch_dir = ScratchDir(spark)
            docs = scratch_dir.pin(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
