"""Exact deduplication by a 128-bit content hash, confirmed byte for byte. All of it is SQL.

Rows are grouped by hash and, within a hash, by their bytes, so a collision never merges two
texts. Each task aggregates before the shuffle: a text with countless copies leaves it once.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    concat,
    count,
    lit,
    md5,
    min_by,
    struct,
    to_json,
    unhex,
    when,
)

from windrow.llm.frames import salted_lookup_join, pin, unwrap_columns, wrap_columns
from windrow.llm.words import text_or_empty

KeepStrategy = Literal["smallest", "largest"]
ContentHash = Callable[[Column], Column]


def md5_bytes(content: Column) -> Column:
    """The 128-bit hash that texts are grouped by."""
    return unhex(md5(content))


def drop_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    content_hash: ContentHash = md5_bytes,
) -> DataFrame:
    """One row of ``docs`` for each text: that with the smallest or the largest ``doc_id``.

    Texts are compared unchanged, except that null equals empty. A null id loses to any other.
    Of rows that tie on text and id exactly one stays, chosen by their other columns. No rows
    give no rows.
    """
    # The text travels once, as the grouping key; the row remembers only whether it was null.
    row = col("row")
    hollow = row.withField("text", when(row["text"].isNotNull(), lit("")))
    rows = _with_content_hash(docs, content_hash).withColumn("row", hollow)
    best = min_by(
        "row", struct(row["doc_id"].isNull(), _keep_rank(keep), to_json("row"))
    )
    kept = _group_by_text(rows).agg(best.alias("row"))
    text = concat(row["text"], col("content").cast("string"))
    return unwrap_columns(kept.withColumn("row", row.withField("text", text)))


def mark_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    content_hash: ContentHash = md5_bytes,
) -> DataFrame:
    """Every row of ``docs``, less its text, with ``keep_id``, ``group_size`` and ``kept``.

    ``keep_id`` is the id of the row that `drop_exact_copies` keeps of this text, by the same
    rules, and ``group_size`` the number of rows that have the text. Rows that repeat both id
    and text are one document listed twice: each counts, and they are marked alike.
    """
    rows = _with_content_hash(docs, content_hash)
    keep_id = min_by(col("row.doc_id"), _keep_rank(keep)).alias("keep_id")
    texts = _group_by_text(rows).agg(keep_id, count("*").alias("group_size"))
    groups = pin(texts.drop("content"))

    # Where a hash stands for one text, rows find their group by the hash alone.
    collisions = groups.groupBy("hash").count().filter("count > 1")
    if not collisions.isEmpty():
        rows = _resolve_hash_collisions(rows, collisions)
        groups = _resolve_hash_collisions(texts, collisions)
    members = pin(rows.select(col("row").dropFields("text").alias("row"), "hash"))
    marked = salted_lookup_join(members, groups, "hash")
    marked = marked.withColumn("kept", col("row.doc_id").eqNullSafe(col("keep_id")))
    return unwrap_columns(marked, "keep_id", "group_size", "kept")


def _with_content_hash(docs: DataFrame, content_hash: ContentHash) -> DataFrame:
    content = text_or_empty().cast("binary")
    return wrap_columns(docs, content=content, hash=content_hash(content))


def _group_by_text(rows: DataFrame) -> GroupedData:
    return rows.groupBy("hash", "content")


def _keep_rank(keep: KeepStrategy) -> Column:
    """A number that is least for the row to keep."""
    doc_id = col("row.doc_id")
    ranks = {"smallest": doc_id, "largest": bitwise_not(doc_id)}
    if keep not in ranks:
        raise ValueError(f"keep must be one of {sorted(ranks)}, not {keep!r}")
    return ranks[keep]


def _resolve_hash_collisions(frame: DataFrame, collisions: DataFrame) -> DataFrame:
    """Append the content to each hash that several texts share."""
    longer = when(col("count").isNotNull(), concat("hash", "content"))
    flagged = frame.join(collisions, "hash", "left")
    return flagged.withColumn("hash", coalesce(longer, "hash")).drop("count", "content")
