"""Tests for exact deduplication."""

import pytest
from pyspark.sql.functions import length

from tests.llm import corpus
from windrow.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    md5_bytes,
)

DOCUMENTS = [
    *[(doc_id, "the hot text") for doc_id in range(100, 400)],
    *[(1, "ab"), (2, "Ab"), (3, "ab "), (4, "ab"), (5, "ba"), (6, "e\u0301"), (7, "é")],
    *corpus.edge_case_documents(),
]


def by_length(content):
    return (length(content) % 2).cast("string").cast("binary")


def group_ids_by_text():
    ids_by_text = {}
    for doc_id, text in DOCUMENTS:
        ids_by_text.setdefault(text or "", []).append(doc_id)
    return ids_by_text


def expected_keep_id(ids, keep):
    agg_func = {"smallest": min, "largest": max}[keep]
    return agg_func((doc_id for doc_id in ids if doc_id is not None), default=None)


@pytest.mark.parametrize(
    "keep, content_hash", [("largest", md5_bytes), ("smallest", by_length)]
)
def test_marks_byte_identical_duplicates_despite_hash_collisions(
    spark, keep, content_hash
):
    docs = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, DOCUMENTS), "kept", "KEEP_ID"
    )
    rows = corpus.collect(mark_exact_duplicates(docs, keep, content_hash))
    ids_by_text, expected = group_ids_by_text(), []
    for doc_id, text in DOCUMENTS:
        ids = ids_by_text[text or ""]
        expected.append(
            (
                doc_id,
                expected_keep_id(ids, keep),
                len(ids),
                doc_id == expected_keep_id(ids, keep),
            )
        )
    corpus.same_rows((tuple(row.values()) for row in rows), expected)


@pytest.mark.parametrize(
    "keep, content_hash", [("smallest", md5_bytes), ("largest", by_length)]
)
def test_keeps_one_unmodified_row_per_text(spark, keep, content_hash):
    docs = corpus.with_conflicting_columns(corpus.create_documents_df(spark, DOCUMENTS))
    rows = corpus.collect(drop_exact_duplicates(docs, keep, content_hash))
    ids_by_text = group_ids_by_text()
    expected = {
        row
        for row in DOCUMENTS
        if row[0] == expected_keep_id(ids_by_text[row[1] or ""], keep)
    }
    corpus.same_rows((tuple(row.values()) for row in rows), expected)


def test_plan_uses_partial_aggregation_before_single_shuffle(spark):
    plan = corpus.get_physical_plan(
        drop_exact_duplicates(corpus.create_documents_df(spark, DOCUMENTS))
    )
    assert plan.count("Exchange") == 1
    assert "partial_min_by" in plan.split("Exchange")[1]
    assert "Python" not in plan


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(corpus.create_documents_df(spark, [])).collect() == []
    assert drop_exact_duplicates(corpus.create_documents_df(spark, [])).collect() == []
