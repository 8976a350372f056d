"""Tests for the corpus queries on generated tables, using reference SQL or held-out accuracy."""

import hashlib
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.test_simhash import reference_simhash
from tests.support.compare import assert_same_rows
from windrow.llm import queries, queries_sql
from windrow.llm.__main__ import main
from windrow.llm.bpe import vocabulary_path

REFERENCE_SQL = {
    queries.exact_copies: queries_sql.EXACT_DUPLICATES,
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
    queries.similar_embeddings: queries_sql.SIMILAR_EMBEDDINGS,
    queries.source_mix: queries_sql.SOURCE_TARGETS,
    queries.language_model_scores: queries_sql.UNIGRAM_SCORES,
}


def crc32(text: str) -> int:
    return zlib.crc32(text.encode())


def read_column_by_id(data_dir, table, column):
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    return {row["doc_id"]: row[column] for row in rows}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, small_dir, query):
    with duckdb.connect() as connection:
        connection.create_function("crc32", crc32)
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{small_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(REFERENCE_SQL[query]).to_arrow_table()
    assert_same_rows(query(spark, small_dir).select(expected.column_names), expected)


@pytest.mark.parametrize(
    "query, label, modulus, remainder",
    [
        (queries.quality_scores, "quality", 3, 1),
        (queries.toxicity_scores, "toxic", 5, 0),
    ],
)
def test_held_out_recall_meets_threshold_for_each_class(
    spark, medium_dir, query, label, modulus, remainder
):
    rows = query(spark, medium_dir).collect()
    labels = read_column_by_id(medium_dir, "labels", label)
    assert sorted(row.doc_id for row in rows) == sorted(
        read_column_by_id(medium_dir, "documents", "text")
    )
    assert all(
        row.held_out == (crc32(str(row.doc_id)) % modulus == remainder) for row in rows
    )
    for true_label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == true_label
        ]
        assert predictions.count(true_label) >= 0.8 * len(predictions) > 0


def test_cli_writes_token_digests_matching_reference(spark, small_dir, tmp_path):
    tokenizer = Tokenizer.from_file(vocabulary_path())
    expected = []
    for doc_id, text in read_column_by_id(small_dir, "documents", "text").items():
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        digests = (
            hashlib.sha256(content).hexdigest() for content in (ids, text.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    main(["token_round_trip", small_dir, str(tmp_path)])
    assert sorted(
        spark.read.parquet(f"{tmp_path}/token_round_trip").collect()
    ) == sorted(expected)


def test_fingerprints_are_formatted_as_16_hex_digits(spark, small_dir):
    texts = read_column_by_id(small_dir, "documents", "text")
    actual = dict(queries.near_copies(spark, small_dir).drop("component_id").collect())
    assert actual == {
        doc_id: f"{reference_simhash(text):016x}" for doc_id, text in texts.items()
    }


def test_removes_all_lines_from_later_duplicate_documents(spark, small_dir):
    texts = read_column_by_id(small_dir, "documents", "text")
    seen = set()
    for row in sorted(queries.repeated_lines(spark, small_dir).collect()):
        if texts[row.doc_id] in seen:
            assert row.n_removed == row.n_lines <= row.n_links
        if not row.n_removed:
            assert (
                row.kept_sha256
                == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
            )
        seen.add(texts.pop(row.doc_id))
    assert not texts
