"""Tests for the corpus pipeline on synthetic low-quality, duplicate and edge-case documents."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm import corpus
from windrow.llm.bpe import vocabulary_path
from windrow.llm.frames import pin
from windrow.llm.tables import SCHEMAS, read_table

CLEAN_DOCUMENTS = [(n, corpus.generate_text(20 + 10 * n, n)) for n in range(60)]
LOW_QUALITY_DOCUMENTS = [
    (100 + n, "!! ".join(corpus.generate_text(99, 100 + n).upper().split()))
    for n in range(20)
]
LONG_TEXT = corpus.generate_text(5000, 200)
DUPLICATE_DOCUMENTS = [
    (200, LONG_TEXT),
    (201, LONG_TEXT),
    (202, f"{LONG_TEXT} more"),
    (203, CLEAN_DOCUMENTS[5][1]),
]
DOCUMENTS = (
    CLEAN_DOCUMENTS
    + LOW_QUALITY_DOCUMENTS
    + DUPLICATE_DOCUMENTS
    + corpus.edge_case_documents()
)


def write_tables(data_dir, documents):
    sources = ("web", "web", "books", None)
    rows = [
        (doc_id, text, None, sources[len(text or "") % 4], None)
        for doc_id, text in documents
    ]
    labels = [(doc_id, int(doc_id < 100), 0) for doc_id, _ in documents[:80:2]]
    for name, values in (("documents", rows), ("labels", labels)):
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in values], schema
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def after(spark, tmp_path_factory):
    """Run the pipeline stages and return their output rows, keyed by stage name."""
    data_dir = write_tables(tmp_path_factory.mktemp("corpus"), DOCUMENTS)
    docs = corpus.with_conflicting_columns(
        read_table(spark, data_dir, "documents"), "score", "size"
    )
    results, columns = {}, docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = pin(stage(spark, docs, data_dir))
        results[name] = corpus.collect(docs)
    return results


def ids(rows):
    return {row["doc_id"] for row in rows} & set(range(900))


def test_each_filter_drops_only_targeted_documents(after):
    assert ids(after["quality"]) == {*range(60), 200, 201, 202, 203}
    assert ids(after["exact_dedup"]) == {*range(60), 200, 202}
    assert ids(after["near_dedup"]) == {*range(60), 200}
    texts = [row["text"] or "" for row in after["exact_dedup"]]
    assert sorted(texts) == sorted({row["text"] or "" for row in after["quality"]})


def test_mixing_upsamples_and_downsamples_documents(after):
    assert all(row in after["near_dedup"] for row in after["mixing"])
    assert ids(after["mixing"]) < ids(after["near_dedup"])
    assert 1 < max(Counter(row["text"] for row in after["mixing"]).values()) <= 3


def test_tokenization_round_trips_all_mixed_documents(after):
    decode = Tokenizer.from_file(vocabulary_path()).decode
    rows = after["tokenization"]
    assert all(
        row["lossless"] and len(row["packed_ids"]) == 4 * row["n_tokens"]
        for row in rows
    )
    decoded = (
        (row["doc_id"], decode(np.frombuffer(row["packed_ids"], "<u4"))) for row in rows
    )
    corpus.same_rows(
        decoded, ((row["doc_id"], row["text"] or "") for row in after["mixing"])
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [])).collect() == []
