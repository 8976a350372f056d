"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm import corpus
from windrow.llm.bpe import (
    Vocabulary,
    decode_documents,
    encode_and_decode,
    encode_documents,
    vocabulary_path,
)
from windrow.runtime.arrow import create_local_dataframe

EDGE_CASE_TEXTS = (
    "it's  we'LL   don't\n\n\n x \t",
    "a<|endoftext|> b <|endoftext|><|endoftext|> <|endoftext",
    "<|endoftext|>",
    "aaaaaaa !!!!!!!!! 000000000 \x1c\x1d x\x85\x85y \u180e\u200b\ufeff z",
    "中文 テスト ½ Ⅷ ٣ e\u0301 👩\u200d👩\u200d👧",
    " ".join(
        f"a{chr(code_point)}1{chr(code_point) * 2}" for code_point in range(0x3000)
    ),
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(vocabulary_path())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(vocabulary_path())


def test_token_ids_match_reference_and_round_trip(spark, vocabulary, library):
    documents = [*enumerate(EDGE_CASE_TEXTS), *corpus.edge_case_documents()]
    docs = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, documents), "token_ids", "decoded"
    )
    result = decode_documents(encode_documents(docs, vocabulary), vocabulary)
    assert "Exchange" not in corpus.get_physical_plan(result)
    rows = corpus.collect(result)
    corpus.same_rows(((row["doc_id"], row["text"]) for row in rows), documents)
    for row in rows:
        assert (
            row["token_ids"]
            == library.encode(row["text"] or "", add_special_tokens=False).ids
        )
        assert row["decoded"] == (row["text"] or "")


def test_single_pass_packed_ids_match_reference(spark, vocabulary, library):
    docs = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, corpus.edge_case_documents()),
        "both",
        "decoded",
    )
    rows = corpus.collect(encode_and_decode(docs, vocabulary))
    assert len(rows) == len(corpus.edge_case_documents())
    for row in rows:
        ids = np.frombuffer(row["packed_ids"], "<u4").tolist()
        assert (ids, row["decoded"]) == (
            library.encode(row["text"] or "").ids,
            row["text"] or "",
        )


@settings(deadline=None, max_examples=300)
@given(word=st.text("abe", max_size=40) | st.text("thinger", max_size=40))
def test_heap_merge_order_matches_reference(vocabulary, library, word):
    assert vocabulary.merge(word.encode()) == library.encode(word).ids


def test_decoding_edge_case_ids_matches_reference(spark, vocabulary, library):
    id_lists = [
        None,
        [],
        [64, None, 65, 99_999, -3],
        [447],
        [127, 64, 50_256],
        [172, 253, 64],
    ]
    encoded = create_local_dataframe(
        spark, ({"token_ids": ids} for ids in id_lists), "token_ids array<int>"
    )
    for ids, decoded in decode_documents(encoded, vocabulary).collect():
        non_negative_ids = [
            token_id for token_id in ids or [] if token_id is not None and token_id >= 0
        ]
        assert decoded == library.decode(non_negative_ids, skip_special_tokens=False)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(vocabulary_path(name="word_bpe_49k.json"))


def test_empty_input_returns_no_rows(spark, vocabulary):
    encoded = encode_documents(corpus.create_documents_df(spark, []), vocabulary)
    assert decode_documents(encoded, vocabulary).collect() == []
    assert (
        encode_and_decode(corpus.create_documents_df(spark, []), vocabulary).collect()
        == []
    )
