"""Tests for substring deduplication against brute-force n-gram counts."""

from collections import Counter

import pytest

from tests.llm import corpus
from windrow.llm.blocks import BLOCK_BYTES_SETTING
from windrow.llm.substrings import DIFFERENCE_COVERS, remove_repeated_passages


def generate_numbered_words(prefix, count):
    return " ".join(f"{prefix}{i}" for i in range(count))


def generate_boundary_passages(window):
    """Generate passages of ``window`` and ``window - 1`` words at each offset in a cover period."""
    texts = []
    for offset in range(44):
        for length in (window, window - 1):
            case_id = f"{offset}-{length}"
            passage = generate_numbered_words(f"p{case_id}-", length)
            texts.append(
                f"{generate_numbered_words(f'a{case_id}-', offset)}\n{passage} end{case_id}"
            )
            texts.append(
                f"{generate_numbered_words(f'b{case_id}-', offset // 2)} {passage.replace(' ', '  ')}"
            )
    texts += [f"own{i} {generate_numbered_words('hot', 60)} last{i}" for i in range(50)]
    texts += [
        "la " * window,
        "lo " * (window + 1),
        generate_numbered_words("Hot", 60),
        generate_numbered_words("in", 40) * 2,
    ]
    return [*enumerate(texts), *corpus.edge_case_documents()]


def brute_force(documents, window):
    doc_words = [corpus.words_of(text) for _, text in documents]
    doc_ngrams = [
        [b" ".join(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in doc_words
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(documents, doc_words, doc_ngrams):
        removed_indices = {
            i + k
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(window)
        }
        deduped_text = b" ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        yield doc_id, deduped_text.decode(), len(words), len(removed_indices), sorted(
            removed_indices
        )


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_all_residues(period):
    assert {
        (a - b) % period
        for a in DIFFERENCE_COVERS[period]
        for b in DIFFERENCE_COVERS[period]
    } == set(range(period))


@pytest.mark.parametrize("window", [35, 10, 2])
def test_removed_passages_match_brute_force(spark, configure, window):
    configure(BLOCK_BYTES_SETTING, 30_000)
    docs = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, generate_boundary_passages(window)), "n_words"
    )
    result = remove_repeated_passages(docs, window)
    assert (
        corpus.get_physical_plan(result).count("Exchange") == 1
    ), "only the totals are shuffled"
    rows = corpus.collect(result)
    for row in rows:
        spans = [span.values() for span in row["removed_spans"]]
        row["removed_spans"] = [
            start + offset for start, length in spans for offset in range(length)
        ]
    corpus.same_rows(
        (tuple(row.values()) for row in rows),
        brute_force(generate_boundary_passages(window), window),
    )


@pytest.mark.parametrize("documents", [[], [(1, None), (2, " ")]])
def test_handles_empty_or_blank_corpus(spark, documents):
    rows = remove_repeated_passages(
        corpus.create_documents_df(spark, documents)
    ).collect()
    corpus.same_rows(map(tuple, rows), brute_force(documents, 35))
    assert not spark.catalog.listTables(pattern="windrow*")
