"""Tests for the quality and toxicity classifiers. Low-quality text and insults are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import corpus
from windrow.llm.labels import sample_labelled
from windrow.llm.quality import fit_bradley_terry, fit_quality, score_quality
from windrow.llm.text_statistics import (
    LONG_NGRAM_WORDS,
    STATISTIC_NAMES,
    PRIOR_WORDS,
    text_statistics,
)
from windrow.llm.toxicity import fit_toxicity, score_toxicity
from windrow.runtime.arrow import create_local_dataframe

INSULTS = ("blorgwit", "znarfjog", "gwibbix")
MISSPELLED_INSULTS = ("Blorgwitt!", "znarfjogz", "ggwibbix")
EDGE_CASE_LABELS = [(None, 1), (901, None), (902, 0), (902, 1), (903, 7), (5555, 1)]


def create_labels_df(spark, labels):
    rows = ({"doc_id": doc_id, "label": label} for doc_id, label in labels)
    return create_local_dataframe(spark, rows, "doc_id long, label int")


def generate_low_quality_text(seed):
    words = corpus.generate_text(150, seed).split()
    return ["!! ".join(words).upper(), "$$$ ".join(words), " ".join(words[:3] * 50)][
        seed % 3
    ]


def generate_repetitive_text(seed):
    """Generate low-quality text by repeating one long synthetic passage four times."""
    return " ".join([corpus.generate_text(300 + seed, seed)] * 4)


def generate_toxic_text(seed, insults):
    rng = random.Random(seed)
    words = corpus.generate_text(150, seed).split()
    for _ in range(4):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


def validate_and_collect_predictions(scored, documents):
    """Assert that each score is valid and depends only on the text; return predictions by id."""
    rows, score_by_text = corpus.collect(scored), {}
    corpus.same_rows(((row["doc_id"], row["text"]) for row in rows), documents)
    for row in rows:
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        assert row["score"] == pytest.approx(
            score_by_text.setdefault(row["text"] or "", row["score"])
        )
    return {row["doc_id"]: row["predicted"] for row in rows}


def test_bradley_terry_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    weights = np.array([1.0, -0.5, 0.0])
    differences = rng.normal(size=(40_000, 3))
    first_wins = rng.logistic(size=len(differences)) < differences @ weights
    fitted = fit_bradley_terry(np.where(first_wins[:, None], differences, -differences))
    assert fitted == pytest.approx(weights, abs=0.05)


def test_quality_classifies_unlabelled_documents(spark):
    documents = [
        (
            n,
            (
                corpus.generate_text(5 + 3 * n, n)
                if n % 4
                else generate_low_quality_text(n)
            ),
        )
        for n in range(160)
    ]
    documents += [
        (200, f"{corpus.generate_text(100, 1)} {generate_low_quality_text(1) * 5}"),
        *corpus.edge_case_documents(),
    ]
    docs = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, documents), "score"
    )
    labels = create_labels_df(
        spark, [*[(n, int(n % 4 > 0)) for n in range(80)], *EDGE_CASE_LABELS]
    )
    scored = score_quality(docs, fit_quality(docs, labels))
    assert (
        corpus.get_physical_plan(scored.filter("predicted = 1")).count(
            "ArrowEvalPython"
        )
        == 1
    )
    predicted = validate_and_collect_predictions(scored, documents)
    assert [predicted[n] for n in range(160)] == [n % 4 > 0 for n in range(160)]
    assert (predicted[200], predicted[906]) == (0, 1)


def test_quality_rejects_text_with_repeated_long_passage(spark):
    documents = [
        (
            n,
            (
                corpus.generate_text(1200 + 4 * n, n)
                if n % 2
                else generate_repetitive_text(n)
            ),
        )
        for n in range(80)
    ]
    docs = corpus.create_documents_df(spark, documents)
    labels = create_labels_df(spark, [(n, n % 2) for n in range(40)])
    predicted = dict(
        score_quality(docs, fit_quality(docs, labels)).drop("text", "score").collect()
    )
    assert predicted == {n: n % 2 for n in range(80)}


def test_repeated_long_ngrams_are_counted_per_document_at_any_distance():
    passage = corpus.generate_text(40, 1)
    texts = [
        generate_repetitive_text(1),
        generate_repetitive_text(1),
        f"{passage} {corpus.generate_text(20_000, 2)} {passage}",
    ]
    texts += [text or "" for _, text in corpus.edge_case_documents()]
    ratios = text_statistics(pa.array(texts))[
        :, STATISTIC_NAMES.index("repeated_long_phrases")
    ]
    for words, ratio in zip(map(corpus.words_of, texts), ratios):
        ngrams = list(zip(*(words[n:] for n in range(LONG_NGRAM_WORDS))))
        assert ratio == (len(ngrams) - len(set(ngrams))) / (len(words) + PRIOR_WORDS)


def test_quality_rejects_requested_fraction_of_corpus(spark):
    docs = corpus.create_documents_df(
        spark,
        [
            (n, generate_low_quality_text(n) if n % 2 else corpus.generate_text(99, n))
            for n in range(200)
        ],
    )
    labels = create_labels_df(spark, [(n, 1 - n % 2) for n in range(30)])
    scored = score_quality(docs, fit_quality(docs, labels, reject_share=0.25))
    rejected_ids = [row.doc_id for row in scored.filter("predicted = 0").collect()]
    assert 45 <= len(rejected_ids) <= 50 and all(doc_id % 2 for doc_id in rejected_ids)


def test_toxicity_generalizes_to_unseen_texts_and_misspellings(spark):
    documents = [
        (n, corpus.generate_text(150, n) if n % 4 else generate_toxic_text(n, INSULTS))
        for n in range(400)
    ]
    documents += [
        (n, generate_toxic_text(n, MISSPELLED_INSULTS)) for n in range(400, 410)
    ]
    documents += corpus.edge_case_documents()
    docs = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, documents), "predicted"
    )
    labels = create_labels_df(
        spark, [*[(n, int(n % 4 == 0)) for n in range(300)], *EDGE_CASE_LABELS]
    )
    predicted = validate_and_collect_predictions(
        score_toxicity(docs, fit_toxicity(docs, labels)), documents
    )
    assert [predicted[n] for n in range(400)] == [n % 4 == 0 for n in range(400)]
    assert all(predicted[n] for n in range(400, 410))
    assert not any(predicted[n] for n in range(901, 910))


def test_sample_is_capped_per_label_and_excludes_invalid_or_conflicting_labels(spark):
    docs = corpus.create_documents_df(
        spark, [*[(n, "text") for n in range(50)], *corpus.edge_case_documents()]
    )
    labels = create_labels_df(
        spark, [*[(n, 0) for n in range(50)], (908, 1), (908, 1), *EDGE_CASE_LABELS]
    )
    sample = sample_labelled(docs, labels, "text", per_label=7, seed=1).collect()
    assert sorted(row.label for row in sample) == [0] * 7 + [1]


@pytest.mark.parametrize("documents", [[], [(1, "some words"), (2, None)]])
def test_all_documents_pass_when_labels_have_single_class(spark, documents):
    docs = corpus.create_documents_df(spark, documents)
    labels = create_labels_df(spark, [(1, 0)])
    accepted = score_quality(docs, fit_quality(docs, labels)).filter("predicted = 1")
    assert accepted.count() == len(documents)
    assert (
        score_toxicity(docs, fit_toxicity(docs, labels))
        .filter("predicted = 1")
        .isEmpty()
    )
