"""Quality filter that ranks documents with a Bradley-Terry model and applies a quantile threshold.

A document's raw score is a linear function of its text statistics. The probability that one
document is preferred to another is the sigmoid of their score difference, and the model is fitted
on (good, bad) document pairs. Pairwise differences do not determine an intercept, so the threshold
comes from the corpus: documents below a quantile of all raw scores are rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    count_if,
    floor,
    greatest,
    least,
    lit,
    zip_with,
)

from windrow.llm.labels import sample_labelled, get_valid_labels, with_prediction
from windrow.llm.text_statistics import STATISTIC_NAMES, text_statistics
from windrow.llm.words import apply_text_udf
from windrow.runtime.arrow import to_matrix, to_vectors
from windrow.runtime.scratch import ScratchDir

PAIRS_PER_DOCUMENT = 8
L2_PENALTY = 1e-3
NEWTON_STEPS = 25
# Raw scores are clipped to this magnitude, so their histogram has at most 2 * 128 * 64 + 1 bins.
MAX_RAW_SCORE = 128.0
BINS_PER_UNIT = 64


@dataclass(frozen=True)
class QualityModel:
    """One weight per text statistic, and the minimum raw score a document needs to pass."""

    weights: tuple[float, ...]
    threshold: float


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_docs_per_label: int = 20_000,
    seed: int = 42,
) -> QualityModel:
    """Fit a quality model on ``labels`` (``doc_id``, ``label``), where 1 marks a good document.

    The weights are fitted on at most ``max_docs_per_label`` documents per label. The threshold is
    the ``reject_share`` quantile of the raw scores of all documents. It defaults to the quantile
    that misclassifies the fewest labelled documents, so nothing is rejected from a clean corpus.
    Documents tied at the threshold pass. If either class is missing, all scores are equal and
    every document passes.
    """
    with ScratchDir(docs.sparkSession) as scratch:
        features_df = scratch.pin(
            docs.select("doc_id", _text_features().alias("statistics"))
        )
        sample = sample_labelled(
            features_df, labels, "statistics", max_docs_per_label, seed
        )
        sample = sample.toArrow().sort_by("doc_id")
        features = to_matrix(sample["statistics"], len(STATISTIC_NAMES))
        targets = sample["label"].to_numpy()
        positives, negatives = sample_preference_pairs(targets == 1, seed)
        weights = tuple(
            fit_bradley_terry(features[positives] - features[negatives]).tolist()
        )
        scores_df = features_df.select(
            "doc_id", _raw_score(col("statistics"), weights).alias("merit")
        )
        return QualityModel(
            weights, _compute_threshold(scores_df, labels, reject_share)
        )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if the document passes) to ``docs``.

    The score is the probability of being preferred to a document at the threshold. It depends only
    on the full text, with null treated as empty, so duplicate rows and null ids need no special
    handling. Does not shuffle.
    """
    return with_prediction(
        docs, _raw_score(_text_features(), model.weights) - model.threshold
    )


def sample_preference_pairs(
    is_positive: np.ndarray, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (positive, negative) indices pairing each document with several of the other class."""
    class_indices = np.flatnonzero(is_positive), np.flatnonzero(~is_positive)
    n_pairs = (
        PAIRS_PER_DOCUMENT * max(map(len, class_indices))
        if all(map(len, class_indices))
        else 0
    )
    rng = np.random.default_rng(seed)
    positives, negatives = (
        rng.permutation(np.resize(indices, n_pairs)) for indices in class_indices
    )
    return positives, negatives


def fit_bradley_terry(feature_diffs: np.ndarray) -> np.ndarray:
    """Fit weights minimizing L2-regularized logistic loss on positive-minus-negative features."""
    n_pairs, n_features = feature_diffs.shape
    weights = np.zeros(n_features)
    if not n_pairs:
        return weights
    # Floor the scale so that a near-constant feature does not get a huge weight.
    scale = np.maximum(np.sqrt(np.square(feature_diffs).mean(axis=0)), 0.05)
    scaled = feature_diffs / scale
    for _ in range(NEWTON_STEPS):
        p_misrank = np.exp(-np.logaddexp(0, scaled @ weights))
        gradient = L2_PENALTY * weights - p_misrank @ scaled / n_pairs
        eigvals, eigvecs = np.linalg.eigh(
            (scaled.T * p_misrank * (1 - p_misrank)) @ scaled / n_pairs
        )
        step = eigvecs @ (gradient @ eigvecs / (eigvals + L2_PENALTY))
        weights -= step / max(1, np.linalg.norm(step) / 2)
    return weights / scale


def _text_features() -> Column:
    def extract_features(texts: pa.Array) -> pa.Array:
        return to_vectors(text_statistics(texts))

    return apply_text_udf(extract_features, "array<double>")


def _raw_score(features: Column, weights: tuple[float, ...]) -> Column:
    terms = zip_with(features, lit(list(weights)), lambda value, weight: value * weight)
    score = aggregate(terms, lit(0.0), lambda acc, term: acc + term)
    return greatest(lit(-MAX_RAW_SCORE), least(score, lit(MAX_RAW_SCORE)))


def _compute_threshold(
    scores_df: DataFrame, labels: DataFrame, reject_share: float | None
) -> float:
    """Compute a score quantile from an exact histogram, midway between the bins it separates."""
    labelled_df = scores_df.join(get_valid_labels(labels), "doc_id", "left")
    counts = count("*"), count_if(col("label") == 1), count_if(col("label") == 0)
    histogram = (
        labelled_df.groupBy(floor(col("merit") * BINS_PER_UNIT)).agg(*counts).collect()
    )
    if not histogram:
        return 0.0
    bins, n_docs, n_positive, n_negative = np.array(sorted(histogram)).T
    cdf = np.concatenate([[0], np.cumsum(n_docs)]) / n_docs.sum()
    thresholds = np.concatenate(
        [bins[:1], (bins[:-1] + 1 + bins[1:]) / 2, bins[-1:] + 1]
    )
    if reject_share is None:
        errors = (
            np.concatenate([[0], np.cumsum(n_positive - n_negative)])
            * n_positive.any()
            * n_negative.any()
        )
        gaps = np.concatenate([[np.inf], np.diff(bins), [0]])
        reject_share = cdf[np.lexsort([-gaps, errors])[0]]
    return float(thresholds[cdf <= max(reject_share, 0)][-1] / BINS_PER_UNIT)
