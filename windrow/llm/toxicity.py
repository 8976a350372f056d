"""fastText-style toxicity classifier: a softmax over mean subword embeddings (Joulin et al. 2017).

Each word is represented by itself and its character n-grams, each hashed to a row of a shared
embedding table. An unseen misspelling therefore shares most vectors with the original word. The
embeddings and the softmax layer are trained jointly on a bounded sample.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import make_valid_utf8, octet_length

from windrow.llm.arrays import (
    RollingHasher,
    run_indices,
    chunk_slices,
    concat_ranges,
    run_sums,
    mix_hash64,
)
from windrow.llm.edit_distance import CodePointStrings
from windrow.llm.labels import sample_labelled, with_prediction
from windrow.llm.words import Words, byte_lengths, apply_text_udf, text_or_empty
from windrow.runtime.broadcast import BroadcastObject

NGRAM_LENGTHS = (3, 4, 5)
TABLE_BITS = 22
EMBEDDING_DIM = 8
CHARACTERS_PER_CHUNK = 2**16
# Pad every bag with this many zero vectors so that a single unusual word cannot dominate a short
# text's score.
PADDING = 600

TRAINING_STEPS = 25
MOMENTUM = 0.5
# Gradient noise from a text's thousands of benign subwords would overwhelm the few informative
# ones. Each row's gradient is therefore soft-thresholded at a z-score of SIGNIFICANCE or
# SHARE_OF_STRONGEST times the largest z-score of any row, whichever is greater.
SIGNIFICANCE = 4.0
SHARE_OF_STRONGEST = 0.5
# Updates are damped for rows that occur in fewer than this many typical-length texts.
RARE_TEXTS = 20


@dataclass(frozen=True)
class ToxicityModel:
    """The ``embeddings`` for the table ``rows`` seen in training, plus the softmax layer.

    All other rows are zero. ``output`` has one column per label and ``bias`` one value per label.
    """

    rows: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_docs_per_label: int = 2500,
    max_bytes_per_label: int = 12 * 2**20,
    seed: int = 42,
) -> ToxicityModel:
    """Fit a toxicity model on ``labels`` (``doc_id``, ``label``), where 1 marks a toxic document.

    Texts are sampled without truncation, up to ``max_docs_per_label`` documents and
    ``max_bytes_per_label`` total bytes per label. If either class is missing, nothing can be
    learned and the model predicts every text as non-toxic.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    sample = sample_labelled(texts, labels, "text", max_docs_per_label, seed)
    cumulative_bytes = F.sum(octet_length("text")).over(
        Window.partitionBy("label").orderBy("lot")
    )
    sample = sample.withColumn("fits", cumulative_bytes <= max_bytes_per_label).filter(
        "fits"
    )
    sample = (
        sample.withColumn("text", make_valid_utf8("text")).toArrow().sort_by("doc_id")
    )
    return train(sample["text"].combine_chunks(), sample["label"].to_numpy(), seed)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (the probability that the full text is toxic) and ``predicted`` to ``docs``.

    Null or blank text gets a low, bias-only score. Scores depend only on the text, so duplicate
    rows and null ids need no special handling. Does not shuffle.
    """
    # The output layer is linear, so it can be applied to the embedding table before mean pooling.
    margins = np.zeros(2**TABLE_BITS, np.float32)
    margins[model.rows] = model.embeddings @ np.diff(model.output).ravel()
    broadcast_margins = BroadcastObject(docs.sparkSession, margins)
    bias = np.diff(model.bias).item()

    def compute_logits(texts: pa.Array) -> pa.Array:
        return pa.array(_SubwordBags(texts).mean(broadcast_margins.value) + bias)

    return with_prediction(docs, apply_text_udf(compute_logits, "double"))


def train(texts: pa.Array, labels: np.ndarray, seed: int) -> ToxicityModel:
    """Train the embeddings and softmax weights jointly by minimizing cross-entropy.

    Each iteration derives an update direction for the embeddings from their gradient, with
    momentum. One damped Newton step then gives both their step size and the softmax layer update.
    """
    rng = np.random.default_rng(seed)
    output_weights = rng.normal(size=EMBEDDING_DIM) / np.sqrt(EMBEDDING_DIM)
    if len(np.unique(labels)) < 2:
        return _build_model(
            np.empty(0, np.int64),
            np.empty((0, EMBEDDING_DIM)),
            output_weights,
            bias=-4.0,
        )
    # Add an empty negative example so that texts with no known subwords are scored as non-toxic.
    bags = _SubwordBags(pa.concat_arrays([texts, pa.array([""], texts.type)]))
    labels = np.append(labels, 0)
    rows = bags.renumber()
    embeddings = rng.uniform(
        -1 / EMBEDDING_DIM, 1 / EMBEDDING_DIM, (len(rows), EMBEDDING_DIM)
    ).astype(np.float32)
    hidden = np.column_stack([bags.mean(column) for column in embeddings.T.copy()])
    bias, velocity = -1.0, 0.0

    # Down-weight short texts because their mean embeddings are noisy.
    median_size = max(np.median(bags.sizes), 1)
    sample_weights = np.clip(bags.sizes / median_size, 1e-3, 1)
    sample_weights[-1] = np.sqrt(len(labels))
    squared_norms = (
        bags.spread(sample_weights**2, len(rows), power=2) + median_size**-2.0
    )
    for _ in range(TRAINING_STEPS):
        logits = hidden @ output_weights + bias
        errors = (labels - _sigmoid(logits)) * sample_weights
        standard_errors = np.sqrt(
            squared_norms
            * (errors @ errors + 1e-12)
            / (sample_weights @ sample_weights)
        )
        sparse_gradient = _soft_threshold(
            bags.spread(errors, len(rows)), standard_errors
        )
        velocity = MOMENTUM * velocity + sparse_gradient / (
            squared_norms + RARE_TEXTS / median_size**2
        )

        logit_delta = bags.mean(velocity)
        direction = output_weights / (output_weights @ output_weights)
        jacobian = np.column_stack([logit_delta, np.ones(len(logit_delta)), hidden])
        step = _newton_step(jacobian, logits, labels, sample_weights)
        active_rows = np.flatnonzero(velocity)
        embeddings[active_rows] += np.outer(step[0] * velocity[active_rows], direction)
        hidden += np.outer(step[0] * logit_delta, direction)
        bias = bias + step[1]
        output_weights = output_weights + step[2:]
    return _build_model(rows, embeddings, output_weights, bias)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _soft_threshold(gradient: np.ndarray, standard_errors: np.ndarray) -> np.ndarray:
    max_z_score = np.abs(gradient / standard_errors).max(initial=0)
    threshold = standard_errors * max(SIGNIFICANCE, SHARE_OF_STRONGEST * max_z_score)
    return gradient - np.clip(gradient, -threshold, threshold)


def _newton_step(
    jacobian: np.ndarray,
    logits: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
) -> np.ndarray:
    """Compute a damped Newton step, halving it until the loss does not increase."""

    def compute_loss(trial_logits: np.ndarray) -> float:
        return sample_weights @ (np.logaddexp(0, trial_logits) - labels * trial_logits)

    probs = _sigmoid(logits)
    hessian = (jacobian.T * probs * (1 - probs) * sample_weights) @ jacobian
    hessian += np.diag(
        1e-3 * hessian.diagonal()
        + [1e-12, 1e-3, *[sample_weights.sum()] * EMBEDDING_DIM]
    )
    step = np.linalg.pinv(hessian, hermitian=True) @ (
        (labels - probs) * sample_weights @ jacobian
    )
    while compute_loss(logits + jacobian @ step) > compute_loss(logits):
        step /= 2
    return step


def _build_model(
    rows: np.ndarray, embeddings: np.ndarray, output_weights: np.ndarray, bias: float
) -> ToxicityModel:
    """Build a two-class softmax model. Only the logit difference matters, so it is split evenly."""
    class_scales = np.array([-0.5, 0.5])
    return ToxicityModel(
        rows, embeddings, np.outer(output_weights, class_scales), bias * class_scales
    )


class _SubwordBags:
    """Sparse bags of subwords, mapping texts to distinct words and words to embedding rows."""

    def __init__(self, texts: pa.Array) -> None:
        words = Words.of(texts)
        vocabulary, word_ids = words.vocabulary()
        normalized = pc.ascii_trim(
            pc.utf8_lower(vocabulary), string.punctuation
        ).dictionary_encode()
        self._rows, self._n_rows = _subword_rows(normalized.dictionary)
        vocab_size = max(1, len(normalized.dictionary))
        text_word_keys = (
            run_indices(words.counts) * vocab_size
            + normalized.indices.to_numpy()[word_ids]
        )
        text_word_keys, term_counts = np.unique_counts(text_word_keys)
        text_ids, self._words = np.divmod(text_word_keys, vocab_size)
        self._n_words = np.bincount(text_ids, minlength=len(texts))
        self.sizes = run_sums(term_counts * self._n_rows[self._words], self._n_words)
        self._shares = term_counts / (self.sizes[text_ids] + PADDING)

    def renumber(self) -> np.ndarray:
        """Remap the used embedding rows to contiguous ids in place; return their original ids."""
        is_used = np.bincount(self._rows) > 0
        self._rows = (np.cumsum(is_used) - 1)[self._rows]
        return np.flatnonzero(is_used)

    def mean(self, values: np.ndarray) -> np.ndarray:
        """Return the zero-padded mean of ``values`` over each text's subword rows."""
        per_word = run_sums(values.take(self._rows), self._n_rows)
        return run_sums(per_word.take(self._words) * self._shares, self._n_words)

    def spread(self, values: np.ndarray, n_rows: int, power: int = 1) -> np.ndarray:
        """Scatter-add per-text values to rows (transpose of `mean`), raising weights to ``power``."""
        weighted_values = np.repeat(values, self._n_words) * self._shares**power
        per_word = np.bincount(self._words, weighted_values, len(self._n_rows))
        return np.bincount(self._rows, np.repeat(per_word, self._n_rows), n_rows)


def _subword_rows(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each ``<word>`` and its n-grams; return the embedding rows and their count per word."""
    rows = [np.empty(0, np.int32)]
    counts = [np.empty(0, np.int64)]
    delimited_words = pc.binary_join_element_wise("<", words, ">", "")
    for chunk in chunk_slices(byte_lengths(delimited_words), CHARACTERS_PER_CHUNK):
        chunk_words = CodePointStrings(delimited_words[chunk])
        lengths = np.column_stack(
            np.broadcast_arrays(chunk_words.lengths, *NGRAM_LENGTHS)
        )
        ngram_counts = np.maximum(chunk_words.lengths[:, None] - lengths + 1, 0)
        starts = concat_ranges(
            np.repeat(chunk_words.starts, lengths.shape[1]), ngram_counts.ravel()
        )
        hashes = RollingHasher(chunk_words.points)(
            starts, np.repeat(lengths, ngram_counts.ravel())
        )
        rows.append((mix_hash64(hashes) >> 64 - TABLE_BITS).astype(np.int32))
        counts.append(ngram_counts.sum(axis=1))
    return np.concatenate(rows), np.concatenate(counts)
