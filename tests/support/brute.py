"""Brute-force, in-memory reference implementations in plain Python and NumPy."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow.parquet as pq

from windrow.sources.tables import DIM

WINDOW = 10
TENSORS = ("W1", "b1", "W2", "b2")

Tensors = dict[str, np.ndarray]


def read_rows(data_dir: str, name: str) -> list[dict]:
    """Read all rows of a standard table."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@cache
def lookup(data_dir: str) -> dict[int, list[float]]:
    """Return the lexicographically largest valid vector for each token."""
    vectors = {}
    for row in read_rows(data_dir, "token_vectors"):
        token, vector = row["token_id"], row["embedding"] or []
        if token is not None and len(vector) == DIM:
            if all(x is not None and math.isfinite(x) for x in vector):
                vectors[token] = max(vector, vectors.get(token, vector))
    return vectors


@dataclass(frozen=True)
class AllExamples:
    """Examples in columnar form, one entry per example. Keys are ``(seq_id, start)``."""

    keys: list[tuple[int, int]]
    shards: np.ndarray
    label_tokens: list[int | None]
    x: np.ndarray
    y: np.ndarray


@cache
def examples(data_dir: str, predict_next: bool = False) -> AllExamples:
    """Build all sliding-window examples from the ``token_seqs`` table."""
    vectors = lookup(data_dir)
    encodings = [
        [
            (math.sin, math.cos)[j % 2](slot / 10000 ** (2 * (j - j % 2) / DIM))
            for j in range(DIM)
        ]
        for slot in range(WINDOW)
    ]
    keys = []
    shards = []
    label_tokens = []
    x = []
    y = []
    for row in read_rows(data_dir, "token_seqs"):
        tokens = row["tokens"] or []
        n_windows = max(len(tokens) - WINDOW + 1, min(len(tokens), 1))
        for start in range(len(tokens) - WINDOW if predict_next else n_windows):
            window = tokens[start : start + WINDOW]
            features = np.zeros((WINDOW, DIM))
            for slot, token in enumerate(window):
                features[slot] = np.add(vectors.get(token, 0.0), encodings[slot])
            keys.append((row["seq_id"], start))
            shards.append(row["shard"])
            label_tokens.append(tokens[start + WINDOW] if predict_next else window[-1])
            x.append(features.ravel())
            y.append(vectors.get(label_tokens[-1], [0.0] * DIM))
    x = np.reshape(x, (-1, WINDOW * DIM))
    y = np.reshape(y, (-1, DIM))
    return AllExamples(keys, np.array(shards, dtype=object), label_tokens, x, y)


@dataclass(frozen=True)
class Network:
    """Reference model holding the weights, both Adam moments and the step count."""

    w: Tensors
    m: Tensors
    v: Tensors
    t: int

    @classmethod
    def of(cls, rows: list[dict]) -> Network:
        """Build a network from one model's parameter rows."""
        rows = sorted(rows, key=lambda row: row["row_idx"])

        def to_tensors(column: str) -> Tensors:
            return {
                t: np.array([r[column] for r in rows if r["tensor"] == t])
                for t in TENSORS
            }

        return cls(
            to_tensors("vals"),
            to_tensors("adam_m"),
            to_tensors("adam_v"),
            rows[0]["adam_step"],
        )

    @classmethod
    def saved_in(cls, output_dir: object) -> Network:
        """Load the model that a job wrote to ``output_dir``."""
        return cls.of(read_rows(f"{output_dir}/model", "model"))

    @classmethod
    def mean(cls, networks: list[Network], counts: list[int]) -> Network:
        """Average the networks' weights and moments, weighted by ``counts``."""

        def average(parts: list[Tensors]) -> Tensors:
            return {
                t: np.average([p[t] for p in parts], axis=0, weights=counts)
                for t in TENSORS
            }

        w, m, v = (
            average([getattr(network, field) for network in networks])
            for field in "wmv"
        )
        return cls(w, m, v, max(network.t for network in networks))

    def flat(self) -> np.ndarray:
        """Flatten the weights and both moments into a three-row array."""
        parts = (self.w, self.m, self.v)
        return np.array(
            [np.hstack([part[t].ravel() for t in TENSORS]) for part in parts]
        )

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Run the forward pass and return the predictions."""
        return (
            np.maximum(x @ self.w["W1"] + self.w["b1"], 0) @ self.w["W2"] + self.w["b2"]
        )

    def losses(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Compute the mean squared error of each example."""
        return ((self.predict(x) - y) ** 2).mean(axis=1)

    def gradient(self, x: np.ndarray, y: np.ndarray) -> Tensors:
        """Compute the gradient of the mean loss."""
        z = x @ self.w["W1"] + self.w["b1"]
        grad_output = 2 * (self.predict(x) - y) / y.size
        grad_z = np.where(z > 0, grad_output @ self.w["W2"].T, 0)
        return {
            "W1": x.T @ grad_z,
            "b1": grad_z.sum(axis=0, keepdims=True),
            "W2": np.maximum(z, 0).T @ grad_output,
            "b2": grad_output.sum(axis=0, keepdims=True),
        }

    def step(self, x: np.ndarray, y: np.ndarray) -> Network:
        """Return the network after one Adam step with a learning rate of 0.01."""
        g, n = self.gradient(x, y), self.t + 1
        m = {t: 0.9 * self.m[t] + 0.1 * g[t] for t in TENSORS}
        v = {t: 0.999 * self.v[t] + 0.001 * g[t] ** 2 for t in TENSORS}
        w = {
            t: self.w[t]
            - 0.01 * m[t] / (1 - 0.9**n) / (np.sqrt(v[t] / (1 - 0.999**n)) + 1e-8)
            for t in TENSORS
        }
        return Network(w, m, v, n)


@cache
def networks(data_dir: str) -> dict[int, Network]:
    """Load the saved models, keyed by model ID."""
    rows = read_rows(data_dir, "model_params")
    model_ids = sorted({row["model_id"] for row in rows})
    return {
        id_: Network.of([row for row in rows if row["model_id"] == id_])
        for id_ in model_ids
    }


def load_latest_model(data_dir: str) -> Network:
    """Load the saved model with the highest ID."""
    return networks(data_dir)[max(networks(data_dir))]


def compute_classification_metrics(
    predictions: np.ndarray, labels: np.ndarray
) -> list[float | None]:
    """Compute accuracy and macro-averaged precision, recall and F1."""
    predicted = predictions.argmax(axis=1)
    actual = labels.argmax(axis=1)
    precision = {c: np.mean(actual[predicted == c] == c) for c in set(predicted)}
    recall = {c: np.mean(predicted[actual == c] == c) for c in set(actual)}
    pairs = [(precision[c], recall[c]) for c in precision.keys() & recall.keys()]
    f1 = [2 * p * r / (p + r) if p else 0.0 for p, r in pairs]
    return [
        np.mean(predicted == actual),
        np.mean(list(precision.values())),
        np.mean(list(recall.values())),
        np.mean(f1) if f1 else None,
    ]
