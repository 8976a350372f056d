"""Closed-form ridge regression from a Gram matrix computed in a single pass."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from windrow.operators.batches import ExampleBatch
from windrow.operators.examples import Examples
from windrow.runtime.arrow import create_local_dataframe

GRAM_CHUNK_SIZE = 2048
LINEAR_SCHEMA = (
    "component int, n_examples bigint, loss double, baseline_loss double, "
    "intercept double, weights array<double>"
)


def fit_linear(examples: Examples, penalty: float = 0.001) -> DataFrame:
    """Fit one ridge model per label component. The result is empty if there are no examples.

    Each model minimizes the mean squared error plus ``penalty`` times the squared L2 norm of its
    ``weights``; the ``intercept`` is not regularized. ``loss`` excludes the penalty, and
    ``baseline_loss`` is the variance of the component. Only the Gram matrix of features and labels
    is collected from the executors, and its size is independent of the number of examples.
    """
    spark = examples.spans.sparkSession
    n_features = examples.encoder.n_features
    n_cols = 1 + n_features + examples.encoder.dim
    gram_matrix = examples.sum(_compute_gram_matrix, n_cols * n_cols).reshape(
        n_cols, n_cols
    )
    n_examples = int(gram_matrix[0, 0])
    if n_examples == 0:
        return create_local_dataframe(spark, [], LINEAR_SCHEMA)

    mean = gram_matrix[0, 1:] / n_examples
    covariance = gram_matrix[1:, 1:] / n_examples - np.outer(mean, mean)
    x, y = slice(n_features), slice(n_features, None)
    weights = solve_ridge(covariance[x, x], covariance[x, y], penalty)
    variance = np.maximum(np.diag(covariance[y, y]), 0.0)
    explained_variance = (
        weights * (2 * covariance[x, y] - covariance[x, x] @ weights)
    ).sum(axis=0)
    loss = np.clip(variance - explained_variance, 0.0, variance)
    intercept = mean[y] - mean[x] @ weights
    rows = (
        {
            "component": component,
            "n_examples": n_examples,
            "loss": loss[component],
            "baseline_loss": variance[component],
            "intercept": intercept[component],
            "weights": weights[:, component],
        }
        for component in range(examples.encoder.dim)
    )
    return create_local_dataframe(spark, rows, LINEAR_SCHEMA)


def solve_ridge(
    covariance: np.ndarray, cross_covariance: np.ndarray, penalty: float
) -> np.ndarray:
    """Solve ``covariance @ w + penalty * w == cross_covariance`` for the weights ``w``.

    This avoids np.linalg.solve: OpenBLAS 0.3.30 hangs if that is its first threaded call after
    a fork, and PySpark forks to start the JVM.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    return eigenvectors @ (
        eigenvectors.T @ cross_covariance / (eigenvalues + penalty)[:, None]
    )


def _compute_gram_matrix(batch: ExampleBatch) -> np.ndarray:
    matrices = (
        np.hstack([np.ones((len(chunk), 1)), chunk.features(), chunk.labels()])
        for chunk in batch.chunks(GRAM_CHUNK_SIZE)
    )
    return sum(matrix.T @ matrix for matrix in matrices).ravel()
