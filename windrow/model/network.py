"""The network ``max(0, x @ W1 + b1) @ W2 + b2``, its MSE gradient and the Adam optimizer."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from windrow.operators.batches import Encoder, ExampleBatch

# Adam decay rates and epsilon, as recommended by Kingma and Ba (2015).
BETA_1 = 0.9
BETA_2 = 0.999
EPSILON = 1e-8


class ModelError(ValueError):
    """Raised when a model is missing, incomplete or incompatible with the examples."""


@dataclass(frozen=True)
class LayerSizes:
    """A network's layer sizes, which determine each tensor's offset in the flat weight vector."""

    inputs: int
    hidden: int
    outputs: int

    @property
    def shapes(self) -> dict[str, tuple[int, int]]:
        """The (rows, columns) shape of each tensor."""
        return {
            "W1": (self.inputs, self.hidden),
            "b1": (1, self.hidden),
            "W2": (self.hidden, self.outputs),
            "b2": (1, self.outputs),
        }

    @property
    def size(self) -> int:
        """The total number of weights, including biases."""
        return sum(n_rows * n_columns for n_rows, n_columns in self.shapes.values())

    def tensors(self, flat: np.ndarray) -> list[np.ndarray]:
        """Return views of ``flat`` as W1, b1, W2 and b2."""
        views, offset = [], 0
        for n_rows, n_columns in self.shapes.values():
            views.append(
                flat[offset : offset + n_rows * n_columns].reshape(n_rows, n_columns)
            )
            offset += n_rows * n_columns
        return views


@dataclass(frozen=True, eq=False)
class ModelState:
    """A network with its optimizer state.

    Attributes:
        state: Three flat rows: the weights and Adam's first and second moments.
        adam_step: Optimizer steps taken so far.
    """

    layers: LayerSizes
    state: np.ndarray
    adam_step: int = 0

    @classmethod
    def random(
        cls, layers: LayerSizes, seed: int, center: np.ndarray | None = None
    ) -> ModelState:
        """Initialize a network with zero biases and uniform weights (Glorot and Bengio, 2010).

        If ``center`` is given, the biases are zero with respect to the centered features
        ``x - center``; see `step`.
        """
        rng = np.random.default_rng(seed)
        state = np.zeros((3, layers.size))
        w1, b1, w2, _ = layers.tensors(state[0])
        for matrix in (w1, w2):
            limit = math.sqrt(6 / sum(matrix.shape))
            matrix[:] = rng.uniform(-limit, limit, matrix.shape)
        if center is not None:
            b1 -= center @ w1
        return cls(layers, state)

    @property
    def weights(self) -> np.ndarray:
        """All four tensors as one flat vector."""
        return self.state[0]

    def with_state(self, state: np.ndarray, n_steps: int) -> ModelState:
        """Return a new model with the given ``state`` and ``adam_step`` advanced by ``n_steps``."""
        return ModelState(
            self.layers, state.reshape(self.state.shape), self.adam_step + n_steps
        )

    def require_fit(self, encoder: Encoder) -> None:
        """Raise `ModelError` unless the network's input and output sizes match the encoder."""
        if (self.layers.inputs, self.layers.outputs) != (
            encoder.n_features,
            encoder.dim,
        ):
            raise ModelError(
                f"the model maps {self.layers.inputs} features to {self.layers.outputs} outputs, "
                f"but the examples have {encoder.n_features} features and labels of {encoder.dim}"
            )

    def activate(self, features: np.ndarray) -> np.ndarray:
        """Compute the hidden activations for a feature matrix, preserving its dtype."""
        w1, b1, _, _ = self.layers.tensors(self.weights)
        hidden = features @ w1.astype(features.dtype, copy=False)
        hidden += b1.astype(features.dtype)
        return np.maximum(hidden, 0.0, out=hidden)

    def output(self, hidden: np.ndarray) -> np.ndarray:
        """Compute the predictions for a matrix of hidden activations, preserving its dtype."""
        _, _, w2, b2 = self.layers.tensors(self.weights)
        return hidden @ w2.astype(hidden.dtype, copy=False) + b2.astype(hidden.dtype)

    def loss(self, batch: ExampleBatch) -> float:
        """Return the per-example mean squared error, summed over the batch."""
        squared_error_sum = 0.0
        for chunk in batch.chunks():
            error = self.output(self.activate(chunk.features())) - chunk.labels()
            squared_error_sum += float(np.vdot(error, error))
        return squared_error_sum / self.layers.outputs

    def loss_and_gradient(self, batch: ExampleBatch) -> tuple[float, np.ndarray]:
        """Return the value of `loss` and its gradient with respect to the weights."""
        _, _, w2, _ = self.layers.tensors(self.weights)
        squared_error_sum = 0.0
        gradient = np.zeros(self.layers.size)
        d_w1, d_b1, d_w2, d_b2 = self.layers.tensors(gradient)
        for chunk in batch.chunks():
            features = chunk.features()
            hidden = self.activate(features)
            error = self.output(hidden) - chunk.labels()
            hidden_error = (error @ w2.T.astype(error.dtype, copy=False)) * (hidden > 0)
            squared_error_sum += float(np.vdot(error, error))
            d_w1 += features.T @ hidden_error
            d_b1 += hidden_error.sum(axis=0)
            d_w2 += hidden.T @ error
            d_b2 += error.sum(axis=0)
        return squared_error_sum / self.layers.outputs, gradient * (
            2 / self.layers.outputs
        )

    def step(
        self,
        gradient: np.ndarray,
        learning_rate: float,
        center: np.ndarray | None = None,
    ) -> ModelState:
        """Return the model after one Adam step, given the ``gradient`` of the mean loss.

        If ``center`` is given, the step is computed for the equivalent network on the centered
        features ``x - center``. Its first bias is ``b1 + center @ W1``, so the shift can be folded
        into ``b1`` and the model still accepts uncentered features.
        """
        if center is not None:
            gradient = gradient.copy()
            d_w1, d_b1, _, _ = self.layers.tensors(gradient)
            d_w1 -= center[:, None] * d_b1
        timestep = self.adam_step + 1
        first_moment = BETA_1 * self.state[1] + (1 - BETA_1) * gradient
        second_moment = BETA_2 * self.state[2] + (1 - BETA_2) * gradient**2
        scale = np.sqrt(second_moment / (1 - BETA_2**timestep)) + EPSILON
        update = -learning_rate * (first_moment / (1 - BETA_1**timestep)) / scale
        if center is not None:
            update_w1, update_b1, _, _ = self.layers.tensors(update)
            update_b1 -= center @ update_w1
        return self.with_state(
            np.stack([self.weights + update, first_moment, second_moment]), 1
        )
