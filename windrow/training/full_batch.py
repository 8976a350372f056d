"""Full-batch Adam. The gradient covers the whole corpus, so it is independent of partitioning."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from windrow.model.diagnostics import mean_loss, compute_loss_gradients
from windrow.model.network import ModelState
from windrow.operators.examples import Examples
from windrow.runtime.scratch import cached


@dataclass(frozen=True)
class ModelSnapshot:
    """A model at one point during training, with its mean loss over all examples."""

    model: ModelState
    loss: float

    def distance_from(self, other: ModelState) -> float:
        """Return the Euclidean distance between the two models' weights."""
        return float(np.linalg.norm(self.model.weights - other.weights))


def run_full_batch_adam(
    examples: Examples, model: ModelState, steps: int = 5, learning_rate: float = 0.01
) -> list[ModelSnapshot]:
    """Run Adam and return snapshots of the initial model and the model after each step.

    Each step makes one pass over the data. Returns an empty list if there are no examples.
    """
    snapshots = []
    with cached(examples.spans):
        for _ in range(steps):
            loss_and_grad = compute_loss_gradients(examples, {0: model}).get(0)
            if loss_and_grad is None:
                return []
            snapshots.append(ModelSnapshot(model, loss_and_grad.loss))
            model = model.step(loss_and_grad.gradient, learning_rate)
        return [*snapshots, ModelSnapshot(model, mean_loss(examples, model))]
