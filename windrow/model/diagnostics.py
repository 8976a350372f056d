"""Model diagnostics for investigating why the loss is not improving."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.model.evaluation import ModelGroups
from windrow.model.inference import broadcast_model, broadcast_models
from windrow.model.network import ModelState
from windrow.operators.batches import ExampleBatch
from windrow.operators.examples import Columns, Examples
from windrow.runtime.arrow import create_local_dataframe

_ABLATION_SUMS = ("loss", "accuracy", "loss_increase")


@dataclass(frozen=True)
class LossGradient:
    """A model's mean loss over all examples, and the exact gradient of that loss."""

    loss: float
    gradient: np.ndarray


def mean_loss(examples: Examples, model: ModelState) -> float | None:
    """Return the model's mean loss over all examples, or None if there are none."""
    with broadcast_model(examples, model) as model_bc:
        count, loss = examples.sum(
            lambda batch: np.r_[len(batch), model_bc.value.loss(batch)], 2
        )
    return loss / count if count else None


def compute_loss_gradients(
    examples: Examples, models: Mapping[int, ModelState]
) -> dict[int, LossGradient]:
    """Compute each model's mean loss and gradient in one pass; empty if there are no examples."""
    sizes = [1, *(1 + model.layers.size for model in models.values())]
    with broadcast_models(examples, models) as models_bc:

        def compute_partial_sums(batch: ExampleBatch) -> np.ndarray:
            parts = (
                np.hstack(model.loss_and_gradient(batch))
                for model in models_bc.value.values()
            )
            return np.hstack([len(batch), *parts])

        totals = examples.sum(compute_partial_sums, sum(sizes))
    if totals[0] == 0:
        return {}
    _, *means = np.split(totals / totals[0], np.cumsum(sizes)[:-1])
    return {
        model_id: LossGradient(mean[0], mean[1:])
        for model_id, mean in zip(models, means)
    }


def gradient_statistics(examples: Examples, model_groups: ModelGroups) -> DataFrame:
    """Compute the norm, min and max of the gradient of the mean loss, per model and tensor."""
    rows = []
    for models in model_groups:
        for model_id, loss_gradient in compute_loss_gradients(examples, models).items():
            layers = models[model_id].layers
            rows.extend(
                {
                    "model_id": model_id,
                    "tensor": tensor,
                    "n_values": values.size,
                    "grad_norm": np.linalg.norm(values),
                    "grad_min": values.min(),
                    "grad_max": values.max(),
                }
                for tensor, values in zip(
                    layers.shapes, layers.tensors(loss_gradient.gradient)
                )
            )
    schema = (
        "model_id bigint, tensor string, n_values bigint, "
        "grad_norm double, grad_min double, grad_max double"
    )
    return create_local_dataframe(examples.spans.sparkSession, rows, schema)


def slot_ablation(examples: Examples, model_groups: ModelGroups) -> DataFrame:
    """Compute loss and accuracy per model and slot, with that slot's token masked as unknown.

    ``loss_increase`` is the increase over the unmasked baseline loss. If it is large only for the
    last slot, the model is just copying the last token.
    """
    partials_df = reduce(
        DataFrame.union,
        (_ablation_by_batch(examples, models) for models in model_groups),
    )
    n_examples = F.sum("n_examples")
    means = ((F.sum(name) / n_examples).alias(name) for name in _ABLATION_SUMS)
    return partials_df.groupBy("model_id", "slot").agg(
        n_examples.alias("n_examples"), *means
    )


def _ablation_by_batch(
    examples: Examples, models: Mapping[int, ModelState]
) -> DataFrame:
    models_bc = broadcast_models(examples, models)

    def compute_partial_sums(batch: ExampleBatch) -> Iterator[Columns]:
        sums_by_model = sum(
            _compute_ablation_sums(models_bc.value.values(), chunk)
            for chunk in batch.chunks()
        )
        for model_id, sums in zip(models_bc.value, sums_by_model):
            yield {
                "model_id": np.full(len(sums), model_id),
                "slot": np.arange(len(sums)),
                "n_examples": np.full(len(sums), len(batch)),
                **dict(zip(_ABLATION_SUMS, sums.T)),
            }

    sum_fields = ", ".join(f"{name} double" for name in _ABLATION_SUMS)
    return examples.flat_map(
        compute_partial_sums, f"model_id long, slot int, n_examples long, {sum_fields}"
    )


def _compute_ablation_sums(
    models: Collection[ModelState], batch: ExampleBatch
) -> np.ndarray:
    """Compute `_ABLATION_SUMS` per model and slot, subtracting the slot's first-layer contribution.

    Slots are scored one at a time so that their matrices stay in the CPU cache.
    """
    features = batch.features()
    vectors = batch.slot_vectors()
    labels = batch.labels()
    vectors[~batch.filled()] = 0.0
    _, n_slots, dim = vectors.shape
    actual = labels.argmax(axis=1)

    def evaluate(model: ModelState, pre_activations: np.ndarray) -> tuple[float, int]:
        outputs = model.output(pre_activations.clip(0.0, np.inf))
        errors = outputs - labels
        return np.vdot(errors, errors) / dim, np.count_nonzero(
            outputs.argmax(axis=1) == actual
        )

    sums = np.empty((len(models), n_slots, len(_ABLATION_SUMS)))
    for index, model in enumerate(models):
        w1, b1, _, _ = model.layers.tensors(model.weights)
        baseline = features @ w1 + b1
        baseline_loss, _ = evaluate(model, baseline)
        for slot, weights in enumerate(w1.reshape(n_slots, dim, -1)):
            loss, n_correct = evaluate(model, baseline - vectors[:, slot] @ weights)
            sums[index, slot] = loss, n_correct, loss - baseline_loss
    return sums


def hidden_unit_activity(examples: Examples, model_groups: ModelGroups) -> DataFrame:
    """Compute activation statistics per model and hidden unit. A ``dead`` unit never activates."""
    partials_df = reduce(
        DataFrame.union,
        (_activity_by_batch(examples, models) for models in model_groups),
    )
    n_examples = F.sum("n_examples")
    n_active = F.sum("n_active")
    return partials_df.groupBy("model_id", "unit").agg(
        n_active.alias("n_active"),
        (n_active / n_examples).alias("active_share"),
        (F.sum("total") / n_examples).alias("mean_activation"),
        F.max("peak").alias("max_activation"),
        (n_active == 0).alias("dead"),
    )


def _activity_by_batch(
    examples: Examples, models: Mapping[int, ModelState]
) -> DataFrame:
    models_bc = broadcast_models(examples, models)
    schema = "model_id long, unit int, n_examples long, n_active long, total double, peak double"
    return examples.flat_map(
        lambda batch: [_compute_activation_stats(models_bc.value, batch)], schema
    )


def _compute_activation_stats(
    models: Mapping[int, ModelState], batch: ExampleBatch
) -> Columns:
    widths = [model.layers.hidden for model in models.values()]
    n_active, (activation_sum, activation_max) = np.zeros(
        sum(widths), np.int64
    ), np.zeros((2, sum(widths)))
    for chunk in batch.chunks():
        features = chunk.features()
        hidden = np.hstack([model.activate(features) for model in models.values()])
        n_active += np.count_nonzero(hidden, axis=0)
        activation_sum += hidden.sum(axis=0)
        activation_max = np.maximum(activation_max, hidden.max(axis=0))
    return {
        "model_id": np.repeat(list(models), widths),
        "unit": np.concatenate([np.arange(width) for width in widths]),
        "n_examples": np.full(sum(widths), len(batch)),
        "n_active": n_active,
        "total": activation_sum,
        "peak": activation_max,
    }
