"""Batch inference with broadcast models."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from windrow.model.network import ModelState
from windrow.operators.batches import ExampleBatch
from windrow.operators.examples import EXAMPLES_PER_OUTPUT_BATCH, Columns, Examples
from windrow.runtime.arrow import to_vectors
from windrow.runtime.broadcast import BroadcastObject


@dataclass(frozen=True)
class ScoredBatch:
    """An executor-side batch of examples with one model's predictions."""

    batch: ExampleBatch
    predictions: np.ndarray
    labels: np.ndarray

    def predicted(self) -> np.ndarray:
        """Return the predicted class of each example."""
        return self.predictions.argmax(axis=1)

    def actual(self) -> np.ndarray:
        """Return the true class of each example."""
        return self.labels.argmax(axis=1)

    def losses(self) -> np.ndarray:
        """Return the mean squared error of each example."""
        errors = self.predictions - self.labels
        return np.einsum("ij,ij->i", errors, errors) / errors.shape[1]


def apply_models(
    models: Collection[ModelState], batch: ExampleBatch
) -> list[ScoredBatch]:
    """Score ``batch`` with each model on the executor, building the features only once."""
    features = (chunk.features() for chunk in batch.chunks())
    chunk_predictions = [
        [model.output(model.activate(matrix)) for model in models]
        for matrix in features
    ]
    labels = batch.labels()
    return [
        ScoredBatch(batch, np.concatenate(chunks), labels)
        for chunks in zip(*chunk_predictions)
    ]


@dataclass(frozen=True)
class OutputColumn:
    """An output column supported by `predict`."""

    sql_type: str
    values: Callable[[ScoredBatch], np.ndarray | pa.Array]


OUTPUT_COLUMNS = {
    "prediction": OutputColumn(
        "array<double>", lambda scored: to_vectors(scored.predictions)
    ),
    "predicted": OutputColumn("int", ScoredBatch.predicted),
    "actual": OutputColumn("int", ScoredBatch.actual),
    "loss": OutputColumn("double", ScoredBatch.losses),
    "token_id": OutputColumn("bigint", lambda scored: scored.batch.label_tokens()),
    "known": OutputColumn("boolean", lambda scored: scored.batch.label_known()),
    "tokens": OutputColumn(
        "array<bigint>", lambda scored: scored.batch.window_tokens()
    ),
    "window_length": OutputColumn("int", lambda scored: scored.batch.lengths()),
    "n_unknown": OutputColumn("int", lambda scored: scored.batch.unknown().sum(axis=1)),
}
EVALUATION_COLUMNS = ("predicted", "actual", "loss")


def broadcast_models(
    examples: Examples, models: Mapping[int, ModelState]
) -> BroadcastObject[Mapping[int, ModelState]]:
    """Validate each model's dimensions against the examples, then broadcast ``models``."""
    for model in models.values():
        model.require_fit(examples.encoder)
    return BroadcastObject(examples.spans.sparkSession, models)


def broadcast_model(
    examples: Examples, model: ModelState | BroadcastObject[ModelState]
) -> BroadcastObject[ModelState]:
    """Validate the model's dimensions against the examples, then broadcast it if needed."""
    if isinstance(model, BroadcastObject):
        model.value.require_fit(examples.encoder)
        return model
    model.require_fit(examples.encoder)
    return BroadcastObject(examples.spans.sparkSession, model)


def predict(
    examples: Examples,
    model: ModelState | BroadcastObject[ModelState],
    output_cols: Sequence[str] = ("prediction", *EVALUATION_COLUMNS),
    keep: Sequence[str] = ("seq_id",),
) -> DataFrame:
    """Return one row per example with the ``keep`` columns, ``start`` and ``output_cols``.

    Besides ``prediction`` and the evaluation columns, outputs can include example metadata:
    ``token_id`` and ``known`` for the label token, and ``tokens``, ``window_length`` and
    ``n_unknown`` for the window. Spark cannot prune the columns of a Python task, so request only
    those you need.
    """
    model_bc = broadcast_model(examples, model)

    def score_batch(batch: ExampleBatch) -> Columns:
        [scored] = apply_models([model_bc.value], batch)
        return {name: OUTPUT_COLUMNS[name].values(scored) for name in output_cols}

    return examples.map(score_batch, _schema(output_cols), keep)


def evaluate_per_example(
    examples: Examples, models: Mapping[int, ModelState]
) -> DataFrame:
    """Return ``model_id`` and the evaluation columns per model and example, in a single pass."""
    models_bc = broadcast_models(examples, models)

    def evaluate_batch(batch: ExampleBatch) -> Iterator[Columns]:
        for chunk in batch.chunks(EXAMPLES_PER_OUTPUT_BATCH):
            for model_id, scored in zip(
                models_bc.value, apply_models(models_bc.value.values(), chunk)
            ):
                eval_columns = {
                    name: OUTPUT_COLUMNS[name].values(scored)
                    for name in EVALUATION_COLUMNS
                }
                yield {"model_id": np.full(len(chunk), model_id), **eval_columns}

    return examples.flat_map(
        evaluate_batch, f"model_id bigint, {_schema(EVALUATION_COLUMNS)}"
    )


def _schema(output_cols: Sequence[str]) -> str:
    return ", ".join(f"{name} {OUTPUT_COLUMNS[name].sql_type}" for name in output_cols)
