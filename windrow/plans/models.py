"""Inference, evaluation and diagnostic queries for saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windrow.model import diagnostics, evaluation, inference, nearest
from windrow.model.params import iter_model_groups, compute_tensor_checksums
from windrow.operators.examples import Examples
from windrow.plans.inputs import (
    read_examples,
    read_examples_and_model,
    read_lookup,
    read_latest_model,
    read_sequences,
)
from windrow.runtime.scratch import resolve_dir_or_scratch
from windrow.sinks import models
from windrow.sources.tables import read_table


def _read_models(spark: SparkSession, data_dir: str) -> evaluation.ModelGroups:
    return iter_model_groups(read_table(spark, data_dir, "model_params"))


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest model's prediction, predicted and actual classes, and loss per example."""
    return inference.predict(*read_examples_and_model(spark, data_dir))


def loss_by_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the latest model by target token."""
    examples, model = read_examples_and_model(spark, data_dir)
    return evaluation.evaluate_by_group(examples, model, ["token_id", "known"])


def loss_by_window_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the latest model by unpadded window length and unknown token count."""
    examples, model = read_examples_and_model(spark, data_dir)
    return evaluation.evaluate_by_group(examples, model, ["window_length", "n_unknown"])


def worst_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 windows per shard with the highest loss under the latest model."""
    examples, model = read_examples_and_model(spark, data_dir, "shard")
    return evaluation.worst_examples(examples, model, by="shard")


def approx_loss_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of the latest model's loss per shard."""
    examples, model = read_examples_and_model(spark, data_dir, "shard")
    return evaluation.loss_quantiles(examples, model, by="shard")


def reconstruct_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each of the latest model's predictions to the token with the nearest embedding."""
    lookup = read_lookup(spark, data_dir)
    examples = Examples.of(read_sequences(spark, data_dir), lookup)
    return nearest.reconstruct_tokens(
        examples, read_latest_model(spark, data_dir), lookup
    )


def compare_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all saved models on the same corpus and rank them by loss."""
    return evaluation.compare_models(
        read_examples(spark, data_dir), _read_models(spark, data_dir)
    )


def sampled_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the loss and accuracy of all saved models on a 10% sample of the examples."""
    return evaluation.sampled_evaluation(
        read_sequences(spark, data_dir),
        read_lookup(spark, data_dir),
        _read_models(spark, data_dir),
    )


def hidden_unit_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each model's hidden unit activations; dead units can explain a loss plateau."""
    examples = read_examples(spark, data_dir)
    return diagnostics.hidden_unit_activity(examples, _read_models(spark, data_dir))


def slot_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask one slot's token at a time to measure how much each saved model relies on context."""
    return diagnostics.slot_ablation(
        read_examples(spark, data_dir), _read_models(spark, data_dir)
    )


def gradient_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the norm and range of the full-corpus loss gradient per saved model and tensor."""
    examples = read_examples(spark, data_dir)
    return diagnostics.gradient_statistics(examples, _read_models(spark, data_dir))


def save_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each model to its own directory, reload it and return its tensor checksums."""
    base_dir = resolve_dir_or_scratch(spark, output_dir)
    model_dirs = models.save_models(
        read_table(spark, data_dir, "model_params"), base_dir
    )
    return compute_tensor_checksums(models.load_models(spark, base_dir, model_dirs))
