"""Tests for parameter averaging: numerical correctness, convergence and reported metrics."""

import math
from dataclasses import replace
from itertools import product

import numpy as np
import pytest

from tests.support import brute
from tests.support.brute import Network
from windrow.operators.examples import Examples
from windrow.operators.lookup import Lookup
from windrow.plans import fitting
from windrow.settings import TrainingSettings
from windrow.training import blocks as blocks_module

FAST_SETTINGS = TrainingSettings(
    hidden=8, center=True, epochs=1, batch_size=100, averaging_frequency=3
)


def held_out(splits_df, examples):
    """Return a boolean mask of the examples that ``splits_df`` assigns to validation."""
    split_by_key = {(row.seq_id, row.start): row.split for row in splits_df.collect()}
    return np.array([split_by_key[key] == "validation" for key in examples.keys])


def assert_losses_match_network(network, row, examples, is_validation):
    losses = network.losses(examples.x, examples.y)
    for reported, mask in (
        (row.train_loss, ~is_validation),
        (row.validation_loss, is_validation),
    ):
        assert reported == (
            pytest.approx(losses[mask].mean(), rel=1e-9) if mask.any() else None
        )


def create_sequential_examples(spark, n_sequences):
    """Create examples from sequences with ten windows each."""
    sequences = spark.range(n_sequences).selectExpr(
        "id AS seq_id", "sequence(0L, 18L) AS tokens"
    )
    return Examples.of(
        sequences, Lookup(spark.sql("SELECT 1L token_id, array(1D) embedding"), 1)
    )


def test_batch_loss_beats_baseline_only_with_centering(spark, medium_dir, configure):
    configure(blocks_module.NUM_WORKERS_KEY, 2)
    rows = sorted(fitting.batch_loss_curve(spark, medium_dir).collect())
    assert [row[:3] for row in rows] == list(product((False, True), (1, 2), (1, 2)))
    uncentered, centered = rows[3], rows[7]
    assert centered.batch_loss < centered.baseline_loss < uncentered.batch_loss


def test_continued_training_improves_latest_model(spark, medium_dir, tmp_path):
    last_epoch = max(
        fitting.continue_training(spark, medium_dir, str(tmp_path)).collect()
    )
    x = brute.examples(medium_dir).x
    y = brute.examples(medium_dir).y
    initial_model = brute.load_latest_model(medium_dir)
    trained_model = Network.saved_in(tmp_path)
    assert last_epoch[:3] == (5, max(brute.networks(medium_dir)), len(x))
    assert last_epoch.start_loss == pytest.approx(
        initial_model.losses(x, y).mean(), rel=1e-9
    )
    assert last_epoch.loss == pytest.approx(trained_model.losses(x, y).mean(), rel=1e-9)
    assert last_epoch.loss < last_epoch.start_loss
    assert trained_model.t > initial_model.t


def test_early_stopping_triggers_when_improvement_is_below_threshold(spark, medium_dir):
    [row] = fitting.train_early_stopping(spark, medium_dir).collect()
    losses = row.validation_losses
    improvements = [min(losses[:n]) - losses[n] for n in range(1, len(losses))]
    meets_threshold = [
        improvement >= 0.01 * row.baseline_loss for improvement in improvements
    ]
    assert meets_threshold == [True] * (row.epochs_run - 2) + [False]
    assert (row.best_loss, row.best_epoch) == (
        min(losses),
        1 + losses.index(min(losses)),
    )
    assert row.best_loss <= 0.75 * row.baseline_loss


def test_averaging_sweep_counts_steps_and_matches_standalone_fit(
    spark, medium_dir, configure
):
    rows = {
        row[:2]: row
        for row in fitting.averaging_frequency_sweep(spark, medium_dir).collect()
    }
    assert sorted(rows) == list(product((1, 5, 20), (3, 6)))
    for (frequency, n_workers), row in rows.items():
        n_batches = math.ceil(row.n_train / (1024 * n_workers))
        assert (row.n_steps, row.n_rounds) == (
            5 * n_batches,
            5 * math.ceil(n_batches / frequency),
        )
        assert (
            row.extra_loss == row.validation_loss - rows[1, n_workers].validation_loss
        )
        assert row.validation_loss <= 0.75 * row.baseline_loss
    configure(blocks_module.NUM_WORKERS_KEY, 3)
    standalone_fit = max(fitting.train_centered(spark, medium_dir).collect())
    for name in (
        "n_examples",
        "n_train",
        "baseline_loss",
        "train_loss",
        "validation_loss",
    ):
        assert rows[5, 3][name] == pytest.approx(standalone_fit[name], rel=1e-9)


def test_cross_validation(spark, medium_dir):
    rows = sorted(fitting.cross_validate(spark, medium_dir).collect())
    examples = brute.examples(medium_dir)
    folds = np.array([seq_id % 3 for seq_id, _ in examples.keys])
    assert [row.fold for row in rows] == [0, 1, 2]
    for row in rows:
        y_val = examples.y[folds == row.fold]
        y_train = examples.y[folds != row.fold]
        assert (row.n_train, row.n_validation) == (len(y_train), len(y_val))
        assert row.baseline_loss == pytest.approx(
            ((y_val - y_train.mean(axis=0)) ** 2).mean()
        )
        assert row.validation_loss <= 0.9 * row.baseline_loss


def test_training_rejects_empty_corpus(spark, empty_dir):
    with pytest.raises(ValueError, match="no training examples"):
        fitting.train_regressor(spark, empty_dir)
