"""Tests that training collects each model once per epoch and never collects per-worker models."""

from dataclasses import replace

import pytest
from windrow.model.network import LayerSizes, ModelState
from windrow.plans import fitting

MODEL_BYTES = ModelState.random(LayerSizes(500, 64, 50), 0).state.nbytes


@pytest.mark.parametrize(
    ("query", "n_models"),
    [
        (fitting.settings_sweep, 15),
        (fitting.cross_validate, 15),
        (fitting.train_regressor, 5),
        (fitting.train_centered, 5),
        (fitting.continue_training, 6),
        (fitting.train_next_token, 5),
        (fitting.batch_loss_curve, 4),
    ],
)
def test_model_is_collected_once_per_epoch(spark, small_dir, fetched, query, n_models):
    query(spark, small_dir)
    assert sum(fetched) < (n_models + 2) * MODEL_BYTES


def test_early_stopping_collects_one_model_per_completed_epoch(
    spark, small_dir, fetched
):
    [row] = fitting.train_early_stopping(spark, small_dir).collect()
    assert sum(fetched) < (row.epochs_run + 2) * MODEL_BYTES
