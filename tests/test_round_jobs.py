"""Test that models stay on the executors even when each averaging round is a separate job."""

from dataclasses import replace

import pytest
from tests.test_training_traffic import MODEL_BYTES
from windrow.plans import fitting
from windrow.sinks.tables import write_table
from windrow.training import blocks

MODELS_FETCHED = {
    fitting.settings_sweep: 15,
    fitting.cross_validate: 15,
    fitting.train_regressor: 5,
    fitting.train_centered: 5,
    fitting.continue_training: 6,
    fitting.train_next_token: 5,
    fitting.batch_loss_curve: 4,
}


@pytest.fixture
def without_lockstep(monkeypatch):
    monkeypatch.setattr(blocks, "supports_lockstep", lambda _: False)


@pytest.mark.usefixtures("without_lockstep")
@pytest.mark.parametrize("query", MODELS_FETCHED)
def test_per_round_jobs_collect_model_once_per_epoch(spark, small_dir, fetched, query):
    query(spark, small_dir)
    assert sum(fetched) < (MODELS_FETCHED[query] + 2) * MODEL_BYTES


@pytest.mark.usefixtures("without_lockstep")
def test_per_round_jobs_collect_model_once_per_epoch_with_early_stopping(
    spark, small_dir, fetched
):
    [row] = fitting.train_early_stopping(spark, small_dir).collect()
    assert sum(fetched) < (row.epochs_run + 2) * MODEL_BYTES
