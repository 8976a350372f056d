"""Test that sketch- and sample-based estimates stay within their stated error bounds."""

import math

import numpy as np
import pytest

from tests.support import brute
from tests.support.compare import assert_same_rows, run_sql
from windrow.model.evaluation import sampled_evaluation
from windrow.plans import models, profiles, profiles_sql
from windrow.plans.inputs import read_lookup, read_latest_model, read_sequences


def test_vocabulary_size(spark, data_dir):
    exact_rows = run_sql(profiles_sql.EXACT_VOCABULARY_SIZE, data_dir).to_pylist()
    rows = {
        row.shard: row
        for row in profiles.approx_vocabulary_size(spark, data_dir).collect()
    }
    assert len(rows) == len(exact_rows)
    for expected in exact_rows:
        row = rows[expected["shard"]]
        assert row.n_tokens == expected["n_tokens"]
        assert abs(row.n_distinct - expected["n_distinct"]) <= max(
            2, 0.05 * expected["n_distinct"]
        )


def test_loss_quantiles(spark, data_dir):
    examples = brute.examples(data_dir)
    losses = brute.load_latest_model(data_dir).losses(examples.x, examples.y)
    rows = models.approx_loss_quantiles(spark, data_dir).collect()
    expected = {
        (shard, percentile) for shard in examples.shards for percentile in (50, 90, 99)
    }
    assert len(rows) == len(expected) and {row[:2] for row in rows} == expected
    for row in rows:
        shard_losses = np.sort(losses[examples.shards == row.shard])
        ranks = 1 + np.flatnonzero(
            np.isclose(shard_losses, row.loss, rtol=0, atol=1e-12)
        )
        assert row.n_examples == len(shard_losses)
        assert (
            np.abs(ranks - len(shard_losses) * row.percentile / 100).min()
            <= 0.005 * len(shard_losses) + 1
        )


def test_sampled_evaluation_estimates_loss_and_accuracy(spark, medium_dir):
    x = brute.examples(medium_dir).x
    y = brute.examples(medium_dir).y
    rows = {
        row.model_id: row
        for row in models.sampled_evaluation(spark, medium_dir).collect()
    }
    assert rows.keys() == brute.networks(medium_dir).keys()
    for model_id, network in brute.networks(medium_dir).items():
        row, losses = rows[model_id], network.losses(x, y)
        accuracy = brute.compute_classification_metrics(network.predict(x), y)[0]
        assert row.n_examples == len(x)
        assert abs(row.n_sampled - len(x) / 10) <= 2 * math.sqrt(len(x)) + 2
        assert abs(row.loss - losses.mean()) <= 5 * losses.std() / math.sqrt(
            row.n_sampled
        )
        assert abs(row.accuracy - accuracy) <= 2.5 / math.sqrt(row.n_sampled)


def test_full_sample_is_exact_on_edge_cases(spark, awkward_dir):
    sequences = read_sequences(spark, awkward_dir)
    lookup = read_lookup(spark, awkward_dir)
    model_groups = [{1: read_latest_model(spark, awkward_dir)}]
    [row] = sampled_evaluation(sequences, lookup, model_groups, share=1).collect()
    examples = brute.examples(awkward_dir)
    network = brute.load_latest_model(awkward_dir)
    losses = network.losses(examples.x, examples.y)
    accuracy = brute.compute_classification_metrics(
        network.predict(examples.x), examples.y
    )[0]
    assert list(row) == pytest.approx(
        [1, len(losses), len(losses), losses.mean(), accuracy]
    )


def test_sampling_is_independent_of_partitioning(spark, small_dir):
    sequences = read_sequences(spark, small_dir)
    lookup = read_lookup(spark, small_dir)
    model_groups = [{1: read_latest_model(spark, small_dir)}]
    assert_same_rows(
        sampled_evaluation(sequences.repartition(13), lookup, model_groups),
        sampled_evaluation(sequences, lookup, model_groups),
    )


def test_empty_sample_returns_one_row_per_model(spark, empty_dir):
    rows = sorted(models.sampled_evaluation(spark, empty_dir).collect())
    assert rows == [
        (model_id, 0, 0, None, None) for model_id in brute.networks(empty_dir)
    ]
