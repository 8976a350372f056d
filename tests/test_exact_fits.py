"""Test gradients, optimizer steps, the linear fit and nearest-token search against brute force."""

import subprocess
import sys
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.support import brute
from tests.support.brute import Network
from windrow.functions.encoding import slot_encodings
from windrow.model.diagnostics import mean_loss, compute_loss_gradients
from windrow.plans import fitting, models
from windrow.plans.inputs import read_examples_and_model
from windrow.runtime.sums import sum_by_key
from windrow.settings import WindowSettings
from windrow.training import shard_workers
from windrow.training.shard_workers import average_over_shards


def close(expected):
    return pytest.approx(expected, rel=1e-8, abs=1e-12)


def expected_training_curve(networks, examples):
    initial = networks[0].flat()[0]
    return [
        close(
            [
                net.losses(examples.x, examples.y).mean(),
                np.linalg.norm(net.flat()[0] - initial),
            ]
        )
        for net in networks
    ]


def reference_parameter_averaging(data_dir, rounds, steps):
    examples = brute.examples(data_dir)
    networks = [brute.load_latest_model(data_dir)]
    masks = [examples.shards == shard for shard in set(examples.shards)]
    for _ in range(rounds):
        workers = [networks[-1]] * len(masks)
        for _ in range(steps):
            workers = [
                w.step(examples.x[mask], examples.y[mask])
                for w, mask in zip(workers, masks)
            ]
        networks.append(Network.mean(workers, [mask.sum() for mask in masks]))
    return networks


def test_gradient_matches_finite_difference(spark, awkward_dir):
    examples, model = read_examples_and_model(spark, awkward_dir)
    delta = 1e-7 * np.random.default_rng(0).normal(size=model.state.shape)
    loss_plus = mean_loss(examples, model.with_state(model.state + delta, 0))
    loss_minus = mean_loss(examples, model.with_state(model.state - delta, 0))
    gradient = compute_loss_gradients(examples, {0: model})[0].gradient
    assert gradient @ delta[0] == pytest.approx(
        (loss_plus - loss_minus) / 2, rel=1e-6, abs=0
    )


def test_gradient_statistics(spark, filled_dir):
    examples = brute.examples(filled_dir)
    expected = {
        (model_id, tensor): close(
            [values.size, np.linalg.norm(values), values.min(), values.max()]
        )
        for model_id, network in brute.networks(filled_dir).items()
        for tensor, values in network.gradient(examples.x, examples.y).items()
    }
    rows = models.gradient_statistics(spark, filled_dir).collect()
    assert {row[:2]: list(row[2:]) for row in rows} == expected


def test_slot_ablation(spark, data_dir):
    examples, expected = brute.examples(data_dir), {}
    slots = examples.x.reshape(-1, 10, 50)
    for model_id, network in brute.networks(data_dir).items():
        for slot in range(10 if len(slots) else 0):
            ablated = slots.copy()
            ablated[slots[:, slot].any(axis=1), slot] = slot_encodings(
                50, WindowSettings()
            )[slot]
            x = ablated.reshape(-1, 500)
            loss = network.losses(x, examples.y).mean()
            accuracy = brute.compute_classification_metrics(
                network.predict(x), examples.y
            )[0]
            loss_increase = loss - network.losses(examples.x, examples.y).mean()
            expected[model_id, slot] = close([len(x), loss, accuracy, loss_increase])
    rows = models.slot_ablation(spark, data_dir).collect()
    assert {row[:2]: list(row[2:]) for row in rows} == expected


def test_full_batch_adam(spark, filled_dir, tmp_path):
    examples = brute.examples(filled_dir)
    networks = [brute.load_latest_model(filled_dir)]
    for _ in range(5):
        networks.append(networks[-1].step(examples.x, examples.y))
    rows = sorted(fitting.full_batch_adam(spark, filled_dir, str(tmp_path)).collect())
    assert [row.step for row in rows] == list(range(6))
    assert [[row.loss, row.weight_shift] for row in rows] == expected_training_curve(
        networks, examples
    )
    saved = Network.saved_in(tmp_path)
    assert saved.t == networks[-1].t
    np.testing.assert_allclose(saved.flat(), networks[-1].flat(), atol=1e-12)


def test_averaging_rounds(spark, filled_dir, tmp_path):
    examples = brute.examples(filled_dir)
    networks = reference_parameter_averaging(filled_dir, rounds=3, steps=5)
    rows = sorted(fitting.averaging_rounds(spark, filled_dir, str(tmp_path)).collect())
    assert [row[:2] for row in rows] == [
        (n, len(set(examples.shards))) for n in range(4)
    ]
    assert [[row.loss, row.weight_shift] for row in rows] == expected_training_curve(
        networks, examples
    )
    saved = Network.saved_in(tmp_path)
    assert saved.t == networks[-1].t
    np.testing.assert_allclose(saved.flat(), networks[-1].flat(), atol=1e-12)


@pytest.mark.usefixtures("tiny_budget")
def test_shard_split_across_tasks_trains_as_one_worker(spark, awkward_dir):
    examples, model = read_examples_and_model(spark, awkward_dir, "shard")
    _, snapshots = average_over_shards(
        examples, model, rounds=2, steps=3, piece_size=60
    )
    networks = reference_parameter_averaging(awkward_dir, rounds=2, steps=3)
    actual = [[snapshot.loss, snapshot.distance_from(model)] for snapshot in snapshots]
    assert actual == expected_training_curve(networks, brute.examples(awkward_dir))
    np.testing.assert_allclose(
        snapshots[-1].model.state, networks[-1].flat(), atol=1e-12
    )


def test_split_shard_returns_one_gradient_per_task_not_per_chunk(
    spark, small_dir, monkeypatch
):
    sizes = []

    def sum_by_key_spy(partials_df, *args):
        sizes.append(sorted(len(row.vector) // 8 for row in partials_df.collect()))
        return sum_by_key(partials_df, *args)

    monkeypatch.setattr(shard_workers, "sum_by_key", sum_by_key_spy)
    examples, model = read_examples_and_model(spark, small_dir)
    single_shard = replace(
        examples, spans=examples.spans.withColumn("shard", lit("all"))
    )
    average_over_shards(single_shard, model, rounds=1, steps=2, piece_size=50)
    gradient_size = 1 + model.layers.size
    state_size = 1 + model.state.size
    other_sizes = [gradient_size] * (examples.n_tasks - 1)
    assert sizes == [
        [*other_sizes, gradient_size],
        [*other_sizes, gradient_size + state_size],
    ]


def test_linear_baseline(spark, filled_dir, tmp_path):
    x = brute.examples(filled_dir).x
    y = brute.examples(filled_dir).y
    design_matrix = np.column_stack([x, np.ones(len(x))])
    penalty_rows = np.sqrt(0.001 * len(x)) * np.eye(500, 501)
    targets = np.vstack([y, np.zeros((500, 50))])
    solution = np.linalg.lstsq(
        np.vstack([design_matrix, penalty_rows]), targets, rcond=None
    )[0]
    expected = [
        np.arange(50),
        np.full(50, len(x)),
        ((design_matrix @ solution - y) ** 2).mean(axis=0),
        y.var(axis=0),
        np.linalg.norm(solution[:500], axis=0),
        np.linalg.norm(solution[450:500], axis=0),
    ]
    rows = sorted(fitting.linear_baseline(spark, filled_dir, str(tmp_path)).collect())
    np.testing.assert_allclose(np.transpose(rows), expected, rtol=1e-8)
    saved_rows = sorted(spark.read.parquet(f"{tmp_path}/linear_model").collect())
    actual = [[*row.weights, row.intercept] for row in saved_rows]
    np.testing.assert_allclose(actual, solution.T, atol=1e-9)


def test_linear_solver_does_not_hang_after_fork(pytestconfig):
    script = """
import subprocess
import numpy as np
from windrow.training.linear import solve_ridge

subprocess.run(["true"], preexec_fn=lambda: None)
solve_ridge(np.eye(500) + 1, np.ones((500, 50)), 0.001)
"""
    command = [sys.executable, "-c", script]
    subprocess.run(command, cwd=pytestconfig.rootpath, timeout=60, check=True)


def test_reconstruct_tokens(spark, filled_dir):
    examples = brute.examples(filled_dir)
    ids, vectors = map(np.array, zip(*sorted(brute.lookup(filled_dir).items())))
    predictions = brute.load_latest_model(filled_dir).predict(examples.x)
    expected = {}
    for key, prediction, label_token in zip(
        examples.keys, predictions, examples.label_tokens
    ):
        distances = np.linalg.norm(vectors - prediction, axis=1)
        nearest = np.argmax(distances <= distances.min() + 1e-9)
        expected[key] = (
            ids[nearest],
            close(distances[nearest]),
            ids[nearest] == label_token,
        )
    rows = models.reconstruct_tokens(spark, filled_dir).collect()
    assert len(rows) == len(expected)
    assert {row[:2]: row[2:] for row in rows} == expected


@pytest.mark.parametrize(
    "query",
    [
        models.gradient_statistics,
        models.reconstruct_tokens,
        fitting.full_batch_adam,
        fitting.averaging_rounds,
        fitting.linear_baseline,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
