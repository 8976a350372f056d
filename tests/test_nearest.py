"""Test tie-breaking and edge cases in the nearest-token search."""

import numpy as np
import pytest

from windrow.model.nearest import reconstruct_tokens
from windrow.model.network import LayerSizes, ModelState
from windrow.operators.examples import Examples
from windrow.operators.lookup import Lookup
from windrow.runtime.broadcast import BROADCAST_BUDGET_KEY
from windrow.settings import WindowSettings


def find_nearest_token(spark, prediction, vectors):
    """Return ``(token_id, distance, correct)`` for one ``prediction`` whose label is token 5."""
    layers = LayerSizes(2, 1, 2)
    model = ModelState(layers, np.zeros((3, layers.size)))
    model.weights[-2:] = prediction
    df = spark.createDataFrame(
        list(vectors.items()), "token_id long, embedding array<double>"
    )
    lookup = Lookup.from_vectors(df, 2)
    sequences = spark.createDataFrame([(0, [5])], "seq_id long, tokens array<long>")
    examples = Examples.of(sequences, lookup, WindowSettings(size=1))
    [row] = reconstruct_tokens(examples, model, lookup).collect()
    return row.token_id, row.distance, row.correct


@pytest.mark.parametrize("budget", [2**20, 64])
def test_breaks_ties_within_tolerance_by_smallest_id(spark, configure, budget):
    configure(BROADCAST_BUDGET_KEY, budget)
    vectors = {
        3: [0.0, 1 + 1.6e-9],
        5: [-1 - 0.8e-9, 0.0],
        6: [-1 - 0.8e-9, 0.0],
        9: [1.0, 0.0],
        10: [1e12, 1e12],
    }
    assert find_nearest_token(spark, [0.0, 0.0], vectors) == (5, 1 + 0.8e-9, True)


def test_distinguishes_close_neighbours_far_from_origin(spark):
    vectors = {1: [1e6 + 2e-5, 1e6], 2: [1e6, 1e6 + 1e-5], 3: [1e6 - 3e-5, 1e6]}
    assert find_nearest_token(spark, [1e6, 1e6], vectors) == (
        2,
        pytest.approx(1e-5, rel=1e-4),
        False,
    )


def test_empty_lookup_returns_no_nearest_token(spark):
    assert find_nearest_token(spark, [0.0, 0.0], {}) == (None, None, False)
