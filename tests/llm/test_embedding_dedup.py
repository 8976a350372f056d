"""Tests for embedding near-deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import corpus
from windrow.llm.embedding_dedup import mark_similar_vectors

EMBEDDING_DIM = 16


def pad_vector(*components):
    return [*map(float, components), *[0.0] * (EMBEDDING_DIM - len(components))]


def vectors():
    rng = np.random.default_rng(1)
    centers = rng.normal(size=(60, EMBEDDING_DIM)) * np.linspace(3, 0.5, EMBEDDING_DIM)
    samples = (
        centers[rng.integers(60, size=600)]
        + rng.normal(size=(600, EMBEDDING_DIM)) * 0.6
    )
    return [
        *enumerate(samples.tolist()),
        *[(1000 + i, samples[0].tolist()) for i in range(200)],
        *enumerate(
            [None, [], pad_vector(), pad_vector(math.nan, 1), pad_vector(math.inf, 1)],
            start=2000,
        ),
        *enumerate(
            [pad_vector(), [None, *pad_vector(1)[1:]], [None, *pad_vector(1)[1:]]],
            start=2010,
        ),
        *enumerate(
            [pad_vector(1e300, 1e299), pad_vector(1e-300), [1.0, 0.0], [2.0, 0.1]],
            start=2020,
        ),
        *[
            (2030, pad_vector(0, 0, 0, 1)),
            (2030, pad_vector(0, 0, 0, 1)),
            (None, pad_vector(0, 0, 0, 2)),
        ],
        (None, None),
    ]


def create_embeddings_df(spark, rows):
    ids = pa.array([row[0] for row in rows], pa.int64())
    embeddings = pa.array([row[1] for row in rows], pa.list_(pa.float64()))
    return spark.createDataFrame(
        pa.table({"vec_id": ids, "embedding": embeddings})
    ).coalesce(3)


def brute_force(rows, threshold):
    unit_vectors = {
        i: np.array(vector) / math.hypot(*vector)
        for i, (_, vector) in enumerate(rows)
        if vector and None not in vector and 0 < math.hypot(*vector) < math.inf
    }
    neighbors = {
        a: [
            b
            for b, y in unit_vectors.items()
            if a != b and len(x) == len(y) and x @ y >= threshold
        ]
        for a, x in unit_vectors.items()
    }
    components = corpus.connected_components(
        range(len(rows)), ((a, b) for a in neighbors for b in neighbors[a])
    )
    for i, (vec_id, _) in enumerate(rows):
        component_id = corpus.min_id(rows[member][0] for member in components[i])
        yield vec_id, len(neighbors.get(i, ())), component_id, vec_id == component_id


@pytest.mark.parametrize("threshold, tile_rows", [(0.9, 4096), (0.93, 50)])
def test_neighbor_counts_and_components_match_brute_force(spark, threshold, tile_rows):
    embeddings = corpus.with_conflicting_columns(
        create_embeddings_df(spark, vectors()), "kept"
    )
    rows = corpus.collect(mark_similar_vectors(embeddings, threshold, tile_rows))
    corpus.same_rows(
        (tuple(row.values()) for row in rows), brute_force(vectors(), threshold)
    )


def test_single_precision_vectors_are_compared_in_double_precision(spark):
    rows = [(vec_id, np.float32(vector).tolist()) for vec_id, vector in vectors()[:600]]
    rows.append((600, [*rows[0][1][:-1], 3.0]))
    a, b = (np.array(vector) / math.hypot(*vector) for _, vector in (rows[0], rows[-1]))
    embeddings = create_embeddings_df(spark, rows).selectExpr(
        "vec_id", "CAST(embedding AS ARRAY<FLOAT>) AS embedding"
    )
    threshold = float(a @ b) - 1e-12
    actual = mark_similar_vectors(embeddings, threshold).collect()
    corpus.same_rows(map(tuple, actual), brute_force(rows, threshold))


def test_empty_input_returns_no_rows(spark):
    assert mark_similar_vectors(create_embeddings_df(spark, [])).collect() == []
