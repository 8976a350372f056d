"""Tests for queries against hand-computed results, covering ties, nulls and duplicates."""

import math

import pytest

from tests.support import awkward
from windrow.plans import profiles, runs

VALIDATION = "validation"
# log_id, run_id, epoch, split, example_id, prediction, label
PREDICTION_LOGS = [
    (1, 1, 1, VALIDATION, 1, [1, 0], [0, 1]),
    (1, 1, 1, VALIDATION, 1, [1, 0], [0, 1]),
    (2, 1, 1, VALIDATION, 2, [1, 0], [3, 0]),
    (3, 1, 1, VALIDATION, 2, [0, None], [3, 0]),
    (4, 1, 2, VALIDATION, 1, [1, 1], [0, 1]),
    (5, 1, 2, VALIDATION, 1, [0, 2], [0, 1]),
    (6, 1, 2, VALIDATION, 2, [0, 1], [0, 0]),
    (7, 1, 4, VALIDATION, 1, [0, 0], [0, 1]),
    (8, 2, 1, None, None, [-3, -1, -1], [0, 0, 0]),
    (9, 2, 1, "train", 1, [1], [1, 2]),
    (10, 2, 1, "train", 1, [math.nan], [1]),
]
# worker_id, tensor, n_rows, vals
WORKER_PARAMS = [
    (1, "W1", 1, [0, 4]),
    (1, "W1", 1, [0, 4]),
    (2, "W1", 3, [4, 4]),
    (3, "W1", 9, [7]),
    (4, "W1", None, [9, 9]),
    (2, "b1", 5, [8, 8]),
]
SEQUENCES = [
    (1, "a", [1] * 10 + [2, 3]),
    (2, "a", [3, None, 3]),
    (3, "a", [3, None, 3]),
]
SEQUENCES += [(4, None, None), (5, None, []), (6, "A", [None])]
VECTORS = [
    (1, [0.5] * 50),
    (1, [0.5] * 50),
    (2, [0.5]),
    (2, [None]),
    (2, None),
    (None, []),
]

EXPECTED_RESULTS = {
    runs.mse_loss: [
        (1, 1, VALIDATION, 2, 1, 1.5),
        (1, 2, VALIDATION, 3, 0, 0.5),
        (1, 4, VALIDATION, 1, 0, 0.5),
        (2, 1, None, 1, 0, 11 / 3),
        (2, 1, "train", 0, 2, None),
    ],
    runs.argmax_classes: [
        (1, 0, 1),
        (2, 0, 0),
        (4, 0, 1),
        (5, 1, 1),
        (6, 1, 0),
        (7, 0, 1),
        (8, 1, 0),
    ],
    runs.best_epoch: [(1, 3, 2, 0.5, 4, 0.5, 1.5, True)],
    runs.collapsed_runs: [
        (1, 1, 2, 2, 0.0, 1.25, True),
        (1, 2, 2, 3, 2 / 9, 1 / 9, False),
        (1, 4, 2, 1, 0.0, 0.0, False),
        (2, 1, 3, 1, 0.0, 0.0, False),
    ],
    runs.prediction_churn: [(1, 2, 2, 2, 1, 1)],
    runs.worker_divergence: [(1, 1, 1, 2, math.sqrt(4.5), 3.0), (1, 1, 2, 4, 0.5, 1.0)],
    profiles.lookup_coverage: [
        ("a", 3, 0, 2, 18, 8, 5, 4),
        (None, 2, 2, 0, 0, 0, 0, 0),
        ("A", 1, 0, 1, 1, 1, 1, 1),
    ],
    profiles.unknown_tokens: [(2, 1, 1, "unsound"), (3, 5, 3, "absent")],
    profiles.vector_shape: [
        ("token_vectors", 6, 1, 0, 50, 1, 3),
        ("vector_revisions", 1, 1, None, None, None, 0),
        ("embedding_lines", 3, 0, 1, 2, 2, 1),
    ],
}


@pytest.fixture(scope="module")
def worked_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    tables = {
        "prediction_logs": PREDICTION_LOGS,
        "worker_params": [
            (1, 1, worker, tensor, 0, *rest) for worker, tensor, *rest in WORKER_PARAMS
        ],
        "token_seqs": SEQUENCES,
        "token_vectors": VECTORS,
        "vector_revisions": [(1, 1, None)],
        "embedding_lines": list(enumerate(["1\t1,2", "1\t1,2", "2\t3", "no vector"])),
    }
    for name, rows in tables.items():
        awkward.write_table(data_dir, name, rows)
    return str(data_dir)


@pytest.mark.parametrize("query", EXPECTED_RESULTS, ids=lambda query: query.__name__)
def test_query_matches_hand_computed_results(spark, worked_dir, query):
    rows = sorted(map(tuple, query(spark, worked_dir).collect()), key=repr)
    assert rows == [
        pytest.approx(row) for row in sorted(EXPECTED_RESULTS[query], key=repr)
    ]
