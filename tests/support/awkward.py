"""Small standard tables of edge-case rows. All data, including the corrupt text, is synthetic."""

from __future__ import annotations

import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from windrow.sources.tables import DIM, SCHEMAS

NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)

# Pairs of (token line, expected tokens). None marks a malformed line.
TOKEN_LINES = [
    ("[1,2,3]", [1, 2, 3]),
    ("1,2", [1, 2]),
    ("[+1,02", [1, 2]),
    ("3,-4]", [3, -4]),
    ("[1,2,,,]", [1, 2]),
    (" \t\x01[5]\x00\x1f ", [5]),
    ("[,]", []),
    (",", []),
    ("[-2147483648,2147483647,000000000000000000007,-0]", [-(2**31), 2**31 - 1, 7, 0]),
    ("", None),
    (" \t", None),
    ("[]", None),
    ("[", None),
    ("]", None),
    ("[ ]", None),
    ("[1, 2]", None),
    ("[ 1]", None),
    ("[1,,2]", None),
    ("[,1]", None),
    ("[[1]]", None),
    ("[1][2]", None),
    ("[1],", None),
    ("[1.5]", None),
    ("[1.]", None),
    ("[+]", None),
    ("[+-1]", None),
    ("[1,null]", None),
    ("[2147483648]", None),
    ("[1,-2147483649]", None),
    ("[99999999999999999999999]", None),
    ("[1]\u00a0", None),
    ("[1]\u0085", None),
    ("[1]\u2028", None),
    ("[1]\x7f", None),
    ("[\u0661]", None),
]

# Pairs of (embedding line, expected ID and vector). None marks a malformed line.
EMBEDDING_LINES = [
    ("7\t0.5, -1e-2", (7, [0.5, -0.01])),
    ("+07\t3,.5,2.,-1E-2,+1e+2", (7, [3.0, 0.5, 2.0, -0.01, 100.0])),
    ("-1\t 1 ,\x012\x1f", (-1, [1.0, 2.0])),
    ("7\t1,2,,", (7, [1.0, 2.0])),
    ("7\t1,2\textra\u2028\t", (7, [1.0, 2.0])),
    ("7\t,", (7, [])),
    ("8\t1e-999", (8, [0.0])),
    ("", None),
    ("\t", None),
    ("7", None),
    ("7\t", None),
    ("7\t\t1", None),
    ("7\t ", None),
    ("7 \t1,2", None),
    (" 7\t1,2", None),
    ("x\t1", None),
    ("2147483648\t1", None),
    ("7\t[1,2]", None),
    ("7\t1;2", None),
    ("7\t1,,2", None),
    ("7\t1,2, ", None),
    ("7\t1 2", None),
    ("7\tNaN", None),
    ("7\tInfinity", None),
    ("7\t1e999", None),
    ("7\t1d", None),
    ("7\t0x1p3", None),
    ("7\t.", None),
    ("7\t1e", None),
    ("7\t1\u00a0", None),
]


def write_table(
    data_dir: Path, name: str, rows: list[tuple], file: str | None = None
) -> None:
    """Write ``rows`` as the standard table ``name``, or as one ``file`` in its directory."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    path = data_dir / f"{name}.parquet"
    if file is not None:
        path = path / file
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def tables() -> dict[str, list[tuple]]:
    """Generate the rows of every standard table, keyed by table name."""
    rng = np.random.default_rng(7)
    return {
        "token_lines": _token_lines(rng),
        "embedding_lines": _embedding_lines(rng),
        "token_seqs": _token_seqs(rng),
        "token_vectors": _token_vectors(rng),
        "vector_revisions": _vector_revisions(rng),
        "model_params": _model_params(rng),
        "worker_params": _worker_params(rng),
        "prediction_logs": _prediction_logs(rng),
    }


def _random_vector(rng: np.random.Generator, dim: int = DIM) -> list[float]:
    return rng.normal(0, 0.3, dim).round(4).tolist()


def _invalid_vectors(rng: np.random.Generator, dim: int = DIM) -> list:
    non_finite = [
        [9.0] * (dim - 1) + [value] for value in (None, math.nan, math.inf, -math.inf)
    ]
    return [
        None,
        [],
        _random_vector(rng, dim - 1),
        _random_vector(rng, dim + 1),
        *non_finite,
    ]


def _token_lines(rng: np.random.Generator) -> list[tuple]:
    shards = ["token_2.txt", "token_10.txt", "Token_2.txt", "token_2.txt "]
    shards += ["_x", "é/%2F:\U0001f600", "", "007"]
    valid_seqs = [rng.integers(0, 30, n).tolist() for n in (9, 10, 11, 73, 74, 150)]
    lines = [line for line, _ in TOKEN_LINES] + 2 * [
        str(s).replace(" ", "") for s in valid_seqs
    ]
    rows = [
        (shards[n % len(shards)], (n - 9) * 10**10, line)
        for n, line in enumerate(lines)
    ]
    return [*rows, ("marked", 1, "\ufeff[1,2]"), ("only_empty", 5, "[,]")]


def _embedding_lines(rng: np.random.Generator) -> list[tuple]:
    ids = [*range(0, 25), 3, 3, "+4", "0005", -4, 400, 2**31 - 1]
    valid = [
        f"{token_id}\t" + ",".join(map(str, _random_vector(rng))) for token_id in ids
    ]
    lines = [
        "\ufeff" + valid[1],
        *valid,
        valid[0],
        *(line for line, _ in EMBEDDING_LINES),
    ]
    return [(3 * i, line) for i, line in enumerate(lines)]


def _token_seqs(rng: np.random.Generator) -> list[tuple]:
    regular = [
        rng.integers(-2, 40, n).tolist() for n in (1, 9, 10, 11, 73, 74, 137, 138, 300)
    ]
    edge_cases = [
        None,
        [],
        [None],
        [None] * 12,
        [0, None, 0],
        [5] * 40,
        [2**62, -(2**63), 21, 22, 23],
    ]
    sequences = [*edge_cases, *regular, regular[4], regular[4], [*regular[3], None]]
    ids = [
        -(2**63),
        -5000,
        -1,
        0,
        1,
        2,
        4095,
        4096,
        4097,
        *range(10**12, 10**12 + 9),
        2**63 - 1,
    ]
    shards = [None, "a", "A", "a ", "", "null"]
    before_1970 = datetime(1969, 12, 31, 23, 5, tzinfo=UTC)
    timestamps = [None, NOON, NOON - timedelta(microseconds=1), before_1970]
    rows = [
        (seq_id, shards[n % len(shards)], tokens, timestamps[n % len(timestamps)])
        for n, (seq_id, tokens) in enumerate(zip(ids, sequences, strict=True))
    ]
    return [*rows, (77, "no windows", [], NOON + timedelta(days=1))]


def _token_vectors(rng: np.random.Generator) -> list[tuple]:
    rows = [
        (token, _random_vector(rng))
        for token in [*range(20), 3, 3, -1, 500, 2**62, None]
    ]
    same_prefix = [
        (19, [9.0, 0.0, 1.0] + [0.0] * 47),
        (19, [9.0, -0.0, 2.0] + [0.0] * 47),
    ]
    edge_cases = [(21, [0.0] * DIM), (22, [0.5] * DIM), (23, rows[5][1]), rows[7]]
    invalid = [(t, v) for n, v in enumerate(_invalid_vectors(rng)) for t in (n, 24 + n)]
    return rows + same_prefix + edge_cases + invalid


def _vector_revisions(rng: np.random.Generator) -> list[tuple]:
    next_day = NOON + timedelta(days=1)
    times = {
        1: [NOON, NOON],
        2: [next_day, NOON],
        3: [NOON, None],
        99: [None, None],
        None: [NOON],
    }
    valid = [
        (token, _random_vector(rng), ts)
        for token, ts_list in times.items()
        for ts in ts_list
    ]
    invalid = [(token, v, next_day) for v in _invalid_vectors(rng) for token in (1, 98)]
    rows = [(i - 3, *row) for i, row in enumerate(valid + invalid)]
    return rows + rows[::3]


def _model_params(rng: np.random.Generator) -> list[tuple]:
    rows = []
    for model_id, hidden in ((-1, 3), (5, 6), (2**40, 4)):
        shapes = {
            "W1": (10 * DIM, hidden),
            "b1": (1, hidden),
            "W2": (hidden, DIM),
            "b2": (1, DIM),
        }
        for tensor, shape in shapes.items():
            weights, raw_m, raw_v = rng.normal(0, 0.05, (3, *shape))
            if tensor == "b1":
                weights[0, :2] = -100.0, 1.0
            for row_idx, values in enumerate(zip(weights, raw_m / 50, raw_v**2)):
                rows.append(
                    (
                        model_id,
                        tensor,
                        row_idx,
                        *(v.tolist() for v in values),
                        7 * hidden,
                    )
                )
    return rows[::-1]


def _worker_params(rng: np.random.Generator) -> list[tuple]:
    rows = [
        (
            run,
            round_no,
            worker,
            tensor,
            0,
            1 + 100 * worker,
            _random_vector(rng, 4),
            NOON,
        )
        for run in (1, 2)
        for round_no in (0, 5)
        for worker in range(3)
        for tensor in ("W1", "w1")
    ]
    invalid = _invalid_vectors(rng, 3)
    rows += [(1, 0, 10 + n, "W1", 0, 5, vals, None) for n, vals in enumerate(invalid)]
    rows += [
        (1, 5, 10 + n, "W1", 0, count, [9.0] * 6, NOON)
        for n, count in enumerate((0, None, -3))
    ]
    rows += [
        (3, 0, 0, "b1", 0, 9, [7.0], NOON),
        (3, 0, 1, "b1", 0, 1, [1.0, 2.0], None),
    ]
    rows += [
        (3, 0, 2, "b1", 0, 3, [3.0, 6.0], NOON),
        (4, 0, 0, "b1", 0, 0, [1.0], NOON),
    ]
    return rows + rows[::4]


def _prediction_logs(rng: np.random.Generator) -> list[tuple]:
    entries = [
        (run, epoch, split, example, _random_vector(rng, 3), _random_vector(rng, 3))
        for run, epochs in ((1, (1, 2, 3, 5)), (2, (2, 3)))
        for epoch in epochs
        for split in ("train", "validation", "validation", "Validation", None)
        for example in (None, 1, 2, 3)
    ]
    for invalid_vector in _invalid_vectors(rng, 3):
        entries.append((1, 2, "validation", 1, invalid_vector, [1.0, 2.0, 3.0]))
        entries.append((3, 1, "validation", 1, [1.0, 2.0, 3.0], invalid_vector))
    entries.append((3, 2, "validation", 1, [], []))
    entries.append((3, 3, "train", 1, [1.0], [2.0]))
    entries.append((1, 1, "validation", 9, [-0.0, 0.0], [-2.0, -1.0]))
    entries += [
        (4, e, "validation", n, [0.5, 0.5], [0.0, n]) for e in (1, 2) for n in (1, 2, 3)
    ]
    rows = [(i, *entry, NOON if i % 3 else None) for i, entry in enumerate(entries)]
    return rows + rows[::5]
