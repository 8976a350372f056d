"""Tests that materialized examples are stored compactly and losslessly, using synthetic corpora."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from tests.test_jobs import write_input
from windrow.functions.encoding import slot_encodings
from windrow.jobs.export import export_examples_from_files, load_examples
from windrow.operators import batches
from windrow.plans.inputs import read_examples
from windrow.runtime.arrow import to_matrix
from windrow.settings import WindowSettings
from windrow.sinks import tables

VECTORS = np.random.default_rng(1).normal(size=(200, 50))
TOKENS = np.random.default_rng(2).integers(0, len(VECTORS), size=(100, 109))
N_EXAMPLES = 100 * 100
UNCOMPRESSED_BYTES = N_EXAMPLES * 550 * 8
TOKEN_LINES = [",".join(map(str, tokens)) for tokens in TOKENS]
EMBEDDING_LINES = [
    f"{n}\t" + ",".join(map(str, vector)) for n, vector in enumerate(VECTORS)
]


def total_file_bytes(directory, extension):
    return sum(path.stat().st_size for path in directory.rglob(f"*.{extension}"))


def assert_examples_complete(df, sequence_key):
    table = df.toArrow().sort_by([(sequence_key, "ascending"), ("start", "ascending")])
    windows = np.lib.stride_tricks.sliding_window_view(TOKENS, 10, axis=1).reshape(
        -1, 10
    )
    features = VECTORS[windows] + slot_encodings(50, WindowSettings())
    assert np.array_equal(
        to_matrix(table["features"], 500), features.reshape(N_EXAMPLES, 500)
    )
    assert np.array_equal(to_matrix(table["label"], 50), VECTORS[windows[:, -1]])


@pytest.mark.parametrize(
    ("heap", "block"), [(2**26, 2**20), (2**29, 2**22), (2**34, 8_387_584)]
)
def test_compression_block_size_scales_with_task_heap(spark, monkeypatch, heap, block):
    monkeypatch.setattr(tables, "heap_per_task", lambda _: heap)
    assert tables.get_feature_orc_format(spark).options["orc.compress.size"] == block


def test_coalescing_preserves_spans_and_bounds_batch_size(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(batches, "GATHERED_BYTES", 4000)
    monkeypatch.setattr(batches, "SPANS_PER_SLICE", 2)
    spans = read_examples(spark, small_dir).spans.toArrow()
    coalesced = list(batches.coalesce_span_batches(iter(spans.to_batches())))
    assert [
        row for batch in coalesced for row in batch.to_pylist()
    ] == spans.to_pylist()
    assert len(coalesced) > 2 and all(
        3500 < batch.nbytes < 6000 for batch in coalesced[:-1]
    )


def test_export_compresses_repeated_vectors(spark, tmp_path):
    input_dir = write_input(tmp_path / "input", {"shard": TOKEN_LINES}, EMBEDDING_LINES)
    assert_examples_complete(
        export_examples_from_files(spark, input_dir, f"{tmp_path}/output"), "seq_id"
    )
    assert (
        0
        < total_file_bytes(tmp_path / "output/examples", "parquet")
        < 0.3 * UNCOMPRESSED_BYTES
    )


def test_export_deduplicates_vectors_across_distant_rows(spark, tmp_path):
    tokens = np.random.default_rng(3).integers(0, len(VECTORS), size=(1000, 109))
    lines = [",".join(map(str, sequence)) for sequence in tokens]
    input_dir = write_input(tmp_path / "input", {"shard": lines}, EMBEDDING_LINES)
    assert (
        export_examples_from_files(spark, input_dir, f"{tmp_path}/output").count()
        == 10 * N_EXAMPLES
    )
    assert (
        total_file_bytes(tmp_path / "output/examples", "*")
        < 0.03 * 10 * UNCOMPRESSED_BYTES
    )


@pytest.mark.parametrize("store", [tables.LARGEST_VECTOR_STORE, 2**16])
def test_exported_rows_contain_all_features(spark, tmp_path, monkeypatch, store):
    monkeypatch.setattr(tables, "LARGEST_VECTOR_STORE", store)
    input_dir = write_input(tmp_path / "input", {"shard": TOKEN_LINES}, EMBEDDING_LINES)
    exported = export_examples_from_files(spark, input_dir, f"{tmp_path}/output")
    loaded = load_examples(spark, f"{tmp_path}/output")
    assert loaded.dtypes == exported.dtypes
    assert_examples_complete(loaded, "seq_id")
    table = pq.read_table(tmp_path / "output/examples", filters=[("start", "=", 0)])
    for slot, encoding in enumerate(slot_encodings(50, WindowSettings())):
        actual = [
            np.frombuffer(packed, "<f8")
            for packed in table[f"features_{slot}"].to_pylist()
        ]
        assert np.array_equal(
            actual, VECTORS[TOKENS[table["seq_id"].to_numpy(), slot]] + encoding
        )
