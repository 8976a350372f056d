"""Tests that streaming matches batch results regardless of arrival order, restarts or replays."""

import random

import pytest

from tests.support import awkward
from windrow.sources.tables import stream_table
from windrow.streaming.runs import stream_average_parameters, stream_epoch_metrics


def remove_commit(output_dir, batch_id):
    """Delete a batch's commit file to simulate a failure between the write and the commit."""
    [commit_file] = output_dir.glob(f"checkpoints/*/commits/{batch_id}")
    commit_file.unlink()
    commit_file.with_name(f".{batch_id}.crc").unlink(missing_ok=True)


def test_most_duplicates_are_dropped_before_state_store(spark, tmp_path):
    entry = (1, 1, 1, "validation", 1, [1.0, 0.0], [0.0, 0.0], None)
    awkward.write_table(tmp_path, "prediction_logs", [entry] * 30_000)
    logs = stream_table(spark, str(tmp_path), "prediction_logs")
    stream = stream_epoch_metrics(logs, f"{tmp_path}/output")
    assert stream.result().select("n", "validation_loss").collect() == [(1, 0.5)]
    operators = {
        op.operatorName: op for op in stream.query.recentProgress[0].stateOperators
    }
    assert operators["dedupe"].customMetrics["numDroppedDuplicateRows"] < 10


def test_running_stream_replaces_truncated_row_with_longer_row(spark, tmp_path):
    def write_params(worker_id, n_rows, vals):
        row = (1, 0, worker_id, "b1", 0, n_rows, vals, None)
        awkward.write_table(tmp_path, "worker_params", [row], file="_sending")
        table_dir = tmp_path / "worker_params.parquet"
        (table_dir / "_sending").rename(table_dir / f"{worker_id}.parquet")

    def collect_averages():
        stream.query.processAllAvailable()
        return stream.read().select("n_workers", "total_rows", "vals").collect()

    write_params(0, 9, [7.0])
    params = stream_table(spark, str(tmp_path), "worker_params", files_per_batch=1)
    stream = stream_average_parameters(
        params, f"{tmp_path}/output", interval="100 milliseconds"
    )
    try:
        assert collect_averages() == [(1, 9, [7.0])]
        write_params(1, 1, [1.0, 2.0])
        write_params(2, 3, [3.0, 6.0])
        assert collect_averages() == [(2, 4, [2.5, 5.0])]
        operators = {
            op.operatorName: op for op in stream.query.lastProgress.stateOperators
        }
        assert (
            operators["stateStoreSave"].numRowsTotal == 2
        ), "one row per place and width"
    finally:
        stream.query.stop()
