"""Test that upserts are idempotent and that an interrupted upsert leaves the table unchanged."""

import pytest
from pyspark.sql.functions import col, lit, pmod

from tests.support.compare import assert_same_rows, run_sql
from windrow.plans.lookups_sql import UPSERT_LOOKUP
from windrow.runtime import files
from windrow.sinks.keyed import KeyedTable, keep_max_per_key
from windrow.sinks.lookup_table import LookupTable
from windrow.sources.tables import DIM, read_table


def open_table(spark, path, max_changes=1):
    merge = keep_max_per_key(["key"], col("version"))
    return KeyedTable(spark, str(path), "key bigint, version int", merge, max_changes)


def rows(spark, version, n_keys=2):
    return spark.range(n_keys).selectExpr("id AS key", f"{version} AS version")


@pytest.mark.parametrize("max_changes", [0, 5])
def test_uncommitted_upsert_is_not_visible(spark, tmp_path, monkeypatch, max_changes):
    open_table(spark, tmp_path, max_changes).upsert(rows(spark, 1))

    def simulate_crash(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_bytes", simulate_crash)
        open_table(spark, tmp_path, max_changes).upsert(rows(spark, 9))

    table = open_table(spark, tmp_path, max_changes)
    assert sorted(table.read().collect()) == [(0, 1), (1, 1)]
    table.upsert(rows(spark, 2, n_keys=1))
    assert sorted(table.read().collect()) == [(0, 2), (1, 1)]


def test_writer_removes_only_its_own_stale_versions(spark, tmp_path):
    open_table(spark, tmp_path).upsert(rows(spark, 0, n_keys=3))
    table = open_table(spark, tmp_path)
    for version in (1, 2, 6, 3, 4, 5):
        table.upsert(rows(spark, version))
    assert sorted(table.read().collect()) == [(0, 6), (1, 6), (2, 0)]
    assert [int(path.name.split("-")[0]) for path in sorted(tmp_path.iterdir())] == [
        0,
        4,
        5,
        6,
    ]


def test_handles_out_of_order_and_replayed_revision_batches(
    spark, awkward_dir, tmp_path
):
    revisions_df = read_table(spark, awkward_dir, "vector_revisions")
    table = LookupTable(spark, str(tmp_path), DIM)
    table.seed(read_table(spark, awkward_dir, "token_vectors"))
    for remainder in (2, 0, 1, 0):
        table.revise(revisions_df.filter(pmod("revision_id", lit(3)) == remainder))
    assert_same_rows(
        table.read().drop("revised_at"), run_sql(UPSERT_LOOKUP, awkward_dir)
    )
    reason_counts = dict(table.quarantine.read().groupBy("reason").count().collect())
    assert reason_counts == {"no_token_id": 1, "wrong_width": 8, "not_finite": 8}
