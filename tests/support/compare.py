"""Helpers for comparing a DataFrame with a DuckDB query result, ignoring row order."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from windrow.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the standard tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, comparing floats with a tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        _assert_same_values(name, actual[name], expected[name])


def _assert_same_values(
    name: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"nulls of {name}"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(pc.list_value_length(expected)), name
        _assert_same_values(name, pc.list_flatten(actual), pc.list_flatten(expected))
        return
    assert actual.type == expected.type, name
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual, expected, rtol=1e-9, atol=1e-11, err_msg=name
        )
    else:
        assert actual.equals(expected), name


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    exact_keys, float_keys = [], []
    for column in table.columns:
        if pa.types.is_list(column.type):
            float_keys.append(_list_checksums(column))
        elif pa.types.is_floating(column.type):
            float_keys.append(column)
        else:
            exact_keys.append(column)
    keys = pa.table({str(i): key for i, key in enumerate(exact_keys + float_keys)})
    return table.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )


def _list_checksums(lists: pa.ChunkedArray) -> pa.Array:
    values = np.nan_to_num(
        np.asarray(pc.list_flatten(lists), dtype=float), posinf=1, neginf=2
    )
    lengths = np.asarray(pc.list_value_length(lists).fill_null(0))
    row_idx = np.repeat(np.arange(len(lists)), lengths)
    pos = np.arange(len(values)) - (np.cumsum(lengths) - lengths)[row_idx]
    return pa.array(
        np.bincount(row_idx, (values + 1) * np.sqrt(pos + 2), minlength=len(lists))
    )
