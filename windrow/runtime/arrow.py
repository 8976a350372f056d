"""Conversions between Arrow, NumPy and small DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert a column of vectors of length ``dim`` to a matrix with one row per vector."""
    return np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), dim)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split flat ``values`` into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of ``matrix`` to a column of vectors."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def to_packed(matrix: np.ndarray) -> pa.BinaryArray:
    """Serialize each row of ``matrix`` as little-endian float64 bytes."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * 8 * matrix.shape[1]
    buffers = map(pa.py_buffer, (offsets, np.ascontiguousarray(matrix, "<f8")))
    return pa.Array.from_buffers(pa.binary(), len(matrix), [None, *buffers])


def from_packed(packed: pa.Array) -> pa.Array:
    """Deserialize little-endian float64 bytes into a column of vectors."""
    values = np.frombuffer(b"".join(packed.to_pylist()), "<f8")
    return to_list_array(values, np.asarray(pc.binary_length(packed)) // 8)


def to_task_schema(schema: str) -> StructType:
    """Build a task output schema with non-nullable vector elements, which Spark copies faster."""
    vector_type = ArrayType(DoubleType())
    non_null_type = ArrayType(DoubleType(), containsNull=False)
    fields = StructType.fromDDL(schema)
    return StructType(
        [
            StructField(f.name, non_null_type) if f.dataType == vector_type else f
            for f in fields
        ]
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from in-memory rows, ignoring fields not in ``schema``."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    )
