"""Pack many small records into a few rows to reduce shuffle overhead.

A hash and a count take twelve bytes, far less than Spark's per-row overhead. Each task therefore
packs its records into one row (a packet) per bucket, with a binary column for each field.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from windrow.llm.words import string_bytes


def assign_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map uniform 64-bit hashes to bucket ids that are non-decreasing in the hash value."""
    return ((hashes >> 32) * n_buckets >> 32).astype(np.min_scalar_type(n_buckets))


def pack_by_bucket(buckets: np.ndarray, **fields: np.ndarray) -> pa.Table:
    """Pack records into one row per non-empty ``bucket``, preserving their order within it."""
    order = np.argsort(buckets, kind="stable")
    sorted_buckets = buckets[order].astype(np.int64)
    starts = np.flatnonzero(np.diff(sorted_buckets, prepend=-1))
    lengths = np.diff(starts, append=len(sorted_buckets))
    packed = {
        name: to_binary(values[order], lengths) for name, values in fields.items()
    }
    return pa.table({"bucket": sorted_buckets[starts], **packed})


def to_binary(records: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split ``records`` into consecutive runs of the given lengths, one binary value per run."""
    record_bytes = records.nbytes // max(1, len(records))
    offsets = np.concatenate([[0], np.cumsum(lengths) * record_bytes]).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.ascontiguousarray(records).ravel()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def unpack(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decode a binary column into a flat array of ``dtype``, in row order."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return np.require(string_bytes(column).view(dtype), requirements=["ALIGNED"])
