"""Deterministic random values hashed from row keys, independent of partitioning and retries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64


def seeded_uniform(keys: Sequence[Column | str], seed: int, salt: str) -> Column:
    """Return a uniform value in [0, 1). Different seeds or salts give independent values."""
    return shiftrightunsigned(xxhash64(lit(f"{salt}:{seed}"), *keys), 11) / 2.0**53
