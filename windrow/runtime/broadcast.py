"""Helpers for broadcasting small data to executors, subject to a size limit."""

from __future__ import annotations

import pickle
from typing import Generic, Self, TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

BROADCAST_BUDGET_KEY = "spark.windrow.broadcastBytes"
DEFAULT_BROADCAST_BUDGET_BYTES = 64 * 2**20

T = TypeVar("T")


def get_broadcast_budget(spark: SparkSession) -> int:
    """Return the size limit for a single broadcast, in bytes."""
    return int(
        spark.conf.get(BROADCAST_BUDGET_KEY, str(DEFAULT_BROADCAST_BUDGET_BYTES))
    )


def get_max_broadcast_rows(spark: SparkSession, values_per_row: int) -> int:
    """Return how many rows of 8-byte values fit in the broadcast budget (at least 1)."""
    return max(1, get_broadcast_budget(spark) // (8 * values_per_row))


def collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``df`` as an Arrow table, or return None if it has more than ``max_rows`` rows.

    Requesting one extra row checks the size and fetches the data in a single action.
    """
    table = df.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def prepare_join_side(spark: SparkSession, table: pa.Table) -> DataFrame:
    """Convert ``table`` to a DataFrame, adding a broadcast join hint if it fits the budget."""
    df = spark.createDataFrame(table)
    return broadcast(df) if table.nbytes <= get_broadcast_budget(spark) else df


class BroadcastObject(Generic[T]):
    """A broadcast Python object, destroyed on exit when used as a context manager.

    Unlike a plain broadcast variable, it also serializes the classes the object depends on. It is
    intended for objects that cannot be partitioned, such as models, and rejects any that far
    exceed the budget. Read-only arrays are stored once per Python process for zero-copy access
    by tasks.
    """

    def __init__(self, spark: SparkSession, value: T) -> None:
        buffers: list[bytes] = []

        def collect_readonly_buffer(buffer: pickle.PickleBuffer) -> bool:
            if (view := buffer.raw()).readonly:
                buffers.append(view.tobytes())
            return not view.readonly

        payload = cloudpickle.dumps(
            value, protocol=5, buffer_callback=collect_readonly_buffer
        )
        size_bytes = len(payload) + sum(map(len, buffers))
        if size_bytes > 2 * max(
            get_broadcast_budget(spark), DEFAULT_BROADCAST_BUDGET_BYTES
        ):
            raise ValueError(
                f"{size_bytes} bytes are too many to broadcast; see {BROADCAST_BUDGET_KEY}"
            )
        self._broadcast = spark.sparkContext.broadcast((payload, buffers))
        self._value: T | None = None

    def __getstate__(self) -> dict[str, object]:
        return {"_broadcast": self._broadcast, "_value": None}

    @property
    def value(self) -> T:
        """The broadcast object for use inside a task, deserialized on first access."""
        if self._value is None:
            payload, buffers = self._broadcast.value
            self._value = pickle.loads(payload, buffers=buffers)
        return self._value

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._broadcast.destroy()
