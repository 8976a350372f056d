"""Tables maintained by streaming queries.

On restart, Spark replays the unfinished micro-batch with the same batch ID. All batch handlers
are idempotent, so no row is lost or counted twice. No job sets a watermark, so late data is
never dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from windrow.runtime import files
from windrow.runtime.arrow import create_local_dataframe
from windrow.runtime.scratch import is_local
from windrow.sinks.tables import PARQUET, FileFormat, write_table

CHECKPOINTS = "checkpoints"
# Without a watermark, state outgrows the heap. Keep it in RocksDB and checkpoint only the changes.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamingTable:
    """A running ``query`` and a function that reads the current contents of its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.read()


class AppendTable:
    """A table partitioned by batch ID, so a replayed micro-batch overwrites its own partition."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        file_format: FileFormat = PARQUET,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._format = file_format

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to its partition."""
        write_table(batch_df, self._path, f"batch_id={batch_id}", self._format)

    def read(self) -> DataFrame:
        """Read the rows of all micro-batches written so far."""
        if not files.exists(self._spark, self._path):
            return create_local_dataframe(self._spark, [], self._schema)
        return self._format.read(self._spark, self._path, self._schema).drop("batch_id")


def start_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    table_name: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows to ``process_batch``.

    Checkpoints go to ``<output_dir>/checkpoints/<table_name>``, so multiple streams can share an
    output directory. With a trigger ``interval`` such as "1 minute", the query runs until stopped;
    otherwise it processes all available data and terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _apply_stream_defaults(stream_df.sparkSession):
        return (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .trigger(**trigger)
            .start(checkpointLocation=f"{output_dir}/{CHECKPOINTS}/{table_name}")
        )


@contextmanager
def _apply_stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily set defaults for unset config keys, so a query inherits them when it starts."""
    defaults = dict(_ROCKSDB_STATE_CONFIG)
    if is_local(spark):
        # Stateful stages are never coalesced, and 200 state stores overload a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
