"""Intermediate storage: scratch directories that survive executor loss, and scoped caching."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from windrow.runtime import files

SHARED_DIR_KEY = "spark.checkpoint.dir"


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(SHARED_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(f"set {SHARED_DIR_KEY} to a folder that all executors share")
    temp_dir = tempfile.mkdtemp(prefix="windrow-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


class ScratchDir:
    """A unique temporary directory in the shared directory, or a hidden one in ``parent_dir``.

    It is deleted at the end of a ``with`` block, or otherwise when the application exits.
    """

    def __init__(self, spark: SparkSession, parent_dir: str | None = None) -> None:
        name = f"windrow-{uuid.uuid4().hex}"
        self.path = (
            f"{parent_dir}/_{name}" if parent_dir else f"{get_shared_dir(spark)}/{name}"
        )
        self._file_system, self._location = files.resolve(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def new_path(self) -> str:
        """Return an unused path inside this directory."""
        return f"{self.path}/{uuid.uuid4().hex}"

    def pin(self, frame: DataFrame) -> DataFrame:
        """Materialize ``frame`` as Parquet and read it back, truncating its lineage."""
        path = self.new_path()
        frame.write.parquet(path)
        return frame.sparkSession.read.schema(frame.schema).parquet(path)

    def pin_bucketed(
        self, frame: DataFrame, keys: Sequence[str], n_tasks: int, **options: object
    ) -> DataFrame:
        """Like `pin`, but bucketed so joins and aggregations on ``keys`` do not shuffle these rows.

        Bucketing requires a table. Its catalog entry can be dropped once the table is loaded.
        """
        spark = frame.sparkSession
        table_name = f"windrow_{uuid.uuid4().hex}"
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        writer = frame.write.bucketBy(min(max(1, n_tasks), max_buckets), *keys)
        writer.saveAsTable(
            table_name, format="parquet", path=self.new_path(), **options
        )
        try:
            return spark.table(table_name)
        finally:
            spark.sql(f"DROP TABLE {table_name}")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


def resolve_dir_or_scratch(spark: SparkSession, directory: str | None) -> str:
    """Return ``directory`` if given, otherwise a scratch directory deleted on application exit."""
    return directory or ScratchDir(spark).path


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of a ``with`` block; lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
