"""A Parquet table that supports upserts and stays readable if a write is interrupted."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct

from windrow.runtime import files
from windrow.runtime.arrow import create_local_dataframe

_VERSION_PATTERN = re.compile(r"(\d+)-(snapshot|changes)")
_COMMIT_MARKER = "_COMMITTED"

MergeFn = Callable[[DataFrame], DataFrame]


def keep_max_per_key(keys: Sequence[str], order_by: Column) -> MergeFn:
    """Return a merge function that keeps the row with the highest ``order_by`` value per key."""

    def merge(df: DataFrame) -> DataFrame:
        values = struct(*df.drop(*keys).columns)
        deduplicated_df = df.groupBy(*keys).agg(
            max_by(values, order_by).alias("winner")
        )
        return deduplicated_df.select(*keys, "winner.*")

    return merge


class KeyedTable:
    """A directory of numbered versions, each a full snapshot or a set of incremental changes.

    A version is visible once its commit marker is written. ``merge_fn`` reduces rows to one per
    key and must be insensitive to row order and duplicates, which makes upserts idempotent. Most
    upserts write only their changes. After ``max_changes`` of those, the table is compacted into
    a snapshot to bound read cost. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge_fn: MergeFn,
        max_changes: int = 16,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._merge = merge_fn
        self._max_changes = max_changes
        self._written: set[str] = set()

    def read(self) -> DataFrame:
        """Read the table as of the last committed upsert."""
        active_versions = self._current(self._versions())
        df = self._scan(active_versions)
        return self._merge(df).select(df.columns) if len(active_versions) > 1 else df

    def upsert(self, changes_df: DataFrame) -> None:
        """Merge ``changes_df`` into the table."""
        versions = self._versions()
        active_versions = self._current(versions)
        next_version = (
            int(_VERSION_PATTERN.fullmatch(versions[-1])[1]) + 1 if versions else 0
        )
        if 0 < len(active_versions) <= self._max_changes:
            self._commit(f"{next_version:010d}-changes", changes_df)
        else:
            self._commit(
                f"{next_version:010d}-snapshot",
                self._scan(active_versions).unionByName(changes_df),
            )
            self._retire(set(versions) - set(active_versions))

    def _versions(self) -> list[str]:
        return list(
            filter(
                _VERSION_PATTERN.fullmatch, files.list_names(self._spark, self._path)
            )
        )

    def _current(self, versions: list[str]) -> list[str]:
        """Return the latest committed snapshot and all change sets committed after it."""
        active_versions = []
        for version in reversed(versions):
            if files.exists(self._spark, f"{self._path}/{version}/{_COMMIT_MARKER}"):
                active_versions.append(version)
                if version.endswith("snapshot"):
                    break
        return active_versions

    def _scan(self, versions: list[str]) -> DataFrame:
        if not versions:
            return create_local_dataframe(self._spark, [], self._schema)
        paths = (f"{self._path}/{version}" for version in versions)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _commit(self, version: str, df: DataFrame) -> None:
        self._merge(df).write.parquet(f"{self._path}/{version}")
        self._written.add(version)
        files.write_bytes(self._spark, f"{self._path}/{version}/{_COMMIT_MARKER}", b"")

    def _retire(self, expired_versions: set[str]) -> None:
        """Delete versions older than the previous snapshot, but only those this instance wrote."""
        for version in expired_versions & self._written:
            file_system, hadoop_path = files.resolve(
                self._spark, f"{self._path}/{version}"
            )
            file_system.delete(hadoop_path, True)
        self._written -= expired_versions
