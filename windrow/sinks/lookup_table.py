"""A persisted lookup table that stores the latest embedding for each token."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, when

from windrow.functions.vectors import is_finite, array_length
from windrow.operators.lookup import dedupe_lookup
from windrow.runtime.scratch import cached
from windrow.sinks.keyed import KeyedTable
from windrow.sinks.tables import QUARANTINE

LOOKUP = "lookup"
REVISIONS = "revisions"
_REVISION_COLUMNS = ("token_id", "embedding", "revision_id", "revised_at")
_SCHEMA = (
    "token_id bigint, embedding array<double>, revision_id bigint, revised_at timestamp"
)


class LookupTable:
    """Manages the ``lookup`` and ``quarantine/revisions`` tables in an output directory.

    For each token, the revision with the latest ``revised_at`` is kept. Null timestamps sort
    earliest, and ties are broken by the highest ``revision_id``. Revisions can therefore arrive
    late, be duplicated, or be split across any number of batches.
    """

    def __init__(self, spark: SparkSession, output_dir: str, dim: int) -> None:
        self._dim = dim
        self._vectors = KeyedTable(
            spark,
            f"{output_dir}/{LOOKUP}",
            f"{_SCHEMA}, seeded boolean",
            _get_latest_per_token,
        )
        self.quarantine = KeyedTable(
            spark,
            f"{output_dir}/{QUARANTINE}/{REVISIONS}",
            f"{_SCHEMA}, reason string",
            lambda revisions: revisions.dropDuplicates(["revision_id"]),
        )

    def seed(self, vectors: DataFrame) -> None:
        """Upsert the initial embeddings, which are treated as older than any revision."""
        self._vectors.upsert(
            dedupe_lookup(vectors, self._dim).select(
                "*",
                lit(None).cast("bigint").alias("revision_id"),
                lit(None).cast("timestamp").alias("revised_at"),
                lit(True).alias("seeded"),
            )
        )

    def revise(self, revisions: DataFrame) -> None:
        """Upsert valid revisions and quarantine invalid ones with a ``reason``."""
        reason = (
            when(col("token_id").isNull(), "no_token_id")
            .when(array_length("embedding") != self._dim, "wrong_width")
            .when(~is_finite("embedding"), "not_finite")
        )
        with cached(
            revisions.select(*_REVISION_COLUMNS, reason.alias("reason"))
        ) as checked_df:
            self.quarantine.upsert(checked_df.filter(col("reason").isNotNull()))
            valid_df = checked_df.filter(col("reason").isNull())
            self._vectors.upsert(
                valid_df.select(*_REVISION_COLUMNS, lit(False).alias("seeded"))
            )

    def read(self) -> DataFrame:
        """Return one row per token, with ``action`` set to "kept", "updated" or "inserted"."""
        action = (
            when(col("revision_id").isNull(), "kept")
            .when(col("seeded"), "updated")
            .otherwise("inserted")
        )
        return self._vectors.read().select(*_REVISION_COLUMNS, action.alias("action"))


def _get_latest_per_token(rows: DataFrame) -> DataFrame:
    latest_revision = F.max(struct("revised_at", "revision_id", "embedding")).alias(
        "newest"
    )
    latest_df = rows.groupBy("token_id").agg(
        latest_revision, bool_or("seeded").alias("seeded")
    )
    return latest_df.select("token_id", "newest.*", "seeded")
