"""Token embedding lookup.

A lookup that fits the broadcast budget is broadcast in full, so the corpus is never shuffled.
For a larger one, only the *head* is broadcast: the K most frequent tokens in the corpus. They
cover most occurrences, and no token in the remaining *tail* can account for more than 1/K of all
occurrences, so the shuffle join for the tail has no hot key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    struct,
)

from windrow.functions.vectors import is_valid_vector, zeros
from windrow.operators.batches import Vocabulary
from windrow.runtime.arrow import to_matrix
from windrow.runtime.broadcast import (
    BroadcastObject,
    collect_if_small,
    get_max_broadcast_rows,
)
from windrow.runtime.scratch import ScratchDir


def filter_valid_vectors(vectors: DataFrame, dim: int) -> DataFrame:
    """Return rows with a non-null ``token_id`` and an ``embedding`` of ``dim`` finite values."""
    return vectors.filter(
        col("token_id").isNotNull() & is_valid_vector("embedding", dim)
    )


def dedupe_lookup(vectors: DataFrame, dim: int) -> DataFrame:
    """Keep one valid vector per token, taking the maximum so that row order does not matter."""
    max_embedding = F.max("embedding").alias("embedding")
    return filter_valid_vectors(vectors, dim).groupBy("token_id").agg(max_embedding)


@dataclass(frozen=True)
class LookupTail:
    """The part of a large lookup served by a shuffle join: all tokens not in ``head_ids``."""

    head_ids: DataFrame
    table: DataFrame

    def vectors_for(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return one ``vector`` row per value of ``keys`` and distinct tail token in ``tokens``."""
        tokens = df.select(*keys, explode("tokens").alias("token_id")).dropna(
            subset="token_id"
        )
        tail_tokens = tokens.join(broadcast(self.head_ids), "token_id", "left_anti")
        matched = (
            tail_tokens.repartition("token_id").distinct().join(self.table, "token_id")
        )
        return matched.select(*keys, struct("token_id", "embedding").alias("vector"))


@dataclass(frozen=True)
class Lookup:
    """A table with one valid ``embedding`` of ``dim`` components per ``token_id``.

    Setting ``n_tokens`` avoids collecting vectors only to find they exceed the broadcast budget.
    """

    table: DataFrame
    dim: int
    n_tokens: int | None = None

    @classmethod
    def from_vectors(cls, vectors: DataFrame, dim: int) -> Lookup:
        """Build a lookup from the valid rows of ``vectors``, deduplicated by ``token_id``."""
        return cls(dedupe_lookup(vectors, dim), dim)

    def pinned(self, scratch: ScratchDir) -> Lookup:
        """Materialize the lookup, which is read repeatedly if it exceeds the broadcast budget."""
        table = scratch.pin(self.table)
        return Lookup(table, self.dim, table.count())

    @property
    def _capacity(self) -> int:
        return get_max_broadcast_rows(self.table.sparkSession, 1 + self.dim)

    @cached_property
    def whole(self) -> pa.Table | None:
        """The table collected to the driver, or None if it exceeds the broadcast budget."""
        if self.n_tokens is not None and self.n_tokens > self._capacity:
            return None
        return collect_if_small(self.table, self._capacity)

    def is_empty(self) -> bool:
        """Return whether the lookup contains no vectors."""
        return self.whole is not None and self.whole.num_rows == 0

    def head_and_tail(
        self, df: DataFrame
    ) -> tuple[BroadcastObject[Vocabulary], LookupTail | None]:
        """Return the broadcast head and any tail for the bounded ``tokens`` arrays in ``df``."""
        if self.whole is not None:
            return self._shared_whole, None
        tokens = df.select(explode(array_distinct("tokens")).alias("token_id"))
        head = _fetch_most_frequent_tokens(tokens, self.table, self._capacity)
        head_ids = df.sparkSession.createDataFrame(head.select(["token_id"]))
        return self._share(head.drop_null()), LookupTail(head_ids, self.table)

    @cached_property
    def _shared_whole(self) -> BroadcastObject[Vocabulary]:
        return self._share(self.whole)

    def _share(self, vectors: pa.Table) -> BroadcastObject[Vocabulary]:
        ids = vectors["token_id"].to_numpy()
        matrix = to_matrix(vectors["embedding"], self.dim)
        return BroadcastObject(self.table.sparkSession, Vocabulary.of(ids, matrix))


def _fetch_most_frequent_tokens(
    df: DataFrame, table: DataFrame, limit: int
) -> pa.Table:
    """Collect the ``limit`` most frequent tokens in ``df``. Unknown tokens have null values."""
    top_tokens = (
        df.filter(col("token_id").isNotNull())
        .groupBy("token_id")
        .count()
        .orderBy(desc("count"), "token_id")
        .limit(limit)
    )
    return top_tokens.select("token_id").join(table, "token_id", "left").toArrow()


def join_by_token(df: DataFrame, table: DataFrame, width: int) -> DataFrame:
    """Left-join ``df`` to ``table``, which has one row of ``width`` numbers per ``token_id``."""
    spark = df.sparkSession
    max_broadcast_rows = get_max_broadcast_rows(spark, 1 + width)
    output_cols = [*df.columns, *table.drop("token_id").columns]
    collected = collect_if_small(table, max_broadcast_rows)
    if collected is not None:
        joined = df.join(
            broadcast(spark.createDataFrame(collected)), "token_id", "left"
        )
        return joined.select(output_cols)
    head = spark.createDataFrame(
        _fetch_most_frequent_tokens(df, table, max_broadcast_rows)
    )
    head_joined = df.join(
        broadcast(head.withColumn("_in_head", lit(True))), "token_id", "left"
    )
    is_resolved = col("_in_head").isNotNull() | col("token_id").isNull()
    tail_joined = (
        head_joined.filter(~is_resolved)
        .select(df.columns)
        .join(table, "token_id", "left")
    )
    return head_joined.filter(is_resolved).select(output_cols).unionByName(tail_joined)


def lookup_embeddings(df: DataFrame, lookup: Lookup) -> DataFrame:
    """Add ``known`` and ``embedding`` for each ``token_id``. Unknown tokens get a zero vector."""
    return join_by_token(df, lookup.table, lookup.dim).select(
        *df.columns,
        col("embedding").isNotNull().alias("known"),
        coalesce("embedding", zeros(lookup.dim)).alias("embedding"),
    )


def mark_known(df: DataFrame, lookup: Lookup) -> DataFrame:
    """Add only the ``known`` flag. Omitting the vectors lets a much larger lookup be broadcast."""
    known_ids = lookup.table.select("token_id", lit(True).alias("known"))
    return join_by_token(df, known_ids, 1).withColumn("known", col("known").isNotNull())
