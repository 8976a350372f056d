"""Decode predicted vectors to tokens by exact nearest-neighbor search over the lookup table."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
)
from pyspark.sql.types import StructType

from windrow.model.inference import apply_models, predict, broadcast_model
from windrow.model.network import ModelState
from windrow.operators.batches import ExampleBatch
from windrow.operators.examples import Columns, Examples
from windrow.operators.lookup import Lookup
from windrow.runtime.arrow import to_list_array, to_matrix
from windrow.runtime.broadcast import (
    BroadcastObject,
    collect_if_small,
    get_max_broadcast_rows,
)
from windrow.runtime.scratch import ScratchDir

# Distances within this tolerance of the minimum are ties, broken by the smallest token id.
TIE_TOLERANCE = 1e-9
SCORES_PER_PRODUCT = 2**18
EXAMPLES_PER_SEARCH = 2**17
NEIGHBOR_FIELDS = (
    "label_token bigint, near array<struct<token_id: bigint, distance: double>>"
)

# Parallel arrays with one entry per match: query index, token id and distance.
Matches = tuple[np.ndarray, np.ndarray, np.ndarray]
_NO_MATCHES = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)


class Candidates:
    """A bounded set of candidate tokens for nearest-neighbor search on an executor."""

    def __init__(self, table: pa.Table, dim: int) -> None:
        self._ids = table["token_id"].to_numpy()
        self._vectors = to_matrix(table["embedding"], dim)
        half_squared_norms = np.square(self._vectors).sum(axis=1) / 2
        self._scorers = np.vstack([self._vectors.T, -half_squared_norms]).astype(
            np.float32
        )

    def near(
        self, queries: np.ndarray, prior_matches: Matches = _NO_MATCHES
    ) -> Matches:
        """Find each query's nearest tokens among the candidates and ``prior_matches``, with ties."""
        chunk_size = max(16, SCORES_PER_PRODUCT // max(1, len(self._ids)))
        matches = [prior_matches]
        for start in range(0, len(queries), chunk_size):
            query_idx, candidate_idx = self._shortlist(
                queries[start : start + chunk_size]
            )
            distances = np.linalg.norm(
                queries[start + query_idx] - self._vectors[candidate_idx], axis=1
            )
            matches.append((start + query_idx, self._ids[candidate_idx], distances))
        query_idx, token_ids, distances = map(np.concatenate, zip(*matches))
        min_distances = np.full(len(queries), np.inf)
        np.minimum.at(min_distances, query_idx, distances)
        is_nearest = distances <= min_distances[query_idx] + TIE_TOLERANCE
        return query_idx[is_nearest], token_ids[is_nearest], distances[is_nearest]

    def _shortlist(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, candidate) index pairs left after pruning with a fast matrix product.

        The nearest candidate c to a query q has the highest score ``q @ c - c @ c / 2``. Others
        are pruned only if their gap to that score exceeds the tie tolerance plus rounding error.
        """
        augmented = np.column_stack([queries, np.ones(len(queries))]).astype(np.float32)
        scores = augmented @ self._scorers
        max_scores = scores.max(axis=1, initial=-np.inf).astype(float)
        squared_norms = np.square(queries).sum(axis=1)
        scale = squared_norms + np.abs(squared_norms - 2 * max_scores)
        rounding_error = 8 * (queries.shape[1] + 3) * np.finfo(np.float32).eps
        threshold = max_scores - rounding_error * scale - TIE_TOLERANCE * (1 + scale)
        is_pruned = scores < threshold.astype(np.float32)[:, None]
        return np.divmod(np.flatnonzero(~is_pruned), max(1, len(self._ids)))


def reconstruct_tokens(
    examples: Examples,
    model: ModelState,
    lookup: Lookup,
    keys: Sequence[str] = ("seq_id",),
) -> DataFrame:
    """Return the token nearest to each example's prediction, and whether it matches the label.

    Every token in the lookup is a candidate. A lookup that exceeds the broadcast budget is scanned
    in batches against bounded groups of predictions, keeping the best matches so far.
    """
    spark = examples.spans.sparkSession
    embeddings_df = lookup.table.groupBy("embedding").agg(
        F.min("token_id").alias("token_id")
    )
    local_embeddings = collect_if_small(
        embeddings_df, get_max_broadcast_rows(spark, 2 + 2 * lookup.dim)
    )
    if local_embeddings is None:
        predictions = ScratchDir(spark).pin(
            predict(examples, model, ["prediction", "token_id"], keys)
        )
        return _select_nearest_token(
            _search_in_groups(predictions, embeddings_df, lookup.dim), keys
        )

    model_bc = broadcast_model(examples, model)
    candidates_bc = BroadcastObject(spark, Candidates(local_embeddings, lookup.dim))

    def find_neighbors(batch: ExampleBatch) -> Columns:
        [scored] = apply_models([model_bc.value], batch)
        neighbors = _group_matches_by_point(
            candidates_bc.value.near(scored.predictions), len(batch)
        )
        return {"label_token": batch.label_tokens(), "near": neighbors}

    return _select_nearest_token(
        examples.map(find_neighbors, NEIGHBOR_FIELDS, keys), keys
    )


def _search_in_groups(predictions: DataFrame, tokens: DataFrame, dim: int) -> DataFrame:
    """Find neighbors for one group of predictions per task, scanning all tokens in Arrow batches."""
    key_schema = predictions.drop("prediction", "token_id").schema
    parallelism = predictions.sparkSession.sparkContext.defaultParallelism
    n_groups = max(parallelism, math.ceil(predictions.count() / EXAMPLES_PER_SEARCH))
    predictions = predictions.withColumn(
        "group", pmod(F.hash(*key_schema.names), lit(n_groups))
    )
    tokens = tokens.withColumn("group", explode(sequence(lit(0), lit(n_groups - 1))))
    combined_df = predictions.unionByName(tokens, allowMissingColumns=True)
    combined_df = combined_df.repartitionById(n_groups, "group").sortWithinPartitions(
        isnull("prediction")
    )
    schema = StructType(
        [*key_schema, *StructType.fromDDL(NEIGHBOR_FIELDS)]
    ).toNullable()

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prediction_batches = []
        for batch in batches:
            prediction_batches.append(batch.filter(batch["prediction"].is_valid()))
            if batch["prediction"].null_count:
                break
        if not prediction_batches:
            return
        group = pa.Table.from_batches(prediction_batches)
        matches = _NO_MATCHES
        queries = to_matrix(group["prediction"], dim)
        for token_batch in chain([batch], batches):
            candidates = Candidates(
                token_batch.filter(token_batch["prediction"].is_null()), dim
            )
            matches = candidates.near(queries, matches)
        columns = *group.select(
            [*key_schema.names, "token_id"]
        ).columns, _group_matches_by_point(matches, len(group))
        yield from pa.table(list(columns), schema.names).to_batches()

    return combined_df.mapInArrow(search_partition, schema)


def _group_matches_by_point(matches: Matches, n_queries: int) -> pa.ListArray:
    query_idx, *fields = matches
    entries = pa.StructArray.from_arrays(fields, ["token_id", "distance"]).take(
        np.argsort(query_idx)
    )
    return to_list_array(entries, np.bincount(query_idx, minlength=n_queries))


def _select_nearest_token(neighbors_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    min_distance = array_min("near.distance")
    nearest = array_min(
        F.filter(
            "near", lambda entry: entry["distance"] <= min_distance + TIE_TOLERANCE
        )
    )
    is_correct = coalesce(col("winner.token_id") == col("label_token"), lit(False))
    return neighbors_df.withColumn("winner", nearest).select(
        *keys,
        "start",
        "winner.token_id",
        "winner.distance",
        is_correct.alias("correct"),
    )
