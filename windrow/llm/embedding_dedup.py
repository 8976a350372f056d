"""Near-duplicate detection by exact cosine similarity, tiled along the principal axes.

Projected onto those axes, a unit vector has most of its norm in the leading dimensions. Dot
products are accumulated in that order, and the remainder is bounded by the product of the suffix
norms, so most pairs are pruned early. Tiles are ranges on the first axis, and tiles that are too
far apart on it are never compared. Neither bound causes false negatives.

The cost is quadratic when the vectors have no dominant axis, but the load is balanced: identical
vectors are deduplicated first, tile pairs are assigned to tasks round-robin, and links are counted
rather than materialized. A vector is shuffled once per tile it is compared to, so tiles are large.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc,
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    floor,
    forall,
    greatest,
    isnull,
    least,
    lit,
    mode,
    sequence,
    shiftright,
    size,
    when,
    xxhash64,
)

from windrow.llm.components import (
    FOREST_SCHEMA,
    UnionFind,
    count_links,
    propagate_component_min,
)
from windrow.llm.frames import (
    salted_lookup_join,
    with_row_number,
    pin,
    unwrap_columns,
    wrap_columns,
)
from windrow.runtime.arrow import to_matrix
from windrow.runtime.sums import sum_over_tasks

STRIP_ROWS = 512
COMPONENTS_PER_TILE = 2**22
MAX_TASKS_PER_CORE = 16
# Fractions of the dimensions after which the pruning bound is checked.
PRUNING_FRACTIONS = (0.375, 0.5, 0.75)
# The bounds are computed in single precision; this margin exceeds their rounding error.
PRUNING_TOLERANCE = 1e-3


def mark_similar_vectors(
    vectors: DataFrame, threshold: float = 0.9, tile_rows: int | None = None
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to ``vectors`` and drop the embedding.

    Rows are linked if their ``embedding`` cosine similarity, in double precision, is at least
    ``threshold``. ``n_links`` counts a row's direct links, ``component_id`` is the smallest
    ``vec_id`` in its connected component, and rows with that id are marked as kept. Larger tiles
    shuffle less but use more memory; by default they hold up to `COMPONENTS_PER_TILE` values,
    provided each core still gets a tile pair.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links,
    and vectors of different dimensions are never linked. Duplicate rows link to each other and
    get the same result. A null id identifies a component only if it has no non-null id. Empty
    input returns an empty DataFrame.
    """
    if not -1 <= threshold <= 1 or (tile_rows is not None and tile_rows < 1):
        raise ValueError("need a threshold from -1 to 1 and at least one row per tile")
    is_float32 = vectors.select("embedding").dtypes[0][1] == "array<float>"
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_valid = forall(vector, lambda x: F.abs(x) < math.inf) & exists(
        vector, lambda x: x != 0
    )
    digest = when(is_valid, array(xxhash64(vector), xxhash64(lit(1), vector)))
    rows = wrap_columns(vectors, without="embedding", vector=vector, digest=digest)
    vec_id = col("row.vec_id")

    aggs = count("*").alias("copies"), F.min(vec_id).alias("component_id")
    distinct = pin(rows.dropna(subset="digest").groupBy("digest", "vector").agg(*aggs))
    axes = _compute_principal_axes(distinct)
    nodes = _index_by_first_axis(distinct, axes)
    pairs = _group_tile_pairs(
        nodes, tile_rows, reach=math.sqrt(2 - 2 * threshold) + PRUNING_TOLERANCE
    )
    schema = f"{FOREST_SCHEMA}, n_links long"
    links = pin(
        pairs.applyInArrow(lambda pair: _compare_tiles(pair, axes, threshold), schema)
    )

    nodes = count_links(nodes.select("node", "digest", "copies", "component_id"), links)
    components = propagate_component_min(nodes, links, "component_id")
    members = pin(rows.drop("vector"))
    valid_rows = salted_lookup_join(members, components, "digest")
    invalid_rows = members.filter(isnull("digest")).select("row", lit(0), vec_id)
    marked = valid_rows.select("row", "n_links", "component_id").union(invalid_rows)
    marked = marked.withColumn("kept", vec_id.eqNullSafe(col("component_id")))
    return unwrap_columns(marked, "n_links", "component_id", "kept")


def _compute_principal_axes(distinct: DataFrame) -> np.ndarray:
    """Return the principal axes as columns, in descending eigenvalue order.

    They are computed from all normalized vectors of the most common dimension.
    """
    dim = distinct.agg(mode(size("vector"), deterministic=True)).first()[0] or 1

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            normalized = _normalize_vectors(to_matrix(batch["vector"], dim))
            yield (normalized.T @ normalized).ravel()

    vectors = distinct.select("vector").filter(size("vector") == dim)
    moments = sum_over_tasks(
        vectors, compute_moments, dim**2, vectors.rdd.getNumPartitions()
    )
    return np.linalg.eigh(moments.reshape(dim, dim)).eigenvectors[:, ::-1].copy()


def _index_by_first_axis(distinct: DataFrame, axes: np.ndarray) -> DataFrame:
    """Assign ``node`` ids ordered by ``width``, then by the first-axis projection ``lead``."""
    first_axis = axes[:, 0].copy()

    @arrow_udf("double")
    def project(vectors: pa.Array) -> pa.Array:
        same_dim = pc.list_value_length(vectors).to_numpy() == len(first_axis)
        coords = np.zeros(len(vectors))
        coords[same_dim] = (
            _normalize_vectors(to_matrix(vectors.filter(same_dim), len(first_axis)))
            @ first_axis
        )
        return pa.array(coords)

    projected = distinct.withColumns(
        {"width": size("vector"), "lead": project("vector")}
    )
    return with_row_number(projected, "width", "lead", "digest").withColumnRenamed(
        "number", "node"
    )


def _group_tile_pairs(
    nodes: DataFrame, tile_rows: int | None, reach: float
) -> GroupedData:
    """Group rows by tile pair: a ``left`` tile with itself or a later tile within ``reach``."""
    n_cores = nodes.sparkSession.sparkContext.defaultParallelism
    if tile_rows is None:
        rows_per_tile = math.ceil(nodes.count() / math.ceil(math.sqrt(2 * n_cores)))
        tile_rows = least(lit(rows_per_tile), ceil(COMPONENTS_PER_TILE / col("width")))
    tile = floor(col("node") / tile_rows).alias("tile")
    members = nodes.select("width", tile, "lead", "node", "copies", "vector")
    tiles = pin(_find_candidate_tile_ranges(members, reach))
    n_pairs = tiles.agg(F.sum(col("last") - col("tile") + 1)).first()[0] or 1

    other_tile = explode(sequence("first", "last"))
    replicated = members.join(tiles, ["width", "tile"]).withColumn(
        "partner", other_tile
    )
    left = least("tile", "partner")
    right = greatest("tile", "partner")
    pair_id = (shiftright(right * (right + 1), 1) + left).alias("pair")
    side_flags = (col("tile") == left).alias("left"), (col("tile") == right).alias(
        "right"
    )
    n_tasks = min(n_pairs, MAX_TASKS_PER_CORE * n_cores)
    replicated = replicated.select(
        "width", pair_id, *side_flags, "node", "copies", "vector"
    )
    assigned = replicated.withColumn("task", (col("pair") % n_tasks).cast("int"))
    return assigned.repartitionById(n_tasks, "task").groupBy("task", "width", "pair")


def _find_candidate_tile_ranges(members: DataFrame, reach: float) -> DataFrame:
    """Find the ``first`` and ``last`` tile within ``reach`` of each tile on the first axis.

    The windows process only two rows per tile, its lower and upper bounds, and no vectors.
    """
    bounds = members.groupBy("width", "tile").agg(
        array(F.min("lead"), F.max("lead")).alias("ends")
    )
    bounds = bounds.withColumn("end", explode("ends")).withColumn(
        "place", col("end") / reach
    )
    asc_window, desc_window = (
        Window.partitionBy("width")
        .orderBy(order)
        .rangeBetween(Window.unboundedPreceding, 1)
        for order in (asc("place"), desc("place"))
    )
    range_cols = {
        "first": F.min("tile").over(desc_window),
        "last": F.max("tile").over(asc_window),
    }
    by_tile = bounds.withColumns(range_cols).groupBy("width", "tile")
    return by_tile.agg(F.min("first").alias("first"), F.max("last").alias("last"))


class _Strip:
    """A slice of a tile, small enough that its dot products with another strip fit in CPU cache."""

    def __init__(self, members: pa.Table, axes: np.ndarray) -> None:
        self.nodes = members["node"].to_numpy()
        self.copies = members["copies"].to_numpy()
        self.n_links = np.zeros(len(members), np.int64)
        dim = len(members["vector"][0])
        self.vectors = _rescale_vectors(to_matrix(members["vector"], dim))
        self.squared_norms = np.square(self.vectors).sum(axis=1)
        normalized = _normalize_vectors(self.vectors)
        projected = (normalized @ axes if dim == len(axes) else normalized).astype(
            np.float32
        )
        offsets = [0, *(math.ceil(fraction * dim) for fraction in PRUNING_FRACTIONS)]
        self.parts = [
            projected[:, start:end].copy() for start, end in pairwise(offsets)
        ]
        self.suffix_norms = [
            np.linalg.norm(projected[:, end:], axis=1) for end in offsets[1:]
        ]


def _compare_tiles(pair: pa.Table, axes: np.ndarray, threshold: float) -> pa.Table:
    def build_strips(side: str) -> list[_Strip]:
        tile = pair.filter(pair[side]).sort_by("node")
        return [
            _Strip(tile.slice(i, STRIP_ROWS), axes)
            for i in range(0, len(tile), STRIP_ROWS)
        ]

    left = build_strips("left")
    right = build_strips("right")
    forest = UnionFind()
    for a, b in product(left, right):
        if a.nodes[0] <= b.nodes[0]:
            _link_strips(a, b, threshold, forest)
    nodes = np.concatenate([strip.nodes for strip in left + right])
    n_links = np.concatenate([strip.n_links for strip in left + right])
    return forest.rows_with_counts(nodes, n_links)


def _link_strips(a: _Strip, b: _Strip, threshold: float, forest: UnionFind) -> None:
    rows, columns = _prune_by_cosine_bound(a, b, threshold)
    norms = np.sqrt(np.outer(a.squared_norms[rows], b.squared_norms[columns]))
    adjacency = a.vectors[rows] @ b.vectors[columns].T / norms >= threshold
    adjacency &= a.nodes[rows, None] < b.nodes[columns]
    if not adjacency.any():
        return
    a.n_links[rows] += adjacency @ b.copies[columns]
    b.n_links[columns] += a.copies[rows] @ adjacency
    # The first link in each row and column connects a dense cluster; most others are redundant.
    first_column = adjacency.argmax(axis=1)
    first_row = adjacency.argmax(axis=0)
    needed = first_column[:, None] != first_column[first_row]
    needed[np.arange(len(rows)), first_column] = needed[
        first_row, np.arange(len(columns))
    ] = True
    row, column = np.nonzero(adjacency & needed)
    forest.add(a.nodes[rows[row]], b.nodes[columns[column]])


def _prune_by_cosine_bound(
    a: _Strip, b: _Strip, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each strip's indices that may still meet ``threshold`` against the other strip."""
    rows = np.arange(len(a.nodes))
    columns = np.arange(len(b.nodes))
    products = np.float32(0)
    for stage in range(len(PRUNING_FRACTIONS)):
        products = products + a.parts[stage][rows] @ b.parts[stage][columns].T
        suffix_bound = np.outer(
            a.suffix_norms[stage][rows], b.suffix_norms[stage][columns]
        )
        is_candidate = products + suffix_bound >= threshold - PRUNING_TOLERANCE
        masks = is_candidate.any(axis=1), is_candidate.any(axis=0)
        rows = rows[masks[0]]
        columns = columns[masks[1]]
        products = products[np.ix_(*masks)]
        if not len(rows):
            break
    return rows, columns


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which is exact and keeps its squared norm in range."""
    vectors = vectors.astype(np.float64, copy=False)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
