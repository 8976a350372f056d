"""Compute the connected components of a graph, with no limit on component size.

Tasks never emit raw edges. Each task reduces its edges to a forest, with one row per ``node``
pointing to a smaller ``root``, and the forests are then merged iteratively.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from windrow.llm.frames import pin
from windrow.runtime.partitioning import salted_join
from windrow.runtime.scratch import ScratchDir

FOREST_SCHEMA = "node long, root long"
EDGES_PER_GROUP = 500_000


class UnionFind:
    """Batched union-find whose memory use scales with the number of nodes, not edges."""

    def __init__(self) -> None:
        self._links = [np.empty((2, 0), np.int64)]
        self._waiting = 0

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Add an edge between ``left[i]`` and ``right[i]`` for each index i."""
        self._links.append(np.stack([left, right]))
        self._waiting += len(left)
        if self._waiting > max(EDGES_PER_GROUP, self._links[0].shape[1]):
            self._contract()

    def rows(self) -> pa.Table:
        """Return each non-root node with its root, the smallest node in its component."""
        self._contract()
        return pa.table(list(self._links[0]), names=["node", "root"])

    def rows_with_counts(self, nodes: np.ndarray, n_links: np.ndarray) -> pa.Table:
        """Return `rows` plus a null-root count row for each node with positive ``n_links``."""
        counts = pa.table({"node": nodes, "n_links": n_links}).filter(n_links > 0)
        return pa.concat_tables([self.rows(), counts], promote_options="default")

    def _contract(self) -> None:
        nodes, edges = np.unique(
            np.concatenate(self._links, axis=1), return_inverse=True
        )
        edges = edges.reshape(2, -1)
        roots = np.arange(len(nodes))
        while edges.size:
            np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
            while (roots[roots] != roots).any():
                roots = roots[roots]
            edges = roots[edges]
            edges = edges[:, edges[0] != edges[1]]
        self._links = [np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]]
        self._waiting = 0


def count_links(nodes_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Replace ``copies`` with ``n_links``: the node's total in ``links_df`` plus its duplicates."""
    counts_df = links_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    n_links = coalesce("n_links", lit(0)) + col("copies") - 1
    return (
        nodes_df.join(counts_df, "node", "left")
        .withColumn("n_links", n_links)
        .drop("copies")
    )


def propagate_component_min(
    nodes_df: DataFrame, forests_df: DataFrame, value_col: str
) -> DataFrame:
    """Replace ``value_col`` with its minimum over each node's component, ignoring nulls.

    ``nodes_df`` has one row per ``node``. ``forests_df`` holds any number of `UnionFind` outputs.
    """
    with ScratchDir(nodes_df.sparkSession) as scratch:
        labeled_df = nodes_df.join(_merge_forests(forests_df, scratch), "node", "left")
        labeled_df = pin(labeled_df.withColumn("root", coalesce("root", "node")))
    component_min_df = labeled_df.groupBy("root").agg(F.min(value_col).alias(value_col))
    return salted_join(
        labeled_df.drop(value_col), component_min_df, ["root"], ["node"]
    ).drop("root")


def _merge_forests(forests_df: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Merge the forests so that every root is the smallest node of its whole component.

    Each iteration points every row at its grandparent (pointer jumping), then contracts the rows
    within each group of nodes. Path lengths halve and the row count never grows. Large components
    cause no skew: rows are grouped by node, and each group looks up a root's parent only once.
    """
    forest_df = scratch.pin(forests_df.select("node", "root").dropna())
    parallelism = forest_df.sparkSession.sparkContext.defaultParallelism
    n_groups = max(parallelism, math.ceil(forest_df.count() / EDGES_PER_GROUP))
    unconverged_df = forest_df
    while not unconverged_df.isEmpty():
        grouped_df = forest_df.withColumn(
            "group", pmod(xxhash64("node"), lit(n_groups))
        )
        parents_df = forest_df.select(
            col("node").alias("root"), col("root").alias("above")
        )
        parents_df = parents_df.groupBy("root").agg(F.min("above").alias("above"))
        jumps_df = (
            grouped_df.select("group", "root").distinct().join(parents_df, "root")
        )
        groups = grouped_df.unionByName(jumps_df, allowMissingColumns=True).groupBy(
            "group"
        )
        merged_df = scratch.pin(
            groups.applyInArrow(_merge_group, f"{FOREST_SCHEMA}, settled boolean")
        )
        forest_df = merged_df.drop("settled")
        unconverged_df = merged_df.filter(~col("settled"))
    return forest_df


def _merge_group(group: pa.Table) -> pa.Table:
    edges = group.filter(group["node"].is_valid())
    jumps = group.filter(group["node"].is_null())
    grandparents = jumps["above"].take(pc.index_in(edges["root"], jumps["root"]))
    union_find = UnionFind()
    union_find.add(
        edges["node"].to_numpy(), pc.coalesce(grandparents, edges["root"]).to_numpy()
    )
    merged = union_find.rows()
    converged = (
        not len(jumps) and not pc.any(pc.is_in(edges["root"], merged["node"])).as_py()
    )
    return merged.append_column("settled", pa.repeat(converged, len(merged)))
