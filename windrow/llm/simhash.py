"""SimHash near-duplicate detection, using the codewords of a covering code as blocking keys.

The codewords, or *anchors*, are the 64-bit values whose set-bit positions XOR to zero: a Hamming
code with one free bit. Its covering radius is 1, since flipping the bit indexed by a value's
*syndrome* gives an anchor, called its *home anchor*. Each fingerprint is replicated to every
anchor within the covering radius plus the distance threshold, which includes the home anchor of
every fingerprint it matches.

Only distinct fingerprints are replicated. An anchor is therefore the home anchor of at most 64
fingerprints and receives a bounded number of replicas, so no corpus can create a hot key and the
work is linear. Most anchors are not the home anchor of any fingerprint and need no comparisons;
a bounded-size bitmap filters out their replicas before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bitmap_construct_agg,
    col,
    floor,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from windrow.llm import packets
from windrow.llm.arrays import (
    run_indices,
    chunk_slices,
    concat_ranges,
    run_starts,
    mix_hash64,
)
from windrow.llm.components import FOREST_SCHEMA, UnionFind, propagate_component_min
from windrow.llm.frames import salted_lookup_join, pin, unwrap_columns, wrap_columns
from windrow.llm.words import Words, byte_lengths, apply_text_udf, string_bytes
from windrow.runtime.broadcast import BroadcastObject, get_broadcast_budget

FINGERPRINT_BITS = 64
HASH_SEED = 42
COVERING_RADIUS = 1
MAX_DISTANCE = 3
REPLICAS_PER_BUCKET = 1_000_000
BUCKETS_PER_TASK = 8
BITS_PER_HOME = 64

# Size of each bitmap returned by Spark's bitmap_construct_agg.
_BITS_PER_PAGE = 32_768
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def simhash(shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of the ``text`` column as a long.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles, after
    ASCII lowercasing. A text shorter than ``shingle_words`` is a single shingle; a null or blank
    text has fingerprint 0.
    """
    return apply_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )


def mark_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Add ``fingerprint`` and ``component_id`` to every row of ``docs`` and drop ``text``.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``, and
    ``component_id`` is the smallest ``doc_id`` in the connected component. Null texts, blank texts
    and rows with null ids are linked like any others; a component with only null ids has a null
    ``component_id``. Duplicate rows get the same values, and empty input gives empty output.
    """
    rows = pin(
        wrap_columns(
            docs, without="text", node=simhash(shingle_words), rank=col("doc_id")
        )
    )
    components = _min_rank_per_component(rows, max_distance).withColumnRenamed(
        "rank", "component_id"
    )
    marked_df = salted_lookup_join(rows, components, "node")
    return unwrap_columns(
        marked_df.withColumnRenamed("node", "fingerprint"),
        "fingerprint",
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each component found by `mark_near_duplicates`.

    Null ids sort last. Ties on the id are broken by the other columns, so exactly one row per
    component is kept.
    """
    doc_id = col("doc_id")
    rank = struct(
        doc_id.isNull().alias("no_id"), doc_id, xxhash64("text").alias("text_hash")
    )
    ranked_df = docs.select(simhash(shingle_words).alias("node"), rank.alias("rank"))
    min_ranks_df = (
        _min_rank_per_component(ranked_df, max_distance).select("rank").distinct()
    )
    # Identical join key types on both sides let the tie-break reuse the join's shuffle.
    rows = wrap_columns(docs, rank=rank.cast(min_ranks_df.schema["rank"].dataType))
    candidates_df = rows.join(min_ranks_df, "rank", "left_semi")
    tie_break = to_json(col("row").dropFields("text"))
    return unwrap_columns(
        candidates_df.groupBy("rank").agg(min_by("row", tie_break).alias("row"))
    )


def _min_rank_per_component(rows: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct fingerprint in ``node`` with the minimum ``rank`` in its component."""
    nodes = pin(rows.groupBy("node").agg(F.min("rank").alias("rank")))
    return propagate_component_min(
        nodes, link_similar_fingerprints(nodes, max_distance), "rank"
    )


def link_similar_fingerprints(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Build forests linking the distinct fingerprints in ``node`` within ``max_distance`` bits."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"max_distance must be from 0 to {MAX_DISTANCE}, not {max_distance}"
        )
    spark = nodes.sparkSession
    radius = COVERING_RADIUS + max_distance
    n_nodes = nodes.count()
    fanout = (
        sum(math.comb(FINGERPRINT_BITS, n_flips) for n_flips in range(radius + 1))
        / FINGERPRINT_BITS
    )
    parallelism = spark.sparkContext.defaultParallelism
    n_buckets = max(parallelism, math.ceil(n_nodes * fanout / REPLICAS_PER_BUCKET))
    n_partitions = max(parallelism, n_buckets // BUCKETS_PER_TASK)
    code = _CoveringCode(radius)
    home_bitmap = BroadcastObject(spark, _HomeAnchorBitmap(nodes, n_nodes))

    def replicate_to_anchors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fingerprints, mask_ids in code.replicas(
                batch["node"].to_numpy().view(np.uint64)
            ):
                anchor_hashes = mix_hash64(fingerprints ^ code.steps[mask_ids])
                hits = np.flatnonzero(home_bitmap.value.may_hold(anchor_hashes))
                buckets = packets.assign_buckets(anchor_hashes[hits], n_buckets)
                packed = packets.pack_by_bucket(
                    buckets, prints=fingerprints[hits], steps=mask_ids[hits]
                )
                yield from packed.to_batches()

    def compare_bucket(bucket: pa.Table) -> pa.Table:
        fingerprints = packets.unpack(bucket["prints"], np.uint64)
        masks = code.steps[packets.unpack(bucket["steps"], code.index_type)]
        return _compare_per_anchor(fingerprints, masks, max_distance)

    # Each fingerprint fans out to hundreds of replicas, so size the partitions by output volume.
    replicas_df = nodes.select("node").repartition(n_partitions, "node")
    replicas_df = replicas_df.mapInArrow(
        replicate_to_anchors, "bucket long, prints binary, steps binary"
    )
    buckets = replicas_df.repartition(n_partitions, "bucket").groupBy("bucket")
    return buckets.applyInArrow(compare_bucket, FOREST_SCHEMA)


class _CoveringCode:
    """XOR masks (``steps``) with at most ``reach`` set bits that map a fingerprint to an anchor."""

    def __init__(self, reach: int) -> None:
        bits = [1 << position for position in range(FINGERPRINT_BITS)]
        mask_iter = (
            sum(subset) for n in range(reach + 1) for subset in combinations(bits, n)
        )
        masks = np.fromiter(mask_iter, np.uint64)
        self.steps = masks[np.argsort(_compute_syndromes(masks), kind="stable")]
        self.index_type = np.min_scalar_type(len(masks))
        self._counts = np.bincount(
            _compute_syndromes(masks), minlength=FINGERPRINT_BITS
        )

    def replicas(self, prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each fingerprint once per anchor in range, with the index of its XOR mask."""
        syndromes = _compute_syndromes(prints)
        starts = run_starts(self._counts)[syndromes]
        counts = self._counts[syndromes]
        for chunk in chunk_slices(counts, REPLICAS_PER_BUCKET):
            mask_ids = concat_ranges(starts[chunk], counts[chunk]).astype(
                self.index_type
            )
            yield np.repeat(prints[chunk], counts[chunk]), mask_ids


class _HomeAnchorBitmap:
    """Single-hash Bloom filter over the home anchors of all fingerprints.

    Its size is capped by the broadcast budget. A denser bitmap only raises the false positive
    rate, so more replicas are shuffled.
    """

    def __init__(self, nodes: DataFrame, n_nodes: int) -> None:
        target_bits = min(
            BITS_PER_HOME * n_nodes, 8 * get_broadcast_budget(nodes.sparkSession), 2**31
        )
        n_pages = max(1, target_bits // _BITS_PER_PAGE)

        @arrow_udf("long")
        def compute_bit_index(node: pa.Array) -> pa.Array:
            fingerprints = node.to_numpy().view(np.uint64)
            home_anchors = fingerprints ^ np.uint64(1) << _compute_syndromes(
                fingerprints
            ).view(np.uint64)
            return pa.array(
                packets.assign_buckets(
                    mix_hash64(home_anchors), n_pages * _BITS_PER_PAGE
                ),
                pa.int64(),
            )

        bits = nodes.select(compute_bit_index("node").alias("bit"))
        pages = bits.groupBy(floor(col("bit") / _BITS_PER_PAGE))
        pages = pages.agg(bitmap_construct_agg(col("bit") % _BITS_PER_PAGE))
        self._bytes = np.zeros((n_pages, _BITS_PER_PAGE // 8), np.uint8)
        for page_index, page_bytes in pages.collect():
            self._bytes[page_index] = np.frombuffer(page_bytes, np.uint8)

    def may_hold(self, anchor_hashes: np.ndarray) -> np.ndarray:
        """Test which anchors may be home anchors. Never returns a false negative."""
        bits = packets.assign_buckets(anchor_hashes, 8 * self._bytes.size)
        return self._bytes.take(bits >> 3) >> (bits & 7) & 1 == 1


def _compute_syndromes(values: np.ndarray) -> np.ndarray:
    syndromes = np.zeros(len(values), np.uint64)
    for position in range(FINGERPRINT_BITS):
        syndromes ^= (values >> position & 1) * position
    return syndromes.astype(np.int64)


def _compare_per_anchor(
    prints: np.ndarray, steps: np.ndarray, max_distance: int
) -> pa.Table:
    """Compare each fingerprint with all fingerprints replicated to its home anchor."""
    anchors = prints ^ steps
    home_rows = np.flatnonzero(np.bitwise_count(steps) == COVERING_RADIUS)
    home_rows = home_rows[np.argsort(anchors[home_rows])]
    home_anchors, starts, counts = np.unique(
        anchors[home_rows], return_index=True, return_counts=True
    )
    anchor_ids = pc.index_in(anchors, pa.array(home_anchors)).fill_null(-1).to_numpy()
    candidates = prints[anchor_ids >= 0]
    anchor_ids = anchor_ids[anchor_ids >= 0]
    forest = UnionFind()
    for chunk in chunk_slices(counts[anchor_ids], REPLICAS_PER_BUCKET):
        n_pairs = counts[anchor_ids[chunk]]
        left = prints[home_rows[concat_ranges(starts[anchor_ids[chunk]], n_pairs)]]
        right = np.repeat(candidates[chunk], n_pairs)
        is_match = (left < right) & (np.bitwise_count(left ^ right) <= max_distance)
        forest.add(left[is_match].view(np.int64), right[is_match].view(np.int64))
    return forest.rows()


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words.of(pc.ascii_lower(texts))
    delimited_words = pc.binary_join_element_wise(words.flat, "", " ")
    offsets = np.concatenate([[0], np.cumsum(byte_lengths(delimited_words))])
    shingle_lengths = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(shingle_lengths > 0, words.counts - shingle_lengths + 1, 0)
    first_words = concat_ranges(run_starts(words.counts), n_shingles)
    starts = offsets[first_words]
    ends = offsets[first_words + np.repeat(shingle_lengths, n_shingles)] - 1
    buffer = string_bytes(delimited_words).tobytes()
    shingles = map(buffer.__getitem__, map(slice, starts.data, ends.data))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )

    bin_offsets = run_indices(n_shingles) * 256
    bit_counts = []
    for byte in hashes.view(np.uint8).reshape(-1, 8).T:
        histogram = np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        bit_counts.append(histogram @ _BITS_OF_BYTE)
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )
