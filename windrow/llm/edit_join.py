"""Edit-distance similarity self-join using segment partitioning (Li et al. 2011).

A string that allows t edits is split into t + 1 segments, at least one of which stays unchanged.
It is indexed by its length, the segment number and the segment text. Each string probes the
indexes for its own length and the next t shorter lengths, using only substrings that can align
with a segment. Candidates are verified with a banded bit-parallel edit distance.

Keys are counted first, so a string is shuffled only for keys it shares with another string. The
strings of a hot key are split into tiles to spread their comparisons across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, sequence

from windrow.llm.arrays import RollingHasher, chunk_slices, concat_ranges, mix_hash64
from windrow.llm.blocks import Blocks, KeyCounts
from windrow.llm.components import FOREST_SCHEMA, UnionFind
from windrow.llm.edit_distance import CodePointStrings
from windrow.llm.words import byte_lengths

TILE_STRINGS = 512
VERIFIED_BYTES_PER_CHUNK = 2**20
PAIRS_PER_CHUNK = 200_000
HASHED_BYTES_PER_CHUNK = 2**17

# A key's total packs two counts: probes in the low bits and indexed strings in the high bits.
_INDEXED = 1 << 32
_TILE_RANGE = ("first", "last", "step")


@dataclass(frozen=True)
class EditDistanceRule:
    """Allows one edit per ``length_per_edit`` chars of the shorter string, up to ``max_edits``."""

    max_edits: int = 2
    length_per_edit: int = 16

    def __post_init__(self) -> None:
        if not 0 <= self.max_edits <= 30 or self.length_per_edit < 2:
            raise ValueError("need 0 to 30 edits and at least 2 characters for each")

    def allowed(self, lengths: np.ndarray) -> np.ndarray:
        """Return the edit threshold between a string of each length and one at least as long."""
        return np.minimum(lengths // self.length_per_edit, self.max_edits)

    @property
    def probes(self) -> np.ndarray:
        """One row of (allowed edits, length difference, segment, shift) per probe type.

        It is enough to find the first segment i preceded by at most i edits. This bounds its
        shift by i from the left and by the remaining edits from the right.
        """
        return np.array(
            [
                (edits, length_diff, segment, shift)
                for edits in range(self.max_edits + 1)
                for length_diff in range(edits + 1)
                for segment in range(edits + 1)
                for shift in range(-segment, segment + 1)
                if abs(length_diff - shift) <= edits - segment
            ]
        )

    @property
    def indexing(self) -> np.ndarray:
        """Mask of the `probes` that are a string's own segments and serve as its index keys."""
        _, length_diff, _, shift = self.probes.T
        return (length_diff == 0) & (shift == 0)

    def keys(self, strings: pa.Array) -> np.ndarray:
        """Return each string's join key for each of the `probes`, or 0 where it does not apply."""
        keys = np.zeros((len(strings), len(self.probes)), np.uint64)
        edits, length_diff, segment, shift = self.probes.T
        for chunk in chunk_slices(byte_lengths(strings), HASHED_BYTES_PER_CHUNK):
            chunk_strings = CodePointStrings(strings[chunk])
            indexed_length = chunk_strings.lengths[:, None] - length_diff
            string_ids, probe_ids = np.nonzero(self.allowed(indexed_length) == edits)
            length = indexed_length[string_ids, probe_ids]
            n_segments = edits[probe_ids] + 1
            segment_ids = segment[probe_ids]
            start = length * segment_ids // n_segments
            end = length * (segment_ids + 1) // n_segments
            offsets = chunk_strings.starts[string_ids] + start + shift[probe_ids]
            hashes = RollingHasher(chunk_strings.points)(offsets, end - start)
            index_ids = (length << 8 | segment_ids).view(np.uint64)
            keys[chunk][string_ids, probe_ids] = (
                mix_hash64(hashes ^ mix_hash64(index_ids)) | 1
            )
        return keys


def edit_distance_join(strings_df: DataFrame, rule: EditDistanceRule) -> DataFrame:
    """Link similar strings, given as ``node``, distinct non-empty ``text`` and ``copies``.

    Individual pairs are not returned. Each row is either a forest edge (``node``, ``root``) or a
    partial link count (``node``, ``n_links``) that weights each matched string by its ``copies``.
    """
    blocks = Blocks(strings_df.select("node", "text", "copies"))
    totals_df = blocks.totals(lambda block: _IndexEntries(block, rule).tally)
    schema = "node long, text string, copies long, key long, probing boolean, "
    schema += "first long, last long, step long"
    entries_df = blocks.apply(
        lambda block, totals: _IndexEntries(block, rule).placed(totals),
        schema,
        totals_df,
    )
    tiles_df = entries_df.withColumn("tile", explode(sequence(*_TILE_RANGE))).drop(
        *_TILE_RANGE
    )
    tiles_df = tiles_df.repartition("key", "tile").sortWithinPartitions(
        "key", "tile", "probing"
    )
    return tiles_df.mapInArrow(
        partial(_verify_candidates, rule=rule), f"{FOREST_SCHEMA}, n_links long"
    )


class _IndexEntries:
    """The distinct (string, key) pairs of a block, flagged where the key indexes the string."""

    def __init__(self, block: pa.RecordBatch, rule: EditDistanceRule) -> None:
        self._strings = pa.table(block).select(["node", "text", "copies"])
        keys = rule.keys(block["text"])
        sorted_keys = np.sort(keys, axis=1)
        self._owners, positions = np.nonzero(np.diff(sorted_keys, prepend=np.uint64(0)))
        self._keys = sorted_keys[self._owners, positions]
        self._indexed = (
            keys[:, rule.indexing][self._owners] == self._keys[:, None]
        ).any(axis=1)
        self.tally = KeyCounts(self._keys, 1 + _INDEXED * self._indexed)

    def placed(self, totals: np.ndarray) -> pa.Table:
        """Return the entries for shared keys, each with its assigned `_TILE_RANGE`.

        A key's tiles form a grid. Indexed strings are replicated along a row, probes down a column.
        """
        n_indexed, n_probes = np.divmod(totals[self.tally.index], _INDEXED)
        n_rows = -(-n_indexed // TILE_STRINGS)
        n_columns = -(-n_probes // TILE_STRINGS)
        nodes = self._strings["node"].to_numpy().view(np.uint64)
        salt = (mix_hash64(nodes) >> 32).astype(np.int64)[self._owners]
        is_shared = (n_indexed > 0) & (n_probes > 1)
        row_start = salt % np.maximum(n_rows, 1) * n_columns
        column_start = salt % n_columns
        row_range = row_start, row_start + n_columns - 1, np.ones_like(row_start)
        column_range = column_start, column_start + (n_rows - 1) * n_columns, n_columns
        index_entries = self._rows(is_shared & self._indexed, row_range, probing=False)
        return pa.concat_tables(
            [index_entries, self._rows(is_shared, column_range, probing=True)]
        )

    def _rows(
        self, mask: np.ndarray, tile_range: tuple[np.ndarray, ...], probing: bool
    ) -> pa.Table:
        rows = self._strings.take(self._owners[mask])
        rows = rows.append_column("key", [self._keys[mask].view(np.int64)])
        rows = rows.append_column("probing", pa.repeat(probing, len(rows)))
        for name, values in zip(_TILE_RANGE, tile_range):
            rows = rows.append_column(name, [values[mask]])
        return rows


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], rule: EditDistanceRule
) -> Iterator[pa.RecordBatch]:
    """Verify complete tiles, buffering each batch's last tile as it may continue in the next."""
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        tile_starts = _tile_starts(rows)
        tile_bytes = np.add.reduceat(byte_lengths(rows["text"]), tile_starts)
        for chunk in chunk_slices(tile_bytes[:-1], VERIFIED_BYTES_PER_CHUNK):
            yield from _links(
                rows[tile_starts[chunk.start] : tile_starts[chunk.stop]], rule
            ).to_batches()
        pending = rows[tile_starts[-1] :]
    if pending is not None:
        yield from _links(pending, rule).to_batches()


def _tile_starts(rows: pa.RecordBatch) -> np.ndarray:
    changes = np.diff(rows["key"].to_numpy()) | np.diff(rows["tile"].to_numpy())
    return np.flatnonzero(np.concatenate([[1], changes]))


def _links(rows: pa.RecordBatch, rule: EditDistanceRule) -> pa.Table:
    encoded = pc.dictionary_encode(rows["text"])
    strings = CodePointStrings(encoded.dictionary)
    string_ids = encoded.indices.to_numpy()
    keys = rule.keys(encoded.dictionary).view(np.int64)
    signature = strings.signatures()[string_ids]
    length = strings.lengths[string_ids]
    key, node, copies = (rows[name].to_numpy() for name in ("key", "node", "copies"))
    allowed_edits = rule.allowed(length)
    union_find = UnionFind()
    n_links = np.zeros(len(rows), np.int64)
    for a, b in _generate_candidate_pairs(rows):
        is_candidate = (
            np.bitwise_count(signature[a] ^ signature[b]) <= 4 * allowed_edits[a]
        )
        a, b = a[is_candidate], b[is_candidate]
        length_diff = length[b] - length[a]
        is_valid_pair = (length_diff <= allowed_edits[a]) & np.where(
            length_diff == 0, node[a] < node[b], length_diff > 0
        )
        a, b = a[is_valid_pair], b[is_valid_pair]
        # Deduplicate pairs that share several keys by counting them only under the smallest one.
        index_keys = keys[string_ids[a]][:, rule.indexing]
        probe_keys = keys[string_ids[b]]
        is_shared = (index_keys[:, :, None] == probe_keys[:, None, :]).any(axis=2) & (
            index_keys != 0
        )
        is_min_key = ~(is_shared & (index_keys < key[a, None])).any(axis=1)
        a, b = a[is_min_key], b[is_min_key]
        is_match = (
            strings.distances(string_ids[a], string_ids[b], rule.max_edits)
            <= allowed_edits[a]
        )
        a, b = a[is_match], b[is_match]
        union_find.add(node[a], node[b])
        np.add.at(n_links, np.concatenate([a, b]), copies[np.concatenate([b, a])])
    return union_find.rows_with_counts(node, n_links)


def _generate_candidate_pairs(
    rows: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices of every (indexed string, probe) pair within a tile, in bounded chunks."""
    tile_starts = _tile_starts(rows)
    tile_sizes = np.diff(tile_starts, append=len(rows))
    is_probe = rows["probing"].to_numpy(zero_copy_only=False)
    probe_rows = np.flatnonzero(is_probe)
    index_starts = np.repeat(tile_starts, tile_sizes)[probe_rows]
    n_indexed = np.repeat(
        np.add.reduceat(~is_probe, tile_starts, dtype=np.int64), tile_sizes
    )[probe_rows]
    for chunk in chunk_slices(n_indexed, PAIRS_PER_CHUNK):
        yield concat_ranges(index_starts[chunk], n_indexed[chunk]), np.repeat(
            probe_rows[chunk], n_indexed[chunk]
        )
