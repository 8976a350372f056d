"""Exact substring deduplication using difference-cover sampling.

A difference cover modulo a period is a set of residues whose pairwise differences include every
residue. For two identical word windows at any positions, there is an offset smaller than the
period at which both positions are in the cover, so the shorter n-grams (*anchors*) starting there
also match. Only anchors need to be hashed corpus-wide: 5 of every 21 positions for 35 words.

Each duplicate anchor is then extended in both directions to the full windows around it. These
are matched by a 128-bit hash, so even a very common passage needs no pairwise comparisons.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from windrow.llm.arrays import RollingHasher, concat_ranges
from windrow.llm.blocks import Blocks, KeyCounts
from windrow.llm.frames import unwrap_columns, wrap_columns
from windrow.llm.words import Words, hash_128, text_or_empty

# Minimal difference cover for each period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}
# Shorter anchors would often match by chance and cause unnecessary extensions.
MIN_ANCHOR_WORDS = 8


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove repeated passages from ``text``; add ``n_words``, ``n_removed``, ``removed_spans``.

    A word is removed if it is part of ``window`` consecutive words that also occur at another
    position, in the same document or a different one. Duplicates are detected on the input, and
    all occurrences are removed. The remaining words are joined with single spaces. Each span holds
    a zero-based start word index and a word count.

    Null text is treated as empty, and a text shorter than the window keeps all its words. Ids are
    ignored: rows with null or duplicate ids are ordinary documents, so the passages of a duplicate
    row count as repeated. Empty input gives empty output.
    """
    if window < 1:
        raise ValueError(f"window must be at least 1, not {window}")
    blocks = Blocks(wrap_columns(docs, without="text", text=text_or_empty()))
    anchor_totals = blocks.totals(lambda block: _Passages(block, window).anchors)
    window_totals = blocks.totals(
        lambda block, totals: _Passages(block, window).extend(totals)[1], anchor_totals
    )

    def deduplicate_block(block: pa.RecordBatch, *totals: np.ndarray) -> pa.Table:
        return (
            _Passages(block, window)
            .without_repeats(*totals)
            .add_column(0, "row", block["row"])
        )

    spans_type = "array<struct<first_word: long, n_words: long>>"
    schema = blocks.schema(
        f"text string, n_words long, n_removed long, removed_spans {spans_type}"
    )
    return unwrap_columns(
        blocks.apply(deduplicate_block, schema, anchor_totals, window_totals),
        *schema.names[1:],
    )


class _Passages:
    """Anchors and windows of one block. Positions index the concatenated words of all its texts."""

    def __init__(self, block: pa.RecordBatch, window: int) -> None:
        self._window = window
        self._period = max(
            p for p in DIFFERENCE_COVERS if p == 1 or window - p + 1 >= MIN_ANCHOR_WORDS
        )
        self._words = Words.of(block["text"])
        vocabulary, word_ids = self._words.vocabulary()
        self._word_hashes = hash_128(vocabulary).T.take(word_ids, axis=1)
        self._hash = RollingHasher(self._word_hashes[0])
        self._place = concat_ranges(0, self._words.counts)
        self._words_ahead = (
            np.repeat(self._words.counts, self._words.counts) - self._place
        )

    @cached_property
    def _anchor_starts(self) -> np.ndarray:
        positions = np.arange(self._words.counts.max())
        in_cover = np.isin(positions % self._period, DIFFERENCE_COVERS[self._period])[
            self._place
        ]
        return np.flatnonzero(
            in_cover & (self._words_ahead > self._window - self._period)
        )

    @cached_property
    def anchors(self) -> KeyCounts:
        """Anchor hash counts. Anchors are sized to fit in a window from any offset in a period."""
        return KeyCounts(
            self._hash(self._anchor_starts, self._window - self._period + 1)
        )

    def extend(self, anchor_totals: np.ndarray) -> tuple[np.ndarray, KeyCounts]:
        """Return the start positions and hash counts of windows containing a duplicate anchor."""
        duplicate_starts = self._anchor_starts[anchor_totals[self.anchors.index] > 1]
        leftmost = duplicate_starts - np.minimum(
            self._place[duplicate_starts], self._period - 1
        )
        has_full_window = self._words_ahead >= self._window
        starts = np.flatnonzero(
            self._covered(leftmost, duplicate_starts + 1) & has_full_window
        )
        hashers = self._hash, RollingHasher(self._word_hashes[1])
        return starts, KeyCounts(
            np.column_stack([hasher(starts, self._window) for hasher in hashers])
        )

    def without_repeats(
        self, anchor_totals: np.ndarray, window_totals: np.ndarray
    ) -> pa.Table:
        """Return the deduplicated text, word counts and removed spans for each document."""
        starts, windows = self.extend(anchor_totals)
        duplicate_starts = starts[window_totals[windows.index] > 1]
        is_removed = self._covered(duplicate_starts, duplicate_starts + self._window)
        remaining_words = self._words.keep(~is_removed)
        return pa.table(
            {
                "text": remaining_words.joined(),
                "n_words": self._words.counts,
                "n_removed": self._words.counts - remaining_words.counts,
                "removed_spans": self._spans(is_removed),
            }
        )

    def _covered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a mask of the positions covered by any of the half-open intervals."""
        deltas = np.zeros(len(self._place) + 1, np.int32)
        np.add.at(deltas, starts, np.int32(1))
        np.subtract.at(deltas, ends, np.int32(1))
        return np.cumsum(deltas[:-1], dtype=np.int32) > 0

    def _spans(self, is_removed: np.ndarray) -> pa.Array:
        first_words = np.flatnonzero(
            is_removed & (~np.roll(is_removed, 1) | (self._place == 0))
        )
        last_words = np.flatnonzero(
            is_removed & (~np.roll(is_removed, -1) | (self._words_ahead == 1))
        )
        fields = [self._place[first_words], last_words - first_words + 1]
        offsets = np.searchsorted(
            first_words, np.concatenate([[0], np.cumsum(self._words.counts)])
        )
        spans = pa.StructArray.from_arrays(fields, ["first_word", "n_words"])
        return pa.ListArray.from_arrays(offsets.astype(np.int32), spans)
