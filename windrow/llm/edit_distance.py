"""Vectorized bounded edit distance for batches of string pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from windrow.llm.arrays import GOLDEN_RATIO_64, run_starts
from windrow.llm.words import string_bytes

CHARACTERS_PER_CHUNK = 2**20


class CodePointStrings:
    """Non-empty, valid UTF-8 strings stored as one flat array of code points."""

    def __init__(self, strings: pa.Array) -> None:
        self.lengths = pc.utf8_length(strings).to_numpy().astype(np.int64)
        self.starts = run_starts(self.lengths)
        self.points = np.frombuffer(
            str(string_bytes(strings), "utf-8").encode("utf-32-le"), "<u4"
        )

    def signatures(self) -> np.ndarray:
        """Return each string's parity bitmap of hashed bigrams. An edit flips at most four bits."""
        prev_points = np.roll(self.points, 1).astype(np.uint64)
        prev_points[self.starts] = 0
        bits = np.uint64(1) << (
            (prev_points << 21 | self.points) * GOLDEN_RATIO_64 >> 58
        )
        return np.bitwise_xor.reduceat(bits, self.starts)

    def distances(
        self, shorter: np.ndarray, longer: np.ndarray, max_edits: int
    ) -> np.ndarray:
        """Return the edit distance of each string pair, capped at ``max_edits + 1``.

        The lengths within a pair must differ by at most ``max_edits``.
        """
        a = self.starts[longer]
        b = self.starts[shorter]
        length = self.lengths[shorter]
        length_diff = self.lengths[longer] - length
        prefix_len = self._agreement(a, b, length, 1)
        suffix_len = self._agreement(
            a + length + length_diff - 1, b + length - 1, length - prefix_len, -1
        )
        return self._banded(
            a + prefix_len,
            b + prefix_len,
            length - prefix_len - suffix_len,
            length_diff,
            max_edits,
        )

    def _agreement(
        self, a: np.ndarray, b: np.ndarray, max_lengths: np.ndarray, direction: int
    ) -> np.ndarray:
        """Return match lengths from offsets ``a`` and ``b``, going forward (1) or backward (-1)."""
        match_lengths = np.zeros(len(a), np.int64)
        active, stride = np.flatnonzero(max_lengths), 4
        while len(active):
            stride = max(4, min(2 * stride, CHARACTERS_PER_CHUNK // len(active)))
            offsets = direction * (match_lengths[active, None] + np.arange(stride))
            mismatches = self._at(a[active, None] + offsets) != self._at(
                b[active, None] + offsets
            )
            has_mismatch = mismatches.any(axis=1)
            match_lengths[active] += np.where(
                has_mismatch, mismatches.argmax(axis=1), stride
            )
            active = active[
                ~has_mismatch & (match_lengths[active] < max_lengths[active])
            ]
        return np.minimum(match_lengths, max_lengths)

    def _banded(
        self,
        a: np.ndarray,
        b: np.ndarray,
        n_columns: np.ndarray,
        length_diff: np.ndarray,
        max_edits: int,
    ) -> np.ndarray:
        """Run Myers's bit-parallel algorithm in a diagonal band (Hyyrö 2003), one column per step.

        Bit t represents the cell t - max_edits rows below the main diagonal. ``vp`` and ``vn`` mark
        vertical deltas of +1 and -1, ``hp`` and ``hn`` the horizontal ones, and ``d0`` a diagonal
        delta of zero. The distance is tracked along the diagonal that ends in the last cell. It
        never decreases there, so a pair is pruned as soon as it exceeds ``max_edits``.
        """
        band = np.arange(-max_edits, max_edits + 1)
        bit_values = 1 << band + max_edits
        band_mask = 2 ** len(band) - 1
        upper_band_mask = 2**max_edits - 1
        distance = length_diff.copy()
        active = np.flatnonzero(n_columns)
        column = 0
        vn = np.full(len(active), upper_band_mask)
        vp = band_mask ^ vn
        while len(active):
            band_chars = self._at(a[active, None] + column + band)
            match_mask = (band_chars == self._at(b[active, None] + column)) @ bit_values
            d0 = ((((match_mask & vp) + vp) ^ vp) | match_mask | vn) & band_mask
            hp, hn = vn | ~(d0 | vp), d0 & vp
            vp = (hn | ~(d0 >> 1 | hp)) & band_mask
            vn = d0 >> 1 & hp
            distance[active] += ~d0 >> (max_edits + length_diff[active]) & 1
            column += 1
            still_active = (distance[active] <= max_edits) & (
                column < n_columns[active]
            )
            active = active[still_active]
            vp = vp[still_active]
            vn = vn[still_active]
        return distance

    def _at(self, positions: np.ndarray) -> np.ndarray:
        """Return code points at ``positions``. Reads past a string's end never affect a result."""
        return self.points.take(positions, mode="clip")
