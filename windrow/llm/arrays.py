"""NumPy helpers for ragged arrays, stored as variable-length runs in a single flat array."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def run_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_starts(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run."""
    return np.cumsum(lengths, dtype=np.int64) - lengths


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    return np.arange(lengths.sum()) + np.repeat(starts - run_starts(lengths), lengths)


def run_sums(
    values: np.ndarray, lengths: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Return the sum of each run, or 0 for an empty run."""
    sums = np.zeros((len(lengths), *values.shape[1:]), dtype)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, run_starts(lengths)[non_empty], dtype=dtype
    )
    return sums


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose total size, excluding the last item, is below ``limit``."""
    starts = np.flatnonzero(np.diff(run_starts(sizes) // limit, prepend=-1))
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values bijectively, producing uniformly distributed high bits."""
    values = values * GOLDEN_RATIO_64
    values ^= values >> 32
    values *= GOLDEN_RATIO_64
    return values


def distinct_rows(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct rows of a hash matrix and the inverse index of each input row."""
    order = np.argsort(keys[:, 0])
    differs = np.diff(keys[order], axis=0) != 0
    if (differs[:, 1:] > differs[:, :1]).any():
        order = np.lexsort(keys.T[::-1])
        differs = (np.diff(keys[order], axis=0) != 0).any(axis=1, keepdims=True)
    is_first = np.concatenate([[True], differs[:, 0]])[: len(keys)]
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = np.cumsum(is_first) - 1
    return keys[order[is_first]], inverse


class PerfectHash:
    """Map distinct ``keys`` to 64-bit ``values`` for bulk lookup of those keys only.

    A key without collisions is found in one probe. Slots with collisions hold the sentinel
    `SHARED`, which no value may equal, and their keys are rehashed into a smaller overflow table.
    """

    SHARED = np.iinfo(np.int64).min

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        self._bits = (3 * len(keys) + 4096).bit_length()
        hashes = mix_hash64(keys)
        slots = self._slots(hashes)
        self._table = np.empty(2**self._bits, np.int64)
        self._table[slots] = values
        self._table[slots[self._table[slots] != values]] = self.SHARED
        collided = self._table[slots] == self.SHARED
        self._rest = (
            PerfectHash(hashes[collided], values[collided]) if collided.any() else None
        )

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        hashes = mix_hash64(keys)
        values = self._table.take(self._slots(hashes))
        if len(collided := np.flatnonzero(values == self.SHARED)):
            values[collided] = self._rest[hashes[collided]]
        return values

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 64 - self._bits).view(np.int64)


class RollingHasher:
    """Compute the polynomial hash of any contiguous slice of a sequence in constant time."""

    def __init__(self, symbols: np.ndarray) -> None:
        self._sums = _powers(GOLDEN_RATIO_64, len(symbols) + 1)
        self._sums[1:] *= symbols
        np.cumsum(self._sums, out=self._sums)
        self._rewind = _powers(pow(GOLDEN_RATIO_64, -1, 2**64), len(symbols) + 1)

    def __call__(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return a 64-bit hash of each slice that depends on its symbols, not its position."""
        return (self._sums[starts + lengths] - self._sums[starts]) * self._rewind[
            starts
        ]


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    return np.cumprod(powers, out=powers)
