"""Task-side conversion of Arrow batches of spans into feature and label matrices."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from windrow.functions.encoding import slot_encodings
from windrow.runtime.arrow import to_list_array, to_matrix
from windrow.runtime.broadcast import BroadcastObject
from windrow.settings import WindowSettings

# Chunk size small enough for the features to stay in the CPU cache between matrix multiplications.
CACHED_EXAMPLES = 256
ENCODER_INPUTS = ("tokens", "offsets", "tail")
SPANS_PER_SLICE = 512
GATHERED_BYTES = 2**25
# Number of slots in the sort key. Windows that match in more slots are almost always identical.
COMPARED_SLOTS = 5


def slice_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into small slices. Encoding a slice copies at most one vector per token."""
    for spans in batches:
        for start in range(0, len(spans), SPANS_PER_SLICE):
            yield spans.slice(start, SPANS_PER_SLICE)


def coalesce_span_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Coalesce spans into batches of about `GATHERED_BYTES`, including any joined vectors."""
    buffer, n_bytes = [], 0
    for spans in slice_spans(batches):
        buffer.append(spans)
        n_bytes += spans.nbytes
        if n_bytes >= GATHERED_BYTES:
            yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
            buffer, n_bytes = [], 0
    if buffer:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


@dataclass(frozen=True)
class Vocabulary:
    """Sorted token ``ids`` and their vectors, with a trailing zero vector for unknown tokens."""

    ids: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> Vocabulary:
        """Build a vocabulary from ids in any order. Duplicate ids must have identical vectors."""
        ids, row_indexes = np.unique(ids, return_index=True)
        vectors = np.vstack([vectors[row_indexes], np.zeros(vectors.shape[1])])
        ids.flags.writeable = vectors.flags.writeable = False
        return cls(ids, vectors)

    def locate(self, tokens: pa.Array) -> np.ndarray:
        """Return each token's row index in ``vectors``."""
        unknown_index = len(self.ids)
        if unknown_index == 0:
            return np.zeros(len(tokens), dtype=np.intp)
        token_ids = tokens.fill_null(0).to_numpy()
        indexes = np.searchsorted(self.ids, token_ids)
        found = (self.ids.take(indexes, mode="clip") == token_ids) & np.asarray(
            tokens.is_valid()
        )
        return np.where(found, indexes, unknown_index)

    def with_tail(self, tokens: pa.Array, tail: pa.StructArray) -> Vocabulary:
        """Return a vocabulary of the entries used by ``tokens`` plus the joined tail vectors."""
        used_rows = np.unique(self.locate(tokens))
        used_rows = used_rows[used_rows < len(self.ids)]
        tail_vectors = to_matrix(tail.field("embedding"), self.vectors.shape[1])
        return Vocabulary.of(
            np.concatenate([self.ids[used_rows], tail.field("token_id").to_numpy()]),
            np.vstack([self.vectors[used_rows], tail_vectors]),
        )


@dataclass(frozen=True)
class ExampleBatch:
    """Examples stored as indexes into their spans' tokens, with features built on demand.

    ``tokens`` and ``rows`` have one entry per token: its id and its row index in the vocabulary.
    The other arrays have one entry per example: its ``span`` index, its ``offset`` in the span,
    and the indexes in ``tokens`` of its ``first`` token and its ``label`` token.
    """

    vocabulary: Vocabulary
    encodings: np.ndarray
    tokens: pa.Array
    rows: np.ndarray
    span: np.ndarray
    offset: np.ndarray
    first: np.ndarray
    label: np.ndarray

    def __len__(self) -> int:
        return len(self.first)

    def __getitem__(self, index: slice | np.ndarray) -> ExampleBatch:
        return replace(
            self,
            span=self.span[index],
            offset=self.offset[index],
            first=self.first[index],
            label=self.label[index],
        )

    def chunks(self, size: int = CACHED_EXAMPLES) -> Iterator[ExampleBatch]:
        """Split into consecutive batches of at most ``size`` examples."""
        return (self[start : start + size] for start in range(0, len(self), size))

    def alike_together(self) -> ExampleBatch:
        """Sort examples by label, then by their most frequent tokens and those tokens' slots.

        The same token in the same slot always produces the same feature values. Compression
        codecs only detect these repeats in nearby rows.
        """
        size = len(self.encodings)
        ranks = np.argsort(np.argsort(-np.bincount(self.rows), kind="stable"))
        sort_keys = np.empty((min(size, COMPARED_SLOTS), len(self)), dtype=np.uint32)
        start = 0
        for chunk in self.chunks():
            # Padding sorts before the most frequent token.
            slot_ranks = np.where(chunk.filled(), ranks[chunk._slot_rows()] + 1, 0)
            most_frequent = np.sort(slot_ranks * size + np.arange(size))[
                :, : len(sort_keys)
            ]
            sort_keys[:, start : start + len(chunk)] = most_frequent.T
            start += len(chunk)
        return self[np.lexsort([*sort_keys[::-1], ranks[self.rows[self.label]]])]

    def in_single_precision(self) -> ExampleBatch:
        """Return a copy of this batch that produces float32 features and labels."""
        ids = self.vocabulary.ids
        vectors = self.vocabulary.vectors
        used_rows, remapped_rows = np.unique(
            np.append(self.rows, len(ids)), return_inverse=True
        )
        return replace(
            self,
            vocabulary=Vocabulary(
                ids[used_rows[:-1]], vectors[used_rows].astype(np.float32)
            ),
            encodings=self.encodings.astype(np.float32),
            rows=remapped_rows[:-1],
        )

    def lengths(self) -> np.ndarray:
        """Return the number of non-padding slots in each window."""
        return np.minimum(self.label - self.first + 1, len(self.encodings))

    def run_lengths(self) -> np.ndarray:
        """Return each run's window count at its first window, and 0 at all other windows.

        A run continues while the next window is full and starts one token later in the same span.
        """
        adjacent = (np.diff(self.span, prepend=-1) == 0) & (
            np.diff(self.offset, prepend=0) == 1
        )
        run_starts = np.flatnonzero(~adjacent | (self.lengths() < len(self.encodings)))
        n_windows = np.zeros(len(self), dtype=np.int32)
        n_windows[run_starts] = np.diff(run_starts, append=len(self))
        return n_windows

    def filled(self) -> np.ndarray:
        """Return a mask of each example's non-padding slots."""
        return np.arange(len(self.encodings)) < self.lengths()[:, None]

    def unknown(self) -> np.ndarray:
        """Return a mask of each example's slots that hold an out-of-vocabulary token."""
        return self.filled() & (self._slot_rows() == len(self.vocabulary.ids))

    def slot_vectors(self) -> np.ndarray:
        """Return the token vector for each example and slot. Padding slots are undefined."""
        return self.vocabulary.vectors.take(self._slot_rows(), axis=0)

    def features(self) -> np.ndarray:
        """Return each example's token vectors plus positional encodings, padded with zeros."""
        slots = self.slot_vectors()
        slots += self.encodings
        slots[~self.filled()] = 0.0
        return slots.reshape(len(self), self.encodings.size)

    def labels(self) -> np.ndarray:
        """Return the vector of each example's label token, without positional encoding."""
        return self.vocabulary.vectors.take(self.rows[self.label], axis=0)

    def label_tokens(self) -> pa.Array:
        """Return the id of each example's label token."""
        return self.tokens.take(self.label)

    def label_known(self) -> np.ndarray:
        """Return whether each example's label token is in the vocabulary."""
        return self.rows[self.label] < len(self.vocabulary.ids)

    def window_tokens(self) -> pa.ListArray:
        """Return the token ids in each example's window."""
        return to_list_array(
            self.tokens.take(self._slot_indexes()[self.filled()]), self.lengths()
        )

    def _slot_indexes(self) -> np.ndarray:
        return self.first[:, None] + np.arange(len(self.encodings))

    def _slot_rows(self) -> np.ndarray:
        return self.rows.take(self._slot_indexes(), mode="clip")


class Encoder:
    """Converts spans to examples in a task using the broadcast vocabulary and window settings."""

    def __init__(
        self, vocabulary: BroadcastObject[Vocabulary], dim: int, window: WindowSettings
    ) -> None:
        self._vocabulary = vocabulary
        self._encodings = slot_encodings(dim, window)
        self._reach = window.reach
        self.n_features = window.size * dim
        self.dim = dim

    def encode(self, spans: pa.RecordBatch) -> ExampleBatch:
        """Build examples from spans with ``tokens``, ``offsets`` and optional ``tail`` vectors."""
        tokens = spans["tokens"]
        offsets = spans["offsets"]
        token_ids = tokens.flatten()
        vocab = self._vocabulary.value
        if "tail" in spans.column_names:
            vocab = vocab.with_tail(token_ids, spans["tail"].flatten())
        span_bounds = tokens.offsets.to_numpy() - tokens.offsets[0].as_py()
        span = np.repeat(
            np.arange(len(offsets)), pc.list_value_length(offsets).to_numpy()
        )
        offset = offsets.flatten().to_numpy()
        first = span_bounds[span] + offset
        label = np.minimum(first + self._reach, span_bounds[span + 1]) - 1
        rows = vocab.locate(token_ids)
        return ExampleBatch(
            vocab, self._encodings, token_ids, rows, span, offset, first, label
        )
