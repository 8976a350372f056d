"""Words of texts, in the JVM and in tasks. A word is a run of anything but ASCII white space."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
)

from windrow.llm.arrays import chunk_slices, run_sums
from windrow.runtime.arrow import to_list_array

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BYTES_PER_CHUNK = 2 * 2**20


def text_or_empty() -> Column:
    """The ``text`` column, in which null counts as empty."""
    return coalesce(col("text"), lit(""))


def count_words() -> Column:
    """Number of words in the ``text`` column; 0 for null."""
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")


def apply_text_udf(compute: Callable[[pa.Array], pa.Array], result_type: str) -> Column:
    """``compute`` applied to the ``text`` column, a few megabytes at a time.

    It sees null as an empty text, and U+FFFD for bytes that are not UTF-8.
    """

    def in_portions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for portion in chunk_slices(byte_lengths(texts), BYTES_PER_CHUNK):
                yield compute(texts[portion])

    # The mark keeps the optimizer from repeating the call for each use of its result.
    function = arrow_udf(in_portions, result_type).asNondeterministic()
    return function(make_valid_utf8(text_or_empty()))


def byte_lengths(strings: pa.Array) -> np.ndarray:
    """Number of bytes in each string."""
    return pc.binary_length(strings).to_numpy().astype(np.int64)


def string_bytes(strings: pa.Array) -> np.ndarray:
    """The bytes of all ``strings`` end to end, without a copy."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    if not len(strings) or data is None:
        return np.empty(0, np.uint8)
    first, last = np.frombuffer(offsets, np.int64)[
        [strings.offset, strings.offset + len(strings)]
    ]
    return np.frombuffer(data, np.uint8)[first:last]


@dataclass(frozen=True)
class Words:
    """The words of several texts in one flat array, and how many of them each text has."""

    flat: pa.Array
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split ``texts``, none of which is null."""
        trimmed = pc.ascii_trim_whitespace(texts.cast(pa.string()))
        lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        counts = pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)
        return cls(lists.flatten(), counts)

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """The distinct words, and for each word its index among them."""
        encoded = self.flat.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def keep(self, wanted: np.ndarray) -> Words:
        """Only the words that ``wanted`` marks."""
        return Words(self.flat.filter(wanted), run_sums(wanted, self.counts, np.int64))

    def joined(self) -> pa.Array:
        """Each text as its words with one space between them."""
        return pc.binary_join(to_list_array(self.flat, self.counts), " ")


def hash_128(strings: pa.Array) -> np.ndarray:
    """A matrix with the two 64-bit halves of each string's hash."""
    digests = b"".join(
        map(xxhash.xxh3_128_digest, strings.cast(pa.binary()).to_numpy(False))
    )
    return np.frombuffer(digests, np.uint64).reshape(-1, 2)
