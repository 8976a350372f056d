"""Document-level features that separate prose from low-quality text in any alphabetic language."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from windrow.llm.arrays import (
    RollingHasher,
    concat_ranges,
    run_starts,
    run_sums,
    mix_hash64,
)
from windrow.llm.words import Words, byte_lengths, string_bytes

# Character classes, each measured as a fraction of the text's bytes.
CHARACTER_CLASSES = {
    "lower_case": string.ascii_lowercase,
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "punctuation": ".,;:'\"-()",
    "exclamations": "!?",
    "symbols": "#$%&*+/<=>@[\\]^_`{|}~",
    "line_breaks": "\n",
}
# Word patterns, each measured as a fraction of the text's words.
WORD_PATTERNS = {
    "short_words": r"^\pL{1,3}$",
    "overlong_words": r"^.{25}",
    "letterless_words": r"^\PL+$",
    "shouted_words": r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$",
    "decorated_words": r"[^\pL\pN]{2}$",
}
# Word n-gram lengths for which the repetition rate is measured.
NGRAM_LENGTHS = (1, 2, 5)
# Short n-grams recur in any long text, so count repeats only within segments of this many words.
SEGMENT_WORDS = 256
# Prose rarely repeats n-grams of this length, so their repeats are counted over the whole text.
LONG_NGRAM_WORDS = 10
STATISTIC_NAMES = (
    *CHARACTER_CLASSES,
    *WORD_PATTERNS,
    *(f"repeated_{length}_grams" for length in NGRAM_LENGTHS),
    "repeated_long_phrases",
    "stutter",
    "word_length",
    "shortness",
)
# Smooth ratios with a pseudocount of ordinary words so that short texts give only a weak signal.
PRIOR_WORDS = 8


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in `STATISTIC_NAMES` order."""
    words = Words.of(texts)
    vocabulary, word_ids = words.vocabulary()
    n_bytes = byte_lengths(texts)
    n_words = words.counts
    pattern_masks = [
        pc.match_substring_regex(vocabulary, pattern).to_numpy(zero_copy_only=False)[
            word_ids
        ]
        for pattern in WORD_PATTERNS.values()
    ]
    word_counts = [run_sums(mask, n_words) for mask in pattern_masks]
    hasher = RollingHasher(mix_hash64(word_ids.astype(np.uint64) + 1))
    word_counts += [
        _count_repeated_ngrams(hasher, n_words, n, SEGMENT_WORDS) for n in NGRAM_LENGTHS
    ]
    word_counts.append(_count_repeated_ngrams(hasher, n_words, LONG_NGRAM_WORDS))
    word_counts.append(
        run_sums(
            (word_ids == np.roll(word_ids, 1)) & (concat_ranges(0, n_words) > 0),
            n_words,
        )
    )

    smoothed_words = n_words + PRIOR_WORDS
    smoothed_bytes = n_bytes + 6 * PRIOR_WORDS
    return np.column_stack(
        [
            _count_character_classes(texts) / smoothed_bytes[:, None],
            np.column_stack(word_counts) / smoothed_words[:, None],
            np.log(smoothed_bytes / smoothed_words),
            PRIOR_WORDS / smoothed_words,
        ]
    )


def _count_character_classes(texts: pa.Array) -> np.ndarray:
    membership = [
        [chr(byte) in chars for chars in CHARACTER_CLASSES.values()]
        for byte in range(256)
    ]
    membership = np.array(membership, float)
    buffers = np.split(string_bytes(texts), np.cumsum(byte_lengths(texts))[:-1])
    return np.array(
        [np.bincount(buffer, minlength=256) @ membership for buffer in buffers]
    )


def _count_repeated_ngrams(
    hasher: RollingHasher,
    n_words: np.ndarray,
    length: int,
    segment_words: int | None = None,
) -> np.ndarray:
    """Count each text's repeated n-grams, only within segments if ``segment_words`` is set."""
    ngram_counts = np.maximum(n_words - length + 1, 0)
    hashes = hasher(concat_ranges(run_starts(n_words), ngram_counts), length)
    positions = concat_ranges(0, ngram_counts)
    segment_ids = np.cumsum(
        (positions % segment_words if segment_words else positions) == 0,
        dtype=np.uint64,
    )
    # Put the segment id in the high bits so that sorting keeps hashes grouped by segment.
    keys = np.sort(segment_ids << 40 | hashes >> 24)
    return run_sums(np.diff(keys, prepend=~keys[:1]) == 0, ngram_counts)
