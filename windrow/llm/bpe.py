"""Byte-level BPE encoding and decoding of documents with a given vocabulary file."""

from __future__ import annotations

import heapq
import json
import os
import struct
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path
from typing import Any, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, length, make_valid_utf8

from windrow.llm.arrays import chunk_slices
from windrow.llm.frames import unwrap_columns, wrap_columns
from windrow.llm.packets import to_binary
from windrow.llm.words import apply_text_udf
from windrow.runtime.arrow import to_list_array
from windrow.runtime.broadcast import BroadcastObject

# Splits text into pieces for byte-level BPE; merges never cross a piece boundary. The letter and
# number classes depend on the Unicode version of the regex package.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_CACHED_PIECES = 400_000
MAX_CACHED_PIECE_LENGTH = 64
TOKENS_PER_CHUNK = 500_000

_TOMBSTONE = -1


def vocabulary_path(
    directory: str | None = None, name: str = "byte_bpe_50k.json"
) -> str:
    """Return the path of vocabulary file ``name`` in ``directory`` (default: $TOKENIZER_DIR)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            "give the folder of the vocabulary files, or set TOKENIZER_DIR"
        )
    return os.path.join(directory, name)


class Vocabulary:
    """The tokens and merges of a byte-level BPE model."""

    def __init__(self, config: dict[str, Any]) -> None:
        _check_supported(config)
        token_to_id = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        symbol_to_byte = {symbol: byte for byte, symbol in enumerate(alphabet)}
        self._byte_ids = [token_to_id[symbol] for symbol in alphabet]
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        self._ranks = {
            (token_to_id[left], token_to_id[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._merged_ids = [token_to_id[left + right] for left, right in merges]
        self.added_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            token_id: bytes(map(symbol_to_byte.get, token))
            for token, token_id in token_to_id.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self.added_ids.items()
        }
        self.spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)]
        )

    @classmethod
    def load(cls, path: str) -> Self:
        """Read a JSON file in the format of the tokenizers library."""
        return cls(json.loads(Path(path).read_bytes()))

    def merge(self, piece: bytes) -> list[int]:
        """Apply BPE merges to one piece and return its token ids, in O(n log n) for n bytes.

        Symbols form a doubly linked list, and a heap orders candidate merges by rank and then
        position. Merging leaves stale heap entries, which are skipped when popped.
        """
        get_rank, end = self._ranks.get, len(piece)
        symbols = [self._byte_ids[byte] for byte in piece]
        ranks = enumerate(map(get_rank, pairwise(symbols)))
        heap = [(rank, left) for left, rank in ranks if rank is not None]
        heapq.heapify(heap)
        # A sentinel node that never merges borders both ends of the list, as index `end` and -1.
        symbols.append(_TOMBSTONE)
        predecessors = list(range(-1, end))
        successors = list(range(1, end + 2))
        while heap:
            rank, left = heapq.heappop(heap)
            right = successors[left]
            if get_rank((symbols[left], symbols[right])) != rank:
                continue
            symbols[left] = merged_id = self._merged_ids[rank]
            symbols[right] = _TOMBSTONE
            prev_index = predecessors[left]
            next_index = successors[right]
            successors[left], predecessors[next_index] = next_index, left
            if (rank := get_rank((symbols[prev_index], merged_id))) is not None:
                heapq.heappush(heap, (rank, prev_index))
            if (rank := get_rank((merged_id, symbols[next_index]))) is not None:
                heapq.heappush(heap, (rank, left))
        return [symbol for symbol in symbols if symbol != _TOMBSTONE]


def encode_documents(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each document's full text into a ``token_ids`` column, without a shuffle.

    No special tokens are added, but any that appear literally in the text map to their ids. Null
    or empty text yields no tokens. Rows are encoded independently, regardless of ids or duplicates.
    """
    broadcast_vocab = BroadcastObject(docs_df.sparkSession, vocabulary)
    return docs_df.withColumn(
        "token_ids", apply_text_udf(_Encoder(broadcast_vocab).encode, "array<int>")
    )


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``decoded`` column that concatenates the vocabulary strings of ``token_ids``.

    Null and unknown ids are skipped, a null list decodes to an empty string, and invalid UTF-8
    is replaced with U+FFFD.
    """
    token_bytes = vocabulary.spellings

    @arrow_udf("binary")
    def decode_ids(token_ids: pa.Array) -> pa.Array:
        return _decode_to_bytes(token_ids, token_bytes)

    return encoded_df.withColumn("decoded", _decode_utf8(decode_ids("token_ids")))


def encode_and_decode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens``, ``packed_ids`` and the round-tripped text, ``decoded``.

    Combines `encode_documents` and `decode_documents` in one Python worker instead of two. Ids
    are packed as little-endian 32-bit integers, the format that training jobs read from disk.
    """
    encoder = _Encoder(BroadcastObject(docs_df.sparkSession, vocabulary))
    round_trip_df = wrap_columns(
        docs_df,
        both=apply_text_udf(encoder.round_trip, "struct<ids: binary, spelled: binary>"),
    )
    output_columns = {
        "n_tokens": (length("both.ids") / 4).cast("long"),
        "packed_ids": col("both.ids"),
        "decoded": _decode_utf8(col("both.spelled")),
    }
    return unwrap_columns(round_trip_df.withColumns(output_columns), *output_columns)


class _Encoder(dict[str, bytes]):
    """Per-task text encoder with a bounded cache that maps pieces to packed token ids."""

    def __init__(self, vocabulary: BroadcastObject[Vocabulary]) -> None:
        super().__init__()
        self._vocabulary = vocabulary

    def __missing__(self, piece: str) -> bytes:
        packed = _pack_ids(self._vocabulary.value.merge(piece.encode()))
        if len(piece) <= MAX_CACHED_PIECE_LENGTH:
            if len(self) >= MAX_CACHED_PIECES:
                self.clear()
            self[piece] = packed
        return packed

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a list of token ids for each text."""
        packed = [b"".join(self._parts(text)) for text in texts.to_pylist()]
        lengths = np.array([len(ids) // 4 for ids in packed])
        return to_list_array(np.frombuffer(b"".join(packed), "<i4"), lengths)

    def round_trip(self, texts: pa.Array) -> pa.Array:
        """Return each text's packed token ids and the bytes they decode to."""
        ids = self.encode(texts)
        packed = to_binary(ids.values.to_numpy(), pc.list_value_length(ids).to_numpy())
        decoded_bytes = _decode_to_bytes(ids, self._vocabulary.value.spellings)
        return pa.StructArray.from_arrays([packed, decoded_bytes], ["ids", "spelled"])

    def _parts(self, text: str) -> Iterator[bytes]:
        added_ids = self._vocabulary.value.added_ids
        matched_tokens = sorted(
            (token for token in added_ids if token in text), key=len, reverse=True
        )
        added_pattern = "|".join(map(regex.escape, matched_tokens))
        for part in (
            regex.split(f"({added_pattern})", text) if matched_tokens else [text]
        ):
            if part in added_ids:
                yield _pack_ids([added_ids[part]])
            else:
                yield b"".join(
                    map(
                        self.__getitem__,
                        regex.findall(PRETOKENIZE_PATTERN, part, concurrent=False),
                    )
                )


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}i", *ids)


def _decode_to_bytes(token_ids: pa.Array, token_bytes: pa.Array) -> pa.Array:
    lengths = pc.list_value_length(token_ids).fill_null(0).to_numpy()
    decoded_chunks = [pa.array([], pa.binary())]
    for chunk in chunk_slices(lengths, TOKENS_PER_CHUNK):
        ids = token_ids[chunk].flatten().fill_null(-1).to_numpy()
        tokens = token_bytes.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(token_bytes)))
        )
        decoded_chunks.append(
            pc.binary_join(to_list_array(tokens.fill_null(b""), lengths[chunk]), b"")
        )
    return pa.concat_arrays(decoded_chunks)


def _decode_utf8(bytes_col: Column) -> Column:
    return make_valid_utf8(bytes_col.cast("string"))


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, else the next unused one from U+0100."""
    substitutes = map(chr, range(256, 512))
    is_visible = [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
    return [chr(byte) if is_visible[byte] else next(substitutes) for byte in range(256)]


def _check_supported(config: dict[str, Any]) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or config.get("normalizer")
        or any(model.get(option) for option in model_options)
        or any(
            token.get(option)
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE without a normalizer is supported")
