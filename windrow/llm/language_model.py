"""Document scoring with a context-mixing model and a unigram baseline, both trained on the corpus.

Every training text is counted. Each block aggregates its bytes into distinct events and shuffles
them to buckets keyed by their longest context. These counts stay distributed regardless of size;
only the short-context tables and the mixer weights are broadcast. Each bucket predicts an event
once and returns the result to every block containing it. Word counts are distributed the same way.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, length, lit

from windrow.llm import packets
from windrow.llm.arrays import (
    PerfectHash,
    chunk_slices,
    concat_ranges,
    run_starts,
    run_sums,
    mix_hash64,
)
from windrow.llm.blocks import Blocks, KeyCounts
from windrow.llm.context_mixing import (
    BYTES_PER_REFINEMENT,
    Contexts,
    Mixer,
    Refiner,
    log_counts,
)
from windrow.llm.frames import unwrap_columns, wrap_columns
from windrow.llm.words import Words, byte_lengths, hash_128, string_bytes, text_or_empty
from windrow.runtime.broadcast import BroadcastObject
from windrow.runtime.scratch import ScratchDir
from windrow.runtime.sums import sum_over_tasks

# Terminates every text. It is whitespace, so it never occurs inside a word.
END_OF_TEXT = "\n"
BYTES_PER_CHUNK = 2**15
KEY_BYTES_PER_MERGE = 2**22
BUCKETS_PER_TASK = 4
EVENTS_PER_LEARNER = 150_000
CELLS_PER_SLICE = 2**16

_COUNTS_SCHEMA = "bucket long, keys binary, counts binary"
_RESULT_SCHEMA = (
    "n_tokens long, n_known long, train_tokens long, base_score double, "
    "score double, n_bytes long, bits_per_byte double"
)


def score_documents(
    docs: DataFrame,
    train: Column,
    contexts: Contexts = Contexts(),
    n_learners: int | None = None,
) -> DataFrame:
    """Train on the rows matching ``train``, then score all of ``docs`` and drop the text column.

    Each text is normalized to its words, ASCII-lowercased and joined by single spaces, plus an
    end-of-text marker. ``score`` is the mixing model's log10 probability of those ``n_bytes``,
    also reported as ``bits_per_byte``. ``base_score`` is the unigram log10 probability of the
    ``n_tokens`` (words and marker), with add-0.5 smoothing over the ``train_tokens``. ``n_known``
    is the number of those tokens seen in training.

    At most ``n_learners`` tasks train the mixer in parallel (default: the session's parallelism).

    Null text is treated as empty, and rows where ``train`` is null are excluded from training.
    Adaptive state is reset after each text, so identical texts get the same score. Duplicate rows
    are all counted. Without training rows, each bit has probability 0.5. Empty input returns an
    empty DataFrame.
    """
    if n_learners is None:
        n_learners = docs.sparkSession.sparkContext.defaultParallelism
    if n_learners < 1:
        raise ValueError(f"n_learners must be at least 1, not {n_learners}")
    train = coalesce(train, lit(False))
    blocks = Blocks(
        wrap_columns(docs, without="text", text=text_or_empty(), train=train)
    )
    token_totals = blocks.totals(lambda block: _Tokens(block).tally)
    sums = token_totals.agg(F.sum("corpus_count"), F.sum("corpus_keys")).first()
    n_tokens, n_distinct = (value or 0 for value in sums)
    predictions = _predict_event_logits(blocks, contexts, n_learners)
    n_buckets = blocks.n_buckets

    def score_block(
        block: pa.RecordBatch, totals: np.ndarray, logits: np.ndarray
    ) -> pa.Table:
        tokens = _Tokens(block)
        events = _Events(tokens.words, contexts, n_buckets)
        n_bytes = events.n_bytes
        bits = events.bits(logits)
        return pa.table(
            {
                "row": block["row"],
                **tokens.baseline(totals, n_tokens, n_distinct),
                "score": -bits * math.log10(2),
                "n_bytes": n_bytes,
                "bits_per_byte": bits / n_bytes,
            }
        )

    schema = blocks.schema(_RESULT_SCHEMA)
    return unwrap_columns(
        blocks.apply(score_block, schema, token_totals, predictions), *schema.names[1:]
    )


class _Tokens:
    """The tokens of one block. ``tally`` has a key for every token but counts training rows only."""

    def __init__(self, block: pa.RecordBatch) -> None:
        self.words = Words.of(pc.ascii_lower(block["text"]))
        vocabulary, self._index = self.words.vocabulary()
        train = block["train"].to_numpy(zero_copy_only=False)
        train_token_ids = self._index[np.repeat(train, self.words.counts)]
        counts = np.append(
            np.bincount(train_token_ids, minlength=len(vocabulary)), train.sum()
        )
        self.tally = KeyCounts(
            hash_128(pa.concat_arrays([vocabulary, pa.array([END_OF_TEXT])])), counts
        )

    def baseline(
        self, totals: np.ndarray, n_tokens: int, n_distinct: int
    ) -> dict[str, np.ndarray]:
        """Compute the unigram baseline columns for each text."""
        counts = totals[self.tally.index]

        def sum_per_text(values: np.ndarray, dtype: type) -> np.ndarray:
            return run_sums(values[self._index], self.words.counts, dtype) + values[-1]

        probabilities = (counts + 0.5) / (n_tokens + 0.5 * (n_distinct + 1))
        return {
            "n_tokens": self.words.counts + 1,
            "n_known": sum_per_text(counts > 0, np.int64),
            "train_tokens": np.full(len(self.words.counts), n_tokens),
            "base_score": sum_per_text(np.log10(probabilities), np.float64),
        }


class _Events:
    """The events (a byte plus its preceding context) for every byte of a block's texts.

    End-of-text markers count as bytes and are also used to left-pad each text.
    """

    def __init__(self, words: Words, contexts: Contexts, n_buckets: int) -> None:
        self._texts = words.joined()
        self._n_buckets = n_buckets
        self._mask = 256**contexts.event_bytes - 1
        self.n_bytes = byte_lengths(self._texts) + 1

    def counted(self, train: np.ndarray) -> pa.Table:
        """Pack all distinct events by bucket, with their counts in the ``train`` texts."""
        train_events, counts = self._distinct(self._texts.filter(train))
        other_events, _ = self._distinct(self._texts.filter(~train))
        merged = KeyCounts(
            np.append(train_events, other_events),
            np.pad(counts, (0, len(other_events))),
        )
        return packets.pack_by_bucket(
            self._buckets(merged.keys[:, 0]), keys=merged.keys, counts=merged.counts
        )

    def bits(self, logits: np.ndarray) -> np.ndarray:
        """Return each text's log loss in bits, given the logits for the events from `counted`."""
        distinct, _ = self._distinct(self._texts)
        bucketed_events = distinct[np.argsort(self._buckets(distinct), kind="stable")]
        logit_lookup = PerfectHash(bucketed_events, logits)
        bits = []
        for chunk in chunk_slices(self.n_bytes, BYTES_PER_CHUNK):
            events = self._of(self._texts[chunk])
            content = events.astype(np.uint8)
            log_odds = logit_lookup[events].view((np.int8, 8))
            for text_start, text_end in pairwise(
                [0, *np.cumsum(self.n_bytes[chunk]).tolist()]
            ):
                refiner = Refiner()
                for start in range(text_start, text_end, BYTES_PER_REFINEMENT):
                    span = slice(start, min(start + BYTES_PER_REFINEMENT, text_end))
                    refiner.read(content[span], log_odds[span])
                bits.append(refiner.bits)
        return np.array(bits)

    def _of(self, texts: pa.Array) -> np.ndarray:
        padded = pc.binary_join_element_wise(END_OF_TEXT * 7, texts, END_OF_TEXT, "")
        content = string_bytes(padded)
        lengths = byte_lengths(padded)
        events = np.ndarray(len(content) - 7, ">u8", content, strides=1).astype(
            np.uint64
        )
        events &= self._mask
        return np.delete(
            events,
            concat_ranges(np.cumsum(lengths)[:-1] - 7, np.full(len(texts) - 1, 7)),
        )

    def _distinct(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct events and their counts. Buffers all events in one array."""
        sizes = byte_lengths(texts) + 1
        events = np.empty(sizes.sum(), np.uint64)
        starts = run_starts(sizes)
        for chunk in chunk_slices(sizes, BYTES_PER_CHUNK):
            events[starts[chunk.start] :][: sizes[chunk].sum()] = self._of(texts[chunk])
        events.sort()
        first_indices = np.flatnonzero(
            np.append(True, events[1:] != events[:-1])[: len(events)]
        )
        return events[first_indices], np.diff(first_indices, append=len(events))

    def _buckets(self, events: np.ndarray) -> np.ndarray:
        return packets.assign_buckets(mix_hash64(events >> 8), self._n_buckets)


def _predict_event_logits(
    blocks: Blocks, contexts: Contexts, n_learners: int
) -> DataFrame:
    """Predict per-bit logits for each block's events, packed as eight bytes each in ``totals``."""
    event_counts = _count_events_by_bucket(blocks, contexts)
    tables, weights = _train(event_counts, contexts, blocks.n_buckets, n_learners)

    def predict(bucket: pa.Table) -> pa.Table:
        merged = KeyCounts(*_unpack_counts(bucket))
        events = merged.keys[:, 0]
        log_odds = Mixer(contexts, tables.value, events, merged.counts).log_odds(
            events, weights
        )
        totals = packets.to_binary(
            log_odds[merged.index], byte_lengths(bucket["keys"]) // 8
        )
        return bucket.select(["block", "bucket"]).append_column("totals", totals)

    return event_counts.groupBy("bucket").applyInArrow(
        predict, "block long, bucket long, totals binary"
    )


def _count_events_by_bucket(blocks: Blocks, contexts: Contexts) -> DataFrame:
    """Store each block's event counts by bucket, so training and prediction share one shuffle."""
    make_events = partial(_Events, contexts=contexts, n_buckets=blocks.n_buckets)

    def count_events(block: pa.RecordBatch) -> pa.Table:
        events = make_events(Words.of(pc.ascii_lower(block["text"])))
        counted = events.counted(block["train"].to_numpy(zero_copy_only=False))
        return counted.append_column(
            "block", pa.repeat(block["block"][0], len(counted))
        )

    event_counts = blocks.apply(count_events, f"{_COUNTS_SCHEMA}, block long")
    spark = event_counts.sparkSession
    n_tasks = max(
        spark.sparkContext.defaultParallelism, blocks.n_buckets // BUCKETS_PER_TASK
    )
    n_tasks = min(
        n_tasks, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    by_bucket = event_counts.repartition(n_tasks, "bucket")
    return ScratchDir(spark).pin_bucketed(
        by_bucket, ["bucket"], n_tasks, compression="zstd"
    )


def _train(
    event_counts: DataFrame, contexts: Contexts, n_buckets: int, n_learners: int
) -> tuple[BroadcastObject[list[np.ndarray]], np.ndarray]:
    """Build the short-context count tables and train the mixer weights.

    Whole buckets are assigned to shards of about `EVENTS_PER_LEARNER` distinct events. In each
    wave, every learner trains on one shard, starting from the previous wave's averaged state, so
    a larger corpus adds training steps rather than learners.
    """
    spark = event_counts.sparkSession
    with ScratchDir(spark) as scratch:
        events = scratch.pin(
            event_counts.groupBy("bucket").applyInArrow(_merge_counts, _COUNTS_SCHEMA)
        )
        n_events = events.agg(F.sum(length("keys") / 8)).first()[0] or 1
        n_shards = min(math.ceil(n_events / EVENTS_PER_LEARNER), n_buckets)
        shard_id = (col("bucket") % n_shards).cast("int")
        events = events.repartitionById(n_shards, shard_id)
        tables = BroadcastObject(spark, _build_count_tables(events, contexts))

        # Partition by wave so that each wave reads only its own events.
        waves, path = (
            events.withColumn("wave", floor(shard_id / n_learners)),
            scratch.new_path(),
        )
        waves.write.partitionBy("wave").parquet(path)
        waves = spark.read.schema(waves.schema).parquet(path)
        state = contexts.initial_state()
        for wave, first_shard in enumerate(range(0, n_shards, n_learners)):
            n_tasks = min(n_learners, n_shards - first_shard)
            shards = waves.filter(col("wave") == wave).repartitionById(
                n_tasks, shard_id
            )
            state = _train_and_average(shards, n_tasks, contexts, tables, state)
        return tables, state[0]


def _merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge packets into one, summing counts by key and dropping keys with a zero count."""
    merged = KeyCounts(np.empty(0, np.uint64))
    bucket = 0
    for batch in batches:
        bucket = batch["bucket"][0].as_py()
        for chunk in chunk_slices(byte_lengths(batch["keys"]), KEY_BYTES_PER_MERGE):
            keys, counts = _unpack_counts(batch[chunk])
            keys = keys[counts > 0]
            counts = counts[counts > 0]
            merged = KeyCounts(
                np.append(merged.keys, keys), np.append(merged.counts, counts)
            )
    buckets = np.full(len(merged.keys), bucket)
    yield from packets.pack_by_bucket(
        buckets, keys=merged.keys, counts=merged.counts
    ).to_batches()


def _unpack_counts(counted: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return packets.unpack(counted["keys"], np.uint64), packets.unpack(
        counted["counts"], np.int64
    )


def _build_count_tables(events: DataFrame, contexts: Contexts) -> list[np.ndarray]:
    """Build a fixed-size table of 0-bit and 1-bit log counts per slot for each short order."""
    sizes = np.array(
        [2 * contexts.n_slots(order) for order in contexts.short_orders], np.int64
    )

    def count_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for order, offset in zip(contexts.short_orders, run_starts(sizes)):
                table = contexts.count_bits(*_unpack_counts(batch), order).ravel()
                nonzero = np.flatnonzero(table)
                slices = (offset + nonzero) // CELLS_PER_SLICE
                packed = packets.pack_by_bucket(
                    slices, keys=offset + nonzero, counts=table[nonzero]
                )
                yield from packed.to_batches()

    def to_dense_log_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for merged in _merge_counts(batches):
            cells, counts = _unpack_counts(merged)
            dense = np.bincount(
                cells.view(np.int64) % CELLS_PER_SLICE, counts, CELLS_PER_SLICE
            )
            log_count_bytes = log_counts(dense).tobytes()
            yield pa.record_batch(
                {"bucket": merged["bucket"], "cells": [log_count_bytes]}
            )

    slices = events.mapInArrow(count_bits, _COUNTS_SCHEMA).groupBy("bucket")
    slices = slices.applyInArrow(
        to_dense_log_counts, "bucket long, cells binary"
    ).toArrow()
    cells = np.full(
        (-(-sizes.sum() // CELLS_PER_SLICE), CELLS_PER_SLICE), log_counts(0)
    )
    for slice_id, values in zip(slices["bucket"].to_pylist(), slices["cells"]):
        cells[slice_id] = np.frombuffer(values.as_buffer(), np.float16)
    return [
        table.reshape(-1, 2) for table in np.split(cells.ravel(), np.cumsum(sizes))[:-1]
    ]


def _train_and_average(
    events: DataFrame,
    n_tasks: int,
    contexts: Contexts,
    tables: BroadcastObject[list[np.ndarray]],
    state: np.ndarray,
) -> np.ndarray:
    """Train each task from ``state`` and average the results, weighted by training bytes."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for local_events, counts in map(
            _unpack_counts, filter(len, _merge_counts(batches))
        ):
            local_state = Mixer(contexts, tables.value, local_events, counts).learn(
                state
            )
            yield np.append(local_state, 1) * counts.sum()

    sums = sum_over_tasks(events, train_partition, state.size + 1, n_tasks)
    return (
        (sums[:-1] / sums[-1]).astype(np.float32).reshape(state.shape)
        if sums[-1]
        else state
    )
