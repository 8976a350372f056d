"""Parameter averaging with one worker per shard, each taking full-batch steps on its shard.

Shards are split into chunks of bounded size. A single-chunk shard runs all its steps in one task.
A larger shard, which may hold much of the corpus, is distributed over *slots* (sub-partitions) in
proportion to its share of the tasks. In each step, a slot receives the shard's weights once and
returns one gradient. The state of these workers is kept in a DataFrame, so this also scales to
many large shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    desc,
    least,
    row_number,
    shiftrightunsigned,
    to_json,
    xxhash64,
)

from windrow.functions.vectors import array_length
from windrow.model.diagnostics import mean_loss
from windrow.model.inference import broadcast_model
from windrow.model.network import ModelState
from windrow.operators.batches import Encoder
from windrow.operators.examples import Examples
from windrow.runtime.broadcast import BroadcastObject
from windrow.runtime.concurrency import side_by_side
from windrow.runtime.partitioning import TASKS_PER_CORE, salted_join
from windrow.runtime.scratch import ScratchDir
from windrow.runtime.sums import PARTIAL_SCHEMA, sum_by_key, sum_over_tasks
from windrow.training.full_batch import ModelSnapshot
from windrow.training.packs import (
    ONE_PACK_PER_ROW_GROUP,
    open_packs,
    pack_spans,
    with_tail,
)

EXAMPLES_PER_CHUNK = 2**16
_WORKER_COLUMNS = ("worker", "n_examples", "n_slots")
_SLOT_KEYS = ("worker", "part")
_WORKER_SCHEMA = "worker string, n_examples bigint, n_slots bigint"


def average_over_shards(
    examples: Examples,
    model: ModelState,
    rounds: int = 3,
    steps: int = 5,
    learning_rate: float = 0.01,
    piece_size: int = EXAMPLES_PER_CHUNK,
) -> tuple[int, list[ModelSnapshot]]:
    """Return the worker count and snapshots of the initial model and each round's averaged model.

    In each round, every worker copies the global model and runs ``steps`` Adam steps. Weights and
    moments are then averaged, weighted by each worker's example count. The spans of ``examples``
    must have ``shard`` and ``seq_id`` columns. ``piece_size`` only controls task size and does not
    affect the result.
    """
    spark, snapshots = examples.spans.sparkSession, []
    with ScratchDir(spark) as scratch, _CachedShards(
        examples, piece_size, scratch
    ) as shards:
        if shards.n_workers == 0:
            return 0, []
        for _ in range(rounds):
            with broadcast_model(examples, model) as model_bc:
                avg_round = _AveragingRound(
                    model_bc, examples.encoder, steps, learning_rate
                )
                mean = shards.total(avg_round, model) / shards.n_examples
            snapshots.append(ModelSnapshot(model, mean[0]))
            model = model.with_state(mean[1:], steps)
    return shards.n_workers, [
        *snapshots,
        ModelSnapshot(model, mean_loss(examples, model)),
    ]


class _CachedShards:
    """Context manager that keeps the partitioned chunks of all shards available across rounds."""

    def __init__(
        self, examples: Examples, piece_size: int, scratch: ScratchDir
    ) -> None:
        self._spark = examples.spans.sparkSession
        # JSON-encode the shard so that a null shard gets a distinct, non-null join key.
        spans_df = examples.spans.withColumn("worker", to_json(array("shard")))
        span_hash = shiftrightunsigned(xxhash64("seq_id", "start"), 1)
        workers_df = (
            spans_df.groupBy("worker")
            .agg(
                F.sum(array_length("offsets")).alias("n_examples"),
                F.min(span_hash).alias("least_lot"),
            )
            .withColumn("n_pieces", ceil(col("n_examples") / piece_size))
        )
        self.n_workers, self.n_examples, n_chunks, self._most_pieces = workers_df.agg(
            count("*"), F.sum("n_examples"), F.sum("n_pieces"), F.max("n_pieces")
        ).first()
        max_tasks = max(
            examples.n_tasks,
            TASKS_PER_CORE * self._spark.sparkContext.defaultParallelism,
        )
        self._n_tasks = min(n_chunks or 1, max_tasks)

        shard_fraction = col("n_examples") / (self.n_examples or 1)
        n_slots = least("n_pieces", ceil(shard_fraction * examples.n_tasks))
        # Subtract the minimum hash so that chunk 0, and therefore slot 0, is never empty.
        chunk_id = (span_hash - col("least_lot")) % col("n_pieces")
        joined_df = salted_join(
            spans_df, workers_df, ["worker"], spread_by=["seq_id", "start"]
        )
        joined_df = joined_df.withColumns({"n_slots": n_slots, "piece": chunk_id})
        keys = [*_WORKER_COLUMNS, "n_pieces", "piece"]
        if examples.tail is not None:
            joined_df = with_tail(joined_df, examples.tail, keys)
        chunks_df = pack_spans(joined_df, keys).withColumn(
            "part", col("piece") % col("n_slots")
        )
        is_single_chunk = col("n_pieces") == 1
        # Schedule the largest shards first to avoid stragglers.
        largest_first = [desc("n_examples"), "worker"]
        self._whole = chunks_df.filter(is_single_chunk).repartitionByRange(
            self._n_tasks, *largest_first
        )
        self._split = None
        if (self._most_pieces or 0) > 1:
            slots_df = chunks_df.filter(~is_single_chunk).repartition(
                max_tasks, *_SLOT_KEYS
            )
            row_no = row_number().over(Window.partitionBy(*_SLOT_KEYS).orderBy("piece"))
            slots_df = slots_df.withColumn("leads", row_no == 1)
            self._split = scratch.pin_bucketed(
                slots_df, _SLOT_KEYS, max_tasks, **ONE_PACK_PER_ROW_GROUP
            )

    def __enter__(self) -> Self:
        self._whole.persist()
        return self

    def __exit__(self, *_: object) -> None:
        self._whole.unpersist()

    def total(self, avg_round: _AveragingRound, model: ModelState) -> np.ndarray:
        """Run one round starting from ``model`` and return the sum of all worker results."""
        size = 1 + model.state.size
        jobs = [
            lambda: sum_over_tasks(
                self._whole, avg_round.report_whole, size, self._n_tasks
            )
        ]
        if self._split is not None:
            jobs.append(lambda: self._total_of_split_shards(avg_round, model))
        return sum(side_by_side(self._spark, *jobs))

    def _total_of_split_shards(
        self, avg_round: _AveragingRound, model: ModelState
    ) -> np.ndarray:
        def aggregate_gradients(chunks_df: DataFrame) -> DataFrame:
            partials_df = chunks_df.mapInArrow(
                avg_round.add_gradients, f"{_WORKER_SCHEMA}, {PARTIAL_SCHEMA}"
            )
            size = 2 + model.layers.size + model.state.size
            return sum_by_key(
                partials_df,
                _WORKER_COLUMNS,
                size,
                min(self._most_pieces, self._n_tasks),
            )

        join_condition = [
            col("leads"),
            *(col(name) == col(f"to_{name}") for name in _SLOT_KEYS),
        ]
        workers_df = aggregate_gradients(self._split)
        for taken in range(avg_round.steps - 1):
            step_fn = partial(avg_round.step_and_send, taken=taken)
            updates_df = workers_df.mapInArrow(
                step_fn, "to_worker string, to_part long, sent binary"
            )
            chunks_df = self._split.join(
                updates_df.hint("merge"), join_condition, "left"
            )
            workers_df = aggregate_gradients(
                chunks_df.sortWithinPartitions(*_SLOT_KEYS, "piece")
            )
        final_step_fn = partial(avg_round.report_split, taken=avg_round.steps - 1)
        return sum_over_tasks(
            workers_df, final_step_fn, 1 + model.state.size, self.n_workers
        )


@dataclass(frozen=True)
class _AveragingRound:
    """Executor-side logic for the workers' optimizer steps in one averaging round.

    A worker's result is the global model's total loss on its examples, followed by the worker's
    final state multiplied by its example count. Before each step, a multi-chunk shard is
    represented by a ``vector`` holding its total loss and gradient and, from the second step on,
    its initial loss and model state. Only the shard's first slot carries those last two forward.
    """

    shared: BroadcastObject[ModelState]
    encoder: Encoder
    steps: int
    learning_rate: float

    def report_whole(self, batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """Run all steps for each single-chunk shard and yield its result."""
        for _, batch in open_packs(self.encoder, batches):
            model, losses = self.shared.value, []
            for _ in range(self.steps):
                loss, gradient = model.loss_and_gradient(batch)
                model = model.step(gradient / len(batch), self.learning_rate)
                losses.append(loss)
            yield np.hstack([losses[0], len(batch) * model.state.ravel()])

    def add_gradients(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield one partial aggregate per slot; these sum to the shard's next ``vector``."""
        global_model = self.shared.value
        chunks = open_packs(self.encoder, batches)
        for _, slot_chunks in groupby(
            chunks, key=lambda chunk: [chunk[0][name] for name in _SLOT_KEYS]
        ):
            slot, first_batch = next(slot_chunks)
            payload = np.frombuffer(slot.get("sent", b""))
            weights = (
                payload[1 : 1 + global_model.layers.size]
                if len(payload)
                else global_model.weights
            )
            model = ModelState(global_model.layers, weights[None])
            slot_batches = chain([first_batch], (batch for _, batch in slot_chunks))
            vector = sum(
                np.hstack(model.loss_and_gradient(batch)) for batch in slot_batches
            )
            if len(payload) > global_model.state.size:
                vector = np.hstack([vector, payload])
            keys = {name: [slot[name]] for name in (*_WORKER_COLUMNS, "part")}
            yield pa.record_batch({**keys, "vector": [vector.tobytes()]})

    def step_and_send(
        self, batches: Iterator[pa.RecordBatch], taken: int
    ) -> Iterator[pa.RecordBatch]:
        """Run one step for each multi-chunk shard and emit its updated weights once per slot."""
        for worker, loss, model in self._take_step(batches, taken):
            for slot_id in range(worker["n_slots"]):
                payload = np.append(
                    loss, model.weights if slot_id else model.state
                ).tobytes()
                row = {
                    "to_worker": [worker["worker"]],
                    "to_part": [slot_id],
                    "sent": [payload],
                }
                yield pa.record_batch(row)

    def report_split(
        self, batches: Iterator[pa.RecordBatch], taken: int
    ) -> Iterator[np.ndarray]:
        """Run the final step for each multi-chunk shard and yield its result."""
        for worker, loss, model in self._take_step(batches, taken):
            yield np.hstack([loss, worker["n_examples"] * model.state.ravel()])

    def _take_step(
        self, batches: Iterator[pa.RecordBatch], taken: int
    ) -> Iterator[tuple[dict[str, Any], float, ModelState]]:
        """Run one step per shard and yield its worker row, initial loss and updated model.

        ``taken`` is the number of steps already completed in this round.
        """
        global_model = self.shared.value
        for worker in chain.from_iterable(batch.to_pylist() for batch in batches):
            vector = np.frombuffer(worker["vector"])
            [loss], gradient, loss_and_state = np.split(
                vector, [1, 1 + global_model.layers.size]
            )
            model = global_model
            if taken:
                loss = loss_and_state[0]
                model = global_model.with_state(loss_and_state[1:], taken)
            yield worker, loss, model.step(
                gradient / worker["n_examples"], self.learning_rate
            )
