"""Partitioning of examples for parameter averaging.

Examples are shuffled once and split into *blocks*. A block is the data one worker trains on in one
averaging round. The number of workers is independent of the data, so the number of rounds and
optimizer steps scales linearly with the number of examples.

Blocks are written to the shared directory, partitioned by ``split``, ``leg`` (a segment of
consecutive rounds) and ``lane`` (a worker partition), with one file per partition and one row group
per block. There is at most one worker partition per core. A task reads its partition block by block
throughout an epoch, so no epoch requires a shuffle.
"""

from __future__ import annotations

import heapq
import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from windrow.functions.draws import seeded_uniform
from windrow.functions.vectors import array_length
from windrow.operators.batches import Encoder, ExampleBatch
from windrow.operators.examples import Examples
from windrow.operators.numbering import RunningTotal
from windrow.operators.splits import TRAIN, VALIDATION
from windrow.runtime import files
from windrow.runtime.lockstep import Team, supports_lockstep
from windrow.runtime.scratch import ScratchDir
from windrow.runtime.sums import sum_over_tasks
from windrow.settings import TrainingSettings
from windrow.training.folds import Fold, Totals
from windrow.training.packs import (
    ONE_PACK_PER_ROW_GROUP,
    open_packs,
    pack_spans,
    with_tail,
)

SPLITS = (TRAIN, VALIDATION)
NUM_WORKERS_KEY = "spark.windrow.workers"
BUCKETS_PER_TASK = 4
ROUNDS_PER_SEGMENT = 256
_BLOCK_KEYS = ["file_no", "split", "leg", "lane", "round_no", "fold", "block"]

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Block:
    """An executor-side block of examples, numbered from 0 within its fold and split."""

    fold: int
    split: str
    number: int
    examples: ExampleBatch


BlockMetricFn = Callable[[Block], np.ndarray]


def iter_blocks(encoder: Encoder, batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for row, examples in open_packs(encoder, batches):
        yield Block(row["fold"], row["split"], row["block"], examples)


@dataclass(frozen=True)
class TrainingPartitions:
    """Executor-side reader for the training blocks in ``count`` worker partitions at ``uri``."""

    uri: str
    count: int
    n_rounds: int
    workers: int
    encoder: Encoder

    def rounds(self, task_group: Team) -> Iterator[Iterator[Block]]:
        """Yield this task's blocks for each round, or an empty iterator if it has none."""

        def get_round_no(block: Block) -> int:
            return block.number // self.workers

        assigned_partitions = range(task_group.rank, self.count, task_group.size)
        block_iters = (
            iter_blocks(self.encoder, self._packs(lane)) for lane in assigned_partitions
        )
        next_round = 0
        for round_no, blocks in groupby(
            heapq.merge(*block_iters, key=get_round_no), get_round_no
        ):
            yield from (iter(()) for _ in range(next_round, round_no))
            yield blocks
            next_round = round_no + 1
        yield from (iter(()) for _ in range(next_round, self.n_rounds))

    def _packs(self, lane: int) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(self.uri)
        for segment in range(math.ceil(self.n_rounds / ROUNDS_PER_SEGMENT)):
            partition_dir = f"{root}/split={TRAIN}/leg={segment}/lane={lane}"
            entries = file_system.get_file_info(
                FileSelector(partition_dir, allow_not_found=True)
            )
            for path in sorted(
                file.path for file in entries if file.extension == "parquet"
            ):
                with pq.ParquetFile(path, filesystem=file_system) as file:
                    for row_group in range(file.num_row_groups):
                        table = file.read_row_group(row_group, use_threads=False)
                        yield from table.append_column(
                            "split", [[TRAIN] * len(table)]
                        ).to_batches()


def get_num_workers(spark: SparkSession, settings: TrainingSettings) -> int:
    """Return the worker count from ``settings``, else the session config, else the core count."""
    n_cores = spark.sparkContext.defaultParallelism
    return settings.workers or int(spark.conf.get(NUM_WORKERS_KEY, str(n_cores)))


class TrainingSet:
    """Examples materialized as blocks in the scratch directory.

    Input spans must have ``seq_id``, ``fold`` (zero-based) and ``split`` columns. Each worker gets
    exactly ``settings.block_size`` examples per round, except in the last round, where the
    remainder is divided evenly. Block contents depend only on the data, the seed and the number
    of workers.

    Attributes:
        settings: The given settings, with the number of workers resolved.
        n_rounds: The number of averaging rounds per epoch for the largest fold.
        n_partitions: The number of input partitions of the corpus.
        lanes: A reader for the training blocks, used by tasks that iterate over all rounds.
    """

    def __init__(
        self,
        examples: Examples,
        settings: TrainingSettings,
        scratch: ScratchDir,
        n_folds: int = 1,
    ) -> None:
        self.spark = examples.spans.sparkSession
        self.encoder = examples.encoder
        self.settings = settings = replace(
            settings, workers=get_num_workers(self.spark, settings)
        )
        self.n_partitions = examples.n_partitions
        self._n_folds = n_folds

        shuffled = _compute_shuffled_offsets(examples, settings.seed)
        sizes = {
            split: [shuffled.totals[fold, split] for fold in range(n_folds)]
            for split in SPLITS
        }
        if not all(sizes[TRAIN]):
            raise ValueError("there are no training examples")
        round_size = settings.workers * settings.block_size
        self.n_rounds = math.ceil(max(sizes[TRAIN]) / round_size)

        n_files = min(
            settings.workers * n_folds, self.spark.sparkContext.defaultParallelism
        )
        n_tasks = n_files * math.ceil(self.n_rounds / ROUNDS_PER_SEGMENT)
        spans_df = _split_at_block_boundaries(shuffled.rows("earlier"), sizes, settings)
        spans_df = _assign_block_partitions(
            spans_df, settings.workers, n_folds, n_files
        )
        if examples.tail is not None:
            spans_df = with_tail(scratch.pin(spans_df), examples.tail, _BLOCK_KEYS)
        blocks_df = pack_spans(
            spans_df.repartitionById(n_tasks, "file_no"), _BLOCK_KEYS, order="earlier"
        )
        blocks_df = blocks_df.drop("file_no").sortWithinPartitions(*_BLOCK_KEYS[1:])

        self._path = scratch.new_path()
        writer = blocks_df.write.options(**ONE_PACK_PER_ROW_GROUP)
        writer.partitionBy("split", "leg", "lane").parquet(self._path)
        self._reader = self.spark.read.schema(blocks_df.schema).option(
            "basePath", self._path
        )
        self._blocks = self._reader.parquet(self._path)
        self._open_legs: dict[int, DataFrame] = {}
        uri = files.to_uri(self.spark, self._path)
        self.lanes = TrainingPartitions(
            uri, n_files, self.n_rounds, settings.workers, self.encoder
        )

    @cached_property
    def in_lockstep(self) -> bool:
        """Whether this cluster lets workers average parameters directly within a single job."""
        if not (supported := supports_lockstep(self.spark)):
            logger.warning(
                "each averaging will be a Spark job of its own, which is slow; to avoid "
                "that, turn off dynamic allocation and name a shared folder that PyArrow can open"
            )
        return supported

    def blocks_of_round(self, round_no: int) -> DataFrame:
        """Return the training blocks for the given zero-based round."""
        return self._leg_of(round_no).filter(col("round_no") == round_no)

    def tasks_of_round(self, round_no: int) -> int:
        """Return the number of tasks that read the training blocks for the given round."""
        return self._leg_of(round_no).rdd.getNumPartitions()

    def sum_over_all(self, metric_fn: BlockMetricFn, size: int) -> np.ndarray:
        """Sum ``metric_fn`` over all training and validation blocks."""
        return self._sum(
            self._blocks, metric_fn, size, self._blocks.rdd.getNumPartitions()
        )

    def _leg_of(self, round_no: int) -> DataFrame:
        """Return the round's segment. Rounds run in order, so only the current one is retained."""
        segment = round_no // ROUNDS_PER_SEGMENT
        if segment not in self._open_legs:
            self._open_legs = {
                segment: self._reader.parquet(
                    f"{self._path}/split={TRAIN}/leg={segment}"
                )
            }
        return self._open_legs[segment]

    def _sum(
        self, blocks_df: DataFrame, metric_fn: BlockMetricFn, size: int, n_tasks: int
    ) -> np.ndarray:
        encoder = self.encoder

        def compute_block_metrics(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[np.ndarray]:
            return (metric_fn(block).ravel() for block in iter_blocks(encoder, batches))

        return sum_over_tasks(blocks_df, compute_block_metrics, size, n_tasks)

    @cached_property
    def folds(self) -> list[Fold]:
        """Per-fold example counts and label sums, computed in one pass without building features."""
        shape = (self._n_folds, len(SPLITS), 2 + self.encoder.dim)

        def compute_label_stats(block: Block) -> np.ndarray:
            labels = block.examples.labels()
            sums = np.zeros(shape)
            block_stats = np.hstack(
                [len(labels), np.vdot(labels, labels), labels.sum(axis=0)]
            )
            sums[block.fold, SPLITS.index(block.split)] = block_stats
            return sums

        def to_totals(sums: np.ndarray) -> Totals:
            return Totals(int(sums[0]), sums[1], sums[2:])

        fold_stats = self.sum_over_all(compute_label_stats, math.prod(shape)).reshape(
            shape
        )
        return [
            Fold(to_totals(train), to_totals(validation))
            for train, validation in fold_stats
        ]

    @cached_property
    def feature_means(self) -> np.ndarray:
        """Per-fold mean of each feature over the training examples."""
        shape = (self._n_folds, self.encoder.n_features)

        def sum_features(block: Block) -> np.ndarray:
            sums = np.zeros(shape)
            for chunk in block.examples.chunks():
                sums[block.fold] += chunk.features().sum(axis=0)
            return sums

        train_df = self._blocks.filter(col("split") == TRAIN)
        sums = self._sum(
            train_df, sum_features, math.prod(shape), train_df.rdd.getNumPartitions()
        )
        return sums.reshape(shape) / [[fold.train.count] for fold in self.folds]


def _compute_shuffled_offsets(examples: Examples, seed: int) -> RunningTotal:
    """Compute running example counts per fold and split, with spans in seeded random order."""
    spans = examples.spans.withColumn(
        "lot", seeded_uniform(["seq_id", "start"], seed, "order")
    )
    bucket = floor(col("lot") * BUCKETS_PER_TASK * examples.n_tasks)
    sort_keys = ["lot", "seq_id", "start"]
    return RunningTotal(
        spans, array_length("offsets"), bucket, sort_keys, within=["fold", "split"]
    )


def _split_at_block_boundaries(
    spans: DataFrame, sizes: dict[str, list[int]], settings: TrainingSettings
) -> DataFrame:
    """Add a ``block`` column, splitting the windows of any span that crosses a block boundary.

    Blocks are numbered in round order. ``sizes`` holds the example count per split and fold.
    """
    workers = settings.workers
    round_size = settings.workers * settings.block_size
    n_train, n_validation = (lit(sizes[split]).cast("array<long>") for split in SPLITS)
    fold_sizes = when(col("split") == TRAIN, n_train).otherwise(n_validation)

    def count_examples(round_no: Column) -> Column:
        return least(get(fold_sizes, "fold") - round_no * round_size, lit(round_size))

    def get_block_no(index: Column) -> Column:
        round_no = floor(index / round_size)
        return round_no * workers + floor(
            index % round_size * workers / count_examples(round_no)
        )

    def get_block_start(block_no: Column) -> Column:
        round_no = floor(block_no / workers)
        return round_no * round_size + ceil(
            block_no % workers * count_examples(round_no) / workers
        )

    span_start = col("earlier")
    block_numbers = explode(
        sequence(
            get_block_no(span_start),
            get_block_no(span_start + array_length("offsets") - 1),
        )
    )
    start = greatest(get_block_start(col("block")) - span_start, lit(0))
    end = get_block_start(col("block") + 1) - span_start
    offsets = F.slice("offsets", (start + 1).cast("int"), (end - start).cast("int"))
    sliced_df = spans.withColumn("block", block_numbers).withColumn("offsets", offsets)
    return sliced_df.filter(array_length("offsets") > 0)


def _assign_block_partitions(
    spans_df: DataFrame, workers: int, n_folds: int, n_files: int
) -> DataFrame:
    """Add round, segment and partition columns, distributing all folds' workers round-robin."""
    round_no = floor(col("block") / workers)
    segment = floor(round_no / ROUNDS_PER_SEGMENT)
    worker_id = col("block") % workers * n_folds + col("fold")
    lane = worker_id % n_files
    file_no = (segment * n_files + lane).cast("int")
    return spans_df.withColumns(
        {"round_no": round_no, "leg": segment, "lane": lane, "file_no": file_no}
    )
