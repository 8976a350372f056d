"""Position-aware training examples.

An example's features are the concatenated token vectors of its window, each with its slot's
positional encoding added. Its label is the vector of the window's last token. Features are about
500 times the size of the token they represent, so they are built in the task that consumes them
and are never shuffled or cached.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    lit,
    sequence,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from windrow.functions.encoding import slot_encodings
from windrow.functions.vectors import add, array_literal
from windrow.operators.batches import (
    ENCODER_INPUTS,
    Encoder,
    ExampleBatch,
    coalesce_span_batches,
    slice_spans,
)
from windrow.operators.lookup import (
    Lookup,
    LookupTail,
    join_by_token,
    lookup_embeddings,
)
from windrow.operators.sequences import build_spans, label_tokens
from windrow.runtime.arrow import (
    from_packed,
    to_task_schema,
    to_list_array,
    to_packed,
    to_vectors,
)
from windrow.runtime.partitioning import spread
from windrow.runtime.sums import sum_over_tasks
from windrow.settings import WindowSettings

EXAMPLES_PER_OUTPUT_BATCH = 2048
# Spark sorts this many window slot rows in under 200 MB. A lower value would hurt compression.
SORTED_SLOTS_PER_TASK = 2_000_000
EXAMPLE_FIELDS = "features array<double>, label array<double>"
CHECKSUM_FIELDS = "feature_sum double, weighted_sum double"
SLOT_PREFIX = "features_"

Columns = Mapping[str, np.ndarray | pa.Array | list]


@dataclass(frozen=True)
class Examples:
    """A distributed set of examples in compact form.

    Attributes:
        spans: The windows, as described in `windrow.operators.sequences`.
        encoder: Expands spans to features and labels inside a task.
        n_tasks: The number of tasks that expand the spans.
        n_partitions: The number of input partitions of the corpus, before any repartitioning.
        keys: Columns that, together with ``start``, uniquely identify a span.
        tail: Vectors not broadcast to the encoder. They are joined last, after any other shuffle.
    """

    spans: DataFrame
    encoder: Encoder
    n_tasks: int
    n_partitions: int
    keys: Sequence[str]
    tail: LookupTail | None

    @classmethod
    def of(
        cls,
        sequences: DataFrame,
        lookup: Lookup,
        window: WindowSettings = WindowSettings(),
        keys: Sequence[str] = ("seq_id",),
    ) -> Examples:
        """Create one example per window of ``sequences``, which must be unique on ``keys``."""
        return cls.of_spans(build_spans(sequences, window), lookup, window, keys)

    @classmethod
    def of_spans(
        cls,
        spans: DataFrame,
        lookup: Lookup,
        window: WindowSettings = WindowSettings(),
        keys: Sequence[str] = ("seq_id",),
    ) -> Examples:
        """Create one example per window listed in ``spans``."""
        n_partitions = spans.rdd.getNumPartitions()
        head, tail = lookup.head_and_tail(spans)
        spans, n_tasks = spread(spans)
        if tail is not None:
            n_tasks = max(
                n_tasks,
                int(spans.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            )
        return cls(
            spans, Encoder(head, lookup.dim, window), n_tasks, n_partitions, keys, tail
        )

    def map(
        self,
        func: Callable[[ExampleBatch], Columns],
        schema: str,
        keep_cols: Sequence[str],
        alike_together: bool = False,
    ) -> DataFrame:
        """Return one row per example with ``keep_cols``, ``start`` and the output of ``func``.

        With ``alike_together``, each task clusters examples that share tokens. They are sorted
        before features are built, so this adds no shuffle or spill.
        """
        encoder = self.encoder
        passthrough_fields = [self.spans.schema[name] for name in (*keep_cols, "start")]
        output_schema = StructType([*passthrough_fields, *to_task_schema(schema)])
        arrow_schema = to_arrow_schema(output_schema)

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for spans in (
                coalesce_span_batches(batches)
                if alike_together
                else slice_spans(batches)
            ):
                starts = spans["start"].to_numpy()
                examples = encoder.encode(spans)
                if alike_together:
                    examples = examples.alike_together()
                for batch in examples.chunks(EXAMPLES_PER_OUTPUT_BATCH):
                    columns = {name: spans[name].take(batch.span) for name in keep_cols}
                    columns["start"] = starts[batch.span] + batch.offset
                    yield pa.record_batch(
                        {**columns, **func(batch)}, schema=arrow_schema
                    )

        return self._input(*keep_cols, "start").mapInArrow(map_partition, output_schema)

    def flat_map(
        self, func: Callable[[ExampleBatch], Iterable[Columns]], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each batch to emit any number of rows, such as partial aggregates."""
        encoder = self.encoder
        output_schema = to_task_schema(schema)
        arrow_schema = to_arrow_schema(output_schema)

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for spans in batches:
                for columns in func(encoder.encode(spans)):
                    yield pa.record_batch(dict(columns), schema=arrow_schema)

        return self._input().mapInArrow(map_partition, output_schema)

    def sum(self, func: Callable[[ExampleBatch], np.ndarray], size: int) -> np.ndarray:
        """Apply ``func`` to each batch and sum the resulting arrays of length ``size``."""
        encoder = self.encoder

        def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
            return (func(encoder.encode(spans)) for spans in batches)

        return sum_over_tasks(self._input(), map_partition, size, self.n_tasks)

    def _input(self, *extra_cols: str) -> DataFrame:
        spans, join_keys = self.spans, [*self.keys, "start"]
        if self.tail is not None:
            vectors = self.tail.vectors_for(spans, join_keys).repartition(
                self.n_tasks, *join_keys
            )
            tails = vectors.groupBy(*join_keys).agg(
                collect_list("vector").alias("tail")
            )
            spans = spans.repartition(self.n_tasks, *join_keys).join(
                tails, join_keys, "left"
            )
        return spans.select(
            *extra_cols, *(name for name in ENCODER_INPUTS if name in spans.columns)
        )


def build_examples(
    examples: Examples,
    keep_cols: Sequence[str] = ("seq_id",),
    checksums: bool = False,
    by_slot: bool = False,
) -> DataFrame:
    """Expand each example into a row with its ``features`` and ``label``.

    With ``checksums``, also add ``feature_sum`` and ``weighted_sum``, which weights each feature
    by its 1-based index. These allow stored tables to be compared without reading the features.

    With ``by_slot``, split the features into ``features_0``, ``features_1`` and so on: one binary
    column of little-endian doubles per slot. The same token in the same slot always produces the
    same bytes, so a file format can dictionary-encode them. `concat_slot_columns` reverses this.

    Similar examples are clustered so that they compress better when written.
    """
    n_slots = examples.encoder.n_features // examples.encoder.dim
    slot_cols = [f"{SLOT_PREFIX}{slot}" for slot in range(n_slots)]

    def build_columns(batch: ExampleBatch) -> Columns:
        features = batch.features()
        columns = {"label": to_vectors(batch.labels())}
        if by_slot:
            columns.update(zip(slot_cols, map(to_packed, np.hsplit(features, n_slots))))
        else:
            columns["features"] = to_vectors(features)
        if checksums:
            columns["feature_sum"] = features.sum(axis=1)
            columns["weighted_sum"] = features @ np.arange(1.0, features.shape[1] + 1)
        return columns

    slot_fields = ", ".join(f"{name} binary" for name in slot_cols)
    fields = f"{slot_fields}, label array<double>" if by_slot else EXAMPLE_FIELDS
    schema = f"{CHECKSUM_FIELDS}, {fields}" if checksums else fields
    return examples.map(build_columns, schema, keep_cols, alike_together=True)


def concat_slot_columns(df: DataFrame) -> DataFrame:
    """Replace the slot columns of examples built with ``by_slot`` by one ``features`` array."""
    slot_cols = [name for name in df.columns if name.startswith(SLOT_PREFIX)]
    features = arrow_udf(from_packed, "array<double>")(concat(*slot_cols))
    return df.select(
        *df.drop(*slot_cols, "label").columns, features.alias("features"), "label"
    )


def concat_vectors(
    examples: Examples, keep_cols: Sequence[str] = ("seq_id",)
) -> DataFrame:
    """Concatenate each window's token vectors into ``features``, without encoding or padding.

    In a run of consecutive windows, each window adds only one new token. The vectors of the whole
    run are therefore sent from Python to Spark once, on the first window's row, and Spark slices
    the individual windows from them.
    """
    dim = examples.encoder.dim
    n_features = examples.encoder.n_features

    def concat_run_vectors(batch: ExampleBatch) -> Columns:
        n_windows = batch.run_lengths()
        is_new_token = batch.filled()
        is_new_token[n_windows == 0, :-1] = False
        vectors = batch.slot_vectors()[is_new_token]
        n_tokens = np.where(n_windows > 0, batch.lengths() + n_windows - 1, 0)
        return {
            "_n_windows": n_windows,
            "_vectors": to_list_array(vectors.ravel(), n_tokens * dim),
        }

    runs = examples.map(
        concat_run_vectors, "_n_windows int, _vectors array<double>", keep_cols
    )
    n_windows = col("_n_windows")
    shift = col("_shift")
    shifts = explode(when(n_windows > 0, sequence(lit(0), n_windows - 1)))
    return runs.withColumn("_shift", shifts).select(
        *keep_cols,
        (col("start") + shift).alias("start"),
        F.slice("_vectors", shift * dim + 1, n_features).alias("features"),
    )


def add_positional_encoding(
    slots: DataFrame, lookup: Lookup, window: WindowSettings = WindowSettings()
) -> DataFrame:
    """Add ``vector`` to each window slot row: the token's vector plus the positional encoding.

    The sums are precomputed before the join, once per token and slot instead of once per row.
    Rows with the same sum are clustered within each partition so that any codec can compress the
    repeats. This sorts entire partitions, so build the windows with ``slots_per_task`` set to
    `SORTED_SLOTS_PER_TASK`.
    """
    # Sort while rows are narrow. Spark drops a sort before a join, but not across a generator.
    sorted_slots = slots.sortWithinPartitions(xxhash64("token_id", "slot"))
    sorted_slots = sorted_slots.withColumn("slot", explode(array("slot")))
    encodings = array_literal(slot_encodings(lookup.dim, window))
    by_slot = transform(encodings, lambda encoding: add("embedding", encoding))
    sums = lookup.table.select("token_id", by_slot.alias("by_slot"))
    vector = get(coalesce("by_slot", encodings), "slot").alias("vector")
    return join_by_token(sorted_slots, sums, window.size * lookup.dim).select(
        *slots.columns, vector
    )


def build_window_labels(
    sequences: DataFrame, lookup: Lookup, window: WindowSettings = WindowSettings()
) -> DataFrame:
    """Return each window's last token with its vector as ``label``. Unknown tokens get zeros."""
    labelled = lookup_embeddings(label_tokens(sequences, window), lookup)
    return labelled.drop("known").withColumnRenamed("embedding", "label")
