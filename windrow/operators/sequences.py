"""Operators that explode sequences into tokens and sliding windows.

A *sequences* DataFrame has a ``tokens`` array column; all other columns are passed through.

Windows overlap, so materializing them multiplies the data by the window size. Until they are
needed they are stored as *spans*. A span is a short slice of a sequence: ``start`` is the index
of its first token, and ``offsets`` holds the window start positions within its ``tokens``. Spans
also let multiple tasks process a very long sequence in parallel.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    spark_partition_id,
    when,
)

from windrow.functions.vectors import array_length
from windrow.runtime.partitioning import spread
from windrow.settings import WindowSettings

WINDOWS_PER_SPAN = 64


def _get_passthrough_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name not in ("start", "tokens", "offsets")]


def count_windows(window: WindowSettings = WindowSettings()) -> Column:
    """Return the number of windows in ``tokens``.

    A sequence shorter than the window yields one partial window, unless ``predict_next`` is set.
    """
    n_tokens = array_length("tokens")
    min_windows = lit(0) if window.predict_next else least(n_tokens, lit(1))
    return greatest(n_tokens - (window.reach - 1), min_windows)


def first_label_position(window: WindowSettings = WindowSettings()) -> Column:
    """Return the first window's label index in ``tokens``; each later token labels one window."""
    return array_length("tokens") - count_windows(window)


def _explode_starts(window: WindowSettings, step: int) -> Column:
    n_windows = count_windows(window)
    return explode(when(n_windows > 0, sequence(lit(0), n_windows - 1, lit(step))))


def explode_tokens(sequences: DataFrame) -> DataFrame:
    """Return one row per token with its 0-based index ``pos``. Null tokens are preserved."""
    return sequences.select(
        *_get_passthrough_columns(sequences),
        posexplode("tokens").alias("pos", "token_id"),
    )


def explode_and_repartition_tokens(sequences: DataFrame) -> DataFrame:
    """Return `explode_tokens` rows, repartitioned across all cores for expensive per-token work."""
    spans, _ = spread(build_spans(sequences, WindowSettings(size=1)))
    passthrough_cols = _get_passthrough_columns(spans)
    tokens = spans.select(
        *passthrough_cols, "start", posexplode("tokens").alias("offset", "token_id")
    )
    return tokens.select(
        *passthrough_cols, (col("start") + col("offset")).alias("pos"), "token_id"
    )


def build_spans(
    sequences: DataFrame, window: WindowSettings = WindowSettings()
) -> DataFrame:
    """Split ``sequences`` into spans that together contain every window exactly once."""
    span_tokens = F.slice(
        "tokens", col("start") + 1, WINDOWS_PER_SPAN + window.reach - 1
    )
    return (
        sequences.select(
            *_get_passthrough_columns(sequences),
            _explode_starts(window, WINDOWS_PER_SPAN).alias("start"),
            "tokens",
        )
        .withColumn("tokens", span_tokens)
        .withColumn("offsets", sequence(lit(0), count_windows(window) - 1))
    )


def filter_offsets(condition: Callable[[Column], Column]) -> Column:
    """Filter a span's offsets to windows whose start in the sequence satisfies ``condition``."""
    return F.filter("offsets", lambda offset: condition(col("start") + offset))


def explode_window_starts(
    sequences: DataFrame, window: WindowSettings = WindowSettings()
) -> DataFrame:
    """Return one row per window with its ``start``, for callers that do not need the tokens."""
    return sequences.select(
        *_get_passthrough_columns(sequences), _explode_starts(window, 1).alias("start")
    )


def _count_slots(sequences: DataFrame, window: WindowSettings) -> tuple[int, int]:
    """Return the total window slot count and the maximum per partition, including padding."""
    n_slots = (F.sum(count_windows(window)) * window.reach).alias("n_slots")
    partition_counts = sequences.groupBy(spark_partition_id()).agg(n_slots)
    total_slots, max_partition_slots = partition_counts.agg(
        F.sum("n_slots"), F.max("n_slots")
    ).first()
    return total_slots or 0, max_partition_slots or 0


def build_sliding_windows(
    sequences: DataFrame,
    window: WindowSettings = WindowSettings(),
    slots_per_task: int | None = None,
) -> DataFrame:
    """Return one row per window at stride 1, with its ``start`` and unpadded ``tokens``.

    ``slots_per_task`` sets an approximate limit on slots per partition, for operations that load
    a whole partition into memory. It adds a counting pass; only compact spans are shuffled.
    """
    spans, n_tasks = spread(build_spans(sequences, window))
    if slots_per_task is not None:
        total_slots, max_partition_slots = _count_slots(sequences, window)
        if max_partition_slots > slots_per_task:
            spans = spans.repartition(
                n_tasks * math.ceil(total_slots / (n_tasks * slots_per_task))
            )
    return spans.withColumn("offset", explode("offsets")).select(
        *_get_passthrough_columns(spans),
        (col("start") + col("offset")).alias("start"),
        F.slice("tokens", col("offset") + 1, window.reach).alias("tokens"),
    )


def explode_window_slots(windows: DataFrame) -> DataFrame:
    """Return one row per token of each window with ``slot``, its 0-based index in the window."""
    slots = posexplode("tokens").alias("slot", "token_id")
    return windows.select(*_get_passthrough_columns(windows), "start", slots)


def label_tokens(
    sequences: DataFrame, window: WindowSettings = WindowSettings()
) -> DataFrame:
    """Return one row per window with its ``start`` and the ``token_id`` of its label."""
    labels = F.slice("tokens", first_label_position(window) + 1, count_windows(window))
    return sequences.select(
        *_get_passthrough_columns(sequences),
        posexplode(labels).alias("start", "token_id"),
    )
