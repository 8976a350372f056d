"""Mixing sources to target weights by repeating and leaving out documents. All of it is SQL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    octet_length,
    try_divide,
    when,
)

from windrow.functions.draws import seeded_uniform
from windrow.llm.frames import with_row_number, pin, unwrap_columns, wrap_columns
from windrow.llm.words import count_words
from windrow.runtime.broadcast import get_broadcast_budget
from windrow.runtime.partitioning import salted_join

BYTES_PER_RATE = 64


def cyclic_weights(docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """Each ``source``, by code point and null last, with the next ``weight`` of ``cycle``."""
    sources = with_row_number(
        docs.select("source").distinct(), asc_nulls_last("source")
    )
    turn = (col("number") % len(cycle)).cast("int")
    weights = array(*(lit(float(weight)) for weight in cycle))
    return sources.select("source", get(weights, turn).alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    share: float = 1.0,
    max_rate: float = 3.0,
    seed: int = 42,
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target``, ``rate`` and their number of ``copies``.

    The sources divide ``share`` times the size of the corpus by their ``weights``. No target
    exceeds ``max_rate`` times the size of its source; the excess goes to the others, by weight.
    A document gets floor(rate) copies, and one more if a hash of its id and size falls below the
    fraction of the rate, so a rerun agrees. ``size`` is the number of words unless given.

    A null text has size 0, and the null source is a source like any other. A source without
    size or without a positive weight has rate 0; several weights for a source add up. Each of
    repeated rows counts and gets the same copies, a null id is hashed like any other, and no
    rows give no rows.
    """
    size = count_words() if size is None else coalesce(size.cast("long"), lit(0))
    sized = wrap_columns(docs, doc_id=col("doc_id"), source=col("source"), size=size)
    rated = _with_rates(sized, _compute_source_rates(sized, weights, share, max_rate))
    whole = floor("rate")
    one_more = seeded_uniform(["doc_id", "size"], seed, "mix") < col("rate") - whole
    planned = rated.withColumn("copies", whole + one_more.cast("long"))
    return unwrap_columns(planned, "size", "source_size", "target", "rate", "copies")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    share: float = 1.0,
    max_rate: float = 3.0,
    seed: int = 42,
) -> DataFrame:
    """The mix itself: each row of ``docs``, unchanged, as many times as `plan_mix` says."""
    size = count_words() if size is None else size
    sized = wrap_columns(docs, doc_id=col("doc_id"), source=col("source"), size=size)
    planned = plan_mix(sized, weights, col("size"), share, max_rate, seed)
    repeats = explode(array_repeat(lit(True), col("copies").cast("int")))
    return unwrap_columns(planned.select("row", repeats))


def _compute_source_rates(
    sized: DataFrame, weights: DataFrame, share: float, max_rate: float
) -> DataFrame:
    given = weights.select("source", greatest(col("weight"), lit(0.0)).alias("weight"))
    both = sized.select("source", "size").unionByName(given, allowMissingColumns=True)
    sums = F.sum("size").alias("source_size"), F.sum("weight").alias("weight")
    sources = pin(
        both.groupBy("source").agg(*sums).fillna(0, ["source_size", "weight"])
    )
    ceiling = col("source_size") * float(max_rate)
    target = least(ceiling, col("weight") * _size_per_weight(sources, share, ceiling))
    rate = coalesce(try_divide(target, col("source_size")), lit(0.0))
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def _size_per_weight(sources: DataFrame, share: float, ceiling: Column) -> float:
    """What a unit of weight gets once the sources at their ceiling have passed on their excess."""
    level = 0.0
    while True:
        full = col("weight") * level >= ceiling
        left = F.sum("source_size") * float(share) - F.sum(
            when(full, ceiling).otherwise(0.0)
        )
        raised = sources.agg(
            try_divide(left, F.sum(when(~full, col("weight"))))
        ).first()[0]
        if raised is None or raised <= level:
            return level
        level = raised


def _with_rates(sized: DataFrame, rates: DataFrame) -> DataFrame:
    """Broadcast the rates if they fit the budget. A join beyond it is salted for a hot source."""
    row_bytes = coalesce(octet_length("source"), lit(0)) + BYTES_PER_RATE
    if (rates.agg(F.sum(row_bytes)).first()[0] or 0) > get_broadcast_budget(
        rates.sparkSession
    ):
        return salted_join(sized, rates, ["source"], ["doc_id", "size"])
    rates = broadcast(rates.withColumnRenamed("source", "rated_source"))
    return sized.join(rates, col("source").eqNullSafe(col("rated_source")))
