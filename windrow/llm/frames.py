"""DataFrame helpers shared by several operators. All of them run in the JVM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from windrow.runtime.partitioning import salted_join
from windrow.runtime.scratch import ScratchDir


def wrap_columns(
    df: DataFrame, without: str | None = None, **extra_cols: Column
) -> DataFrame:
    """Nest all columns except ``without`` in a ``row`` struct and add ``extra_cols`` beside it.

    This prevents name collisions between the caller's columns and an operator's internal ones.
    """
    input_cols = [
        df[f"`{name.replace('`', '``')}`"] for name in df.columns if name != without
    ]
    return df.select(
        struct(*input_cols).alias("row"), *(c.alias(n) for n, c in extra_cols.items())
    )


def unwrap_columns(df: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the `wrap_columns` struct and append ``result_cols``, replacing same-named fields."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(*(col("row")[name].alias(name) for name in names), *result_cols)


def pin(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory until the application exits."""
    return ScratchDir(df.sparkSession).pin(df)


def salted_lookup_join(pinned: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner-join a result of `pin` to ``lookup``, which has one row per ``key``.

    Hot keys are salted by each row's index in its file, which differs even for duplicate rows.
    """
    return salted_join(pinned, lookup, [key], spread_by=["_metadata.row_index"])


def with_row_number(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add ``number``, a global zero-based row number in the given sort order.

    Each range partition is numbered by its own task. Only the row counts, one per shuffle
    partition, are moved to a single partition.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position_cols = {
        "range": spark_partition_id(),
        "number": monotonically_increasing_id(),
    }
    indexed = pin(sorted_df.withColumns(position_cols))
    sizes = indexed.groupBy("range").agg(
        count("*").alias("n"), F.max("number").alias("last")
    )
    offset = F.sum("n").over(Window.orderBy("range")) - 1 - col("last")
    joined = indexed.join(
        broadcast(sizes.select("range", offset.alias("shift"))), "range"
    )
    return joined.select(*df.columns, (col("number") + col("shift")).alias("number"))
