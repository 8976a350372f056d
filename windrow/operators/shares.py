"""Share-of-total calculation for small aggregated reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide


def add_share(report: DataFrame, count_col: str) -> DataFrame:
    """Add ``share``: each row's fraction of the ``count_col`` total, or null if the total is 0.

    All rows move to one partition, so ``report`` must be an aggregate with a fixed set of groups.
    """
    return report.withColumn(
        "share", try_divide(count_col, F.sum(count_col).over(Window.partitionBy()))
    )
