"""Loss and classification metrics for any table of predictions.

The network predicts vectors. A vector's *class* is the index of its largest component, so a
class is an embedding dimension, not a token.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    posexplode,
    try_divide,
    when,
)

from windrow.functions.vectors import (
    argmax,
    is_finite,
    array_length,
    mean_squared_error,
)

CLASS_METRICS = ("accuracy", "precision", "recall", "f1")


def is_valid_prediction() -> Column:
    """Check that ``prediction`` and ``label`` are finite and have the same non-zero length."""
    valid_length = (array_length("label") > 0) & (
        array_length("prediction") == array_length("label")
    )
    return valid_length & is_finite("prediction") & is_finite("label")


def score_predictions(df: DataFrame) -> DataFrame:
    """Replace ``prediction`` and ``label`` with ``predicted``, ``actual`` and ``loss``.

    All three are null for rows with invalid vectors, as indicated by the added ``usable`` flag.
    """
    is_valid = col("usable")
    scores = {
        "predicted": when(is_valid, argmax("prediction")),
        "actual": when(is_valid, argmax("label")),
        "loss": when(is_valid, mean_squared_error("prediction", "label")),
    }
    return (
        df.withColumn("usable", is_valid_prediction())
        .withColumns(scores)
        .drop("prediction", "label")
    )


def compute_mse_loss(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each group's mean ``loss`` over ``n`` valid rows; ``n_skipped`` counts the rest."""
    return scored.groupBy(*group_cols).agg(
        count("loss").alias("n"),
        count_if(col("loss").isNull()).alias("n_skipped"),
        avg("loss").alias("loss"),
    )


def compute_loss_and_accuracy(
    scored: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the valid example count, mean loss and accuracy for each group."""
    return scored.groupBy(*group_cols).agg(
        count("loss").alias("n_examples"),
        avg("loss").alias("loss"),
        avg((col("predicted") == col("actual")).cast("double")).alias("accuracy"),
    )


def compute_confusion_matrix(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate valid rows into ``n`` and ``total_loss`` per group and observed class pair."""
    return scored.groupBy(*group_cols, "actual", "predicted").agg(
        count("*").alias("n"), F.sum("loss").alias("total_loss")
    )


def compute_per_class_metrics(
    confusion: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute counts, precision, recall and F1 for each class in a confusion matrix.

    Precision is null if a class is never predicted, recall is null if it never occurs, and F1 is
    null in either case. ``total_loss`` is attributed to the actual class.
    """
    is_actual = col("role") == 0
    class_roles = posexplode(array("actual", "predicted")).alias("role", "class_id")

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("n")).otherwise(0))

    counts = (
        confusion.select("*", class_roles)
        .groupBy(*group_cols, "class_id")
        .agg(
            count_where(is_actual).alias("n_actual"),
            count_where(~is_actual).alias("n_predicted"),
            count_where(is_actual & (col("actual") == col("predicted"))).alias(
                "n_correct"
            ),
            F.sum(when(is_actual, col("total_loss"))).alias("total_loss"),
        )
    )
    n_actual = col("n_actual")
    n_pred = col("n_predicted")
    n_correct = col("n_correct")
    return counts.withColumns(
        {
            "precision": try_divide(n_correct, n_pred),
            "recall": try_divide(n_correct, n_actual),
            "f1": when(
                (n_actual > 0) & (n_pred > 0), 2 * n_correct / (n_actual + n_pred)
            ),
        }
    )


def compute_classification_metrics(
    confusion: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute ``n``, mean ``loss``, accuracy and macro averages per group of a confusion matrix.

    Each macro average is the unweighted mean over the classes for which the metric is defined.
    """
    n = F.sum("n_actual")
    return (
        compute_per_class_metrics(confusion, group_cols)
        .groupBy(*group_cols)
        .agg(
            n.alias("n"),
            (F.sum("total_loss") / n).alias("loss"),
            (F.sum("n_correct") / n).alias("accuracy"),
            *(avg(metric).alias(metric) for metric in ("precision", "recall", "f1")),
        )
    )
