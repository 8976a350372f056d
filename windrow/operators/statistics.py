"""Feature and label statistics, computed without materializing the examples.

A feature depends only on its slot and the token in that slot, and a label only on its token. The
corpus is therefore aggregated to token counts first, and each vector is processed once per group.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    coalesce,
    col,
    count_if,
    explode,
    get,
    greatest,
    lit,
    max_by,
    posexplode,
    sequence,
    signum,
    sqrt,
    struct,
    when,
)

from windrow.functions.encoding import slot_encodings
from windrow.functions.vectors import add, argmax, array_literal, array_length, zeros
from windrow.operators.lookup import Lookup
from windrow.operators.sequences import label_tokens, build_sliding_windows
from windrow.operators.shares import add_share
from windrow.settings import WindowSettings


def compute_feature_moments(
    sequences: DataFrame, lookup: Lookup, window: WindowSettings = WindowSettings()
) -> DataFrame:
    """Compute each feature's mean, population stddev, min and max; padding counts as zeros."""
    slot = col("slot")
    count = col("count").cast("double")
    token_counts = (
        build_sliding_windows(sequences.select("tokens"), window)
        .select("tokens", explode(sequence(lit(0), lit(window.size - 1))).alias("slot"))
        .groupBy(
            slot,
            get("tokens", slot).alias("token_id"),
            (slot < array_length("tokens")).alias("filled"),
        )
        .count()
    )
    encoding = get(array_literal(slot_encodings(lookup.dim, window)), slot)
    encoded = add(coalesce("embedding", zeros(lookup.dim)), encoding)
    values = array_to_vector(when(col("filled"), encoded).otherwise(zeros(lookup.dim)))
    metrics = ("mean", "variance", "min", "max")
    slot_stats = (
        token_counts.join(lookup.table, "token_id", "left")
        .groupBy(slot)
        .agg(
            Summarizer.metrics(*metrics).summary(values, count).alias("summary"),
            F.sum("count").alias("n_examples"),
            # Undo Summarizer's weighted bias correction to get the population variance.
            (1 - F.sum(count * count) / F.sum(count) ** 2).alias("to_population"),
        )
    )
    features = arrays_zip(
        *(vector_to_array(col(f"summary.{m}")).alias(m) for m in metrics)
    )
    # For a constant feature, the square root would amplify rounding error to about 1e-8.
    has_variance = col("feature.min") < col("feature.max")
    stddev = sqrt(col("feature.variance") * col("to_population"))
    return slot_stats.select(
        "*", posexplode(features).alias("component", "feature")
    ).select(
        (slot * lookup.dim + col("component")).alias("feature_idx"),
        "n_examples",
        "feature.mean",
        when(has_variance, stddev).otherwise(0.0).alias("stddev"),
        col("feature.min").alias("min_value"),
        col("feature.max").alias("max_value"),
    )


def _count_labels(
    sequences: DataFrame, lookup: Lookup, window: WindowSettings
) -> DataFrame:
    """Return the window ``count``, ``label`` vector and ``class_id`` for each label token."""
    return (
        label_tokens(sequences.select("tokens"), window)
        .groupBy("token_id")
        .count()
        .join(lookup.table, "token_id", "left")
        .select(
            "count",
            col("embedding").isNull().alias("unknown"),
            coalesce("embedding", zeros(lookup.dim)).alias("label"),
        )
        .withColumn("class_id", argmax("label"))
    )


def compute_label_class_balance(
    sequences: DataFrame, lookup: Lookup, window: WindowSettings = WindowSettings()
) -> DataFrame:
    """Count examples per label class, including empty classes. Unknown labels map to class 0."""
    all_classes = sequences.sparkSession.range(lookup.dim, numPartitions=1).select(
        col("id").cast("int").alias("class_id"), lit(0).alias("count")
    )
    class_counts = (
        _count_labels(sequences, lookup, window)
        .unionByName(all_classes, allowMissingColumns=True)
        .groupBy("class_id")
        .agg(
            F.sum("count").alias("n_examples"),
            F.sum(when(col("unknown"), col("count")).otherwise(0)).alias("n_unknown"),
        )
    )
    return add_share(class_counts, "n_examples")


def compute_mean_label_baseline(
    sequences: DataFrame, lookup: Lookup, window: WindowSettings = WindowSettings()
) -> DataFrame:
    """Compute loss and class metrics for a mean-label predictor; empty if there are no examples."""
    count = col("count")
    value = col("value")
    component = col("component")
    component_stats = (
        _count_labels(sequences, lookup, window)
        .select("count", "class_id", posexplode("label").alias("component", "value"))
        .groupBy(component)
        .agg(
            F.sum(count).alias("n"),
            (F.sum(count * value) / F.sum(count)).alias("mean"),
            (F.sum(count * value * value) / F.sum(count)).alias("mean_square"),
            F.sum(when(col("class_id") == component, count).otherwise(0)).alias(
                "n_actual"
            ),
        )
    )
    argmax_key = struct("mean", -component)
    summary = component_stats.agg(
        F.max("n").alias("n_examples"),
        max_by(component, argmax_key).alias("predicted"),
        greatest(avg(col("mean_square") - col("mean") ** 2), lit(0.0)).alias("loss"),
        max_by("n_actual", argmax_key).alias("n_correct"),
        count_if(col("n_actual") > 0).alias("n_classes"),
    )
    # Only one class is predicted, so all others have zero recall and undefined precision and F1.
    n_examples = col("n_examples")
    n_correct = col("n_correct")
    return summary.filter(n_examples > 0).select(
        "n_examples",
        "predicted",
        "loss",
        (n_correct / n_examples).alias("accuracy"),
        (n_correct / n_examples).alias("precision"),
        (signum(n_correct) / col("n_classes")).alias("recall"),
        when(n_correct > 0, 2 * n_correct / (n_examples + n_correct)).alias("f1"),
    )
