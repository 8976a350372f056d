"""Model evaluation and error analysis on a corpus."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
    row_number,
)

from windrow.model.inference import EVALUATION_COLUMNS, evaluate_per_example, predict
from windrow.model.network import ModelState
from windrow.operators.examples import Examples
from windrow.operators.lookup import Lookup
from windrow.operators.metrics import (
    compute_classification_metrics,
    compute_confusion_matrix,
    compute_loss_and_accuracy,
)
from windrow.operators.sequences import count_windows, build_spans
from windrow.operators.splits import sample_spans
from windrow.runtime.broadcast import BroadcastObject
from windrow.settings import WindowSettings

# Round losses to this many decimals before ranking, so floating-point noise cannot reorder ties.
RANKING_DECIMALS = 9
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

ModelGroups = Iterable[Mapping[int, ModelState]]


def compare_models(examples: Examples, model_groups: ModelGroups) -> DataFrame:
    """Compute each model's overall loss, classification metrics and 1-based ``loss_rank``."""
    scored_df = reduce(
        DataFrame.union,
        (evaluate_per_example(examples, models) for models in model_groups),
    )
    rank_window = Window.orderBy(F.round("loss", RANKING_DECIMALS), "model_id")
    return (
        compute_classification_metrics(
            compute_confusion_matrix(scored_df, ["model_id"]), ["model_id"]
        )
        .withColumnRenamed("n", "n_examples")
        .withColumn("loss_rank", row_number().over(rank_window))
    )


def sampled_evaluation(
    sequences: DataFrame,
    lookup: Lookup,
    model_groups: ModelGroups,
    share: float = 0.1,
    seed: int = 42,
    window: WindowSettings = WindowSettings(),
) -> DataFrame:
    """Compute loss and accuracy per model on one random sample, drawn before building features."""
    sampled_spans = sample_spans(build_spans(sequences, window), share, seed)
    sample = Examples.of_spans(sampled_spans, lookup, window)
    total_df = sequences.agg(
        coalesce(F.sum(count_windows(window)), lit(0)).alias("n_examples")
    )

    def evaluate(models: Mapping[int, ModelState]) -> DataFrame:
        model_id = explode(lit(list(models)).cast("array<bigint>")).alias("model_id")
        metrics_df = compute_loss_and_accuracy(
            evaluate_per_example(sample, models), ["model_id"]
        )
        return (
            total_df.select(model_id, "n_examples")
            .join(
                metrics_df.withColumnRenamed("n_examples", "n_sampled"),
                "model_id",
                "left",
            )
            .fillna({"n_sampled": 0})
        )

    return reduce(DataFrame.union, map(evaluate, model_groups))


def evaluate_with_total(examples: Examples, model: ModelState, by: str) -> DataFrame:
    """Compute loss and classification metrics per ``by`` value, plus a null-keyed grand total."""
    confusion_df = compute_confusion_matrix(
        predict(examples, model, EVALUATION_COLUMNS, keep=[by]), [by]
    )
    with_total_df = confusion_df.withColumn(by, explode(array(by, lit(None))))
    return compute_classification_metrics(with_total_df, [by]).withColumnRenamed(
        "n", "n_examples"
    )


def evaluate_by_group(
    examples: Examples, model: ModelState, group_cols: Sequence[str]
) -> DataFrame:
    """Compute loss and accuracy by ``group_cols``, which are metadata outputs of `predict`."""
    return compute_loss_and_accuracy(
        predict(examples, model, [*group_cols, *EVALUATION_COLUMNS], keep=[]),
        group_cols,
    )


def score_sequences(
    sequences: DataFrame,
    lookup: Lookup,
    model: ModelState | BroadcastObject[ModelState],
    window: WindowSettings = WindowSettings(),
) -> DataFrame:
    """Compute the example count, correct prediction count, and mean and max loss per ``seq_id``."""
    scored_df = predict(
        Examples.of(sequences, lookup, window), model, EVALUATION_COLUMNS
    )
    no_windows_df = sequences.filter(count_windows(window) == 0).select("seq_id")
    return (
        scored_df.unionByName(no_windows_df, allowMissingColumns=True)
        .groupBy("seq_id")
        .agg(
            count("loss").alias("n_examples"),
            count_if(col("predicted") == col("actual")).alias("n_correct"),
            avg("loss").alias("loss"),
            F.max("loss").alias("max_loss"),
        )
    )


def worst_examples(
    examples: Examples, model: ModelState, by: str, top_n: int = 20
) -> DataFrame:
    """Return the ``top_n`` windows with the highest loss for each value of ``by``.

    Spark applies the limit in each task before the shuffle, so a large group costs nothing extra.
    """
    scored_df = predict(examples, model, ["tokens", "loss"], keep=[by, "seq_id"])
    rank_window = Window.partitionBy(by).orderBy(
        F.round("loss", RANKING_DECIMALS).desc(), "seq_id", "start"
    )
    ranked_df = scored_df.withColumn("loss_rank", row_number().over(rank_window))
    return ranked_df.filter(col("loss_rank") <= top_n).select(
        by, "loss_rank", "seq_id", "start", "tokens", "loss"
    )


def loss_quantiles(
    examples: Examples,
    model: ModelState,
    by: str,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Compute approximate percentiles of the per-example loss for each value of ``by``."""
    quantiles = [percentile / 100 for percentile in percentiles]
    summary_df = (
        predict(examples, model, ["loss"], keep=[by])
        .groupBy(by)
        .agg(
            count("*").alias("n_examples"),
            percentile_approx("loss", quantiles, QUANTILE_ACCURACY).alias("losses"),
        )
    )
    percentile_losses = explode(map_from_arrays(lit(list(percentiles)), "losses"))
    return summary_df.select("*", percentile_losses.alias("percentile", "loss")).select(
        by, "percentile", "n_examples", "loss"
    )
