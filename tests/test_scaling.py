"""Tests for physical plan and runtime helper properties that matter on a large cluster."""

import copy
import tracemalloc
from types import SimpleNamespace
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.functions import greatest, lit

from windrow.model.diagnostics import slot_ablation
from windrow.model.evaluation import score_sequences
from windrow.model.inference import predict
from windrow.operators.batches import Vocabulary
from windrow.operators.examples import Examples, concat_vectors
from windrow.operators.lookup import Lookup
from windrow.plans import models, profiles, runs
from windrow.plans.inputs import (
    read_examples,
    read_lookup,
    read_latest_model,
    read_sequences,
)
from windrow.runtime.broadcast import (
    BROADCAST_BUDGET_KEY,
    DEFAULT_BROADCAST_BUDGET_BYTES,
    BroadcastObject,
    collect_if_small,
)
from windrow.runtime.partitioning import TASKS_PER_CORE, deduplicate_within_batches
from windrow.runtime.scratch import get_shared_dir
from windrow.runtime.sums import sum_over_tasks


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def plain_shuffles(configure):
    """Disable AQE and automatic broadcast joins so Spark does not mitigate skew itself."""
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


def spy_on(target, method_name):
    """Return a context manager that records calls to a method without changing its behavior."""
    return patch.object(
        target, method_name, autospec=True, side_effect=getattr(target, method_name)
    )


@pytest.mark.parametrize(
    "query",
    [
        profiles.feature_moments,
        profiles.lookup_coverage,
        profiles.unknown_tokens,
        profiles.approx_vocabulary_size,
        runs.classification_metrics,
        runs.best_epoch,
        runs.prediction_churn,
        runs.worker_divergence,
        models.reconstruct_tokens,
        models.approx_loss_quantiles,
    ],
)
def test_plan_avoids_unscalable_operators(spark, small_dir, plan_of, query):
    plan = plan_of(query(spark, small_dir))
    for operator in (
        "SinglePartition",
        "CartesianProduct",
        "NestedLoopJoin",
        "BatchEvalPython",
    ):
        assert operator not in plan


def test_averaging_shuffles_twice_without_exploding_weights(spark, small_dir, plan_of):
    plan = plan_of(runs.average_parameters(spark, small_dir))
    assert plan.count("+- Exchange") == 2 and "Generate" not in plan


def test_averaging_deduplicates_within_batches_before_first_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(runs.average_parameters(spark, small_dir))
    assert plan.index("+- MapInArrow") > plan.rindex("+- Exchange")
    df = spark.range(30_000, numPartitions=3).select(
        greatest("id", lit(29_990)).alias("key")
    )
    keys = sorted(row.key for row in deduplicate_within_batches(df, ["key"]).collect())
    assert keys == [29_990, 29_990, *range(29_990, 30_000)]


def test_lookup_broadcast_is_reused_across_batches(spark, small_dir, monkeypatch):
    lookup = read_lookup(spark, small_dir)
    sequences = read_sequences(spark, small_dir)
    model = BroadcastObject(spark, read_latest_model(spark, small_dir))
    score_sequences(sequences, lookup, model)
    monkeypatch.setattr(spark.sparkContext, "broadcast", pytest.fail)
    assert not score_sequences(sequences, lookup, model).isEmpty()


def test_broadcast_rejects_oversized_object(spark):
    with pytest.raises(ValueError, match="too many to broadcast"):
        BroadcastObject(spark, bytes(2 * DEFAULT_BROADCAST_BUDGET_BYTES))


def test_worst_examples_applies_partial_limit_before_shuffle(spark, small_dir, plan_of):
    assert "row_number(), 20, Partial" in plan_of(
        models.worst_examples(spark, small_dir)
    )


def test_scoring_large_corpus_does_not_shuffle(spark, small_dir, plan_of):
    n_partitions = TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    sequences = spark.range(0, 1000, numPartitions=n_partitions).selectExpr(
        "id AS seq_id", "sequence(0L, id) AS tokens"
    )
    examples = Examples.of(sequences, read_lookup(spark, small_dir))
    assert "Exchange" not in plan_of(
        predict(examples, read_latest_model(spark, small_dir))
    )


@pytest.mark.parametrize("budget", [2**20, 48])
def test_sums_match_with_and_without_tree_aggregation(spark, configure, budget):
    configure(BROADCAST_BUDGET_KEY, budget)

    def generate_terms(batches):
        return (
            np.array([1, value])
            for batch in batches
            for value in batch["id"].to_numpy()
        )

    total = sum_over_tasks(
        spark.range(0, 100, numPartitions=20), generate_terms, size=2, n_tasks=20
    )
    assert total.tolist() == [100, 4950]


def test_collect_if_small_returns_full_table_or_none(spark):
    assert collect_if_small(spark.range(5), 5).num_rows == 5
    assert collect_if_small(spark.range(6), 5) is None


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert get_shared_dir(session) == "hdfs:///shared"


def test_tasks_in_same_process_share_vector_memory(spark):
    broadcast = BroadcastObject(
        spark, (Vocabulary.of(np.arange(9), np.ones((9, 4))), np.zeros(3))
    )
    (vocab_a, array_a), (vocab_b, array_b) = (
        copy.copy(broadcast).value,
        copy.copy(broadcast).value,
    )
    assert np.shares_memory(vocab_a.vectors, vocab_b.vectors)
    assert array_a.flags.writeable and not np.shares_memory(array_a, array_b)


def test_vocabulary_size_per_batch_is_bounded(spark, configure):
    configure(BROADCAST_BUDGET_KEY, 160)
    vectors = spark.range(20_000).selectExpr(
        "id AS token_id", "array(id * 1D) AS embedding"
    )
    sequences = spark.range(20_000).selectExpr("id AS seq_id", "array(id) AS tokens")

    def describe_batch(batch):
        return {
            "label": batch.labels()[:, 0],
            "held": [len(batch.vocabulary.ids)] * len(batch),
        }

    examples = Examples.of(sequences, Lookup(vectors, 1))
    rows = sorted(
        examples.map(describe_batch, "label double, held long", ["seq_id"]).collect()
    )
    assert [row.label for row in rows] == list(range(20_000))
    assert max(row.held for row in rows) <= 512


def test_ablation_builds_features_once_with_bounded_memory(spark, small_dir):
    examples = read_examples(spark, small_dir)
    model = read_latest_model(spark, small_dir)
    [spans] = examples.spans.toArrow().combine_chunks().to_batches()
    chunk = next(examples.encoder.encode(spans).chunks())
    with spy_on(Examples, "flat_map") as flat_map_spy:
        slot_ablation(examples, [dict.fromkeys(range(3), model)])
    _, measure, _ = flat_map_spy.call_args.args
    with spy_on(type(chunk), "features") as features_spy:
        assert len(list(measure(chunk))) == 3
    tracemalloc.start()
    try:
        list(measure(chunk))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert features_spy.call_count == 1
    assert peak_bytes < 4 * chunk.features().nbytes


def test_overlapping_windows_send_each_vector_to_jvm_once(spark):
    vectors = spark.range(60).selectExpr(
        "id AS token_id", "array(double(id), 1D) AS embedding"
    )
    sequence = spark.range(1).selectExpr("id AS seq_id", "sequence(0L, 59L) AS tokens")
    examples = Examples.of(sequence, Lookup.from_vectors(vectors, 2))
    with spy_on(type(sequence), "mapInArrow") as map_in_arrow_spy:
        features = concat_vectors(examples)
    spans, expand, _ = map_in_arrow_spy.call_args.args
    sent_bytes = sum(batch.nbytes for batch in expand(spans.toArrow().to_batches()))
    vector_bytes = 60 * 2 * 8
    assert vector_bytes <= sent_bytes < 3 * vector_bytes
    assert [len(row.features) for row in features.collect()] == [20] * 51
