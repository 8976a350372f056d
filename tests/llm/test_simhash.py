"""Tests for SimHash near-deduplication and the shared connected components logic."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import col

from tests.llm import corpus
from windrow.llm import simhash
from windrow.llm.components import propagate_component_min
from windrow.llm.simhash import (
    link_similar_fingerprints,
    drop_near_duplicates,
    mark_near_duplicates,
)

BASE_TEXT = corpus.generate_text(700, 1)
DOCUMENTS = [
    *[(n, f"{BASE_TEXT} {corpus.generate_text(n % 9, n)}") for n in range(40, 0, -1)],
    *[(100 + n, corpus.generate_text(n, 100 + n)) for n in range(12)],
    (200, BASE_TEXT.replace("k", "K").replace(" ", "\t ")),
    *corpus.edge_case_documents(),
]


def reference_simhash(text):
    words = [word.lower() for word in corpus.words_of(text)]
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def expected_components(fingerprints, max_distance):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    ]
    return corpus.connected_components(fingerprints, edges)


@pytest.fixture(scope="module")
def expected():
    rows = [(doc_id, reference_simhash(text)) for doc_id, text in DOCUMENTS]
    components = expected_components({fingerprint for _, fingerprint in rows}, 2)
    assert max(map(len, components.values())) > 3
    return [
        (
            doc_id,
            fingerprint,
            corpus.min_id(
                other_id
                for other_id, other_fingerprint in rows
                if other_fingerprint in components[fingerprint]
            ),
        )
        for doc_id, fingerprint in rows
    ]


def test_fingerprints_and_components_match_brute_force(spark, expected):
    docs = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, DOCUMENTS), "fingerprint"
    )
    rows = corpus.collect(mark_near_duplicates(docs))
    actual = (
        (row["doc_id"], row["fingerprint"] % 2**64, row["component_id"]) for row in rows
    )
    corpus.same_rows(actual, expected)


def test_keeps_one_row_per_component_with_single_text_shuffle(
    spark, configure, expected
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    deduped = drop_near_duplicates(
        corpus.with_conflicting_columns(corpus.create_documents_df(spark, DOCUMENTS))
    )
    assert "Exchange" not in corpus.get_physical_plan(deduped).split("LeftSemi")[0]
    rows = corpus.collect(deduped)
    expected_rows = {
        row
        for row, (doc_id, _, component_id) in zip(DOCUMENTS, expected)
        if doc_id == component_id
    }
    corpus.same_rows((tuple(row.values()) for row in rows), expected_rows)


@pytest.mark.parametrize("max_distance, bits_per_home", [(1, 1), (2, 1000)])
def test_linked_components_match_brute_force_hamming_search(
    spark, monkeypatch, max_distance, bits_per_home
):
    monkeypatch.setattr(simhash, "BITS_PER_HOME", bits_per_home)
    rng = random.Random(5)
    fingerprints = {0, 1, 2**63, 2**64 - 1}
    for flipped_bits in [
        *combinations(range(0, 64, 3), 2),
        *zip(range(64)),
        *[(1, 2, 3), (0, 9, 63)],
    ]:
        fingerprint = rng.getrandbits(64)
        fingerprints |= {
            fingerprint,
            fingerprint ^ sum(1 << bit for bit in flipped_bits),
        }
    nodes = pa.table({"node": np.array(list(fingerprints), np.uint64).view(np.int64)})
    rows = link_similar_fingerprints(
        spark.createDataFrame(nodes), max_distance
    ).collect()
    edges = [(node % 2**64, root % 2**64) for node, root in rows]
    assert corpus.connected_components(fingerprints, edges) == expected_components(
        fingerprints, max_distance
    )


def test_component_min_propagates_through_chain_and_star_graphs(spark):
    chain = random.Random(2).sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *[(2000, leaf) for leaf in range(100, 1100)]]
    forests = pa.table({"node": list(map(max, edges)), "root": list(map(min, edges))})
    nodes = spark.range(2001).select(
        col("id").alias("node"), (-col("id")).alias("value")
    )
    min_values = propagate_component_min(nodes, spark.createDataFrame(forests), "value")
    components = corpus.connected_components(range(2001), edges)
    assert dict(min_values.collect()) == {
        node: -max(members) for node, members in components.items()
    }


def test_empty_input_returns_no_rows(spark):
    assert mark_near_duplicates(corpus.create_documents_df(spark, [])).collect() == []
