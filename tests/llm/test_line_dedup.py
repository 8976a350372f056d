"""Tests for line deduplication and edit distance against an all-pairs Levenshtein reference."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import corpus
from windrow.llm import edit_join
from windrow.llm.blocks import BLOCK_BYTES_SETTING
from windrow.llm.edit_distance import CodePointStrings
from windrow.llm.edit_join import EditDistanceRule
from windrow.llm.line_dedup import remove_repeated_lines


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, left in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, right in enumerate(b, start=1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (left != right))
            )
    return row[-1]


def apply_random_edits(line, n_edits, rng):
    for _ in range(n_edits):
        pos = rng.randrange(len(line) + 1)
        n_deleted = rng.randrange(2)
        line = (
            line[:pos] + rng.choice(["", "a", "b", "é", "😀"]) + line[pos + n_deleted :]
        )
    return line


def generate_documents():
    rng = random.Random(3)
    lengths = (3, 8, 15, 16, 17, 31, 32, 33, 50)
    originals = ["".join(rng.choices("abcé", k=length)) for length in lengths]
    lines = [apply_random_edits(line, rng.randrange(5), rng) for line in originals * 14]
    lines += [f"All rights are reserved, page {page}" for page in range(95, 115)]
    lines += ["  Home | About\r", "Home | About", "", " "] * 5
    rng.shuffle(lines)
    edge_cases = [
        (doc_id, text) for doc_id, text in corpus.edge_case_documents() if doc_id != 906
    ]
    return [(50 - n, "\n".join(lines[n::40])) for n in range(40)] + edge_cases


def brute_force(documents, rule):
    doc_lines = [(text or "").split("\n") for _, text in documents]
    lines = {
        (doc_id is None, doc_id or 0, line_no, doc_index): line.encode()
        .strip()
        .decode()
        for doc_index, ((doc_id, _), raw_lines) in enumerate(zip(documents, doc_lines))
        for line_no, line in enumerate(raw_lines)
        if line.encode().strip()
    }

    def is_near_duplicate(a, b):
        max_edits = min(rule.max_edits, min(len(a), len(b)) // rule.length_per_edit)
        return (
            a == b or abs(len(a) - len(b)) <= max_edits and distance(a, b) <= max_edits
        )

    edges = [
        (a, b)
        for a, b in combinations(lines, 2)
        if is_near_duplicate(lines[a], lines[b])
    ]
    components = corpus.connected_components(lines, edges)
    duplicates = [[] for _ in doc_lines]
    for line_key, members in components.items():
        if degree := sum(line_key in edge for edge in edges):
            id_is_null, doc_id, line_no, _ = canonical_key = min(members)
            canonical_location = None if id_is_null else doc_id, line_no
            duplicates[line_key[3]].append(
                (line_key[2], *canonical_location, degree, line_key != canonical_key)
            )
    for doc_index, (doc_id, _) in enumerate(documents):
        removed_lines = {
            line_no for line_no, *_, is_removed in duplicates[doc_index] if is_removed
        }
        deduped_text = "\n".join(
            line
            for i, line in enumerate(doc_lines[doc_index])
            if i not in removed_lines
        )
        yield doc_id, deduped_text, sum(
            line_key[3] == doc_index for line_key in lines
        ), len(removed_lines), duplicates[doc_index]


@pytest.mark.parametrize("limit", [0, 1, 2, 5])
def test_banded_edit_distance_is_exact_up_to_limit(limit):
    rng = random.Random(limit)
    originals = ["".join(rng.choices("ab", k=rng.randrange(1, 30))) for _ in range(900)]
    pairs = [
        sorted([a, apply_random_edits(a, rng.randrange(9), rng)], key=len)
        for a in originals
    ]
    pairs = [(a, b) for a, b in pairs if a and len(b) - len(a) <= limit]
    strings = CodePointStrings(pa.array(sum(pairs, ())))
    left_indices = np.arange(0, 2 * len(pairs), 2)
    expected = [min(distance(a, b), limit + 1) for a, b in pairs]
    assert strings.distances(left_indices, left_indices + 1, limit).tolist() == expected


def test_detects_edits_at_both_ends_of_long_line():
    line = corpus.generate_text(2000, 1)
    strings = CodePointStrings(
        pa.array([line, f"#{line}#", f"#{line[:900]}#{line[901:]}#"])
    )
    assert strings.distances(np.array([0, 0]), np.array([1, 2]), 2).tolist() == [2, 3]


@pytest.mark.parametrize(
    "rule, tile", [(EditDistanceRule(), 512), (EditDistanceRule(3, 4), 3)]
)
def test_components_edges_and_texts_match_brute_force(
    spark, configure, monkeypatch, rule, tile
):
    configure(BLOCK_BYTES_SETTING, 6000)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 500)
    monkeypatch.setattr(edit_join, "TILE_STRINGS", tile)
    docs = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, generate_documents()), "repeats"
    )
    rows = corpus.collect(remove_repeated_lines(docs, rule))
    for row in rows:
        row["repeats"] = [tuple(duplicate.values()) for duplicate in row["repeats"]]
    corpus.same_rows(
        (tuple(row.values()) for row in rows), brute_force(generate_documents(), rule)
    )


def test_removes_later_duplicate_lines_regardless_of_length(spark):
    # These lines are synthetic test data.
    docs = corpus.create_documents_df(
        spark, [(1, "Menu\n" + "Buy now.\n" * 12 + "x"), (2, "x\n\n Menu\nMenus")]
    )
    deduped = remove_repeated_lines(docs).select("doc_id", "text", "n_removed")
    assert sorted(deduped.collect()) == [
        (1, "Menu\nBuy now.\nx", 11),
        (2, "\nMenus", 2),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(corpus.create_documents_df(spark, [])).collect() == []
