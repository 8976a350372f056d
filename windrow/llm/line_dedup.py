"""Corpus-wide deduplication of lines that match exactly or within a small edit distance.

A first pass counts segment keys to filter out lines that share no segment with any other line,
which is most of them. The distinct remaining candidates go through the segment-partition join in
`windrow.llm.edit_join`, and the resulting links are grouped into connected components (classes).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    make_valid_utf8,
    md5,
    monotonically_increasing_id,
    struct,
    unhex,
)

from windrow.llm.arrays import run_indices, concat_ranges, run_starts, run_sums
from windrow.llm.blocks import Blocks, KeyCounts
from windrow.llm.components import count_links, propagate_component_min
from windrow.llm.edit_join import EditDistanceRule, edit_distance_join
from windrow.llm.frames import pin, unwrap_columns, wrap_columns
from windrow.llm.words import byte_lengths, text_or_empty
from windrow.runtime.arrow import to_list_array
from windrow.runtime.partitioning import salted_join

REPEAT_FIELDS = {
    "line_no": "long",
    "class_doc_id": "long",
    "class_line_no": "long",
    "n_links": "long",
    "removed": "boolean",
}


def remove_repeated_lines(
    docs: DataFrame, rule: EditDistanceRule = EditDistanceRule()
) -> DataFrame:
    """Remove duplicate lines from ``text`` and add ``n_lines``, ``n_removed`` and ``repeats``.

    Lines are split on line feeds and compared by character, ignoring surrounding whitespace.
    Lines linked by ``rule``, directly or transitively, form a class. Its first line, ordered by
    ``doc_id`` and then zero-based ``line_no``, is kept and identifies the class; the rest are
    removed. ``repeats`` lists each linked line with its class and its number of direct links.

    Blank lines are kept and not counted. Null text is treated as empty, and invalid UTF-8 is
    replaced with U+FFFD. Null ids sort last. Among duplicate rows, only one keeps its lines.
    Empty input returns an empty DataFrame.
    """
    text = make_valid_utf8(text_or_empty())
    blocks = Blocks(
        wrap_columns(docs, without="text", doc_id=col("doc_id").cast("long"), text=text)
    )
    totals = blocks.totals(lambda block: _Lines(block).segments(rule)[1])
    schema = "block long, serial long, doc_id long, line_no long, text string"
    candidates = pin(
        blocks.apply(
            lambda block, counts: _Lines(block).suspects(rule, counts), schema, totals
        )
    )

    repeat_ddl = ", ".join(f"{name}: {dtype}" for name, dtype in REPEAT_FIELDS.items())
    result_ddl = f"text string, n_lines long, n_removed long, repeats array<struct<{repeat_ddl}>>"
    schema = blocks.schema(result_ddl)
    repeats = _find_repeated_lines(candidates, rule)
    cleaned = blocks.cogroup(
        repeats, lambda block, matches: _Lines(block).without(matches), schema
    )
    return unwrap_columns(cleaned, *schema.names[1:])


def _find_repeated_lines(candidates: DataFrame, rule: EditDistanceRule) -> DataFrame:
    """Return the position and `REPEAT_FIELDS` of each line with at least one link."""
    position = struct(isnull("doc_id").alias("no_id"), "doc_id", "line_no", "serial")
    candidates = candidates.withColumns(
        {"digest": unhex(md5("text")), "place": position}
    )
    aggs = count("*").alias("copies"), F.min("place").alias("first")
    distinct = candidates.groupBy("digest", "text").agg(*aggs)
    distinct = pin(distinct.withColumn("node", monotonically_increasing_id()))
    links = pin(edit_distance_join(distinct, rule))
    nodes = count_links(distinct.drop("text"), links).filter("n_links > 0")
    components = propagate_component_min(nodes, links, "first")
    return salted_join(
        candidates.drop("text"), components, ["digest"], ["block"]
    ).select(
        "block",
        "serial",
        "line_no",
        col("first.doc_id").alias("class_doc_id"),
        col("first.line_no").alias("class_line_no"),
        "n_links",
        (col("place") != col("first")).alias("removed"),
    )


class _Lines:
    """The lines of all texts in one block, flattened into a single array."""

    def __init__(self, block: pa.RecordBatch) -> None:
        self._block = block
        lines_per_text = pc.split_pattern(block["text"], "\n")
        self._lines = lines_per_text.flatten()
        self._counts = pc.list_value_length(lines_per_text).to_numpy().astype(np.int64)
        self._trimmed = pc.ascii_trim_whitespace(self._lines)
        self._filled = byte_lengths(self._trimmed) > 0

    def segments(self, rule: EditDistanceRule) -> tuple[np.ndarray, KeyCounts]:
        """Return the source line of each index or probe key, along with the key counts."""
        keys = rule.keys(self._trimmed) * self._filled[:, None]
        return np.nonzero(keys)[0], KeyCounts(keys[keys != 0])

    def suspects(self, rule: EditDistanceRule, totals: np.ndarray) -> pa.Table:
        """Return candidate duplicates: lines with a key that occurs more than once."""
        key_to_line, key_counts = self.segments(rule)
        line_indices = np.unique(key_to_line[totals[key_counts.index] > 1])
        positions = pa.table(self._block).select(["block", "serial", "doc_id"])
        positions = positions.take(run_indices(self._counts)[line_indices])
        positions = positions.append_column(
            "line_no", [concat_ranges(0, self._counts)[line_indices]]
        )
        return positions.append_column("text", self._trimmed.take(line_indices))

    def without(self, repeats: pa.Table) -> pa.Table:
        """Build each text's result columns, omitting lines `_find_repeated_lines` marks removed."""
        row_index = pc.index_in(repeats["serial"], self._block["serial"])
        repeats = repeats.append_column("row", row_index)
        repeats = repeats.sort_by([("row", "ascending"), ("line_no", "ascending")])
        rows = repeats["row"].to_numpy()
        removed = np.zeros(len(self._lines), bool)
        removed[run_starts(self._counts)[rows] + repeats["line_no"].to_numpy()] = (
            repeats["removed"]
        )
        n_removed = run_sums(removed, self._counts, np.int64)
        kept_lines = to_list_array(
            self._lines.filter(~removed), self._counts - n_removed
        )
        fields = [repeats[name].combine_chunks() for name in REPEAT_FIELDS]
        structs = pa.StructArray.from_arrays(fields, list(REPEAT_FIELDS))
        return pa.table(
            {
                "row": self._block["row"],
                "text": pc.binary_join(kept_lines, "\n"),
                "n_lines": run_sums(self._filled, self._counts, np.int64),
                "n_removed": n_removed,
                "repeats": to_list_array(
                    structs, np.bincount(rows, minlength=len(self._block))
                ),
            }
        )
