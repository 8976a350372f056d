"""Small test corpora and shared helpers. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

SYLLABLES = ("ka", "lo", "mi", "ter", "su", "ån", "re", "vo", "chi", "de", "pu", "né")
# Column names that operators use internally, plus one that requires quoting.
INTERNAL_COLUMN_NAMES = (
    *(
        "row",
        "node",
        "root",
        "rank",
        "hash",
        "content",
        "count",
        "digest",
        "block",
        "serial",
    ),
    *("number", "weight", "label", "train", "vector", "_salt", "odd.`name"),
)


def generate_text(n_words: int, seed: int) -> str:
    """Generate synthetic text with skewed word frequencies, punctuation and line breaks."""
    rng = random.Random(seed)
    words = []
    for _ in range(n_words):
        word = "".join(rng.choices(SYLLABLES, k=rng.choice((1, 2, 2, 3, 4))))
        words.append(word + rng.choices((" ", ", ", ". ", ".\n"), (40, 2, 3, 1))[0])
    return "".join(words).strip()


def edge_case_documents() -> list[Document]:
    """Return edge cases: nulls, blank or very long text, unusual whitespace, duplicate rows/ids."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\r\n\x0b\x0c "),
        (904, "One"),
        (905, "  Two\u00a0halves\x1cand\u2003MORE  words \x00 É😀 "),
        (906, generate_text(30_000, 906)),
        (907, "x" * 50_000),
        (908, generate_text(60, 908)),
        (908, generate_text(60, 908)),
        (909, generate_text(60, 909)),
        (909, generate_text(60, 910)),
        (None, generate_text(60, 911)),
        (None, generate_text(60, 909)),
        (None, None),
        (-(2**63), generate_text(60, 912)),
        (2**63 - 1, generate_text(60, 912)),
    ]


def create_documents_df(
    spark: SparkSession, documents: Sequence[Document]
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, coalesced to three partitions."""
    ids, texts = ([document[i] for document in documents] for i in (0, 1))
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).coalesce(3)


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns to ``df`` whose names conflict with internal and output columns."""
    return df.select(
        "*", *(lit("own").alias(c) for c in (*INTERNAL_COLUMN_NAMES, *output_columns))
    )


def collect(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, checking and dropping the internal-name conflict columns.

    These columns are added by `with_conflicting_columns` and must have passed through unchanged.
    """
    assert len(set(df.columns)) == len(df.columns)
    rows = df.toArrow().to_pylist()
    assert all(row.pop(name) == "own" for row in rows for name in INTERNAL_COLUMN_NAMES)
    return rows


def words_of(text: str | None) -> list[bytes]:
    """Split text into UTF-8 encoded words on ASCII whitespace."""
    return (text or "").encode().split()


def connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def min_id(ids: Iterable[int | None]) -> int | None:
    """Return the smallest non-null id, or None if there is none."""
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)


def same_rows(actual: Iterable, expected: Iterable) -> None:
    """Assert that both inputs contain the same rows, counting duplicates and ignoring order."""
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
