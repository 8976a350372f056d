"""File formats and helpers for writing tables to an output directory."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from windrow.runtime.memory import heap_per_task

QUARANTINE = "quarantine"
MALFORMED_TOKENS = "malformed_tokens"
MALFORMED_EMBEDDINGS = "malformed_embeddings"

MIN_BLOCK_BYTES = 2**20
# ORC rejects compression blocks of 8 MiB or more.
MAX_BLOCK_BYTES = 2**23 - 2**10
# The ORC writer buffers one block per stream, and all of them count towards the stripe size.
BLOCKS_PER_STRIPE = 32
STRIPES_PER_HEAP = 4
# Each column has its own numeric dictionary, which takes five times its stored size in memory.
NUMERIC_DICTIONARIES_PER_HEAP = 64
MAX_NUMERIC_DICTIONARY_BYTES = 2**25
# When flushing a row group, the writer holds about three copies of its dictionary vectors.
VECTOR_STORES_PER_HEAP = 10
LARGEST_VECTOR_STORE = 2**28
# Row group size excludes dictionaries. Small row groups are flushed soon after those fill up.
SMALL_ROW_GROUP_BYTES = 2**25


@dataclass(frozen=True)
class FileFormat:
    """A Spark file format and its read and write options."""

    name: str
    options: Mapping[str, str | int | bool] = field(default_factory=dict)

    def read(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> DataFrame:
        """Read the table at ``path``."""
        return spark.read.load(path, self.name, schema, **self.options)


PARQUET = FileFormat("parquet")
CSV = FileFormat(
    "csv",
    {
        "header": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
)


def get_vector_parquet_format(spark: SparkSession) -> FileFormat:
    """Return a Parquet format for numeric arrays, with dictionaries sized to the per-task heap.

    By default Parquet falls back to plain encoding once a dictionary reaches 1 MB, which takes
    only a few hundred examples. The codec then sees too few rows at a time to compress duplicates.
    """
    budget_bytes = heap_per_task(spark) // NUMERIC_DICTIONARIES_PER_HEAP
    dictionary_bytes = min(
        max(budget_bytes, MIN_BLOCK_BYTES), MAX_NUMERIC_DICTIONARY_BYTES
    )
    return FileFormat(
        "parquet",
        {
            "compression": "zstd",
            "parquet.dictionary.page.size": dictionary_bytes,
            "parquet.page.size": max(dictionary_bytes // 4, MIN_BLOCK_BYTES),
        },
    )


def get_slot_parquet_format(spark: SparkSession, n_slots: int) -> FileFormat:
    """Return a Parquet format for features split by slot.

    Dictionary encoding stores each distinct vector of a slot once per row group.
    """
    total_dictionary_bytes = min(
        heap_per_task(spark) // VECTOR_STORES_PER_HEAP, LARGEST_VECTOR_STORE
    )
    return FileFormat(
        "parquet",
        {
            "compression": "zstd",
            "parquet.dictionary.page.size": total_dictionary_bytes // n_slots,
            "parquet.block.size": SMALL_ROW_GROUP_BYTES,
        },
    )


def get_feature_orc_format(spark: SparkSession) -> FileFormat:
    """Return an ORC format for full feature vectors.

    Spark writes long arrays much faster as ORC than as Parquet. Duplicate vectors within a
    compression block are stored once, so blocks are as large as the per-task heap allows.
    """
    budget_bytes = heap_per_task(spark) // (STRIPES_PER_HEAP * BLOCKS_PER_STRIPE)
    block_bytes = min(max(budget_bytes, MIN_BLOCK_BYTES), MAX_BLOCK_BYTES)
    return FileFormat(
        "orc",
        {
            "compression": "zstd",
            "orc.compression.zstd.level": 1,
            "orc.compression.zstd.windowlog": (block_bytes - 1).bit_length(),
            "orc.compress.size": block_bytes,
            "orc.buffer.size.enforce": True,
            "orc.stripe.size": BLOCKS_PER_STRIPE * block_bytes,
        },
    )


def write_table(
    rows: DataFrame, output_dir: str, name: str, file_format: FileFormat = PARQUET
) -> DataFrame:
    """Create or overwrite the table ``name`` in ``output_dir``, then read it back."""
    path = f"{output_dir}/{name}"
    rows.write.save(path, file_format.name, "overwrite", **file_format.options)
    return file_format.read(rows.sparkSession, path, rows.schema)
