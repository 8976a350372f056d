"""Small-file I/O on any Hadoop-compatible file system: local disk, HDFS or an object store."""

from __future__ import annotations

import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, xxhash64


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and fully qualified Path for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def to_uri(spark: SparkSession, path: str) -> str:
    """Convert ``path`` to a fully qualified, percent-encoded URI for use outside Hadoop."""
    return resolve(spark, path)[1].toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names directly in ``folder``, or an empty list if it is missing."""
    file_system, hadoop_path = resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of components in the absolute form of ``path``."""
    return resolve(spark, path)[1].depth()


def fingerprint(spark: SparkSession, path: str) -> dict[str, int | None]:
    """Return the file count, total bytes and a metadata hash for all files under ``path``.

    The hash covers each file's path, length and modification time.
    """
    files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    digest = bit_xor(xxhash64("path", "length", "modificationTime")).alias("hash")
    summary_df = files_df.agg(
        count("*").alias("files"), F.sum("length").alias("bytes"), digest
    )
    return summary_df.first().asDict()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory. Raises OSError on a checksum mismatch."""
    file_system, hadoop_path = resolve(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() == "ChecksumException":
            raise OSError(f"{path} does not match its checksum") from error
        raise
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file via a hidden temp file to avoid partial writes."""
    file_system, target = resolve(spark, path)
    _, temp_path = resolve(
        spark, f"{target.getParent().toString()}/_draft-{uuid.uuid4().hex}"
    )
    try:
        with closing(file_system.create(temp_path, False)) as stream:
            stream.write(content)
        replace(spark, temp_path.toString(), path)
    finally:
        file_system.delete(temp_path, False)


def replace(spark: SparkSession, draft: str, path: str) -> None:
    """Rename the file ``draft`` to ``path``, overwriting any existing file."""
    file_system, source = resolve(spark, draft)
    _, target = resolve(spark, path)
    file_system.mkdirs(target.getParent())
    if not file_system.rename(source, target):
        # HDFS only supports atomic rename with overwrite through the FileContext API.
        hadoop = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        file_context = hadoop.FileContext.getFileContext(
            target.toUri(), file_system.getConf()
        )
        file_context.rename(source, target, options)
