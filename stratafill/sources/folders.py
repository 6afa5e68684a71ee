"""Utilities for directories and small text files on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    hadoop_path, fs = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_paths(
    spark: SparkSession, folder: str, pattern: str, most: int | None = None
) -> list[str]:
    """List the paths under ``folder`` that match a glob pattern, limited to the first ``most`` if given."""
    hadoop_path, fs = _resolve(spark, f"{escape_glob(folder)}/{pattern}")
    statuses = fs.globStatus(hadoop_path) or []
    return [
        statuses[index].getPath().toString() for index in range(len(statuses))[:most]
    ]


def holds(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether any path under ``folder`` matches a glob pattern."""
    return bool(glob_paths(spark, folder, pattern, most=1))


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing regular file."""
    hadoop_path, fs = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under a path. Accepts globs, like Spark's readers."""
    hadoop_path, fs = _resolve(spark, path)
    statuses = fs.globStatus(hadoop_path) or []
    return sum(
        fs.getContentSummary(status.getPath()).getLength() for status in statuses
    )


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    hadoop_path, fs = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by renaming a temporary file. Raise if the target already exists."""
    hadoop_path, fs = _resolve(spark, path)
    temp_path = hadoop_path.suffix(f".draft-{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"Another writer has made {path}.")


def _resolve(spark: SparkSession, path: str):
    # PySpark has no file system API of its own, so use Hadoop's.
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
