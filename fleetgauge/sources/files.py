"""Directory listing and marker file helpers for any Hadoop-compatible file system."""

import posixpath
from collections.abc import Callable

from pyspark.sql import SparkSession


def join_path(folder: str, *parts: str) -> str:
    """Join path components with forward slashes, which works for both local paths and URIs."""
    return posixpath.join(str(folder), *parts)


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Write or overwrite a marker file, for example to record that a stage has completed."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a file written by :func:`write_marker`, or None if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def run_once(spark: SparkSession, marker_path: str, step: Callable[[], object]) -> None:
    """Run ``step`` unless its completion marker exists, and write the marker on success."""
    if not exists(spark, marker_path):
        step()
        write_marker(spark, marker_path)
