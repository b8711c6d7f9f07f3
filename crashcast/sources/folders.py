"""Directory and marker file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path objects for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> Iterator[str]:
    """Return the paths under `folder` that match a glob pattern."""
    escaped_folder = re.sub(r"[][{}*?]", r"\\\g<0>", folder)
    file_system, hadoop_path = resolve_hadoop_path(spark, f"{escaped_folder}/{pattern}")
    return (
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def get_modification_time(spark: SparkSession, path: str) -> int:
    """Return the modification time of a file or directory in epoch milliseconds."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).getModificationTime()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file unless the path exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def set_flag(spark: SparkSession, path: str, value: bool) -> None:
    """Write a flag file: one byte for true, empty for false. An interrupted write leaves the flag unset."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.writeBytes("1" if value else "")
    finally:
        stream.close()


def flag_is_set(spark: SparkSession, path: str) -> bool:
    """Return whether `set_flag` last wrote true to the path."""
    return exists(spark, path) and size_in_bytes(spark, path) > 0
