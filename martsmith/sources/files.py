"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextlib import closing

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that it resolves the same way on every machine."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def is_dir(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def list_matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted base names of all paths that match a glob pattern."""
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().getName()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def get_last_matching_name(spark: SparkSession, pattern: str) -> str | None:
    """Return the base name of the last glob match in sort order, without fetching the others from the JVM."""
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)
    sorted_statuses = file_system.globStatus(hadoop_path)
    return (
        sorted_statuses[len(sorted_statuses) - 1].getPath().getName()
        if sorted_statuses
        else None
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new file atomically; raise ``FileExistsError`` if ``path`` already exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(path)


def create_temp_dir(spark: SparkSession, path: str) -> Callable[[], None]:
    """Create a directory that is deleted on application exit, and return a callback to delete it earlier."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)

    def cleanup() -> None:
        file_system.delete(hadoop_path, True)
        file_system.cancelDeleteOnExit(hadoop_path)

    return cleanup
