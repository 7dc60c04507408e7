"""Path utilities for any file system Spark supports: local, HDFS or object storage."""

from collections.abc import Iterator
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """Metadata for a file or folder."""

    name: str
    size: int
    modified: int


def join_path(folder: str, *parts: str) -> str:
    """Join path components onto a base folder."""
    return "/".join([str(folder).rstrip("/"), *parts])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, join_path(folder, "_SUCCESS"))


def get_file_entry(spark: SparkSession, path: str) -> FileEntry:
    """Return the name, total size and modification time of a file or folder."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return FileEntry(
        hadoop_path.getName(),
        fs.getContentSummary(hadoop_path).getLength(),
        fs.getFileStatus(hadoop_path).getModificationTime(),
    )


def list_numbered_names_descending(spark: SparkSession, folder: str) -> Iterator[str]:
    """List names starting with a digit in descending order. A missing folder yields nothing."""
    fs, pattern = resolve_hadoop_path(spark, join_path(folder, "[0-9]*"))
    sorted_statuses = fs.globStatus(pattern) or []
    return (
        sorted_statuses[i].getPath().getName()
        for i in reversed(range(len(sorted_statuses)))
    )


def has_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches the glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def touch(spark: SparkSession, path: str, *, anew: bool = False) -> None:
    """Create an empty marker file and its parent folders. Overwrite only if `anew` is true."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if anew or not fs.exists(hadoop_path):
        fs.create(hadoop_path, True).close()


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
