"""Hadoop FileSystem helpers missing from the DataFrame API, for any storage Spark supports."""

from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def get_file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its URI from `DataFrame.inputFiles`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, unquote(uri))
    return file_system.getFileStatus(hadoop_path).getLen()


def list_matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the names of the files and directories that match a glob pattern."""
    return [path.getName() for path in _glob(spark, pattern)]


def list_folders_with_marker(spark: SparkSession, path: str, marker: str) -> list[str]:
    """Return the names of the immediate subdirectories of `path` that contain the `marker` file."""
    return [
        marker_path.getParent().getName()
        for marker_path in _glob(spark, f"{path}/*/{marker}")
    ]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path).close()


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop FileSystem and Path objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob(spark: SparkSession, pattern: str) -> list[Any]:
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [status.getPath() for status in file_system.globStatus(hadoop_path) or []]
