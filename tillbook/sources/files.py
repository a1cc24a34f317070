"""Helpers for inspecting paths and writing small files on any Hadoop-compatible file system."""

from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


class DataFile(NamedTuple):
    """A file's name, size in bytes and modification time."""

    name: str
    size: int
    modified: int


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a Hadoop glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    return bool(glob_paths(spark, path))


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI; a path with no scheme uses the default file system."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def get_qualified_path(spark: SparkSession, path: str) -> str:
    """Return `get_qualified_uri` without percent-encoding, as catalog table locations require."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_data_files(spark: SparkSession, path: str) -> list[DataFile]:
    """Recursively list the files at or under `path`, excluding marker and checksum files."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    statuses = fs.listFiles(hadoop_path, True)
    files = []
    while statuses.hasNext():
        status = statuses.next()
        files.append(
            DataFile(
                status.getPath().getName(),
                status.getLen(),
                status.getModificationTime(),
            )
        )
    return sorted(file for file in files if not file.name.startswith(("_", ".")))


def get_dir_size(spark: SparkSession, path: str) -> int:
    """Return the total size of a directory's files in bytes."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file, overwriting any existing file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
