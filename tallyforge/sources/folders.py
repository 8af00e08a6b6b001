"""Directory utilities for any Hadoop-compatible file system."""

import os

from pyarrow import fs
from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def task_file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve ``location`` to a PyArrow file system and path for use in executor tasks."""
    if ":" not in location:
        return fs.LocalFileSystem(), os.path.abspath(location)
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path)


def create_directory(spark: SparkSession, location: str) -> None:
    file_system, path = _get_filesystem_and_path(spark, location)
    file_system.mkdirs(path)


def list_subdirectories(spark: SparkSession, location: str) -> list[str]:
    file_system, path = _get_filesystem_and_path(spark, location)
    return [
        status.getPath().getName()
        for status in file_system.listStatus(path)
        if status.isDirectory()
    ]


def move(spark: SparkSession, source: str, target: str) -> None:
    file_system, path = _get_filesystem_and_path(spark, source)
    if not file_system.rename(path, _get_filesystem_and_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")


def get_table_version(spark: SparkSession, location: str) -> int | None:
    """Return the table's last modification time, or ``None`` if it is missing or a Spark write is in progress."""
    file_system, path = _get_filesystem_and_path(spark, location)
    if exists(spark, f"{location}/_temporary"):
        return None
    statuses = file_system.globStatus(
        _get_filesystem_and_path(spark, f"{location}/_SUCCESS")[1]
    ) or file_system.globStatus(path)
    return statuses[0].getModificationTime() if statuses else None


def get_absolute_path(spark: SparkSession, location: str) -> str:
    """Return the absolute path of ``location`` within its file system."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toUri().getPath()


def is_write_complete(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{location}/_SUCCESS")


def find_latest_complete_subdirectory(spark: SparkSession, location: str) -> str | None:
    """Return the name of the subdirectory of ``location`` with the latest ``_SUCCESS`` marker, if any."""
    file_system, pattern = _get_filesystem_and_path(spark, f"{location}/*/_SUCCESS")
    markers = sorted(
        file_system.globStatus(pattern) or [],
        key=lambda marker: marker.getModificationTime(),
    )
    return markers[-1].getPath().getParent().getName() if markers else None
