"""Helpers for small marker files and folder listings on any Hadoop-compatible file system."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import SparkSession

# Force writers to create the _SUCCESS marker for ``is_finished``, even if the cluster disables it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which resolves to the same location in every process."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Convert a :func:`qualify_path` result to a PyArrow file system and path.

    Intended for tasks running in Python workers, which have no JVM access.
    """
    if path.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", path)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def is_finished(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a regular file or a folder with a ``_SUCCESS`` marker."""
    return is_file(spark, path) or exists(spark, f"{path}/_SUCCESS")


def _list_status(spark: SparkSession, folder: str) -> list:
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return (
        list(file_system.listStatus(hadoop_path))
        if file_system.exists(hadoop_path)
        else []
    )


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of a folder's direct children, or an empty list if it does not exist."""
    return [status.getPath().toString() for status in _list_status(spark, folder)]


def list_folder_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct subfolders, or an empty list if it does not exist."""
    return [
        status.getPath().getName()
        for status in _list_status(spark, folder)
        if status.isDirectory()
    ]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def _make_new_folder(spark: SparkSession, path: str):
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)
    return file_system, hadoop_path


def make_temp_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that is deleted when the application exits. It must not already exist."""
    file_system, hadoop_path = _make_new_folder(spark, path)
    file_system.deleteOnExit(hadoop_path)


@contextmanager
def temporary_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Create a folder that is deleted when the context exits. It must not already exist."""
    file_system, hadoop_path = _make_new_folder(spark, path)
    try:
        yield path
    finally:
        file_system.delete(hadoop_path, True)
