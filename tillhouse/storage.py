"""Directory listing and small-file I/O for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    apache = spark._jvm.org.apache
    paths = apache.hadoop.fs.FileUtil.stat2Paths(file_system.listStatus(hadoop_path))
    if len(paths) == 0:
        return []
    # Fetch all paths as a single "{path,path}" string: one Py4J call per path is slow for tables with thousands of folders.
    listing = apache.commons.lang3.ArrayUtils.toString(paths)[1:-1]
    return sorted(
        f",{listing}".split(f",{paths[0].getParent().toString().rstrip('/')}/")[1:]
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, for readers unaware of the session's default file system."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isDirectory()
    )


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a randomly named folder under ``parent`` and delete it on exit.

    This is the only place where the library deletes anything.
    """
    folder = f"{parent.rstrip('/')}/scratch-{uuid.uuid4().hex}"
    file_system, temp_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(temp_path)
    try:
        yield folder
    finally:
        file_system.delete(temp_path, True)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file. Raise ``FileExistsError`` if it already exists."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file atomically. Raise ``FileExistsError`` if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    temp_path = spark._jvm.org.apache.hadoop.fs.Path(
        hadoop_path.getParent(), f"_draft-{uuid.uuid4().hex}"
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    _rename(file_system, temp_path, hadoop_path)


def publish_files(spark: SparkSession, staged: str, folder: str) -> None:
    """Move the data files of a completed write into ``folder``, preserving subfolders. Idempotent."""
    for name in list_folder(spark, staged):
        if name.startswith(("_", ".")):
            continue
        if is_folder(spark, f"{staged}/{name}"):
            make_folder(spark, f"{folder}/{name}")
            publish_files(spark, f"{staged}/{name}", f"{folder}/{name}")
        else:
            _rename(
                *_resolve_hadoop_path(spark, f"{staged}/{name}"),
                _resolve_hadoop_path(spark, f"{folder}/{name}")[1],
            )


def _rename(file_system, source, destination) -> None:
    if not file_system.rename(source, destination):
        raise OSError(f"Can't move {source} to {destination}.")
