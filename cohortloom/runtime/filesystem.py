"""Helpers for listing folders and handling small files on any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

HIDDEN_PREFIXES = ("_", ".")


class FileEntry(NamedTuple):
    """A file or folder with a fully qualified ``path`` (including scheme and authority)."""

    name: str
    path: str
    is_folder: bool
    n_bytes: int


def literal_pattern(path: str) -> str:
    """Escape glob characters in ``path``, since Spark's readers treat paths as glob patterns."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path with its scheme and authority, for readers that do not know the default file system."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if the folder does not exist."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def list_entries(spark: SparkSession, folder: str) -> list[FileEntry]:
    """Return a folder's files and subfolders, sorted by name."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, folder)
    statuses = (
        (status.getPath().toString(), status)
        for status in filesystem.listStatus(hadoop_path)
    )
    return sorted(
        FileEntry(path.rpartition("/")[2], path, status.isDirectory(), status.getLen())
        for path, status in statuses
    )


def list_folders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's subfolders, excluding those that Spark treats as hidden."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, folder)
    names = (
        status.getPath().getName()
        for status in filesystem.listStatus(hadoop_path)
        if status.isDirectory()
    )
    return sorted(name for name in names if not name.startswith(HIDDEN_PREFIXES))


def list_data_files(spark: SparkSession, folder: str) -> list[str]:
    """Return the names from `list_names`, excluding those that Spark treats as hidden."""
    return [
        name
        for name in list_names(spark, folder)
        if not name.startswith(HIDDEN_PREFIXES)
    ]


def move_into(
    spark: SparkSession, source: str, target: str, only: Collection[str] | None = None
) -> None:
    """Move the data files in ``source`` (see `list_data_files`) into the ``target`` folder without overwriting.

    If ``only`` is given, just the files it names are moved. This is a no-op if there are no files to move.
    """
    if not (
        names := [
            name
            for name in list_data_files(spark, source)
            if only is None or name in only
        ]
    ):
        return
    (filesystem, source_path), (_, target_path) = _get_filesystem_and_path(
        spark, source
    ), _get_filesystem_and_path(spark, target)
    if only is None and not filesystem.exists(target_path):
        filesystem.mkdirs(target_path.getParent())
        moves = [(source_path, target_path)]
    else:
        filesystem.mkdirs(target_path)
        moves = [
            (source_path.suffix(f"/{name}"), target_path.suffix(f"/{name}"))
            for name in names
        ]
    for src, dst in moves:
        if filesystem.exists(dst) or not filesystem.rename(src, dst):
            raise OSError(f"{src} could not be moved to {dst}")


def read_text(spark: SparkSession, path: str) -> str:
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically by writing and renaming a temporary file. Never overwrites an existing file."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    if filesystem.exists(hadoop_path) or not filesystem.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another job in the meantime")


def _create_unique_folder(spark: SparkSession, parent: str, label: str):
    folder = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
    filesystem, hadoop_path = _get_filesystem_and_path(spark, folder)
    filesystem.mkdirs(hadoop_path)
    return folder, filesystem, hadoop_path


def create_temp_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named folder in ``parent`` that is deleted when the application exits."""
    folder, filesystem, hadoop_path = _create_unique_folder(spark, parent, label)
    filesystem.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder in ``parent`` that is deleted when the ``with`` block exits."""
    folder, filesystem, hadoop_path = _create_unique_folder(spark, parent, "step")
    try:
        yield folder
    finally:
        filesystem.delete(hadoop_path, True)
