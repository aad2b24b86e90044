"""Discover the files in input folders, so that every file is either read or reported with a skip reason."""

import logging
import re
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cohortloom.errors import PreconditionError
from cohortloom.operators.frames import create_small_df
from cohortloom.runtime.filesystem import (
    HIDDEN_PREFIXES,
    FileEntry,
    exists,
    list_entries,
)

log = logging.getLogger(__name__)

# File extensions of the compression codecs that every Spark installation supports.
COMPRESSION_SUFFIX_PATTERN = r"\.(?:gz|bz2)"

# Export folders in arrival order, or keyed by the batch ID to assign to each.
ExportFolders = Sequence[str] | Mapping[int, str]

_MAX_NAMES_LOGGED = 20


class DiscoveredFile(NamedTuple):
    """A file identified by its batch and its name within that batch. ``reason`` is set if the file is skipped."""

    batch_id: int
    file_name: str
    path: str
    n_bytes: int
    reason: str | None


def files_to_dataframe(
    spark: SparkSession, files: Sequence[DiscoveredFile]
) -> DataFrame:
    return create_small_df(
        spark,
        files,
        "batch_id bigint, file_name string, path string, n_bytes bigint, reason string",
    )


def _to_discovered_file(
    entry: FileEntry, batch_id: int = 0, parent: str = ""
) -> DiscoveredFile:
    reason = None
    if entry.name.startswith(HIDDEN_PREFIXES):
        reason = "hidden"
    elif entry.is_folder or not re.search(
        rf"\.csv(?:{COMPRESSION_SUFFIX_PATTERN})?\Z", entry.name
    ):
        reason = "not_csv"
    return DiscoveredFile(
        batch_id, parent + entry.name, entry.path, entry.n_bytes, reason
    )


def _is_subfolder(entry: FileEntry) -> bool:
    return entry.is_folder and not entry.name.startswith(HIDDEN_PREFIXES)


def _list_folder_entries(spark: SparkSession, folder: str) -> list[FileEntry]:
    if not exists(spark, folder):
        raise PreconditionError(f"The folder {folder} does not exist.")
    return list_entries(spark, folder)


def _log_discovered_files(
    folder: str, files: list[DiscoveredFile]
) -> list[DiscoveredFile]:
    if skipped_paths := [file.path for file in files if file.reason == "not_csv"]:
        log.warning(
            "%d files in %s are not read: %s",
            len(skipped_paths),
            folder,
            ", ".join(skipped_paths[:_MAX_NAMES_LOGGED]),
        )
    return files


def list_export(spark: SparkSession, folder: str) -> list[DiscoveredFile]:
    """List the files in an export folder.

    A subfolder whose name ends in a positive number, like ``batch_12``, is the batch with that ID, and top-level files
    belong to batch 0. A folder named like a file, such as ``patients.csv``, contains part files that each have a
    header. Any other subfolder raises an error, since its files would never be loaded.
    """
    entries = _list_folder_entries(spark, folder)
    unexpected_dirs = []

    def iter_batch_files(
        batch_id: int, batch_entries: Sequence[FileEntry], parent: str = ""
    ) -> Iterator[DiscoveredFile]:
        for entry in batch_entries:
            if not _is_subfolder(entry):
                yield _to_discovered_file(entry, batch_id, parent)
            elif entry.name.endswith(".csv") and not parent:
                yield from iter_batch_files(
                    batch_id, list_entries(spark, entry.path), f"{entry.name}/"
                )
            else:
                unexpected_dirs.append(entry.path)

    suffix_matches = {
        entry: re.search(r"[0-9]+\Z", entry.name)
        for entry in filter(_is_subfolder, entries)
    }
    batches = {entry: int(match[0]) for entry, match in suffix_matches.items() if match}
    files = list(
        iter_batch_files(0, [entry for entry in entries if entry not in batches])
    )
    for entry, batch_id in batches.items():
        files += iter_batch_files(batch_id, list_entries(spark, entry.path))
    if unexpected_dirs:
        raise PreconditionError(
            f"These folders in {folder} are no numbered batches: {', '.join(unexpected_dirs)}"
        )
    if len({0, *batches.values()}) <= len(batches):
        raise PreconditionError(
            f"The batch folders in {folder} need distinct positive numbers."
        )
    return _log_discovered_files(folder, files)


def list_exports(spark: SparkSession, folders: ExportFolders) -> list[DiscoveredFile]:
    """List files in export folders of any name. A folder's batch IDs start at its key, or follow the previous one's."""
    numbered_folders = (
        sorted(folders.items())
        if isinstance(folders, Mapping)
        else [(None, folder) for folder in folders]
    )
    files, last_id = [], 0
    for requested_id, folder in numbered_folders:
        if files and requested_id is not None and requested_id <= last_id:
            raise PreconditionError(
                f"{folder} cannot be batch {requested_id}, since the folder before it goes up to {last_id}."
            )
        folder_files = list_export(spark, str(folder))
        batch_ids = [file.batch_id for file in folder_files if not file.reason] or [0]
        first_id = last_id + 1 if requested_id is None else requested_id
        offset, last_id = first_id - min(batch_ids), first_id + max(batch_ids) - min(
            batch_ids
        )
        files += [
            file._replace(batch_id=min(max(file.batch_id + offset, first_id), last_id))
            for file in folder_files
        ]
    return files


def list_release(spark: SparkSession, folder: str) -> list[DiscoveredFile]:
    """List the files in a vocabulary release, stripping any compression suffix from their names."""
    folder_files = map(_to_discovered_file, _list_folder_entries(spark, folder))
    files = [
        file._replace(
            file_name=re.sub(rf"{COMPRESSION_SUFFIX_PATTERN}\Z", "", file.file_name)
        )
        for file in folder_files
    ]
    names = [file.file_name for file in files if not file.reason]
    if duplicates := sorted({name for name in names if names.count(name) > 1}):
        raise PreconditionError(
            f"{folder} has both plain and compressed: {', '.join(duplicates)}"
        )
    return _log_discovered_files(folder, files)
