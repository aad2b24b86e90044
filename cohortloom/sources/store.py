"""An output directory of named tables with atomic multi-table commits.

Spark writes every result to a new subdirectory. A job then commits a small JSON manifest that lists the
subdirectories of each table. As a result, a failed job leaves existing tables intact, a job can read the table it
is replacing, and data is never overwritten or deleted. Only one job may write to a store at a time.

CSV tables are moved to their `fixed_paths` after the commit. Opening a store completes any interrupted moves and
makes no other changes.
"""

import json
import logging
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cohortloom.errors import PreconditionError
from cohortloom.operators.frames import create_empty_df, union_all
from cohortloom.runtime import filesystem
from cohortloom.runtime.scratch import new_scratch_path
from cohortloom.runtime.threads import map_concurrently
from cohortloom.schemas import Columns, to_ddl
from cohortloom.sources import fixed_paths, formats, keyed
from cohortloom.sources.buckets import (
    BucketSpec,
    repartition_by_bucket,
    supports_bucketing,
    read_buckets,
    write_buckets,
)

log = logging.getLogger(__name__)

_DRAFTS_DIR = "_drafts"
# Upserted rows are stored separately until they outnumber the base rows. Until then, the change folders are
# compacted into one whenever their count exceeds this limit.
_MAX_CHANGE_FOLDERS = 32


@dataclass(frozen=True)
class StoredTable:
    """A table's manifest entry. Rows in the ``changes`` folders supersede earlier rows with the same ``key``."""

    file_format: str
    columns: dict[str, str]
    folders: list[str] = field(default_factory=list)
    n_rows: int = 0
    key: list[str] = field(default_factory=list)
    changes: list[str] = field(default_factory=list)
    n_changed_rows: int = 0
    buckets: BucketSpec | None = None


def _table_subfolder(table: str) -> str:
    """Return a sanitized subfolder name. Table names can come from input files and are never trusted as paths."""
    if re.fullmatch(r"[a-z][a-z0-9_]*|[^/:._][^/:]*\.csv", table):
        return table
    return f"{re.sub('[^a-z0-9]', '-', table.lower())}-{zlib.crc32(table.encode()):08x}"


class Snapshot(Mapping[str, DataFrame]):
    """A mapping of names to stored tables, with progress markers (``marks``) that track what jobs have applied."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        entries: Mapping[str, StoredTable],
        marks: Mapping,
    ):
        self.spark = spark
        self.folder = folder
        self.entries = dict(entries)
        self.marks = dict(marks)
        self._opened: dict[str, tuple[StoredTable, DataFrame]] = {}

    def __getitem__(self, table: str) -> DataFrame:
        entry = self.entries[table]
        if table not in self._opened or self._opened[table][0] is not entry:
            self._opened[table] = entry, keyed.apply_changes(
                *self._base_and_changes(entry), entry.key
            )
        return self._opened[table][1]

    def __contains__(self, table: object) -> bool:
        return table in self.entries

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self.entries))

    def __len__(self) -> int:
        return len(self.entries)

    def _read(
        self, entry: StoredTable, folders: Iterable[str], **extra_columns: str
    ) -> DataFrame:
        paths = [f"{self.folder}/{folder}" for folder in folders]
        return formats.read_files(
            self.spark, paths, entry.file_format, to_ddl(entry.columns | extra_columns)
        )

    def _base_and_changes(
        self, entry: StoredTable
    ) -> tuple[DataFrame, DataFrame | None]:
        changes = (
            self._read(entry, entry.changes, **{keyed.CHANGE_NO: "int"})
            if entry.changes
            else None
        )
        return self._read(entry, entry.folders), changes

    def rows_for(self, table: str, keys: DataFrame) -> DataFrame:
        """Look up the rows that match ``keys``. Cost scales with the number of keys; see `keyed.rows_for`."""
        return keyed.rows_for(
            keys, *self._base_and_changes(self.entries[table]), self.entries[table].key
        )

    def in_buckets(self, table: str) -> DataFrame:
        """Read the table, exposing its bucketing to Spark where possible."""
        entry = self.entries[table]
        if (
            not entry.buckets
            or entry.changes
            or not supports_bucketing(self.spark, self.folder)
        ):
            return self[table]
        return read_buckets(
            self.spark, self.paths(table), to_ddl(entry.columns), *entry.buckets
        )

    def get_or_empty(self, table: str, columns: Columns) -> DataFrame:
        """Return the table, or an empty DataFrame with the given columns if it does not exist."""
        return self[table] if table in self else create_empty_df(self.spark, columns)

    def partitions(self, table: str, values: Iterable) -> DataFrame:
        """Read only the partitions with the given ``partition_by`` values, which must be dates or numbers."""
        entry = self.entries[table]
        suffixes = tuple(f"/part={value}" for value in values)
        return self._read(
            entry, (folder for folder in entry.folders if folder.endswith(suffixes))
        )

    def paths(self, table: str) -> list[str]:
        """Return the table's data folders. External tools can read them unless the table has `upsert` changes."""
        entry = self.entries[table]
        return [f"{self.folder}/{folder}" for folder in entry.folders + entry.changes]

    def row_count(self, table: str) -> int:
        """Return the table's row count, or 0 if it does not exist."""
        if table not in self:
            return 0
        return (
            self[table].count()
            if self.entries[table].changes
            else self.entries[table].n_rows
        )

    def require(self, *tables: str) -> None:
        if missing := [table for table in tables if table not in self]:
            raise PreconditionError(
                f"{self.folder} lacks the tables: {', '.join(missing)}"
            )


class Transaction(Snapshot):
    """Pending changes that are visible only to the writer until the transaction commits."""

    def drop(self, *tables: str) -> None:
        """Remove tables from the manifest without deleting their files."""
        for table in tables:
            self.entries.pop(table, None)

    def replace(
        self, table: str, df: DataFrame, file_format: str | None = None
    ) -> None:
        """Replace the table with ``df``. Defaults to the table's current format, or Parquet for a new table."""
        previous = self.entries.pop(table, None)
        self.append(
            table, df, file_format or (previous.file_format if previous else "parquet")
        )

    def _write(
        self,
        table: str,
        df: DataFrame,
        entry: StoredTable,
        partition_by: str | None = None,
    ) -> tuple[list[str], int]:
        """Write ``df`` to a new folder and return the data folders and the row count."""
        file_format = entry.file_format
        # Count rows after the shuffle: Spark eliminates an empty shuffle along with any upstream observations.
        df = repartition_by_bucket(df, *entry.buckets) if entry.buckets else df
        parent = (
            _DRAFTS_DIR
            if file_format == "csv"
            else f"{_table_subfolder(table)}.{file_format}"
        )
        folder = f"{parent}/{uuid.uuid4().hex}"
        metrics = Observation()
        path = f"{self.folder}/{folder}"
        observed_df = df.observe(metrics, F.count("*").alias("n_rows"))
        new_folders = [folder]
        if entry.buckets:
            write_buckets(observed_df, path, *entry.buckets)
        elif partition_by:
            formats.create_writer(
                observed_df.withColumn("part", F.col(partition_by)), file_format
            ).save(path, partitionBy="part")
            new_folders = [
                f"{folder}/{name}" for name in filesystem.list_folders(self.spark, path)
            ]
        else:
            formats.create_writer(observed_df, file_format).save(path)
        log.info("%s: %d rows written", table, metrics.get["n_rows"])
        return new_folders, metrics.get["n_rows"]

    def append(
        self,
        table: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: str | None = None,
        buckets: BucketSpec | None = None,
    ) -> None:
        """Append rows, matching columns by name and adding any new columns to the schema.

        ``file_format`` and ``buckets`` apply only when the table is created.
        """
        previous = self.entries.get(
            table, StoredTable(file_format, dict(df.dtypes), buckets=buckets)
        )
        if df.dtypes != list(previous.columns.items()):
            df = union_all([self[table].limit(0), df])
        # Rewrite the table: its CSV files must share one header, and upsert changes would mask rows appended later.
        if (
            previous.changes
            or previous.file_format == "csv"
            and df.columns != list(previous.columns)
        ):
            self.replace(table, union_all([self[table], df]))
            return
        new_folders, n_added = self._write(table, df, previous, partition_by)
        folders = (
            previous.folders + new_folders
            if n_added or not previous.folders
            else previous.folders
        )
        n_rows = previous.n_rows + n_added
        self.entries[table] = replace(
            previous, columns=dict(df.dtypes), folders=folders, n_rows=n_rows
        )

    def append_all(
        self, tables: Mapping[str, DataFrame], file_format: str = "parquet"
    ) -> None:
        map_concurrently(
            self.spark,
            lambda name: self.append(name, tables[name], file_format),
            tables,
        )

    def upsert(self, table: str, df: DataFrame, *key: str) -> None:
        """Upsert ``df``, replacing stored rows that have the same non-null ``key``.

        Uses merge-on-read: only ``df`` is written, and readers resolve each key to its latest change. The table is
        compacted once changed rows outnumber base rows, so the amortized cost is proportional to the rows upserted.
        """
        if table not in self:
            self.append(table, df.orderBy(*key))
            return
        previous = self.entries[table]
        if previous.file_format != "parquet" or previous.key not in ([], list(key)):
            raise PreconditionError(
                f"{table} must be a Parquet table that is always upserted by the same key."
            )
        updated = self.entries[table] = self._with_change(table, previous, df, key)
        if updated.n_changed_rows > updated.n_rows:
            self.replace(table, self[table].orderBy(*key))
        elif len(updated.changes) > _MAX_CHANGE_FOLDERS:
            merged = keyed.get_latest_changes(self._base_and_changes(updated)[1], key)
            self.entries[table] = self._with_change(
                table, replace(updated, changes=[], n_changed_rows=0), merged, key
            )

    def _with_change(
        self, table: str, entry: StoredTable, df: DataFrame, key: Sequence[str]
    ) -> StoredTable:
        cast_columns = (
            F.col(f"`{name}`").cast(sql_type)
            for name, sql_type in entry.columns.items()
        )
        change_df = df.select(
            *cast_columns, F.lit(len(entry.changes)).alias(keyed.CHANGE_NO)
        )
        folders, n = self._write(table, change_df.sortWithinPartitions(*key), entry)
        if not n:
            return entry
        return replace(
            entry,
            key=list(key),
            changes=entry.changes + folders,
            n_changed_rows=entry.n_changed_rows + n,
        )


class TableStore(Snapshot):
    """The latest committed tables in ``folder``. Uses a scratch directory if no folder is given."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        folder = str(folder).rstrip("/") if folder else new_scratch_path(spark)
        names = filesystem.list_names(spark, f"{folder}/_manifests")
        self.version = max(
            (int(name[:-5]) for name in names if re.fullmatch(r"\d+\.json", name)),
            default=0,
        )
        super().__init__(spark, folder, {}, {})
        if self.version:
            manifest = json.loads(
                filesystem.read_text(spark, self._manifest_path(self.version))
            )
            self.entries = {
                name: StoredTable(**entry) for name, entry in manifest["tables"].items()
            }
            self.marks = manifest["marks"]
            fixed_paths.apply_pending_moves(spark, folder, manifest)

    def _manifest_path(self, version: int) -> str:
        return f"{self.folder}/_manifests/{version:08d}.json"

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Atomically commit the ``with`` block's writes and progress markers. Nothing is committed if it fails."""
        txn = Transaction(self.spark, self.folder, self.entries, self.marks)
        yield txn
        old_csv_folders, new_csv_folders = (
            {
                _table_subfolder(table): entry.folders
                for table, entry in snapshot.entries.items()
                if entry.file_format == "csv"
            }
            for snapshot in (self, txn)
        )
        entries = {
            table: (
                replace(entry, folders=[_table_subfolder(table)])
                if entry.file_format == "csv"
                else entry
            )
            for table, entry in txn.entries.items()
        }
        manifest = {
            "tables": {table: asdict(entries[table]) for table in txn},
            "marks": txn.marks,
        }
        manifest |= fixed_paths.plan_moves(
            self.spark, self.folder, self.version, old_csv_folders, new_csv_folders
        )
        content = json.dumps(manifest, indent=1).encode()
        filesystem.publish_bytes(
            self.spark, self._manifest_path(self.version + 1), content
        )
        self.version, self.entries, self.marks = self.version + 1, entries, txn.marks
        fixed_paths.apply_pending_moves(self.spark, self.folder, manifest)

    def save_all(
        self, tables: Mapping[str, DataFrame], file_format: str = "parquet"
    ) -> None:
        """Replace multiple tables in a single transaction."""
        with self.transaction() as txn:
            txn.drop(*tables)
            txn.append_all(tables, file_format)

    def save(
        self, table: str, df: DataFrame, file_format: str | None = None
    ) -> DataFrame:
        """Replace a table and return the stored result. Saving a table over itself compacts it."""
        with self.transaction() as txn:
            txn.replace(table, df, file_format)
        return self[table]

    def superseded_paths(self) -> list[str]:
        """Return the folders referenced only by earlier versions, for a retention job to remove."""
        referenced = set()
        for version in range(1, self.version + 1):
            manifest = json.loads(
                filesystem.read_text(self.spark, self._manifest_path(version))
            )
            entries = (
                entry
                for entry in manifest["tables"].values()
                if entry["file_format"] != "csv"
            )
            referenced.update(
                manifest["retired"].values(),
                *(entry["folders"] + entry["changes"] for entry in entries),
            )
        paths = {f"{self.folder}/{folder}" for folder in referenced}.difference(
            *map(self.paths, self)
        )
        return sorted(path for path in paths if filesystem.exists(self.spark, path))
