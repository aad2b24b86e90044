"""Persist staging tables in a store, along with audit tables for their source files.

A store may also contain a vocabulary and a model, so it tracks which of its tables are staging tables.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.operators.frames import union_with_label
from cohortloom.runtime.scratch import scratch_step
from cohortloom.runtime.threads import run_concurrently
from cohortloom.schemas import (
    EXPORT_HEADERS,
    MONEY,
    PROVENANCE,
    export_column,
    patient_column,
)
from cohortloom.sources import inventory
from cohortloom.sources.deliveries import build_manifest
from cohortloom.sources.export_files import FILE_KEY, ExportFiles, get_rejected_lines
from cohortloom.sources.inventory import ExportFolders, DiscoveredFile
from cohortloom.sources.lines import Export
from cohortloom.sources.store import Snapshot, TableStore, Transaction

LOADED_FILES = "loaded_files"
FOUND_FILES = "found_files"
QUARANTINE = "quarantine"
# State tables that a stream of export lines persists between micro-batches.
RECEIVED_LINES = "received_lines"
HELD_LINES = "held_lines"
# Marks a store whose staging tables are exactly the records that its model was mapped from.
MODEL_FOLLOWS_STAGING = "model_follows_staging"

_STAGED_TABLES_KEY = "staged_tables"
# Columns that summarize a record from any table, each with its SQL type and candidate header names.
_SUMMARY_COLUMNS = {
    "code": ("string", ["CODE"]),
    "event_time": ("timestamp_ntz", ["BIRTHDATE", "START", "DATE"]),
    "text_value": ("string", ["ADDRESS", "DESCRIPTION", "VALUE", "NAME", "NOTES"]),
    "amount": (MONEY, ["TOTAL_CLAIM_COST", "TOTALCOST", "BASE_COST", "AMOUNT"]),
}


def stored_as(name: str) -> str:
    """Return a staging table's name in the store. Undeclared tables are prefixed so that any file name is safe."""
    return name if name in EXPORT_HEADERS else f"staged_{name}"


def get_staged_table_names(snapshot: Snapshot) -> list[str]:
    return snapshot.marks.get(_STAGED_TABLES_KEY, [])


def staged_tables(snapshot: Snapshot) -> dict[str, DataFrame]:
    return {
        name: snapshot[stored_as(name)] for name in get_staged_table_names(snapshot)
    }


def stage(
    txn: Transaction, tables: Mapping[str, DataFrame], file_format: str = "parquet"
) -> None:
    """Append records to staging tables, creating any that do not exist."""
    txn.marks.pop(MODEL_FOLLOWS_STAGING, None)
    txn.marks[_STAGED_TABLES_KEY] = list(
        dict.fromkeys([*get_staged_table_names(txn), *tables])
    )
    txn.append_all({stored_as(name): df for name, df in tables.items()}, file_format)


def clear_staging(txn: Transaction) -> None:
    """Drop the staging tables along with their audit and streaming state tables."""
    txn.marks.pop(MODEL_FOLLOWS_STAGING, None)
    txn.drop(*map(stored_as, txn.marks.pop(_STAGED_TABLES_KEY, [])))
    txn.drop(LOADED_FILES, FOUND_FILES, QUARANTINE, RECEIVED_LINES, HELD_LINES)


def build_audit_tables(
    files: ExportFiles, manifest_df: DataFrame | None = None
) -> Mapping[str, DataFrame]:
    """Build the rows that a load appends to ``loaded_files`` (joined with ``manifest_df``) and to ``quarantine``."""
    manifest_df = build_manifest(files.lines) if manifest_df is None else manifest_df
    return {
        LOADED_FILES: files.report().join(manifest_df, list(FILE_KEY)),
        QUARANTINE: get_rejected_lines(files.judged),
    }


def add_export_files(
    txn: Transaction, files: ExportFiles, manifest_df: DataFrame | None = None
) -> None:
    """Append the files to the staging and audit tables. Missing tables that have no file are created empty."""
    missing_tables = (name for name in EXPORT_HEADERS if name not in txn)
    tables = files.tables(dict.fromkeys([*files.headers, *missing_tables]))
    run_concurrently(
        txn.spark,
        lambda: stage(txn, tables),
        lambda: txn.append_all(build_audit_tables(files, manifest_df)),
    )


def load_staging(lines: DataFrame, store: TableStore) -> DataFrame:
    """Replace the store's staging tables with one typed table per export file name. Returns the per-file report."""
    with scratch_step(store.spark), store.transaction() as txn:
        clear_staging(txn)
        add_export_files(txn, ExportFiles(lines))
    return store[LOADED_FILES].select(
        *FILE_KEY, "n_loaded", "n_padded", "n_rejected", "n_values"
    )


def write_file_report(txn: Transaction, files: Sequence[DiscoveredFile]) -> None:
    """Write ``found_files``, listing each discovered file with its ``status`` and its row counts or skip ``reason``."""
    counts = txn[LOADED_FILES].select(*FILE_KEY, "n_loaded", "n_rejected")
    report_df = inventory.files_to_dataframe(txn.spark, files).join(
        counts, list(FILE_KEY), "left"
    )
    status_columns = {
        "status": F.expr("if(n_loaded IS NULL, 'unread', 'loaded')"),
        "reason": F.expr("if(n_loaded IS NULL, coalesce(reason, 'no_header'), NULL)"),
    }
    txn.replace(FOUND_FILES, report_df.withColumns(status_columns))


def load_export_folders(
    source: str | ExportFolders, store: TableStore, multiline: bool | None = None
) -> DataFrame:
    """`load_staging` from the plain and compressed files of an `Export`. Returns the report on all ``found_files``.

    Each staged row has the ``batch_id``, ``file_name``, first ``line_no`` and ``n_lines`` of its record.
    """
    with scratch_step(store.spark), store.transaction() as txn:
        export = Export(store.spark, source, multiline)
        clear_staging(txn)
        add_export_files(txn, ExportFiles(export.records))
        write_file_report(txn, export.files)
    return store[FOUND_FILES]


def summarize_staged_records(snapshot: Snapshot) -> DataFrame:
    """Union all staged rows into one schema: patient, code, time, text, amount and non-null count (``n_values``)."""

    def summarize_table(table: str, df: DataFrame) -> DataFrame:
        select_exprs = [
            f"{patient_column(table, df.columns) or 'string(NULL)'} AS patient"
        ]
        for summary_column, (sql_type, headers) in _SUMMARY_COLUMNS.items():
            candidates = (export_column(table, header).name for header in headers)
            source_column = next(
                (name for name in candidates if name in df.columns), "NULL"
            )
            select_exprs.append(
                f"CAST({source_column} AS {sql_type}) AS {summary_column}"
            )
        non_null_count_expr = " + ".join(
            f"int(`{name}` IS NOT NULL)"
            for name in df.columns
            if name not in PROVENANCE
        )
        return df.selectExpr(*select_exprs, f"{non_null_count_expr} AS n_values")

    summary_df = union_with_label(
        {
            table: summarize_table(table, df)
            for table, df in staged_tables(snapshot).items()
        },
        "table_name",
    )
    return summary_df.select("table_name", "patient", *_SUMMARY_COLUMNS, "n_values")
