"""Prepare a study's dataset: merge export batches, meet the patient quota and extract a sample."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.operators.frames import (
    create_small_df,
    union_with_label,
    summarize_each,
    union_all,
)
from cohortloom.operators.joins import skew_safe_join
from cohortloom.runtime.scratch import (
    materialize,
    materialize_unless_tiny,
    scratch_step,
)
from cohortloom.runtime.threads import run_concurrently
from cohortloom.schemas import SOURCE_POSITION_COLUMNS, patient_column
from cohortloom.selection.quota import require_quota
from cohortloom.selection.rules import get_qualifying_patients
from cohortloom.selection.sampling import sample_exact, restrict_tables_to_patients
from cohortloom.sources import staging_store
from cohortloom.sources.deliveries import flag_new_files, get_new_deliveries
from cohortloom.sources.export_files import FILE_KEY, ExportFiles
from cohortloom.sources.publishing import publish_export
from cohortloom.sources.staging_store import LOADED_FILES, stage, staged_tables
from cohortloom.sources.store import TableStore
from cohortloom.staging import Staging

log = logging.getLogger(__name__)

SAMPLED_PATIENTS = "drawn_patients"
DELIVERIES = "deliveries"


def _sample_patients(pool: DataFrame, size: int, seed: int) -> DataFrame:
    pool = materialize_unless_tiny(pool)
    require_quota(pool.count(), size)
    return sample_exact(pool, size, seed)


def extract_sample(
    staging: Staging, pool: DataFrame, size: int, seed: int, store: TableStore
) -> None:
    """Sample exactly ``size`` patients from ``pool`` and write their rows from every table as CSV.

    Nothing is written if the pool is too small. Tables without a patient column are copied in full, and the sample is
    saved as ``drawn_patients``. Batch and line numbers are dropped because they depend on how the files arrived.
    """
    sampled_patients = _sample_patients(pool, size, seed)
    with store.transaction() as txn:
        staging_store.clear_staging(txn)
        txn.replace(SAMPLED_PATIENTS, sampled_patients)
        sampled_tables = restrict_tables_to_patients(staging, txn[SAMPLED_PATIENTS])
        stage(
            txn,
            {
                table: df.drop(*SOURCE_POSITION_COLUMNS)
                for table, df in sampled_tables.items()
            },
            "csv",
        )


def publish_sample(
    staging: Staging, pool: DataFrame, size: int, seed: int, export: TableStore
) -> None:
    """Like `extract_sample`, but write the sample using the export format's file names and headers."""
    publish_export(
        restrict_tables_to_patients(
            staging, materialize(_sample_patients(pool, size, seed))
        ),
        export,
    )


def count_rows_per_sampled_patient(store: TableStore) -> DataFrame:
    """Count each sampled patient's rows in each table of the extract."""
    patient_ids = {}
    for table, df in staged_tables(store).items():
        if key := patient_column(table, df.columns):
            patient_ids["n_patient_rows" if table == "patients" else f"n_{table}"] = (
                df.select(key).toDF("patient")
            )
    counts = (
        F.count_if(F.col("counted_as") == name).alias(name) for name in patient_ids
    )
    df = union_all(
        [
            union_with_label(patient_ids, "counted_as"),
            store[SAMPLED_PATIENTS].select("patient"),
        ]
    )
    return df.groupBy("patient").agg(*counts)


def _patient_ids_by_table(store: TableStore) -> dict[str, DataFrame]:
    """Select the ``patient`` of every staged row, using null for tables without a patient column."""
    return {
        table: df.selectExpr(
            f"{patient_column(table, df.columns) or 'string(NULL)'} AS patient"
        )
        for table, df in staged_tables(store).items()
    }


def count_rows_per_table_and_patient(store: TableStore) -> DataFrame:
    """Return ``n_rows`` per staged table and ``patient``; the patient is null for tables copied in full."""
    return (
        union_with_label(_patient_ids_by_table(store), "table_name")
        .groupBy("table_name", "patient")
        .agg(F.count("*").alias("n_rows"))
    )


def merge_tables(existing: Staging, files: ExportFiles) -> dict[str, DataFrame]:
    """Union the ``existing`` tables with the tables in ``files`` by column name."""
    dfs_by_table = {table: [df] for table, df in existing.items()}
    for table in files.headers:
        dfs_by_table.setdefault(table, []).append(files.table(table))
    return {table: union_all(dfs) for table, dfs in dfs_by_table.items()}


def merge_batches(existing: Staging, lines: DataFrame, store: TableStore) -> DataFrame:
    """Write the ``existing`` tables plus the accepted export lines as CSV, and return row counts before and after.

    Rows are not deduplicated. If an earlier call populated the store, the tables and files it wrote are skipped
    and only new or changed files are appended, so reruns are idempotent.
    """
    files = ExportFiles(get_new_deliveries(lines, store.get(LOADED_FILES)))
    with store.transaction() as txn:
        unstaged = {
            table: existing[table]
            for table in existing
            if table not in staging_store.get_staged_table_names(txn)
        }
        merged = merge_tables(unstaged, files)
        audit_tables = staging_store.build_audit_tables(files)
        run_concurrently(
            store.spark,
            lambda: stage(txn, merged, "csv"),
            lambda: txn.append_all(audit_tables),
        )
    summary = summarize_each(
        _patient_ids_by_table(store),
        "table_name",
        F.count_distinct("patient").alias("n_patients"),
    )
    return summary.join(files.rows_per_table(), "table_name", "left").selectExpr(
        "table_name",
        "n_rows - coalesce(n_loaded, 0) AS n_before",
        "coalesce(n_loaded, 0) AS n_added",
        "n_rows AS n_after",
        "n_patients",
    )


def append_exports(lines: DataFrame, store: TableStore) -> DataFrame:
    """Stage exports in ``batch_id`` order, renumbering their batches to follow all previously received ones.

    Files with the same name and content as an earlier file are skipped. Returns one row per input file with its
    ``status`` (``appended`` or ``already delivered``), and saves that result as ``deliveries``.
    """
    with scratch_step(store.spark), store.transaction() as txn:
        min_batch, max_batch = lines.selectExpr(
            "coalesce(min(batch_id), 0)", "coalesce(max(batch_id), 0)"
        ).first()
        offset = txn.marks.get(DELIVERIES, 0) + 1 - min_batch
        txn.marks[DELIVERIES] = max_batch + offset
        lines = lines.withColumns(
            {
                "delivered_batch": F.col("batch_id"),
                "batch_id": F.col("batch_id") + offset,
            }
        )
        manifest = flag_new_files(lines, txn.get(LOADED_FILES))
        new_manifest = manifest.filter("is_new").drop("is_new")
        files = ExportFiles(
            skew_safe_join(lines, new_manifest.select(*FILE_KEY), FILE_KEY, "left_semi")
        )
        staging_store.add_export_files(txn, files, new_manifest)
        status = "if(is_new, 'appended', 'already delivered') AS status"
        txn.replace(
            DELIVERIES,
            manifest.selectExpr(
                "delivered_batch AS batch_id", "file_name", "n_lines", status
            ),
        )
    return store[DELIVERIES]


def top_up_from_reserve(
    initial: Staging,
    reserve_lines: DataFrame,
    code: str,
    quotas: Mapping[int, int],
    store: TableStore,
) -> DataFrame:
    """Report for each labelled quota whether the reserve batches are needed and whether the quota is met.

    The reserve is not read if the initial dataset meets every quota. Otherwise the entire reserve is merged into
    the store once. A quota that is still unmet is reported with the status ``short`` and both patient counts.
    """
    n_initial = n_combined = get_qualifying_patients(
        initial["conditions"], code
    ).count()
    if any(n_initial < quota for quota in quotas.values()):
        merge_batches(initial, reserve_lines, store)
        n_combined = get_qualifying_patients(store["conditions"], code).count()
    results = []
    for label, quota in quotas.items():
        needs_reserve = n_initial < quota
        n_final = n_combined if needs_reserve else n_initial
        if n_final < quota:
            log.error(
                "Quota of %d failed: %d patients qualify, %d with the reserve.",
                quota,
                n_initial,
                n_final,
            )
        results.append(
            (
                label,
                quota,
                n_initial,
                needs_reserve,
                n_final,
                "met" if n_final >= quota else "short",
            )
        )
    schema = "label int, quota bigint, n_first bigint, topped_up boolean, n_final bigint, status string"
    return create_small_df(store.spark, results, schema)
