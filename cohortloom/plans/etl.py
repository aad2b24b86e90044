"""Build a stored model from export files and a vocabulary release, and append later batches to it."""

import logging
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.analytics.records import ModelRecords
from cohortloom.functions.labels import translate
from cohortloom.model import build
from cohortloom.model.keys import KEY_MAPS
from cohortloom.model.summary import summarize_core_tables
from cohortloom.plans.inputs import require_patient_file
from cohortloom.runtime.scratch import materialize_unless_tiny, scratch_step
from cohortloom.runtime.threads import run_concurrently
from cohortloom.schemas import VOCABULARY
from cohortloom.sources.dataset import STAGED_TABLES
from cohortloom.sources.deliveries import get_new_deliveries, build_manifest
from cohortloom.sources.export_files import ExportFiles, get_rejected_lines
from cohortloom.sources.inventory import DiscoveredFile
from cohortloom.sources.lines import Export, read_vocabulary_folder
from cohortloom.sources.staging_store import (
    LOADED_FILES,
    MODEL_FOLLOWS_STAGING,
    add_export_files,
    clear_staging,
    write_file_report,
    get_staged_table_names,
    stored_as,
)
from cohortloom.sources.store import Snapshot, TableStore, Transaction
from cohortloom.sources.vocabulary_files import VocabularyFiles
from cohortloom.staging import Staging
from cohortloom.vocabulary.concepts import Vocabulary

log = logging.getLogger(__name__)


def _log_counts(step: str, snapshot: Snapshot, tables: Iterable[str]) -> None:
    log.info(
        "%s: %s",
        step,
        ", ".join(f"{table} {snapshot.row_count(table)}" for table in tables),
    )


def _load_files(
    txn: Transaction,
    export_lines: DataFrame,
    vocabulary_lines: DataFrame,
    delimiter: str,
) -> None:
    spark = txn.spark
    with scratch_step(spark):
        export_files, vocab_files = run_concurrently(
            spark,
            lambda: ExportFiles(export_lines),
            lambda: VocabularyFiles(vocabulary_lines, delimiter),
        )
        require_patient_file(export_files)
        run_concurrently(
            spark,
            lambda: add_export_files(txn, export_files),
            lambda: txn.append_all(vocab_files.tables()),
        )
    _log_counts("Staging loaded", txn, map(stored_as, get_staged_table_names(txn)))
    _log_counts("Vocabulary loaded", txn, VOCABULARY)


def load_model(
    export_lines: DataFrame,
    vocabulary_lines: DataFrame,
    store: TableStore,
    as_of: date | None,
    delimiter: str = "\t",
    discovered_files: Sequence[DiscoveredFile] = (),
) -> None:
    """Write typed staging tables, the vocabulary and the core model built from them, overwriting existing ones.

    ``delimiter`` applies to the vocabulary files, and ``discovered_files`` lists the export's files for the file
    report. Fails without changing the store if the patients or concept file is missing or no patient is staged.
    """
    with store.transaction() as txn:
        clear_staging(txn)
        build.clear_model(txn)
        txn.drop(*VOCABULARY)
        _load_files(txn, export_lines, vocabulary_lines, delimiter)
        build.require_patients(txn)
        build.replace_tables(txn, build.CORE_TABLES, txn, Vocabulary(txn), as_of)
        txn.append(build.MAPPED_FILES, txn[LOADED_FILES])
        if discovered_files:
            write_file_report(txn, discovered_files)
        txn.marks |= {build.BUILT_FROM_FILES: True, MODEL_FOLLOWS_STAGING: True}
        _log_counts("Model mapped", txn, build.CORE_TABLES)


def run_etl(
    spark: SparkSession,
    export_dir: str,
    vocabulary_dir: str | DataFrame,
    model_dir: str,
    as_of: date | None = None,
    delimiter: str = "\t",
    multiline: bool | None = None,
) -> DataFrame:
    """Run `load_model` on an `Export` and a vocabulary directory (or its lines), and return the model summary."""
    store = TableStore(spark, model_dir)
    with scratch_step(spark):
        export, vocabulary_source = Export(spark, export_dir, multiline), vocabulary_dir
        if not isinstance(vocabulary_source, DataFrame):
            vocabulary_source = read_vocabulary_folder(spark, str(vocabulary_source))
        load_model(
            export.records, vocabulary_source, store, as_of, delimiter, export.files
        )
    return summarize_core_tables(store)


def map_staged(
    staging: Staging, vocabulary: Vocabulary, store: TableStore, as_of: date | None
) -> None:
    """Rebuild the stored model from typed staging tables, and write the vocabulary tables that analyses need."""
    build.require_patients(staging)
    with store.transaction() as txn:
        build.clear_model(txn)
        txn.drop(*ModelRecords.VOCABULARY_TABLES)
        run_concurrently(
            store.spark,
            lambda: build.replace_tables(
                txn, build.CORE_TABLES, staging, vocabulary, as_of
            ),
            lambda: txn.append_all(
                {
                    table: vocabulary.tables[table]
                    for table in ModelRecords.VOCABULARY_TABLES
                }
            ),
        )


def append_batches(
    lines: DataFrame, vocabulary: Vocabulary, store: TableStore, as_of: date | None
) -> DataFrame:
    """Atomically append export batches to a stored model, and return each core table's row counts before and after.

    Appended files are recorded in the same transaction, so reruns are idempotent, and their malformed lines are
    quarantined. If the model was built from files, the new rows are also appended to its staging tables.
    Derived tables other than the concept counts must be rebuilt afterwards.
    """
    store.require(*build.CORE_TABLES, *(key_map.table for key_map in KEY_MAPS))
    n_before = translate(
        F.col("table_name"),
        {name: store.row_count(name) for name in build.CORE_TABLES},
        "bigint",
    )
    files = ExportFiles(get_new_deliveries(lines, store.get(build.MAPPED_FILES)))
    if files.headers:
        manifest = materialize_unless_tiny(build_manifest(files.lines))
        with store.transaction() as txn:

            def record_files() -> None:
                txn.append(build.MAPPED_FILES, manifest)
                if txn.marks.get(MODEL_FOLLOWS_STAGING):
                    add_export_files(txn, files, manifest)
                    txn.marks[MODEL_FOLLOWS_STAGING] = True
                else:
                    txn.append(
                        build.APPENDED_QUARANTINE, get_rejected_lines(files.judged)
                    )

            records = files.tables(STAGED_TABLES)
            run_concurrently(
                store.spark,
                lambda: build.append_records(txn, records, vocabulary, as_of),
                record_files,
            )
    return summarize_core_tables(store).select(
        "table_name",
        n_before.alias("n_before"),
        (F.col("n_rows") - n_before).alias("n_added"),
        F.col("n_rows").alias("n_after"),
        "n_persons",
        "n_with_visit",
    )
