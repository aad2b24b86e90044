"""Open a job's input directories in any of the supported layouts."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cohortloom.errors import PreconditionError
from cohortloom.runtime.filesystem import exists
from cohortloom.schemas import EXPORT_HEADERS
from cohortloom.sources.dataset import VOCABULARY_TABLES, Dataset
from cohortloom.sources.export_files import ExportFiles, get_rejected_lines
from cohortloom.sources.lines import read_export_folder, read_vocabulary_folder
from cohortloom.sources.publishing import is_published
from cohortloom.sources.staging_store import staged_tables
from cohortloom.sources.store import TableStore
from cohortloom.sources.vocabulary_files import VocabularyFiles
from cohortloom.staging import Staging
from cohortloom.vocabulary.concepts import Vocabulary

log = logging.getLogger(__name__)


def require_patient_file(files: ExportFiles) -> None:
    if "patients" not in files.headers:
        raise PreconditionError("The export has no patients.csv.")


def open_staging(
    spark: SparkSession, input_dir: str, multiline: bool | None = None
) -> Staging:
    """Read staging tables from an earlier job's output, a directory of Parquet tables, or a raw export."""
    if (store := TableStore(spark, input_dir)) and not is_published(spark, input_dir):
        store.require("patients")
        return staged_tables(store)
    if exists(spark, f"{input_dir}/patients.parquet"):
        return Dataset(spark, input_dir).staging
    files = ExportFiles(read_export_folder(spark, input_dir, multiline))
    require_patient_file(files)
    if n_rejected := get_rejected_lines(files.judged).count():
        log.warning(
            "%d lines in %s are unreadable and left out; a load quarantines them.",
            n_rejected,
            input_dir,
        )
    return files.tables(EXPORT_HEADERS | files.headers)


def open_vocabulary(spark: SparkSession, input_dir: str) -> Vocabulary:
    """Read the vocabulary from an earlier job's output, a directory of Parquet tables, or a raw release."""
    tables: Mapping[str, DataFrame]
    if store := TableStore(spark, input_dir):
        store.require("concept", "concept_relationship", "concept_ancestor")
        tables = store
    elif exists(spark, f"{input_dir}/concept.parquet"):
        tables = Dataset(spark, input_dir, VOCABULARY_TABLES)
    else:
        tables = VocabularyFiles(read_vocabulary_folder(spark, input_dir)).tables()
    return Vocabulary(tables)
