"""Built-in streaming queries over the tables in a data directory.

Each query processes the available files, at most ``files_per_batch`` per micro-batch, then stops and returns the
stored result. Calling it again with the same ``output`` resumes from the checkpoint.
"""

from collections import ChainMap

from pyspark.sql import DataFrame, SparkSession

from cohortloom.analytics.records import StagedRecords
from cohortloom.schemas import MODEL
from cohortloom.sources.dataset import Dataset
from cohortloom.sources.store import TableStore
from cohortloom.streaming import loading, markers, treatment
from cohortloom.streaming.sink import run_available_now
from cohortloom.study import DEFAULT_STUDY, Study
from cohortloom.vocabulary.concepts import Vocabulary

# Caps the micro-batch size, limiting the work lost if a stream is interrupted while processing a large backlog.
FILES_PER_BATCH = 1000


def stream_export_batches(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Load incoming export files into typed staging tables, each line exactly once, and return per-table counts."""
    data = Dataset(spark, data_dir)
    store = TableStore(spark, output)
    run_available_now(
        loading.load_export_files(data.stream("export_lines", files_per_batch), store)
    )
    return loading.summarize_loaded_tables(store)


def stream_measurements(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Map incoming observations to measurements and append them to a stored table."""
    data = Dataset(spark, data_dir)
    store = TableStore(spark, output)
    observations = data.stream("observations", files_per_batch)
    run_available_now(
        loading.append_measurements(
            observations, data["patients"], Vocabulary(data), store
        )
    )
    return store.get_or_empty(loading.MEASUREMENTS, loading.MEASUREMENT_COLUMNS)


def stream_drug_eras(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update drug eras as medication records arrive, merging eras when a late refill closes the gap between them."""
    data = Dataset(spark, data_dir)
    store = TableStore(spark, output)
    medications = data.stream("medications", files_per_batch)
    run_available_now(
        treatment.maintain_drug_eras(
            medications, data["patients"], Vocabulary(data), store
        )
    )
    return store.get_or_empty(treatment.DRUG_ERAS, MODEL["drug_era"])


def stream_first_treatment(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Update each cohort member's diagnosis date and first treatment from diagnosis and medication streams."""
    data = Dataset(spark, data_dir)
    store = TableStore(spark, output)
    streams = {
        table: data.stream(table, files_per_batch)
        for table in ("conditions", "medications")
    }
    records = StagedRecords(ChainMap(streams, data), Vocabulary(data))
    run_available_now(treatment.maintain_first_treatments(records, study, store))
    return store.get_or_empty(
        treatment.FIRST_TREATMENTS, treatment.FIRST_TREATMENT_COLUMNS
    )


def stream_monthly_markers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Monitor monthly marker counts and values on a stream with late and duplicate results."""
    data = Dataset(spark, data_dir)
    store = TableStore(spark, output)
    observations = data.stream("observations", files_per_batch)
    run_available_now(
        markers.maintain_monthly_totals(
            observations, data["patients"], study.markers.values(), store
        )
    )
    return markers.get_monthly_marker_stats(store)
