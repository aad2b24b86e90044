"""Append-only streaming ingestion: export files into staging, and observations into measurements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cohortloom.functions.labels import translate
from cohortloom.model.events import map_events, get_column_names
from cohortloom.operators.frames import conform_to_schema
from cohortloom.operators.joins import skew_safe_join
from cohortloom.runtime.scratch import materialize
from cohortloom.schemas import EXPORT_LINES, MODEL, parse_columns
from cohortloom.sources.deliveries import build_manifest, drop_processed_files
from cohortloom.sources.export_files import FILE_KEY, ExportFiles, table_of_file
from cohortloom.sources.staging_store import (
    HELD_LINES,
    LOADED_FILES,
    RECEIVED_LINES,
    add_export_files,
    get_staged_table_names,
    stored_as,
)
from cohortloom.sources.store import TableStore, Transaction
from cohortloom.staging import filter_known_patients
from cohortloom.streaming.sink import create_store_writer
from cohortloom.vocabulary.concepts import Vocabulary

# Separate from the model's measurement table: these rows have string ids but no integer keys.
MEASUREMENTS = "streamed_measurement"
MEASUREMENT_COLUMNS = {
    name: MODEL["measurement"][name]
    for name in (
        "patient",
        "encounter",
        "measurement_concept_id",
        "measurement_date",
        "value_as_number",
        "unit_concept_id",
        "measurement_source_value",
    )
}


def _deduplicate_lines(batch: DataFrame, txn: Transaction) -> DataFrame:
    """Deduplicate lines within and across micro-batches, recording received lines in a bitmap (one bit each)."""
    word_key = [*FILE_KEY, "word"]
    lines = batch.withColumns(
        {
            "word": F.shiftright("line_no", 6),
            "bit": F.expr("shiftleft(1L, int(line_no & 63))"),
        }
    )
    if RECEIVED_LINES in txn:
        stored_bitmaps = skew_safe_join(
            txn[RECEIVED_LINES],
            batch.select(*FILE_KEY).distinct(),
            FILE_KEY,
            "left_semi",
        )
        received = materialize(
            stored_bitmaps.groupBy(*word_key).agg(F.bit_or("bits").alias("bits"))
        )
        lines = skew_safe_join(lines, received, word_key, "left", even=True).filter(
            "coalesce(bits & bit, 0) = 0"
        )
    new_bitmaps = materialize(
        lines.groupBy(*word_key).agg(
            F.bit_or("bit").alias("bits"), F.count("*").alias("n_lines")
        )
    )
    txn.append(RECEIVED_LINES, new_bitmaps.drop("n_lines"))
    has_duplicates = not new_bitmaps.filter("n_lines > bit_count(bits)").isEmpty()
    return (
        lines.dropDuplicates([*FILE_KEY, "line_no"]) if has_duplicates else lines
    ).select(*EXPORT_LINES)


def _resolve_line_headers(
    new_lines: DataFrame, txn: Transaction
) -> tuple[DataFrame, DataFrame]:
    """Return the lines to parse in this micro-batch and the headers they need from earlier ones.

    Headers are stored for later lines of the same file. Lines that precede their header are buffered until it arrives.
    """
    files = materialize(
        new_lines.groupBy(*FILE_KEY).agg(
            F.bool_or(F.col("line_no") == 1).alias("header_is_fresh")
        )
    )
    buffered_lines = materialize(
        skew_safe_join(txn.get_or_empty(HELD_LINES, EXPORT_LINES), files, FILE_KEY)
    )
    stored_headers = buffered_lines.filter("line_no = 1").select(*EXPORT_LINES)
    headerless_files = materialize(
        files.filter("NOT header_is_fresh").join(
            stored_headers, list(FILE_KEY), "left_anti"
        )
    )
    pending_lines = skew_safe_join(new_lines, headerless_files, FILE_KEY, "left_semi")
    txn.append(HELD_LINES, new_lines.filter("line_no = 1").unionByName(pending_lines))
    return (
        new_lines.unionByName(
            buffered_lines.filter("header_is_fresh").select(*EXPORT_LINES)
        ),
        stored_headers,
    )


def load_export_files(lines: DataFrame, store: TableStore) -> DataStreamWriter:
    """Append a stream of export lines to the store's staging tables.

    A file's lines may arrive out of order, across micro-batches or more than once; each is loaded exactly once.
    """

    def load_batch(batch: DataFrame, txn: Transaction) -> None:
        new_lines = _deduplicate_lines(
            drop_processed_files(materialize(batch), txn.get(LOADED_FILES)), txn
        )
        lines_to_parse, stored_headers = _resolve_line_headers(new_lines, txn)
        add_export_files(
            txn,
            ExportFiles(lines_to_parse.unionByName(stored_headers)),
            build_manifest(lines_to_parse),
        )

    return create_store_writer(lines, store, "export_files", load_batch)


def summarize_loaded_tables(store: TableStore) -> DataFrame:
    """Return the file count, latest batch id, row count and rejected line count of each loaded staging table."""
    files = store.get_or_empty(
        LOADED_FILES,
        parse_columns("batch_id bigint, file_name string, n_rejected bigint"),
    )
    load_stats = files.groupBy(table_of_file().alias("table_name")).agg(
        F.count_distinct("batch_id").alias("n_files"),
        F.max("batch_id").alias("last_batch_id"),
        F.sum("n_rejected").alias("n_rejected"),
    )
    counts_by_table = {
        table: store.row_count(stored_as(table))
        for table in get_staged_table_names(store)
    }
    row_count = translate(F.col("table_name"), counts_by_table, "bigint")
    return load_stats.select(
        "table_name",
        "n_files",
        "last_batch_id",
        row_count.alias("n_rows"),
        "n_rejected",
    )


def append_measurements(
    observations: DataFrame,
    patients: DataFrame,
    vocabulary: Vocabulary,
    store: TableStore,
) -> DataStreamWriter:
    """Map a stream of observations using the model's rules and append the measurements of known patients."""

    def append_batch(batch: DataFrame, txn: Transaction) -> None:
        mapped_df, skew = map_events(
            ["measurement"], {"observations": batch}, vocabulary
        )
        measurements = filter_known_patients(
            mapped_df, patients, skew_like=skew
        ).withColumnsRenamed(get_column_names("measurement"))
        txn.append(MEASUREMENTS, conform_to_schema(measurements, MEASUREMENT_COLUMNS))

    return create_store_writer(observations, store, MEASUREMENTS, append_batch)
