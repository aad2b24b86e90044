"""Tests that streaming queries converge to the batch result regardless of arrival order or point of failure."""

import random
from contextlib import contextmanager
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from cohortloom import TableStore
from cohortloom.sources.dataset import DATASET_COLUMNS
from cohortloom.streaming import queries
from tests.clinic import BASE_TABLES, make_export_lines, table
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    append_table_file,
    read_table,
    write_dataset,
)

STREAMED_TABLES = {
    "stream_export_batches": ["export_lines"],
    "stream_measurements": ["observations"],
    "stream_monthly_markers": ["observations"],
    "stream_drug_eras": ["medications"],
    "stream_first_treatment": ["conditions", "medications"],
}


def split_into_three_batches(rows):
    """Randomly split rows into three batches, so many arrive years late and data lines can precede their header."""
    assignments = [
        random.Random(row_index).randrange(3) for row_index in range(len(rows))
    ]
    return [
        rows.filter([assigned_id == batch_id for assigned_id in assignments])
        for batch_id in range(3)
    ]


@contextmanager
def crashing(monkeypatch, after_publishing: bool):
    """Simulate a crash in the stream's next micro-batch, just before or just after its tables are committed."""
    original_transaction = TableStore.transaction

    @contextmanager
    def failing_transaction(store):
        with original_transaction(store) as txn:
            yield txn
            if not after_publishing:
                raise OSError("simulated crash")
        raise OSError("simulated crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated crash"
    ):
        patch.setattr(TableStore, "transaction", failing_transaction)
        yield


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_handles_late_data_and_recovers_from_crashes(
    spark, data_root, tmp_path, monkeypatch, name
):
    source_dir = data_root / "sf0.001"
    input_dir = tmp_path / "data"
    tables = {
        table_name: read_table(source_dir, table_name) for table_name in DATASET_COLUMNS
    }
    batches_by_table = {
        table_name: split_into_three_batches(tables[table_name])
        for table_name in STREAMED_TABLES[name]
    }
    write_dataset(
        input_dir,
        **tables
        | {table_name: batches[0] for table_name, batches in batches_by_table.items()},
    )

    def run_stream():
        return getattr(queries, name)(
            spark, str(input_dir), tmp_path / "out", files_per_batch=1
        )

    with crashing(monkeypatch, after_publishing=True):
        run_stream()
    for table_name, batches in batches_by_table.items():
        append_table_file(input_dir, table_name, batches[1])
        append_table_file(input_dir, table_name, batches[2])
    with crashing(monkeypatch, after_publishing=False):
        run_stream()
    assert_matches_sql(run_stream(), source_dir, name)


def test_late_refill_merges_two_drug_eras(spark, tmp_path):
    def make_medications(*days):
        return table(
            "patient code start_time",
            *(("p1", "MTX", f"{day}T00:00:00") for day in days),
        )

    def run_stream():
        return queries.stream_drug_eras(spark, str(tmp_path / "data"), tmp_path / "out")

    write_dataset(
        tmp_path / "data",
        **BASE_TABLES | {"medications": make_medications("2020-01-01", "2020-03-01")},
    )
    assert run_stream().count() == 2
    append_table_file(tmp_path / "data", "medications", make_medications("2020-01-31"))
    assert_rows_equal(run_stream(), [("p1", 40, date(2020, 1, 1), date(2020, 3, 1), 3)])


def test_redelivered_file_is_loaded_once(spark, tmp_path):
    lines = make_export_lines(1, "payers.csv", "Id", "a", "b,too long")
    write_dataset(tmp_path, export_lines=lines)
    append_table_file(tmp_path, "export_lines", lines)
    assert_rows_equal(
        queries.stream_export_batches(spark, str(tmp_path), files_per_batch=1),
        [("payers", 1, 1, 1, 1)],
    )


@pytest.mark.parametrize("files_per_batch", [1, 2])
def test_overlapping_file_chunks_are_fully_loaded_and_deduplicated(
    spark, tmp_path, files_per_batch
):
    lines = make_export_lines(1, "location.csv", "Id", "a", "b", "c,too long", "d", "e")
    write_dataset(tmp_path, export_lines=lines[3:5])
    for chunk in (lines[:4], lines[2:]):
        append_table_file(tmp_path, "export_lines", chunk)
    result_df = queries.stream_export_batches(
        spark, str(tmp_path), files_per_batch=files_per_batch
    )
    assert_rows_equal(result_df, [("location", 1, 1, 4, 1)])
