"""Tests that TableStore writes are atomic and that tables round-trip unchanged."""

import shutil
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import ParseException
from pyspark.sql import functions as F

from cohortloom import PreconditionError, TableStore
from cohortloom.operators.frames import create_small_df
from cohortloom.plans import queries
from cohortloom.runtime import filesystem
from cohortloom.runtime.scratch import materialize, scratch_step, get_checkpoint_folder
from cohortloom.runtime.threads import map_concurrently
from cohortloom.sources.adhoc import run_sql
from tests.support import assert_rows_equal, read_csv_texts, to_sorted_rows


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, tmp_path / "store")


def reopen_store(store):
    return TableStore(store.spark, store.folder)


def test_failed_transaction_commits_nothing(spark, store):
    store.save("numbers", spark.range(3))
    with pytest.raises(Exception, match="disk on fire"), store.transaction() as txn:
        txn.append("numbers", spark.range(5))
        txn.marks["loaded"] = 1
        txn.replace(
            "broken",
            spark.range(9).selectExpr(
                "if(id = 8, raise_error('disk on fire'), id) AS id"
            ),
        )
    for snapshot in (store, reopen_store(store)):
        assert (list(snapshot), snapshot.marks, snapshot["numbers"].count()) == (
            ["numbers"],
            {},
            3,
        )


def test_table_can_be_overwritten_from_itself(spark, store):
    original_df = store.save("numbers", spark.range(3))
    assert_rows_equal(
        store.save("numbers", original_df.selectExpr("id * 2 AS id")),
        [(0,), (2,), (4,)],
    )
    assert_rows_equal(original_df, [(0,), (1,), (2,)])


def test_second_concurrent_writer_fails(spark, store):
    stale_store = reopen_store(store)
    store.save("numbers", spark.range(1))
    with pytest.raises(FileExistsError):
        stale_store.save("numbers", spark.range(2))
    assert reopen_store(store).row_count("numbers") == 1


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_append_matches_columns_by_name_and_evolves_schema(spark, store, file_format):
    with store.transaction() as txn:
        txn.append(
            "notes",
            create_small_df(spark, [("a", "b")], "one string, two string"),
            file_format,
        )
        txn.append(
            "notes", create_small_df(spark, [("c", "d")], "three string, one string")
        )
        txn.append("notes", create_small_df(spark, [("e",)], "two string"))
    assert_rows_equal(
        reopen_store(store)["notes"],
        [("a", "b", None), ("d", None, "c"), (None, "e", None)],
    )
    assert store.row_count("notes") == 3


def test_csv_round_trip_is_exact(spark, store):
    # Synthetic edge-case strings that a naive CSV writer or reader would corrupt.
    texts = [
        "a\r\nb",
        "\r",
        "\n",
        " a ",
        '"',
        '""',
        'a"b,',
        "\\",
        'a\\"',
        "#x",
        "\ufeffa",
        "",
        None,
        "é😀" * 20_000,
    ]
    timestamps = [datetime(2020, 3, 8, 2, 30), datetime(2020, 1, 1, 0, 0, 0, 120), None]
    rows = [
        (text, ts, date(1904, 1, 1), Decimal("-0.10"), 0.1 + 0.2)
        for text in texts
        for ts in timestamps
    ]
    df = create_small_df(
        spark,
        rows,
        "text string, time timestamp_ntz, day date, cost decimal(18,2), share double",
    )
    assert to_sorted_rows(store.save("awkward", df, "csv")) == to_sorted_rows(df)


def test_empty_csv_table_keeps_header(spark, store):
    assert store.save(
        "nothing", spark.range(0).selectExpr("id", "'' AS name"), "csv"
    ).isEmpty()
    assert read_csv_texts(store, "nothing") == ["id,name\n"]


def upsert(store, start: int, stop: int, value: str) -> None:
    with store.transaction() as txn:
        txn.upsert(
            "values",
            store.spark.range(start, stop, numPartitions=1).withColumn(
                "value", F.lit(value)
            ),
            "id",
        )


def count_rows_on_disk(store) -> int:
    return sum(
        pq.read_metadata(path).num_rows
        for path in Path(store.folder).rglob("part-*.parquet")
    )


def test_upsert_writes_only_incoming_rows(store):
    upsert(store, 0, 100_000, "old")
    upsert(store, 10, 60, "new")
    assert count_rows_on_disk(store) == 100_050
    upsert(store, 50, 70, "newer")
    paths = store.paths("values")
    upsert(store, 0, 0, "none")
    assert store.paths("values") == paths
    expected = [("old", 99_940), ("new", 40), ("newer", 20)]
    assert_rows_equal(reopen_store(store)["values"].groupBy("value").count(), expected)

    store.save("values", store["values"])
    upsert(store, 10, 50, "old")
    assert_rows_equal(
        reopen_store(store)["values"].groupBy("value").count(),
        [("old", 99_980), ("newer", 20)],
    )
    assert store.superseded_paths() == sorted(paths)


def test_upserts_are_compacted_past_count_or_size_threshold(store, monkeypatch):
    monkeypatch.setattr("cohortloom.sources.store._MAX_CHANGE_FOLDERS", 2)
    expected, n_folders = {}, []
    for batch_id, (start, stop) in enumerate(
        [(0, 20), (1, 3), (2, 4), (3, 5), (2, 4), (10, 40), (0, 1)]
    ):
        upsert(store, start, stop, str(batch_id))
        expected |= dict.fromkeys(range(start, stop), str(batch_id))
        assert_rows_equal(store["values"], expected.items())
        n_folders.append(len(store.paths("values")))
    assert n_folders == [1, 2, 3, 2, 3, 1, 2]


def read_raw_csv(store, table: str) -> list[str]:
    """Return the sorted data lines of every CSV file under a table's folder, as an external reader would see them."""
    return sorted(
        line
        for path in Path(store.folder, table).rglob("*.csv")
        for line in path.read_text().split()[1:]
    )


def test_csv_tables_have_stable_paths_with_only_current_rows(spark, store):
    store.save_all({"numbers": spark.range(3), "dropped": spark.range(1)}, "csv")
    store.save("numbers", store["numbers"].filter("id > 0"))
    with store.transaction() as txn:
        txn.append("numbers", spark.range(7, 8))
        txn.drop("dropped")
    assert (read_raw_csv(store, "numbers"), read_raw_csv(store, "dropped")) == (
        ["1", "2", "7"],
        [],
    )
    assert_rows_equal(reopen_store(store)["numbers"], [(1,), (2,), (7,)])
    assert [Path(path).name for path in store.superseded_paths()] == [
        "dropped-2",
        "numbers-1",
    ]


def test_save_allows_format_change_but_rejects_unmanaged_files(spark, store):
    for n_rows, file_format in enumerate(["parquet", "csv", "parquet", "csv"], 1):
        assert store.save("numbers", spark.range(n_rows), file_format).count() == n_rows
        assert len(read_raw_csv(store, "numbers")) == (
            n_rows if file_format == "csv" else 0
        )
    Path(store.folder, "notes").mkdir()
    Path(store.folder, "notes", "mine.csv").write_text("id\n7\n")
    with pytest.raises(PreconditionError, match="did not write"):
        store.save("notes", spark.range(1), "csv")
    assert read_raw_csv(store, "notes") == ["7"]


@pytest.mark.parametrize("moves_done", [0, 1])
def test_interrupted_file_moves_are_completed_on_reopen(
    spark, store, monkeypatch, moves_done
):
    store.save("numbers", spark.range(3), "csv")
    allowed_moves = [filesystem.move_into] * moves_done
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(filesystem, "move_into", lambda *args: allowed_moves.pop()(*args))
        store.save("numbers", spark.range(5, 6))
    assert_rows_equal(reopen_store(store)["numbers"], [(5,)])
    assert read_raw_csv(store, "numbers") == ["5"]


@pytest.mark.parametrize(
    ("job", "settings", "subfolder"),
    [
        (queries.run_cohort_analyses, {}, "results"),
        (queries.extract_cohort_dataset, {"n_patients": 2}, ""),
    ],
    ids=["results", "extract"],
)
def test_removing_superseded_files_preserves_current_files(
    spark, plain_clinic, tmp_path, job, settings, subfolder
):
    for _ in range(2):
        job(spark, plain_clinic, str(tmp_path / "output"), **settings)
    store = TableStore(spark, tmp_path / "output" / subfolder)
    cleaned_dir = tmp_path / "cleaned"
    superseded = set(map(Path, store.superseded_paths()))
    shutil.copytree(
        store.folder,
        cleaned_dir,
        ignore=lambda folder, names: [
            n for n in names if Path(folder, n) in superseded
        ],
    )
    files = sorted(cleaned_dir.rglob("*"))
    for _ in range(2):
        reopened = TableStore(spark, cleaned_dir)
    assert (
        superseded
        and not reopened.superseded_paths()
        and sorted(cleaned_dir.rglob("*")) == files
    )
    assert {table: to_sorted_rows(reopened[table]) for table in reopened} == {
        table: to_sorted_rows(store[table]) for table in store
    }


def test_reads_only_requested_partitions(spark, store):
    with store.transaction() as txn:
        for _ in range(2):
            txn.append(
                "days",
                spark.range(4).selectExpr("date_from_unix_date(id) AS day"),
                partition_by="day",
            )
    pruned_df = store.partitions("days", [date(1970, 1, 2)])
    assert_rows_equal(pruned_df, [(date(1970, 1, 2),)] * 2)
    assert len(pruned_df.inputFiles()) == 2 and store["days"].count() == 8


def test_table_name_cannot_cause_path_traversal(spark, store, tmp_path):
    store.save("../outside", spark.range(1))
    assert [path.name for path in tmp_path.iterdir()] == ["store"]


def test_sql_binds_parameters_as_values(spark, store):
    # The second name simulates a SQL injection attempt.
    names = ["{plain}", "' OR 1=1 --"]
    store.save(
        "person", create_small_df(spark, enumerate(names), "id int, name string")
    )
    assert_rows_equal(
        run_sql(spark, store, "SELECT id FROM PERSON WHERE name = ?;", [names[1]]),
        [(1,)],
    )
    cte_query = "WITH p AS (FROM person) SELECT id FROM p WHERE name = '{plain}' OR id > ? ORDER BY id DESC -- last first"
    assert [row.id for row in run_sql(spark, store, cte_query, [0]).collect()] == [1, 0]
    assert not spark.catalog.tableExists("person")


@pytest.mark.parametrize(
    "statement", ["INSERT OVERWRITE person SELECT 1", "DROP TABLE person"]
)
def test_sql_cannot_write(spark, statement):
    with pytest.raises(ParseException):
        run_sql(spark, {"person": spark.range(1)}, statement)


def test_scratch_tables_are_written_to_checkpoint_folder(spark):
    folder = get_checkpoint_folder(spark).removeprefix("file:")
    assert all(folder in path for path in materialize(spark.range(3)).inputFiles())


def test_scratch_step_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_step(spark):
        (inner_df,) = map_concurrently(spark, materialize, [outer_df])
        assert inner_df.count() == 3
    assert not any(filesystem.exists(spark, path) for path in inner_df.inputFiles())
    assert outer_df.count() == 3


def test_cluster_requires_checkpoint_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(PreconditionError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))
