"""Tests for ingesting and publishing site exports. All records, including the malformed ones, are synthetic."""

import bz2
import csv
import gzip
import io
import random
import re
from datetime import datetime
from pathlib import Path

import pytest

from cohortloom import PreconditionError, TableStore, cli
from cohortloom.functions.text import split_csv
from cohortloom.operators.frames import create_small_df
from cohortloom.plans.etl import run_etl
from cohortloom.schemas import (
    SOURCE_POSITION_COLUMNS,
    EXPORT_HEADERS,
    export_column,
    export_header,
)
from cohortloom.sources import inventory
from cohortloom.sources.lines import Export, read_vocabulary_folder
from cohortloom.sources.publishing import publish_export
from cohortloom.sources.quoting import join_quoted_lines
from cohortloom.sources.staging_store import load_export_folders, staged_tables
from tests.clinic import CONCEPT_HEADER, make_vocabulary_lines
from tests.support import (
    assert_rows_equal,
    to_sorted_rows,
    spark_settings,
    collect_row_metrics,
    write_files,
)

NOTES = [
    "a\r\nb",
    "ends in\r",
    "\n",
    "\n\n",
    '"',
    '"\n"',
    'x,"y\n",z',
    " é😀 ",
    "\\",
    "#",
    'said "so",\n' * 3000,
]
SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "3000",
    "spark.sql.files.openCostInBytes": "0",
}


def reference_csv_records(text: str) -> list[tuple]:
    """Return each record's starting line number, line count and fields, as parsed by ``csv.reader``."""
    reader = csv.reader(f"{line}\n" for line in text.removesuffix("\n").split("\n"))
    records = []
    line_no = 1
    for fields in reader:
        records.append((line_no, reader.line_num + 1 - line_no, fields))
        line_no = reader.line_num + 1
    return records


def test_records_spanning_splits_and_blocks_match_csv_reader(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("cohortloom.sources.quoting.LINES_PER_BLOCK", 7)
    rng, expected = random.Random(1), []
    compressors = {
        "a.csv": bytes,
        "b.csv": bytes,
        "a.csv.gz": gzip.compress,
        "c+d [1].csv.bz2": bz2.compress,
    }
    for i, (name, compress) in enumerate(compressors.items()):
        rows = [
            ["".join(rng.choices('ab,"\n\r ', k=rng.randrange(6))) for _ in range(3)]
            for _ in range(800)
        ]
        buffer = io.StringIO()
        writer_options = (
            {"quoting": csv.QUOTE_ALL, "lineterminator": "\n"} if i % 2 else {}
        )
        csv.writer(buffer, **writer_options).writerows(
            [*rows, *([note, "", note] for note in NOTES)]
        )
        (tmp_path / name).write_bytes(compress(buffer.getvalue().encode()))
        expected += [
            (name, *record) for record in reference_csv_records(buffer.getvalue())
        ]
    with spark_settings(
        spark, SMALL_SPLITS_CONF | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        records_df = Export(spark, str(tmp_path), multiline=True).records
    assert_rows_equal(
        records_df.select(
            "file_name", "line_no", "n_lines", split_csv(records_df.line_text)
        ),
        expected,
    )


def reference_recovered_records(lines: list[str]) -> list[tuple]:
    """Return each record's starting line number, text and line count, using a sequential scan with lookahead."""
    field_pattern, records, start = r'(?:"(?:[^"]|"")*"|[^",]*)', [], 0
    while start < len(lines):
        candidates = (
            "\n".join(lines[start:end]) for end in range(start + 1, len(lines) + 1)
        )
        text = next(
            (text for text in candidates if text.count('"') % 2 == 0), lines[start]
        )
        if not re.fullmatch(rf"{field_pattern}(?:,{field_pattern})*\r?", text):
            text = lines[start]
        records.append((start + 1, text.removesuffix("\r"), text.count("\n") + 1))
        start += records[-1][-1]
    return records


def test_parsing_resumes_at_next_line_after_malformed_record(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr("cohortloom.sources.quoting.LINES_PER_BLOCK", 5)
    rng = random.Random(2)
    files = [
        ["".join(rng.choices('aa,,""\r', k=rng.randrange(7))) for _ in range(60)]
        for _ in range(80)
    ]
    files.append(
        [
            '1,"unclosed',
            "2,plain",
            '3,"two',
            'lines"',
            '4,"unclosed',
            '5,"and',
            'two ""more""",x',
        ]
    )
    assert [n_lines for *_, n_lines in reference_recovered_records(files[-1])] == [
        1,
        1,
        2,
        1,
        2,
    ]
    rows = [
        (file_id, *line)
        for file_id, lines in enumerate(files)
        for line in enumerate(lines, 1)
    ]
    records_df = join_quoted_lines(
        create_small_df(spark, rows, "file int, line_no bigint, line_text string"),
        ["file"],
    )
    assert_rows_equal(
        records_df,
        [
            (file_id, *record)
            for file_id, lines in enumerate(files)
            for record in reference_recovered_records(lines)
        ],
    )


def test_lines_after_unclosed_quote_are_not_shuffled_or_merged(spark):
    line_text_expr = """CASE id WHEN 2 THEN '2,"unclosed' WHEN 50000 THEN '3,"quoted"' ELSE '4,plain' END AS line_text"""
    records_df = join_quoted_lines(
        spark.range(1, 50_001).selectExpr("1 AS file", "id AS line_no", line_text_expr),
        ["file"],
    )
    assert collect_row_metrics(records_df)["shuffled"] == 0
    assert records_df.filter("n_lines = 1").count() == 50_000


def test_load_quarantines_only_badly_quoted_lines_and_reports_every_file(
    spark, tmp_path
):
    lines = [
        "Id,NAME",
        '1,5" tall',
        '2,"two',
        'lines"',
        '3,"unclosed',
        "4,plain",
        '5,"quoted"',
        '6,"open',
        "7,last",
    ]
    site_a_dir = tmp_path / "site a"
    site_b_dir = tmp_path / "site b"
    for folder in (site_a_dir, site_b_dir):
        folder.mkdir()
    (site_a_dir / "payers.csv").write_text("\n".join(lines))
    (site_a_dir / "payers.csv.gz").write_bytes(
        gzip.compress(b"\xef\xbb\xbfNAME,Id\r\nzipped,8\r\n")
    )
    for name in ("readme.txt", "payers.csv.zip", "_payers.csv", "devices.csv"):
        (site_b_dir / name).touch()
    store = TableStore(spark, tmp_path / "staging")
    report_df = load_export_folders(
        {2019: site_a_dir, 2021: site_b_dir}, store, multiline=True
    )
    assert_rows_equal(
        store["payers"].drop("batch_id"),
        [
            ("payers.csv", 3, 2, "2", "two\nlines"),
            ("payers.csv", 6, 1, "4", "plain"),
            ("payers.csv", 7, 1, "5", "quoted"),
            ("payers.csv", 9, 1, "7", "last"),
            ("payers.csv.gz", 2, 1, "8", "zipped"),
        ],
    )
    assert_rows_equal(
        store["quarantine"].select("line_no", "reason"),
        [(line_no, "bad_quoting") for line_no in (2, 5, 8)],
    )
    assert_rows_equal(
        report_df.select("batch_id", "file_name", "status", "n_loaded", "reason"),
        [
            (2019, "payers.csv", "loaded", 4, None),
            (2019, "payers.csv.gz", "loaded", 1, None),
            (2021, "readme.txt", "unread", None, "not_csv"),
            (2021, "payers.csv.zip", "unread", None, "not_csv"),
            (2021, "_payers.csv", "unread", None, "hidden"),
            (2021, "devices.csv", "unread", None, "no_header"),
        ],
    )


def test_compressed_file_is_split_across_tasks_and_preserves_line_numbers(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("cohortloom.sources.lines._LINES_PER_SCRATCH_FILE", 1000)
    (tmp_path / "CONCEPT.csv.gz").write_bytes(
        gzip.compress("\n".join(map(str, range(1, 8001))).encode())
    )
    lines_df = read_vocabulary_folder(spark, str(tmp_path))
    assert_rows_equal(
        lines_df, [("CONCEPT.csv", line_no, str(line_no)) for line_no in range(1, 8001)]
    )
    assert len(lines_df.inputFiles()) > 8
    (tmp_path / "CONCEPT.csv").touch()
    with pytest.raises(PreconditionError, match="both plain and compressed"):
        read_vocabulary_folder(spark, str(tmp_path))


def test_list_exports_enforces_unique_batch_ids(spark, tmp_path):
    for batch_dir in ("a/batch_1", "a/batch_2", "b"):
        (tmp_path / batch_dir).mkdir(parents=True)
        (tmp_path / batch_dir / "payers.csv").touch()
    assert [
        file.batch_id
        for file in inventory.list_exports(spark, [tmp_path / "a", tmp_path / "b"])
    ] == [1, 2, 3]
    with pytest.raises(PreconditionError, match="cannot be batch 6"):
        inventory.list_exports(spark, {5: tmp_path / "a", 6: tmp_path / "b"})


def test_headers_round_trip_through_column_names():
    for table, declared_headers in EXPORT_HEADERS.items():
        for header in (
            *declared_headers,
            "ID",
            "id",
            "SITE NOTE",
            "SITE_NOTE",
            "POS_X",
            "LINE_NO",
            "START_TIME",
            "",
            "É.`",
        ):
            assert export_header(table, export_column(table, header).name) == header


def test_published_export_round_trips_and_overwrites_previous_export(spark, tmp_path):
    site_note_column = export_column("observations", "Site note").name
    obs_time = datetime(2020, 3, 8, 2, 30)
    schema = f"obs_time timestamp_ntz, patient string, obs_value string, {site_note_column} string"
    tables = {
        "patients": create_small_df(spark, [("p1",), (None,)], "id string"),
        "observations": create_small_df(
            spark,
            [(obs_time, "p1", note, note) for note in NOTES] + [(None,) * 4],
            schema,
        ),
        "lab panels": create_small_df(spark, [], "patientid string, batch_id bigint"),
    }
    export_store = TableStore(spark, tmp_path / "export")
    publish_export(
        {"patients": tables["patients"], "payers": tables["patients"]}, export_store
    )
    publish_export(tables, export_store)
    headers = {
        path.parent.name: path.read_text().split("\n")[0]
        for path in Path(export_store.folder).glob("*.csv/*.csv")
    }
    assert headers == {
        "patients.csv": "Id",
        "observations.csv": "DATE,PATIENT,VALUE,Site note",
        "lab panels.csv": "PATIENTID",
    }

    vocabulary_dir = write_files(
        tmp_path / "release", make_vocabulary_lines("CONCEPT.csv", CONCEPT_HEADER)
    )
    run_etl(spark, export_store.folder, vocabulary_dir, tmp_path / "model")
    model = TableStore(spark, tmp_path / "model")
    assert model["quarantine"].isEmpty() and model.row_count("measurement") == len(
        NOTES
    )
    for table, df in tables.items():
        expected_df = df.drop(*SOURCE_POSITION_COLUMNS)
        assert to_sorted_rows(
            staged_tables(model)[table], *expected_df.columns
        ) == to_sorted_rows(expected_df)
    assert cli.run(spark, cli.parse(["publish", model.folder, model.folder])) == 1
