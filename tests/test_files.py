"""Tests for loading export and vocabulary files from disk. The malformed lines are synthetic."""

import logging
from datetime import date
from decimal import Decimal

import pytest

from cohortloom import PreconditionError, TableStore
from cohortloom.plans.etl import run_etl
from cohortloom.schemas import EXPORT_HEADERS, MODEL, STAGING, VOCABULARY, export_column
from cohortloom.sources import queries
from cohortloom.sources.export_files import ExportFiles
from cohortloom.sources.lines import read_export_folder, read_vocabulary_folder
from cohortloom.sources.staging_store import staged_tables
from cohortloom.sources.vocabulary_files import VocabularyFiles
from tests.clinic import CONCEPT_HEADER, make_export_lines, make_vocabulary_lines
from tests.support import (
    assert_rows_equal,
    read_table,
    to_sorted_rows,
    spark_settings,
    write_dataset,
    write_files,
)

CONCEPT_LINES = make_vocabulary_lines("CONCEPT.csv", CONCEPT_HEADER)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_line_numbers_are_preserved_across_input_splits(
    spark, data_root, tmp_path, line_end
):
    lines = read_table(data_root / "sf0.001", "export_lines")
    export_dir = write_files(tmp_path / "with space", lines.to_pylist(), line_end)
    with spark_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "4000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        assert to_sorted_rows(read_export_folder(spark, export_dir)) == to_sorted_rows(
            lines
        )


def test_files_outside_batch_folders_default_to_batch_zero(spark, tmp_path):
    (tmp_path / "patients.csv").write_text("\ufeffId\np1", encoding="utf-8")
    (tmp_path / "notes.txt").write_text("not a table")
    write_files(tmp_path, make_export_lines(12, "payers.csv", "Id"))
    expected = [
        (0, "patients.csv", 1, "Id"),
        (0, "patients.csv", 2, "p1"),
        (12, "payers.csv", 1, "Id"),
    ]
    assert_rows_equal(read_export_folder(spark, str(tmp_path)), expected)


def test_headerless_files_exceeding_max_columns_raise_with_file_name(spark, tmp_path):
    for batch_id in (1, 2, 3):
        write_files(
            tmp_path,
            make_export_lines(
                batch_id, "payers.csv", f"id{batch_id},name{batch_id}", "p,Payer"
            ),
        )
    lines_df = read_export_folder(spark, str(tmp_path))
    assert ExportFiles(lines_df, max_columns=6).table("payers").count() == 3
    with pytest.raises(PreconditionError, match="6 in payers.csv"):
        ExportFiles(lines_df, max_columns=5)


def test_rejects_missing_folder_and_duplicate_batch_ids(spark, tmp_path):
    with pytest.raises(PreconditionError, match="does not exist"):
        read_vocabulary_folder(spark, str(tmp_path / "missing"))
    (tmp_path / "a1").mkdir()
    (tmp_path / "b01").mkdir()
    with pytest.raises(PreconditionError, match="distinct"):
        read_export_folder(spark, str(tmp_path))


def test_headers_map_to_unique_staging_columns():
    headers = [
        "Id",
        "ID",
        "id",
        "START",
        "START_TIME",
        "SITE NOTE",
        "SITE_NOTE",
        "BATCH_ID",
        "",
        "É",
    ]
    assert len(
        {export_column("encounters", header).name for header in headers} - {"batch_id"}
    ) == len(headers)


def test_staging_load_writes_typed_tables_and_overwrites_on_rerun(
    spark, odd_clinic, tmp_path
):
    for _ in range(2):
        queries.load_staging_files(spark, odd_clinic, tmp_path)
    store = TableStore(spark, tmp_path)
    for table in EXPORT_HEADERS:
        assert STAGING[table].items() <= dict(store[table].dtypes).items()
    assert store["allergies"].isEmpty()
    site_note_column = export_column("patients", "SITE NOTE").name
    assert_rows_equal(
        store["patients"]
        .filter("id = 'n1'")
        .select("batch_id", "deathdate", "address", "zip", site_note_column),
        [
            (1, None, '1 "Rear", Żółw St', "00100", None),
            (2, date(2024, 2, 29), None, None, " "),
        ],
    )
    assert_rows_equal(
        staged_tables(store)["lab panels"].select("patientid", "amount"),
        [("p1", Decimal(2))],
    )


def test_load_concepts_raises_on_invalid_date_in_retained_concept(spark, tmp_path):
    lines = make_vocabulary_lines(
        "CONCEPT.csv", "concept_id|valid_end_date", "1|20210229"
    )
    with pytest.raises(Exception, match="Not a valid yyyyMMdd date"):
        queries.load_concepts(spark, write_dataset(tmp_path, vocab_lines=lines))


@pytest.mark.parametrize(
    ("export", "release", "complaint"),
    [
        (
            make_export_lines(1, "payers.csv", "Id", "a"),
            CONCEPT_LINES,
            "no patients.csv",
        ),
        (
            make_export_lines(1, "patients.csv", "Id", "p1"),
            make_vocabulary_lines("DOMAIN.csv", "domain_id"),
            "no CONCEPT.csv",
        ),
        (
            make_export_lines(1, "patients.csv", "Id,BIRTHDATE", "p1,never"),
            CONCEPT_LINES,
            "patients table is empty",
        ),
    ],
    ids=["patient_file", "concept_file", "staged_patient"],
)
def test_etl_commits_no_tables_on_invalid_input(
    spark, tmp_path, export, release, complaint
):
    input_dirs = write_files(tmp_path / "export", export), write_files(
        tmp_path / "release", release
    )
    with pytest.raises(PreconditionError, match=complaint):
        run_etl(spark, *input_dirs, tmp_path / "model")
    assert not TableStore(spark, tmp_path / "model")


def test_etl_warns_and_writes_empty_typed_tables_when_patient_ids_are_missing(
    spark, tmp_path, caplog
):
    export_dir = write_files(
        tmp_path / "export", make_export_lines(1, "patients.csv", "Id,GENDER", ",F")
    )
    with caplog.at_level(logging.INFO, "cohortloom"):
        summary = run_etl(
            spark,
            export_dir,
            write_files(tmp_path / "release", CONCEPT_LINES),
            tmp_path / "model",
        ).collect()
    assert (
        "no persons" in caplog.text
        and "Staging loaded: patients 1, encounters 0" in caplog.text
    )
    assert [row[1:] for row in summary] == [(0, 0, 0, 0, None, None)] * 9
    model = TableStore(spark, tmp_path / "model")
    for table, schema in (
        VOCABULARY | {row.table_name: MODEL[row.table_name] for row in summary}
    ).items():
        assert model[table].dtypes == list(schema.items())


@pytest.mark.parametrize("stray", ["batch_2_fix", "batch_2/late"])
def test_non_batch_subfolder_raises_with_folder_name(spark, tmp_path, stray):
    (tmp_path / stray).mkdir(parents=True)
    with pytest.raises(PreconditionError, match=stray):
        read_export_folder(spark, str(tmp_path))


def test_export_file_names_do_not_collide_with_model_tables(spark, tmp_path):
    names = ("patients", "person", "location", "concept", "quarantine", "staged_person")
    export_dir = write_files(
        tmp_path / "export",
        [line for n in names for line in make_export_lines(1, f"{n}.csv", "Id", n)],
    )
    run_etl(
        spark,
        export_dir,
        write_files(tmp_path / "release", CONCEPT_LINES),
        tmp_path / "model",
    )
    model = TableStore(spark, tmp_path / "model")
    assert all(
        to_sorted_rows(staged_tables(model)[name], "id") == [(name,)] for name in names
    )
    assert_rows_equal(model["person"].select("person_id", "patient"), [(1, "patients")])


def test_vocabulary_load_preserves_drug_strength_fields_with_custom_delimiter(
    spark, tmp_path
):
    (tmp_path / "CONCEPT.csv").write_text("concept_id|concept_name\n1|a\tb\n")
    columns = (
        "numerator_value",
        "numerator_unit_concept_id",
        "denominator_value",
        "denominator_unit_concept_id",
    )
    (tmp_path / "DRUG_STRENGTH.csv").write_text(
        "|".join([*columns, "box_size"]) + "\n2.5e1|7|0.5|8|10\n"
    )
    tables = VocabularyFiles(
        read_vocabulary_folder(spark, str(tmp_path)), delimiter="|"
    ).tables()
    assert_rows_equal(
        tables["concept"].select("concept_id", "concept_name"), [(1, "a\tb")]
    )
    assert_rows_equal(
        tables["drug_strength"].select(*columns, "box_size"),
        [(Decimal(25), 7, Decimal("0.5"), 8, 10)],
    )
