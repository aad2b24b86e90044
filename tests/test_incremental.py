"""Tests that incremental loads preserve existing data and are idempotent."""

from datetime import date

import pytest

from cohortloom import Dataset, PreconditionError, TableStore, Vocabulary
from cohortloom.model import queries as model
from cohortloom.model.build import CORE_TABLES
from cohortloom.plans import etl, extract, incremental, queries
from cohortloom.sources import queries as sources
from cohortloom.sources.lines import read_export_folder
from cohortloom.streaming import queries as streaming
from tests.clinic import BASE_TABLES, RA, make_export_lines, table
from tests.support import (
    assert_consecutive,
    assert_rows_equal,
    read_csv_texts,
    append_table_file,
    to_sorted_rows,
    write_dataset,
)


def test_append_preserves_existing_rows_and_continues_id_sequences(
    spark, odd_clinic, tmp_path
):
    model.build_cdm(spark, odd_clinic, tmp_path)
    before = TableStore(spark, tmp_path)
    queries.append_batches_to_cdm(spark, odd_clinic, tmp_path)
    after = TableStore(spark, tmp_path)
    for name in before:
        assert set(before.paths(name)) <= set(after.paths(name))
    id_columns = {"person_map": "person_id", "visit_map": "visit_occurrence_id"} | {
        name: f"{name}_id"
        for name in (
            "observation_period",
            "condition_occurrence",
            "measurement",
            "observation",
        )
    }
    for name, column in id_columns.items():
        assert after.row_count(name) > before.row_count(name)
        assert_consecutive(row_id for (row_id,) in to_sorted_rows(after[name], column))
    person_keys = set(to_sorted_rows(after["person"], "patient", "person_id"))
    assert all(
        set(to_sorted_rows(after[name], "patient", "person_id")) <= person_keys
        for name in CORE_TABLES
    )

    rerun_report_df = queries.append_batches_to_cdm(spark, odd_clinic, tmp_path).select(
        "table_name", "n_added", "n_after"
    )
    assert_rows_equal(
        rerun_report_df, [(name, 0, after.row_count(name)) for name in CORE_TABLES]
    )

    rebuild_report_df = model.build_cdm(spark, odd_clinic, tmp_path).select(
        "table_name", "n_rows"
    )
    assert_rows_equal(
        rebuild_report_df, [(name, before.row_count(name)) for name in CORE_TABLES]
    )


def test_jobs_sharing_output_dir_preserve_existing_tables_and_keys(
    spark, plain_clinic, odd_clinic, tmp_path
):
    deaths = to_sorted_rows(
        model.cdm_death(spark, plain_clinic, tmp_path), "patient", "person_id"
    )
    persons = to_sorted_rows(
        model.cdm_person(spark, odd_clinic, tmp_path), "patient", "person_id"
    )
    sources.load_staging_files(spark, plain_clinic, tmp_path)
    assert set(deaths) < set(persons)
    assert_consecutive(person_id for _, person_id in persons)
    assert {"death", "person", "patients"} < set(TableStore(spark, tmp_path))


def test_merge_rerun_adds_only_new_files(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path / "data",
        **BASE_TABLES,
        export_lines=make_export_lines(1, "patients.csv", "Id", "n1"),
    )
    queries.merge_export_batches(spark, data_dir, tmp_path / "out")
    append_table_file(
        tmp_path / "data",
        "export_lines",
        make_export_lines(2, "patients.csv", "SITE_NOTE,Id", "hello,n1"),
    )
    report_df = queries.merge_export_batches(spark, data_dir, tmp_path / "out")
    assert_rows_equal(
        report_df.filter("table_name = 'patients' OR n_added > 0"),
        [("patients", 5, 1, 6, 5)],
    )
    headers = {
        text.splitlines()[0]
        for text in read_csv_texts(TableStore(spark, tmp_path / "out"), "patients")
    }
    assert len(headers) == 1 and headers.pop().endswith("site_note")


def test_merge_is_skipped_when_all_quotas_are_met(spark, odd_clinic, tmp_path):
    assert_rows_equal(
        queries.top_up_to_quota(spark, odd_clinic, tmp_path, [70]),
        [(70, 7, 7, False, 7, "met")],
    )
    assert not list(tmp_path.iterdir())


def test_upsert_registry_ignores_replayed_batches_and_stale_updates(spark, tmp_path):
    lines = [
        *make_export_lines(1, "patients.csv", "Id,GENDER", "p1,outdated", "n2,M"),
        *make_export_lines(2, "patients.csv", "Id,GENDER", "p1,M", "n1,F"),
    ]
    data = Dataset(spark, write_dataset(tmp_path, **BASE_TABLES, export_lines=lines))
    store = TableStore(spark)
    incremental.init_registry(data["patients"], store)
    person_ids = dict(
        to_sorted_rows(store[incremental.PERSON_REGISTRY], "patient", "person_id")
    )

    def upsert_batches(batch_ids):
        merged_df = incremental.upsert_registry(
            data["export_lines"].filter(f"batch_id IN ({batch_ids})"), store
        )
        return merged_df.filter("action != 'unchanged'").select(
            "patient", "person_id", "gender", "birthdate", "action"
        )

    assert_rows_equal(
        upsert_batches("2"),
        [
            ("p1", person_ids["p1"], "M", None, "updated"),
            ("n1", 5, "F", None, "inserted"),
        ],
    )
    assert_rows_equal(upsert_batches("1"), [("n2", 6, "M", None, "inserted")])
    paths_before = store.paths(incremental.PERSON_REGISTRY)
    assert (
        upsert_batches("1, 2").isEmpty()
        and store.paths(incremental.PERSON_REGISTRY) == paths_before
    )


def test_incremental_cohort_refresh_does_not_require_historical_diagnoses(
    spark, plain_clinic, tmp_path
):
    queries.refresh_cohort_incrementally(spark, plain_clinic, tmp_path / "out")
    late_conditions = table(
        "patient start_date code exported_on",
        ("p1", "2011-01-01", RA, "2024-01-01"),
        ("p2", "2023-01-01", RA, "2024-01-01"),
        ("p4", None, RA, "2024-01-01"),
    )
    late_data_dir = write_dataset(
        tmp_path / "data", **BASE_TABLES | {"conditions": late_conditions}
    )
    index_dates = {
        "p1": date(2011, 1, 1),
        "p2": date(2019, 6, 1),
        "p3": date(2022, 3, 1),
        "p4": None,
    }
    for expected_changes in ({"p1": "moved", "p4": "new"}, {}):
        refreshed_df = queries.refresh_cohort_incrementally(
            spark, late_data_dir, tmp_path / "out"
        )
        expected = [
            (patient, index_date, expected_changes.get(patient, "same"))
            for patient, index_date in index_dates.items()
        ]
        assert_rows_equal(refreshed_df.drop("previous_index_date"), expected)


def test_downstream_jobs_preserve_appended_batches(spark, tmp_path):
    lines = [
        *make_export_lines(1, "patients.csv", "Id,CITY", "n1,Newtown", "p1,Ignored"),
        *make_export_lines(
            1, "encounters.csv", "Id,START,PATIENT", "e7,2024-01-01T00:00:00Z,n1"
        ),
    ]
    data_dir = write_dataset(tmp_path / "data", **BASE_TABLES, export_lines=lines)
    model_dir = tmp_path / "model"
    sources.load_staging_files(spark, data_dir, model_dir)
    added_counts = dict(
        to_sorted_rows(
            queries.append_batches_to_cdm(spark, data_dir, model_dir),
            "table_name",
            "n_added",
        )
    )
    assert (added_counts["person"], added_counts["visit_occurrence"]) == (1, 1)

    appended_store = TableStore(spark, model_dir)
    assert (
        model.query_stored_cdm(
            spark, data_dir, model_dir, "SELECT count(*) FROM person", ()
        ).first()[0]
        == 5
    )
    queries.run_cohort_analyses(spark, data_dir, tmp_path)
    queries.characterize_stored_cohort(spark, data_dir, model_dir)
    model.map_events_by_domain(spark, data_dir, model_dir)
    with pytest.raises(PreconditionError, match="has export batches"):
        model.cdm_person(spark, data_dir, model_dir)
    assert TableStore(spark, model_dir).version == appended_store.version
    assert to_sorted_rows(
        TableStore(spark, model_dir / "by_domain")["person_map"]
    ) == to_sorted_rows(appended_store["person_map"])

    model.build_derived_tables(spark, data_dir, model_dir)
    derived_store = TableStore(spark, model_dir)
    assert_rows_equal(
        derived_store["visit_detail"].select("patient"), [("p1",), ("p2",), ("n1",)]
    )
    assert streaming.stream_drug_eras(
        spark, data_dir, model_dir
    ).count() == derived_store.row_count("drug_era")


def test_new_export_with_same_file_names_loads_as_new_batch(
    spark, plain_clinic, tmp_path
):
    data = Dataset(spark, plain_clinic)
    merged_store = TableStore(spark)
    model.build_cdm(spark, plain_clinic, tmp_path / "model")
    model_store = TableStore(spark, tmp_path / "model")
    for i, (patient, n_patients) in enumerate([("n1", 5), ("n2", 6), ("n2", 6)]):
        (tmp_path / str(i)).mkdir()
        (tmp_path / str(i) / "patients.csv").write_text(f"Id\n{patient}\n")
        lines_df = read_export_folder(spark, str(tmp_path / str(i)))
        extract.merge_batches({"patients": data["patients"]}, lines_df, merged_store)
        etl.append_batches(lines_df, Vocabulary(data), model_store, None)
        assert (
            merged_store.row_count("patients")
            == model_store.row_count("person")
            == n_patients
        )
    assert_rows_equal(
        merged_store["patients"].select("id", "batch_id").dropna(),
        [("n1", 0), ("n2", 1)],
    )
