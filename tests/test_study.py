"""Tests for study results against hand-computed values, and for stage failures and restarts."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from cohortloom import Dataset, PreconditionError, TableStore, Vocabulary
from cohortloom.analytics import queries as analytics
from cohortloom.model import queries as model
from cohortloom.plans import stages
from cohortloom.plans.analyse import RESULTS, run_analyses
from cohortloom.plans.config import RunConfig
from cohortloom.plans.etl import map_staged
from cohortloom.plans.extract import extract_sample
from cohortloom.quality import queries as quality
from cohortloom.quality.integrity import integrity_report
from cohortloom.quality.preconditions import raise_on_error
from cohortloom.selection import queries as selection
from cohortloom.selection.rules import KeepRule
from cohortloom.sources.dataset import STAGED_TABLES
from cohortloom.staging import distinct_patient_ids
from cohortloom.study import DEFAULT_STUDY, Demographics
from tests.clinic import BASE_TABLES, RA, make_export_lines
from tests.support import (
    assert_rows_equal,
    read_csv_texts,
    to_sorted_rows,
    write_dataset,
    write_files,
)

CRP = "C-reactive protein"
ESR = "Erythrocyte sedimentation rate"

EXPECTED_RESULTS = {
    "comorbidity_prevalence": [
        ("Cardiovascular disease", "49601007", 20, 1, 3, 0.3333),
        ("Osteoporosis", "64859006", 22, 0, 3, 0.0),
        ("Depressive disorder", "35489007", None, None, 3, None),
        ("Diabetes mellitus", "73211009", 23, 2, 3, 0.6667),
    ],
    "disease_progression": [
        (30, "p1", date(2020, 1, 5), -5, 12.5, CRP),
        (30, "p1", date(2020, 2, 9), 30, None, CRP),
        (31, "p2", date(2019, 6, 1), 0, 40.0, ESR),
    ],
    "treatment_exposures": [
        ("p1", 40, "methotrexate", "DMARD", date(2020, 1, 20), 10),
        ("p1", 41, "adalimumab", "biologic", date(2020, 3, 10), 60),
        ("p2", 40, "methotrexate", "DMARD", date(2019, 5, 27), -5),
        ("p2", 41, "adalimumab", "biologic", date(2019, 5, 27), -5),
    ],
    "time_to_first_treatment": [
        ("p1", date(2020, 1, 20), "methotrexate", "DMARD", 10),
        ("p2", date(2019, 5, 27), "adalimumab", "biologic", -5),
    ],
}


@pytest.fixture(scope="module")
def stored_model(spark, plain_clinic):
    dataset = Dataset(spark, plain_clinic)
    store = TableStore(spark)
    map_staged(dataset, Vocabulary(dataset), store, as_of=None)
    return store


def test_cohort(spark, plain_clinic):
    expected = [
        ("p1", date(2020, 1, 10)),
        ("p2", date(2019, 6, 1)),
        ("p3", date(2022, 3, 1)),
    ]
    assert_rows_equal(analytics.disease_cohort(spark, plain_clinic), expected)


@pytest.mark.parametrize("result", RESULTS)
def test_results_from_staging(spark, plain_clinic, result):
    assert_rows_equal(
        getattr(analytics, result)(spark, plain_clinic), EXPECTED_RESULTS[result]
    )


def test_model_rows(stored_model):
    expected_counts = {
        "person": 4,
        "visit_occurrence": 2,
        "condition_occurrence": 10,
        "measurement": 4,
        "observation": 1,
    }
    assert {
        table: stored_model.row_count(table) for table in expected_counts
    } == expected_counts
    retired_code_df = stored_model["condition_occurrence"].filter(
        "condition_source_value = 'RA-OLD'"
    )
    assert retired_code_df.first().condition_concept_id == 0
    open_period = stored_model["observation_period"].filter("patient = 'p1'").first()
    assert 0 <= (date.today() - open_period.observation_period_end_date).days <= 1


def test_integrity_report_detects_corrupted_model(stored_model):
    measurements_df = stored_model["measurement"].withColumn(
        "measurement_id", F.expr("array(1, 2, 2, 5)[measurement_id - 1]")
    )
    periods_df = stored_model["observation_period"].filter("patient != 'p4'")
    persons_df = stored_model["person"].filter("patient != 'p1'")
    corrupted_model = {
        **stored_model,
        "measurement": measurements_df,
        "observation_period": periods_df,
        "person": persons_df,
    }
    report_df = integrity_report(corrupted_model, Vocabulary(corrupted_model)).filter(
        "table_name = 'measurement'"
    )
    assert_rows_equal(
        report_df.select(
            "n_rows", "n_misnumbered", "n_unknown_person", "n_missing_period"
        ),
        [(4, 2, 2, 1)],
    )


def test_run_analyses_overwrites_previous_results(spark, stored_model, tmp_path):
    unmatched_study = replace(
        DEFAULT_STUDY, comorbidities={}, markers={"Unknown": "0-0"}, drug_classes={}
    )
    empty_results = run_analyses(spark, stored_model.folder, tmp_path, unmatched_study)
    headers = {result: read_csv_texts(empty_results, result) for result in RESULTS}

    results = run_analyses(
        spark, stored_model.folder, tmp_path, DEFAULT_STUDY, sort_progression=True
    )
    for result in RESULTS:
        assert_rows_equal(results[result], EXPECTED_RESULTS[result])
        assert headers[result] == [",".join(results[result].columns) + "\n"]
    assert (
        results["disease_progression"].collect()
        == EXPECTED_RESULTS["disease_progression"]
    )
    assert TableStore(spark, stored_model.folder).version == stored_model.version


def test_code_lists_are_configurable(spark, plain_clinic):
    study = replace(
        DEFAULT_STUDY,
        disease_code="HTN",
        drug_classes={"old": ["METHOTREXATE", "unheard of"]},
    )
    exposures_df = analytics.treatment_exposures(
        spark, plain_clinic, study=study
    ).select("patient", "drug_class")
    assert_rows_equal(exposures_df, [("p1", "old"), ("p4", "old")])


def test_keep_rules_are_configurable(spark, plain_clinic):
    rules = [
        KeepRule("spared", "had_disease", "equals", False),
        KeepRule("dead", "deathdate", "present"),
    ]
    expected = [("spared", "p2"), ("spared", "p4"), ("dead", "p2")]
    assert_rows_equal(selection.keep_by_attribute(spark, plain_clinic, rules), expected)


@pytest.mark.parametrize(
    ("code", "complaint"),
    [("RA-OLD", "no standard concept"), ("64859006", "cohort is empty")],
)
def test_analyses_require_cohort(spark, stored_model, tmp_path, code, complaint):
    with pytest.raises(PreconditionError, match=complaint):
        run_analyses(
            spark,
            stored_model.folder,
            tmp_path,
            replace(DEFAULT_STUDY, disease_code=code),
        )


def test_model_requires_patients(spark, tmp_path):
    with pytest.raises(PreconditionError, match="patients table is empty"):
        model.build_cdm(spark, write_dataset(tmp_path))


def test_precondition_error_lists_all_failed_checks(spark, tmp_path):
    report_df = quality.check_run_preconditions(
        spark, write_dataset(tmp_path, patients=BASE_TABLES["patients"]), quota=1
    )
    with pytest.raises(
        PreconditionError,
        match=r"cohort.*concept.*disease_concept.*quota \(found 0, need 1\)",
    ):
        raise_on_error(report_df)


@pytest.mark.parametrize(
    ("stage", "complaint"),
    [("extract", "Only 3 patients qualify"), ("map", "lacks"), ("analyse", "lacks")],
)
def test_stage_validates_input_before_writing(
    spark, plain_clinic, tmp_path, stage, complaint
):
    with pytest.raises(PreconditionError, match=complaint):
        stages.run_study(
            spark,
            RunConfig(plain_clinic, plain_clinic, str(tmp_path), n_patients=4),
            first=stage,
        )
    assert not list(tmp_path.iterdir())


def test_extract_preserves_values_and_passes_other_tables_through(spark, odd_clinic):
    dataset = Dataset(spark, odd_clinic)
    store = TableStore(spark)
    staging = {
        **dataset.staging,
        "payers": spark.range(3).selectExpr("string(id) AS id", "'any' AS name"),
    }
    extract_sample(
        staging,
        distinct_patient_ids(dataset["patients"]).filter("patient = 'p1'"),
        1,
        seed=1,
        store=store,
    )
    for table in STAGED_TABLES:
        expected_df = dataset[table].filter(
            "id = 'p1'" if table == "patients" else "patient = 'p1'"
        )
        assert to_sorted_rows(store[table]) == to_sorted_rows(expected_df)
    assert store.row_count("payers") == 3


@pytest.mark.parametrize(
    ("settings", "eligible"),
    [
        ({}, ["", "p1", "p3", "p5", "p6", "p7", "p9"]),
        ({"demographics": Demographics("Massachusetts", min_age=45)}, ["", "p1", "p6"]),
        ({"keep": "still_active"}, ["", "p1", "p3"]),
        (
            {"attribute_rules": [KeepRule("known", "marital", "present")]},
            ["p1", "p6", "p7"],
        ),
        (
            {
                "attribute_rules": [
                    KeepRule("a", "marital", "equals", "M"),
                    KeepRule("b", "gender", "equals", "f"),
                ]
            },
            [],
        ),
    ],
)
def test_keep_rules_filter_eligible_patients(spark, odd_clinic, settings, eligible):
    config = RunConfig(odd_clinic, odd_clinic, "", study=DEFAULT_STUDY, **settings)
    assert_rows_equal(
        stages.get_eligible_patients(Dataset(spark, odd_clinic), config), zip(eligible)
    )


def test_unknown_attribute_error_names_the_rule(spark, plain_clinic):
    config = RunConfig(
        plain_clinic,
        plain_clinic,
        "",
        attribute_rules=[KeepRule("tall", "height", "present")],
    )
    with pytest.raises(PreconditionError, match="'tall' tests 'height'"):
        stages.get_eligible_patients(Dataset(spark, plain_clinic), config)


def test_reserve_dir_is_read_only_when_quota_is_unmet(spark, plain_clinic, tmp_path):
    config = RunConfig(
        plain_clinic,
        plain_clinic,
        str(tmp_path),
        reserve_dir=str(tmp_path / "reserve"),
        n_patients=3,
    )
    stages.extract(spark, config)
    write_files(
        tmp_path / "reserve",
        make_export_lines(1, "conditions.csv", "PATIENT,CODE", f"r1,{RA}", f"p1,{RA}"),
    )
    stages.extract(spark, replace(config, n_patients=4))
    sampled_df = TableStore(spark, config.extract_dir)["drawn_patients"]
    assert_rows_equal(sampled_df.select("patient"), zip(["p1", "p3", "p9", "r1"]))
