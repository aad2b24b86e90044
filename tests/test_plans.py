"""Check the physical plans that matter most for performance at scale."""

import re
from dataclasses import replace

import pytest

from cohortloom.analytics import comorbidity, history, markers, treatment
from cohortloom.analytics.cohort import find_cohort, get_all_disease_index_dates
from cohortloom.analytics.workup import open_study
from cohortloom.model import eras
from cohortloom.quality.profiles import profile_event_quality
from cohortloom.study import DEFAULT_STUDY
from tests.support import get_physical_plan


@pytest.fixture(scope="module")
def study(spark, data_root):
    """The default study with much longer code lists, which must not add table scans."""
    extra_codes = {f"Extra {i}": str(i) for i in range(30)}
    extended_study = replace(
        DEFAULT_STUDY,
        comorbidities=DEFAULT_STUDY.comorbidities | extra_codes,
        markers=DEFAULT_STUDY.markers | extra_codes,
        drug_classes=DEFAULT_STUDY.drug_classes | {"other": list(extra_codes)},
    )
    return open_study(spark, str(data_root / "sf0.01"), extended_study, strict=True)


def get_table_scans(df, table: str) -> list[str]:
    return [
        node
        for node in get_physical_plan(df).split("\n\n")
        if f"/{table}.parquet" in node
    ]


def test_each_analysis_scans_events_once_with_column_pruning(study):
    _, workup = study
    for df, table, expected_columns in (
        (workup.comorbidity_status, "conditions", {"patient", "code", "start_date"}),
        (
            workup.progression,
            "observations",
            {"patient", "code", "obs_time", "obs_value", "obs_type"},
        ),
        (workup.first_treatments, "medications", {"patient", "code", "start_time"}),
    ):
        (scan,) = get_table_scans(df, table)
        assert (
            set(re.findall(r"(\w+):", scan.partition("ReadSchema:")[2]))
            == expected_columns
        )


def test_marker_code_and_hierarchy_root_filters_are_pushed_down(study):
    _, workup = study
    assert (
        "In(code, [1988-5,4537-7])"
        in get_table_scans(workup.progression, "observations")[0]
    )
    assert (
        "In(ancestor_concept_id"
        in get_table_scans(workup.comorbidity_status, "concept_ancestor")[0]
    )


def test_diagnoses_are_aggregated_before_patient_join(study):
    _, workup = study
    plan_tree = get_physical_plan(
        find_cohort(workup.records, DEFAULT_STUDY.disease_code)
    ).partition("Scan")[0]
    assert re.findall("Join|Aggregate", plan_tree) == [
        "Join",
        "Aggregate",
        "Aggregate",
        "Join",
    ]


def test_temporal_queries_avoid_cross_joins_python_udfs_and_single_partition(study):
    data, workup = study
    for df in (
        eras.drug_era(data, workup.records.vocabulary),
        history.build_timeline(data, workup.cohort),
        markers.summarize_levels_by_regimen(
            workup.progression, workup.supplies, ["DMARD", "biologic"]
        ),
        treatment.compute_adherence(workup.supplies, workup.cohort),
    ):
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|Python|SinglePartition",
            get_physical_plan(df),
        )


def get_shuffled_columns(df) -> list[set[str]]:
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]", get_physical_plan(df)
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def test_diagnoses_are_not_shuffled_after_hierarchy_expansion(study):
    data, workup = study
    vocabulary = workup.records.vocabulary
    prevalence_df = comorbidity.compute_condition_group_prevalence(
        data, vocabulary, workup.cohort
    )
    for df in (get_all_disease_index_dates(data, vocabulary), prevalence_df):
        patient_shuffles = [
            columns for columns in get_shuffled_columns(df) if "patient" in columns
        ]
        assert patient_shuffles and not any(
            {"root_concept_id", "concept_id"} & columns for columns in patient_shuffles
        )


def test_quality_report_does_not_shuffle_free_text_columns(study):
    shuffled_columns = get_shuffled_columns(profile_event_quality(study[0]))
    assert shuffled_columns and not any(
        {"obs_value", "description"} & columns for columns in shuffled_columns
    )


def test_descendants_inherit_all_root_labels_without_join(study):
    vocabulary = study[1].records.vocabulary
    (root_id,) = vocabulary.resolve([DEFAULT_STUDY.disease_code], "SNOMED").values()
    descendant_ids = [
        row.concept_id
        for row in vocabulary.hierarchy.filter(f"root_concept_id = {root_id}").collect()
    ]
    labelled_df = vocabulary.descendants(
        {"one": root_id, 'the "other"': root_id, "unknown": -1}, "name"
    )
    assert sorted(labelled_df.collect()) == sorted(
        (concept_id, name)
        for concept_id in descendant_ids
        for name in ("one", 'the "other"')
    )
    assert descendant_ids and "Join" not in get_physical_plan(labelled_df)
    assert vocabulary.descendants({}, "name").isEmpty()
