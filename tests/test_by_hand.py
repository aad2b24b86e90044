"""Test queries against hand-computed results on both sides of every boundary. All records are synthetic."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from cohortloom import TableStore
from cohortloom.catalog import get_builtin_queries
from tests.clinic import (
    CONCEPT_HEADER,
    CRP,
    BASE_TABLES,
    RA,
    concepts,
    edges,
    make_vocabulary_lines,
    table,
)
from tests.support import assert_rows_equal, write_dataset

# The run date, in days since the cohort's diagnosis date (day 0).
END_DAY = 1827


def day(offset: int | None) -> date | None:
    return None if offset is None else date(2020, 1, 1) + timedelta(offset)


def make_dated_table(columns: str, *rows: tuple) -> list[dict]:
    """Build a `table`, converting `day` offsets in date and timestamp columns to ISO strings."""

    def format_value(name, value):
        if value is None or not name.endswith(("date", "_time", "_on")):
            return value
        return f"{day(value)}T12:00:00" if name.endswith("_time") else str(day(value))

    return [
        {name: format_value(name, value) for name, value in row.items()}
        for row in table(columns, *rows)
    ]


def members(death_days: dict[str, int | None], *diagnoses: tuple) -> dict:
    """Build the patients and conditions tables for a cohort diagnosed with RA on day 0, plus any extra diagnoses."""
    conditions = make_dated_table(
        "patient code start_date",
        *((patient, RA, 0) for patient in death_days),
        *diagnoses,
    )
    return {
        "patients": make_dated_table("id deathdate", *death_days.items()),
        "conditions": conditions,
    }


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, *args, **tables):
        defaults = {
            table_name: BASE_TABLES[table_name]
            for table_name in ("patients", "concept", "concept_ancestor")
        }
        return get_builtin_queries()[name](
            spark, write_dataset(tmp_path / name, **defaults | tables), *args
        )

    return run_query


def test_eras_merge_across_gaps_of_at_most_30_days(run):
    spans = [(0, 100), (10, 20), (130, None), (161, 150), (161, 150), (None, 400)]
    eras = [(day(0), day(130), 3), (day(161), day(161), 2)]
    conditions = make_dated_table(
        "patient code start_date stop_date",
        *(("p1", "HTN", *span) for span in spans),
        ("p1", "?", 0),
    )
    assert_rows_equal(
        run("cdm_condition_era", conditions=conditions),
        [("p1", 21, *era) for era in eras],
    )

    exposures = [
        *(("p1", "MTX", *span) for span in spans),
        ("p2", "MTX", 0),
        ("p2", "COMBO", 5),
        ("p9", "MTX", 0),
    ]
    medications = make_dated_table("patient code start_time stop_time", *exposures)
    p2_eras = [("p2", 40, day(0), day(5), 2), ("p2", 41, day(5), day(5), 1)]
    assert_rows_equal(
        run("cdm_drug_era", medications=medications),
        [*(("p1", 40, *era) for era in eras), *p2_eras],
    )

    columns = "drug_concept_id ingredient_concept_id amount_value amount_unit_concept_id invalid_reason"
    strengths = table(
        columns,
        (42, 40, "5", 8),
        (43, 40, "5.000", 8),
        (43, 41, "9", None),
        (42, 40, "7", 8, "D"),
    )
    dose_eras = [
        *(("p1", 40, Decimal(5), 8, *era) for era in eras),
        ("p2", 40, Decimal(5), 8, day(0), day(5), 2),
    ]
    assert_rows_equal(
        run("cdm_dose_era", medications=medications, drug_strength=strengths), dose_eras
    )


def test_visits_merge_across_gaps_of_at_most_one_day(run):
    visits = [
        ("b", "ward", 0, 10),
        ("a", "ward", 0, 1),
        ("c", "ward", 11),
        ("d", "ward", 13, 12),
        ("e", None, 5),
    ]
    encounters = [
        row | {"patient": "p1"}
        for row in make_dated_table(
            "id encounterclass start_time stop_time", *visits, ("f",)
        )
    ]
    assert_rows_equal(
        run("visit_rollup", encounters=encounters).drop("patient"),
        [
            ("a", "ward", day(0), day(11), 3),
            ("d", "ward", day(13), day(13), 1),
            ("e", None, day(5), day(5), 1),
        ],
    )


def test_visit_concept_mapping_follows_at_most_one_hop(run):
    vocabulary = concepts(
        (3, "Visit", "OP"),
        (4, "Visit", "IP"),
        (5, "Visit", "ER"),
        (6, "Visit", "OLD", None),
    )
    rows = [
        ("a", "p1", "OP", 2),
        ("a", "p1", "OP", 1),
        ("b", "p1", "IP"),
        ("c", "p1", "OLD"),
        ("d", "p9", "OP"),
    ]
    visits_df = run(
        "cdm_visit_occurrence",
        concept=vocabulary,
        concept_relationship=edges("Maps to", (4, 5, "D"), (4, 6), (5, 3), (6, 3)),
        encounters=make_dated_table("id patient code start_time", *rows),
    )
    assert_rows_equal(
        visits_df.select(
            "encounter",
            "visit_source_concept_id",
            "visit_concept_id",
            "visit_start_date",
        ),
        [("a", 3, 3, day(1)), ("b", 4, 5, None), ("b", 4, 0, None), ("c", 0, 0, None)],
    )


def test_payer_period_splits_only_when_payer_changes(run):
    visits = [
        ("a", "X", 0, 2000),
        ("b", None, 1),
        ("c", "X", 900),
        ("d", "Y", 900, 800),
        ("e", "X", 901),
        ("f", "Z"),
    ]
    encounters = [
        row | {"patient": "p1"}
        for row in make_dated_table("id payer start_time stop_time", *visits)
    ]
    assert_rows_equal(
        run("cdm_payer_plan_period", encounters=encounters).drop("patient"),
        [
            (1, "X", day(0), day(2000), 2),
            (2, "Y", day(900), day(900), 1),
            (3, "X", day(901), day(901), 1),
        ],
    )


def test_incidence_window_excludes_index_date_and_includes_last_follow_up_day(run):
    onsets = {"prevalent": 0, "next day": 1, "last day": 100, "too late": 101}
    death_days = {
        "prevalent": None,
        "next day": None,
        "last day": 100,
        "too late": 100,
        "spared": 9999,
        "gone": -1,
    }
    cohort_tables = members(
        death_days, *((patient, "HTN", onset) for patient, onset in onsets.items())
    )
    incidence_df = run("comorbidity_incidence", **cohort_tables).filter(
        "n_incident > 0"
    )
    assert_rows_equal(
        incidence_df,
        [
            (
                "Cardiovascular disease",
                1,
                4,
                2,
                201 + END_DAY,
                2 * 365250 / (201 + END_DAY),
            )
        ],
    )


def test_time_to_treatment_survival_curve(run):
    death_days = {
        "before": None,
        "at once": None,
        "last day": 10,
        "too late": 10,
        "never": None,
        "gone": -1,
    }
    start_days = {"before": -1, "at once": 0, "last day": 10, "too late": 11}
    medications = make_dated_table(
        "patient start_time code", *((*start, "MTX") for start in start_days.items())
    )
    assert_rows_equal(
        run("time_to_treatment_curve", **members(death_days), medications=medications),
        [(0, 4, 1, 0, 0.75), (10, 3, 1, 1, 0.5), (END_DAY, 1, 0, 1, 0.5)],
    )


def test_persistence_censors_course_when_last_exposure_has_no_stop_time(run):
    courses = {
        "open": [(0, None)],
        "open refill": [(0, 10), (20, None)],
        "stopped": [(0, None), (10, 30), (121, 150)],
        "bridged": [(0, 30), (120, 150)],
        "recent": [(END_DAY - 290, END_DAY - 90)],
        "not recent": [(END_DAY - 291, END_DAY - 91)],
    }
    exposures = (
        (patient, "MTX", *span) for patient, spans in courses.items() for span in spans
    )
    medications = make_dated_table("patient code start_time stop_time", *exposures)
    curve_df = run(
        "treatment_persistence",
        **members(dict.fromkeys(courses)),
        medications=medications,
    )
    assert_rows_equal(
        curve_df.drop("ingredient", "drug_class"),
        [
            (0, 6, 0, 1, 1.0),
            (20, 5, 0, 1, 1.0),
            (30, 4, 1, 0, 0.75),
            (150, 3, 1, 0, 0.5),
            (200, 2, 1, 1, 0.25),
        ],
    )


def test_marker_response_baseline_and_follow_up_windows(run):
    readings = {
        "outer": [(-180, 8), (365, 2)],
        "inner": [(-5, 1), (0, 2), (0, 6), (1, 1), (89, 1), (90, 3)],
        "tie": [(0, 0), (170, 5), (190, 6)],
        "unfollowed": [(0, 4), (89, 1), (366, 1)],
        "no baseline": [(-181, 4), (1, 4), (180, 1)],
    }
    lab_rows = (
        (patient, CRP, offset, str(value))
        for patient, series in readings.items()
        for offset, value in series
    )
    responses_df = run(
        "marker_response_to_treatment",
        **members(dict.fromkeys(readings)),
        medications=make_dated_table(
            "patient code start_time", *((patient, "MTX", 0) for patient in readings)
        ),
        observations=make_dated_table("patient code obs_time obs_value", *lab_rows),
    )
    assert_rows_equal(
        responses_df.drop("marker", "first_agent"),
        [
            ("outer", -180, 8.0, 365, 2.0, 0.25),
            ("inner", 0, 4.0, 90, 3.0, 0.75),
            ("tie", 0, 0.0, 170, 5.0, None),
            ("unfollowed", 0, 4.0, None, None, None),
        ],
    )


def test_staging_quality_report_counts_each_issue_independently(run):
    conditions = make_dated_table(
        "patient encounter start_date stop_date exported_on description",
        ("a", "own", 0, 0, 31),
        ("a", "own", 0, 0, 32),
        ("a", "own", 0, 0, 31, "null"),
        ("a", "shared", 10, 9, 10),
        ("a", "foreign", -1, None, 0),
        ("a", "unknown", 11, None, 11),
        ("A", None, None, None, 0),
        (None, "own", 5, None, 5),
    )
    encounters = table(
        "id patient", ("own", "a"), ("shared", "a"), ("shared", "B"), ("foreign", "b")
    )
    patients = make_dated_table("id birthdate deathdate", ("a", 0, 10))
    report_df = run(
        "staging_quality_report",
        patients=patients,
        encounters=encounters,
        conditions=conditions,
    )
    empty_table_rows = [
        (name, *[0] * 9)
        for name in ("medications", "patient_procedures", "observations")
    ]
    assert_rows_equal(
        report_df, [("conditions", 8, 2, 2, 1, 1, 1, 2, 1, 1), *empty_table_rows]
    )


def make_local_mapping_lines(*lines: str) -> list[dict]:
    header = "source_code|source_vocabulary_id|target_concept_id|invalid_reason"
    return make_vocabulary_lines("SOURCE_TO_CONCEPT_MAP.csv", header, *lines)


def test_reports_failure_reason_for_each_invalid_local_mapping(run):
    lines = make_local_mapping_lines(
        "a|S|10", "|S|99|D|extra", "|S|99|D", "a|S|99|D", "a|S|99", "a|S|ten", "a|S|12"
    )
    problems = [
        "too_many_fields",
        "no_source",
        "withdrawn",
        "unknown_target",
        "unknown_target",
        "target_not_current",
    ]
    assert_rows_equal(
        run("failed_local_mappings", vocab_lines=lines).select("line_no", "problem"),
        enumerate(problems, 3),
    )


def test_drug_outcome_screen_counts_one_year_before_and_after_first_exposure(run):
    onsets = (-366, -365, -1, 0, 1, 365, 366)
    death_days = {
        **{str(onset): None for onset in onsets},
        "just kept": 365,
        "left out": 364,
    }
    diagnoses = [
        *((str(onset), "HTN", onset) for onset in onsets),
        ("just kept", "HTN", 9),
        ("left out", "HTN", 9),
    ]
    exposures = (
        (patient, "MTX", start) for patient in death_days for start in (0, 200)
    )
    cohort_tables = members(death_days, *diagnoses, ("1", "49601007", -400))
    assert_rows_equal(
        run(
            "drug_outcome_screen",
            **cohort_tables,
            medications=make_dated_table("patient code start_time", *exposures),
        ),
        [(40, 21, 8, 2, 3, 1.5), (40, 20, 8, 2, 2, 1.0)],
    )


def test_cohort_characterization_window_boundaries(run):
    diagnoses = [("a", "HTN", offset) for offset in (-366, -365, 364)] + [
        ("b", "HTN", n) for n in (-1, -1, 0, 365)
    ]
    characterization_df = run(
        "characterize_stored_cohort", **members(dict.fromkeys("abcd"), *diagnoses)
    )
    assert_rows_equal(
        characterization_df.filter("concept_id = 20").select(
            "time_window", "n_persons", "share"
        ),
        [
            ("earlier", 1, 0.25),
            ("year_before", 2, 0.5),
            ("first_year", 2, 0.5),
            ("later", 1, 0.25),
        ],
    )


def test_vocabulary_upgrade_keeps_remaps_or_unmaps_each_concept(run):
    new_concepts = (
        "5|||SNOMED||S|HTN",
        "21|||SNOMED||S|HTN",
        f"91|||SNOMED||S|{RA}",
        f"90|||SNOMED||S|{RA}",
    )
    release = make_vocabulary_lines(
        "CONCEPT.csv",
        CONCEPT_HEADER,
        *new_concepts,
        "11|||SNOMED|||RA-SUB",
        "7|||SNOMED||S|NEW",
    )
    cohort_tables = members(
        {"a": None}, *(("a", code, 0) for code in ("HTN", "HTN", "RA-SUB", "NEW", None))
    )
    assert_rows_equal(
        run("upgrade_cdm_vocabulary", **cohort_tables, vocab_lines=release).drop(
            "table_name", "n_persons"
        ),
        [(21, 21, 2), (10, 90, 1), (11, 0, 1), (0, 7, 1), (0, 0, 1)],
    )


def test_events_are_routed_by_target_domain_and_retain_values(spark, run, tmp_path):
    domains = {10: "Condition", 30: "Measurement", 42: "Device"}
    events_df = run(
        "map_events_by_domain",
        tmp_path,
        concept=[
            row | {"domain_id": domains.get(row["concept_id"], "Other")}
            for row in BASE_TABLES["concept"]
        ],
        concept_relationship=edges("Maps to", (12, 10)),
        vocab_lines=make_local_mapping_lines(
            "RA-OLD|SITE|21",
            "PUMP|SITE|42",
            "PUMP|WARD|42",
            "LAB|SITE|30",
            "LAB|SITE|31",
        ),
        conditions=make_dated_table(
            "patient code start_date stop_date",
            ("p1", "RA-OLD"),
            ("p1", "PUMP", 0, 5),
            ("p1", None),
        ),
        observations=table(
            "patient code obs_value units obs_type",
            ("p1", "LAB", "7.5", "mg/L", "text"),
        ),
    )
    target_tables = {
        10: "condition_occurrence",
        0: "condition_occurrence",
        42: "device_exposure",
        30: "measurement",
    }
    assert_rows_equal(
        events_df.select("concept_id", "table_name"),
        [*target_tables.items(), (31, "observation")],
    )
    store = TableStore(spark, tmp_path / "by_domain")
    assert_rows_equal(
        store["device_exposure"].select(
            "device_exposure_id", "device_exposure_end_date"
        ),
        [(1, day(5))],
    )
    assert_rows_equal(
        store["measurement"].select("value_as_number", "unit_concept_id"), [(7.5, 32)]
    )
    assert_rows_equal(
        store["routing_report"].filter("n_unmapped > 0"),
        [("condition_occurrence", 2, 1)],
    )
    assert store["drug_exposure"].isEmpty()
