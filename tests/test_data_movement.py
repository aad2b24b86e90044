"""Tests for the shuffle, broadcast and write behavior of model jobs. All records are synthetic."""

from contextlib import contextmanager
from datetime import date, timedelta
from hashlib import md5

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from cohortloom import Dataset, TableStore, Vocabulary
from cohortloom.analytics.characterization import characterize
from cohortloom.model import build, costs, events, queries, visits
from cohortloom.model.keys import KEY_MAPS, PERSONS, VISITS
from cohortloom.plans.cutting import subset_model
from cohortloom.quality.integrity import integrity_report
from cohortloom.runtime.sizes import max_input_bytes
from cohortloom.sources.buckets import BucketSpec
from cohortloom.study import DEFAULT_STUDY
from tests.clinic import CRP, BASE_TABLES, RA
from tests.support import (
    assert_matches_sql,
    to_sorted_rows,
    spark_settings,
    collect_row_metrics,
    write_dataset,
)

N_PATIENTS = 200
N_ENCOUNTERS = 3000


def text_id(value) -> str:
    return md5(str(value).encode()).hexdigest()


def encounter(index: int, patient_index: int) -> dict:
    start = date(2020, 1, 1) + timedelta(index * 7 % 211)
    return {
        "id": text_id(index),
        "patient": f"extra{patient_index}",
        "encounterclass": ("inpatient", "ambulatory", None)[index % 7 % 3],
        "payer": ("first", "second", None)[index % 11 % 3],
        "start_time": f"{start} 08:00:00" if index % 97 else None,
        "stop_time": f"{start + timedelta(index % 3)} 09:00:00",
        "total_claim_cost": str(index),
        "payer_coverage": "1.50",
    }


def write_clinic(folder, encounters: list[dict]) -> str:
    patients = [f"extra{i}" for i in range(N_PATIENTS)]
    lab_result = {"code": CRP, "obs_time": "2020-03-01 08:00:00"}
    extra_rows = {
        "patients": [{"id": patient} for patient in patients],
        "conditions": [
            {"patient": patient, "code": RA, "start_date": "2020-02-01"}
            for patient in patients
        ],
        "encounters": encounters,
        "observations": [
            lab_result | {"patient": row["patient"], "encounter": row["id"]}
            for row in encounters
        ],
    }
    return write_dataset(
        folder,
        **BASE_TABLES
        | {
            table: [*BASE_TABLES.get(table, []), *rows]
            for table, rows in extra_rows.items()
        },
    )


@pytest.fixture(scope="module")
def clinic(spark, tmp_path_factory):
    """Return a dataset with encounters evenly distributed across patients, and the core model built from it."""
    encounters = [encounter(i, i % N_PATIENTS) for i in range(N_ENCOUNTERS)]
    data = Dataset(spark, write_clinic(tmp_path_factory.mktemp("even"), encounters))
    model = TableStore(spark)
    build.build_core(model, data, Vocabulary(data), DEFAULT_STUDY.as_of)
    return data, model


def get_exchange_columns(df: DataFrame, node_name: str = "Exchange") -> list[set[str]]:
    """Return the columns of each ``node_name`` node (shuffles by default) in the physical plan of ``df``."""
    exchange_columns = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == node_name:
            exchange_columns.append(set(node.schema().fieldNames()))
        elif node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.initialPlan())
        nodes += map(node.children().apply, range(node.children().size()))
    return exchange_columns


@contextmanager
def shuffles_of_writes():
    """Capture the columns of each shuffle planned for the tables written inside the ``with`` block."""
    shuffles = []
    with pytest.MonkeyPatch.context() as patch:
        for method in ("parquet", "save", "saveAsTable"):

            def write_spy(
                writer, *args, original_write=getattr(DataFrameWriter, method), **kwargs
            ):
                shuffles.extend(get_exchange_columns(writer._df))
                original_write(writer, *args, **kwargs)

            patch.setattr(DataFrameWriter, method, write_spy)
        yield shuffles


def test_derived_tables_shuffle_encounters_at_most_twice(
    spark, clinic, without_broadcasts
):
    data, model = clinic
    with shuffles_of_writes() as shuffles:
        queries.build_derived_tables(spark, data.folder, model.folder)
    assert sum(bool({"encounterclass", "payer"} & columns) for columns in shuffles) <= 2
    visit_detail_df = TableStore(spark, model.folder)["visit_detail"]
    assert_matches_sql(
        visit_detail_df, data.folder, "cdm_visit_detail", "visit_detail_id"
    )


def test_encounter_tables_match_reference_with_skewed_patient_keys(
    spark, tmp_path, without_broadcasts
):
    rows = [
        encounter(i, i % (N_PATIENTS + 5) if i % 4 else 5) for i in range(N_ENCOUNTERS)
    ]
    conflicting_rows = [
        encounter(0, 1),
        encounter(4, 7),
        encounter(7, 5),
        encounter(8, 7) | {"payer": "earliest"},
    ]
    data = Dataset(spark, write_clinic(tmp_path, rows + conflicting_rows))
    key_maps = {
        key_map.table: key_map.number(data[key_map.source_table])
        for key_map in KEY_MAPS
    }
    encounters = visits.build_keyed_encounters(data, key_maps)
    assert set(to_sorted_rows(encounters.hot, "patient")) == {("extra5",)}
    assert set(to_sorted_rows(encounters.hot, "encounter", VISITS.key)) < set(
        to_sorted_rows(key_maps[VISITS.table])
    )
    assert_matches_sql(
        visits.build_visit_detail(encounters, key_maps),
        data.folder,
        "cdm_visit_detail",
        "visit_detail_id",
    )
    for query_name, df, id_column in (
        ("visit_rollup", visits.build_keyed_visits(encounters), None),
        ("cdm_payer_plan_period", visits.build_payer_plan_periods(encounters), None),
        ("cdm_cost", costs.build_cost(data, encounters, key_maps), "cost_id"),
    ):
        assert_matches_sql(df.drop(PERSONS.key), data.folder, query_name, id_column)
        assert set(to_sorted_rows(df, "patient", PERSONS.key)) <= set(
            to_sorted_rows(key_maps[PERSONS.table])
        )


def test_subset_model_does_not_shuffle_events_when_visits_exceed_broadcast_threshold(
    spark, clinic, tmp_path
):
    data, model = clinic
    with spark_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}
    ), shuffles_of_writes() as shuffles:
        subset_model(
            spark, model.folder, tmp_path / "cut", DEFAULT_STUDY, Vocabulary(data)
        )
    assert shuffles and not any("measurement_id" in columns for columns in shuffles)
    subset = TableStore(spark, tmp_path / "cut")
    is_member = "patient LIKE 'extra%'"
    assert (
        to_sorted_rows(subset["measurement"].filter(is_member))
        == to_sorted_rows(model["measurement"].filter(is_member))
        != []
    )


@pytest.mark.parametrize(
    ("threshold", "is_broadcast"), [("32k", False), ("100k", False), ("1m", True)]
)
def test_visit_map_is_broadcast_only_if_one_copy_per_event_table_fits_threshold(
    spark, clinic, threshold, is_broadcast
):
    df = spark.range(100_000).selectExpr("md5(string(id)) AS encounter")
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        joined_df = VISITS.attach(df, {VISITS.table: VISITS.open(clinic[1])}, "left")
        assert (
            bool(get_exchange_columns(joined_df, "BroadcastExchange")) == is_broadcast
        )
        assert joined_df.dropna().count() == N_ENCOUNTERS


@pytest.mark.parametrize("buckets", [None, BucketSpec("id", 2)])
def test_random_ids_compress_to_under_two_thirds_of_raw_size(spark, buckets):
    store = TableStore(spark)
    with store.transaction() as txn:
        txn.append(
            "ids",
            spark.range(50_000).selectExpr("md5(string(id)) AS id"),
            buckets=buckets,
        )
    assert max_input_bytes(store["ids"]) < 50_000 * 32 * 2 / 3


def test_integrity_report_prunes_checked_columns_from_later_shuffles(
    clinic, without_broadcasts
):
    data, model = clinic
    report_df = integrity_report(model, Vocabulary(data))
    event_shuffles = [
        columns
        for columns in get_exchange_columns(report_df)
        if {PERSONS.key, VISITS.key} <= columns
    ]
    assert event_shuffles and not any(
        {"domain_id", "period_end"} & columns for columns in event_shuffles
    )
    assert_matches_sql(report_df, data.folder, "model_integrity_report")


def test_characterize_does_not_shuffle_events_with_source_patient_id(
    clinic, without_broadcasts
):
    data, model = clinic
    cohort_df = (
        model[PERSONS.table]
        .filter("patient LIKE 'extra%'")
        .selectExpr("patient", "DATE '2020-02-01' index_date")
    )
    with shuffles_of_writes() as shuffles:
        prevalence_df = characterize(model, Vocabulary(data), cohort_df)
    assert not any(
        {"patient", "concept_id"} <= columns
        for columns in shuffles + get_exchange_columns(prevalence_df)
    )
    assert set(to_sorted_rows(prevalence_df, "time_window", "n_persons", "share")) == {
        ("first_year", N_PATIENTS, 1.0)
    }


def test_keyed_events_are_partitioned_by_patient(spark, clinic, without_broadcasts):
    data, model = clinic
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        keyed_df = events.with_surrogate_keys(
            *events.map_events(["measurement"], data, Vocabulary(data)), model
        )
    patient_files = to_sorted_rows(
        keyed_df.select("patient", "_metadata.file_name").distinct()
    )
    assert (
        len(patient_files) == len(dict(patient_files)) >= N_PATIENTS
        and len(keyed_df.inputFiles()) > 1
    )


def test_duplicate_ids_get_surrogate_keys_in_one_shuffle(spark):
    keys_df = VISITS.number(
        spark.range(20_000).selectExpr(
            "if(id < 19900, md5(string(id % 19000)), NULL) AS id"
        )
    )
    assert collect_row_metrics(keys_df)["shuffled"] < 22_000
    sorted_ids = sorted(
        map(text_id, range(19_000)), key=lambda source_id: text_id(f"0:{source_id}")
    )
    assert dict(to_sorted_rows(keys_df)) == {
        source_id: key for key, source_id in enumerate(sorted_ids, 1)
    }
