"""Tests for the storage layout of models and for jobs that read a stored model. All records are synthetic."""

import re
import shutil
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from cohortloom import Dataset, PreconditionError, Study, TableStore, Vocabulary
from cohortloom.model import build, events, tallies
from cohortloom.model.keys import KEY_MAPS, PERSONS, open_key_maps
from cohortloom.model.summary import count_records_per_concept
from cohortloom.plans import analyse, cutting, incremental, upgrade
from cohortloom.runtime import filesystem
from cohortloom.runtime.scratch import materialize
from cohortloom.sources.adhoc import run_sql
from cohortloom.sources.vocabulary_files import VocabularyFiles
from cohortloom.study import DEFAULT_STUDY
from tests.clinic import CRP, ESR, RA
from tests.support import (
    assert_consecutive,
    assert_rows_equal,
    get_physical_plan,
    to_sorted_rows,
    spark_settings,
    collect_row_metrics,
)

N_RESULTS = 240_000


def make_skewed_clinic(
    dataset: Dataset, first_id: int = 0, n_results: int = N_RESULTS
) -> dict:
    """Build staging tables for 1,000 patients. A third of observations belong to one patient; half lack an encounter."""
    ids_df = dataset.spark.range(first_id, first_id + 1000).selectExpr(
        "concat('p', id) AS id", "concat('p', id) AS patient"
    )
    observations_df = dataset.spark.range(n_results).selectExpr(
        "CAST(date_add(DATE '2010-01-01', int(pmod(hash(id), 5400))) AS timestamp_ntz) AS obs_time",
        f"concat('p', {first_id} + if(id % 3 = 0, 0, id % 1009)) AS patient",
        f"if(id % 2 = 0, NULL, concat('p', {first_id} + id % 1013)) AS encounter",
        f"if(id % 7 < 3, '{CRP}', if(id % 7 < 5, '{ESR}', string(id % 11))) AS code",
    )
    generated = {
        "patients": ids_df.select("id"),
        "encounters": ids_df,
        "observations": observations_df,
    }
    staging = {table: df.limit(0) for table, df in dataset.staging.items()}
    return staging | {
        table: materialize(staging[table].unionByName(df, True))
        for table, df in generated.items()
    }


@pytest.fixture(scope="module")
def appended(spark, plain_clinic):
    """Run a large append with auto-broadcast disabled; return the store, physical plans and scratch row counts."""
    dataset = Dataset(spark, plain_clinic)
    store = TableStore(spark)
    plans = []
    scratch_row_counts = []
    initial_batch = make_skewed_clinic(dataset, n_results=30_000)
    new_batch = make_skewed_clinic(dataset, first_id=500)
    build.build_core(store, initial_batch, Vocabulary(dataset))
    with store.transaction() as txn:
        tallies.rebuild_concept_counts(txn, initial_batch, Vocabulary(dataset))
    with spark_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), pytest.MonkeyPatch.context() as patch:
        for method in ("parquet", "save", "saveAsTable"):

            def spy_write(
                writer,
                target,
                *args,
                method=method,
                write=getattr(DataFrameWriter, method),
                **options,
            ):
                plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
                write(writer, target, *args, **options)
                if method == "parquet":
                    scratch_row_counts.append(
                        spark.read.schema(writer._df.schema).parquet(target).count()
                    )

            patch.setattr(DataFrameWriter, method, spy_write)
        with store.transaction() as txn:
            build.append_records(txn, new_batch, Vocabulary(dataset))
    return store, plans, scratch_row_counts


def test_large_append_does_not_shuffle_key_maps(spark, appended):
    plans = [
        re.sub(r".*(Project|Filter|Sort) [\[(a-z].*\n", "", plan)
        for plan in appended[1]
    ]
    scan_parents = [
        node
        for plan in plans
        for node in re.findall(r"(.*)\n.*FileScan.*Bucketed: true", plan)
    ]
    assert len(scan_parents) > 8 and not any(
        "Exchange hashpartitioning" in node for node in scan_parents
    )
    assert not any(
        re.search("FileScan.*(cohortloom_.*Bucketed: false|_map.parquet/[^{])", plan)
        for plan in plans
    )
    assert not spark.catalog.listTables()


def test_events_are_written_once_without_skew_and_with_dense_ids(appended):
    store, _, scratch_row_counts = appended
    assert sum(scratch_row_counts) < N_RESULTS / 20
    assert_consecutive(store["measurement"].toArrow()["measurement_id"].to_pylist())
    footers = [
        pq.read_metadata(path.removeprefix("file://"))
        for path in store["measurement"].inputFiles()
    ]
    assert max(footer.num_rows for footer in footers) < N_RESULTS / 3
    appended_df = store.spark.read.parquet(store.paths("measurement")[-1])
    for key_map in KEY_MAPS:
        joined_df = appended_df.join(
            store[key_map.table].toDF(key_map.text_id, "key"), key_map.text_id, "left"
        )
        assert joined_df.filter(f"NOT key <=> {key_map.key}").isEmpty()


def test_ids_are_deterministic_across_shuffle_loss_and_row_order(
    spark, plain_clinic, appended, without_broadcasts
):
    dataset = Dataset(spark, plain_clinic)
    observations_df = make_skewed_clinic(dataset, n_results=5000)["observations"]

    def build_measurements(df):
        mapped = events.map_events(
            ["measurement"], {"observations": df}, Vocabulary(dataset)
        )
        return events.build_event_table(
            "measurement",
            events.assign_ids_in_person_join(*mapped, open_key_maps(appended[0])),
        )

    measurements_df = build_measurements(observations_df)
    expected = to_sorted_rows(measurements_df)
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert (
        to_sorted_rows(measurements_df)
        == expected
        == to_sorted_rows(
            build_measurements(materialize(observations_df.repartition(3)))
        )
    )
    assert_consecutive(row[0] for row in expected)


def test_key_map_is_rebucketed_as_it_grows_from_empty(
    spark, tmp_path, without_broadcasts
):
    store = TableStore(spark, tmp_path / "site's model")
    n_folders = []
    for n_ids, n_partitions in ((0, "2"), (10, "2"), (10, "2"), (30, "5")):
        with spark_settings(
            spark, {"spark.sql.shuffle.partitions": n_partitions}
        ), store.transaction() as txn:
            build.extend_key_maps(
                txn,
                {"patients": spark.range(n_ids).selectExpr("string(id) AS id")},
                [PERSONS],
            )
        n_folders.append(len(store.paths(PERSONS.table)))
    assert n_folders == [1, 2, 2, 1]
    assert sorted(
        row.person_id for row in PERSONS.open(TableStore(spark, store.folder)).collect()
    ) == [*range(1, 31)]


def test_extend_key_maps_handles_glob_characters_in_path(
    spark, tmp_path, without_broadcasts
):
    def extend_person_map(folder: str, n_ids: int) -> TableStore:
        store = TableStore(spark, tmp_path / folder)
        with store.transaction() as txn:
            build.extend_key_maps(
                txn,
                {"patients": spark.range(n_ids).selectExpr("string(id) AS id")},
                [PERSONS],
            )
        return store

    initial_keys = set(PERSONS.open(extend_person_map("model", 10)).collect())
    assert (
        set(PERSONS.open(extend_person_map("model {new}", 10)).collect())
        == initial_keys
    )
    shutil.copytree(tmp_path / "model", tmp_path / "model [copy]")
    extend_person_map("model [copy]", 20)
    copied_store = extend_person_map("model [copy]", 30)
    keys = PERSONS.open(copied_store).collect()
    assert initial_keys < set(keys) and sorted(row.person_id for row in keys) == [
        *range(1, 31)
    ]
    assert len(copied_store.paths(PERSONS.table)) == 2


@pytest.mark.parametrize(
    "column", ["measurement_source_value", "measurement_concept_id"]
)
def test_query_by_code_and_year_skips_most_rows(spark, appended, column):
    store = appended[0]
    query = f"SELECT * FROM measurement WHERE {column} = ? AND measurement_date BETWEEN ? AND ?"
    crp_df = store["measurement"].filter(F.col("measurement_source_value") == CRP)
    result_df = run_sql(
        spark,
        store,
        query,
        [crp_df.first()[column], date(2020, 1, 1), date(2020, 12, 31)],
    )
    assert collect_row_metrics(result_df)["read"] < store.row_count("measurement") / 5
    assert (
        result_df.count() == crp_df.filter("year(measurement_date) = 2020").count() > 0
    )


def test_append_keeps_concept_counts_exact(appended):
    store = appended[0]
    expected_df = (
        store["measurement"]
        .groupBy("measurement_concept_id")
        .agg(F.count("*"), F.count_distinct("person_id"))
    )
    assert to_sorted_rows(
        store[tallies.CONCEPT_COUNTS].drop("table_name")
    ) == to_sorted_rows(expected_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_with_bucketed_key_map_matches_plain_join(
    spark, appended, how, without_broadcasts
):
    patient_expr = "CASE id % 4 WHEN 0 THEN 'p7' WHEN 1 THEN if(id % 8 = 1, NULL, 'none') ELSE concat('p', id) END AS patient"
    skewed_df = materialize(
        spark.range(4000).selectExpr(patient_expr, "id % 5 AS payload")
    )
    joined_df = PERSONS.attach(skewed_df, open_key_maps(appended[0]), how)
    assert "_route" in get_physical_plan(joined_df)
    assert to_sorted_rows(joined_df) == to_sorted_rows(
        skewed_df.join(appended[0][PERSONS.table], "patient", how)
    )


def test_delivery_counts_are_idempotent_order_independent_and_atomic(
    spark, plain_clinic, monkeypatch
):
    dataset = Dataset(spark, plain_clinic)
    store = TableStore(spark)
    staging = make_skewed_clinic(dataset, n_results=3000)
    vocabulary = Vocabulary(dataset)

    def load_batch(year_parity: int) -> None:
        batch = staging | {
            "observations": staging["observations"].filter(
                F.year("obs_time") % 2 == year_parity
            )
        }
        incremental.add_delivery_counts(str(year_parity), batch, vocabulary, store)

    load_batch(1)
    initial_counts = to_sorted_rows(store[tallies.CONCEPT_COUNTS])
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(filesystem, "publish_bytes", None)
        load_batch(0)
    assert (
        to_sorted_rows(TableStore(spark, store.folder)[tallies.CONCEPT_COUNTS])
        == initial_counts
    )
    for year_parity in (0, 1, 0):
        load_batch(year_parity)
    assert to_sorted_rows(store[tallies.CONCEPT_COUNTS]) == to_sorted_rows(
        count_records_per_concept(staging, vocabulary)
    )


@pytest.fixture(scope="module")
def odd_model(spark, odd_clinic):
    dataset = Dataset(spark, odd_clinic)
    store = TableStore(spark)
    build.build_core(store, dataset, Vocabulary(dataset), DEFAULT_STUDY.as_of)
    return dataset, store


def test_model_subset_is_self_contained_and_gives_same_results(
    spark, odd_model, tmp_path
):
    dataset, model = odd_model
    with pytest.raises(PreconditionError, match="no standard concept"):
        cutting.subset_model(
            spark, model.folder, tmp_path / "cut", Study("unknown"), Vocabulary(dataset)
        )
    assert not (tmp_path / "cut").exists()
    cutting.subset_model(
        spark, model.folder, tmp_path / "cut", DEFAULT_STUDY, Vocabulary(dataset)
    )
    subset = TableStore(spark, tmp_path / "cut")
    person_ids, visit_ids = (
        {key for (key,) in to_sorted_rows(subset[key_map.table], key_map.key)}
        for key_map in KEY_MAPS
    )
    assert len(person_ids) == subset.row_count("person") < model.row_count("person")
    assert visit_ids == {
        row.visit_occurrence_id for row in subset["visit_occurrence"].collect()
    }
    for table in build.CORE_TABLES:
        cohort_rows = [
            row.asDict()
            for row in model[table].collect()
            if row.person_id in person_ids
        ]
        expected = (
            [
                None if n == "visit_occurrence_id" and v not in visit_ids else v
                for n, v in r.items()
            ]
            for r in cohort_rows
        )
        assert_rows_equal(subset[table], expected)

    full_results = analyse.run_analyses(
        spark,
        model.folder,
        tmp_path / "whole",
        DEFAULT_STUDY,
        vocabulary=Vocabulary(dataset),
    )
    subset_results = analyse.run_analyses(
        spark, subset.folder, tmp_path / "alone", DEFAULT_STUDY
    )
    assert all(
        to_sorted_rows(subset_results[name]) == to_sorted_rows(full_results[name]) != []
        for name in analyse.RESULTS
    )
    with pytest.raises(PreconditionError, match="gaps"), subset.transaction() as txn:
        build.append_records(txn, dataset, Vocabulary(dataset))


def test_upgrade_remaps_concepts_preserves_ids_and_is_idempotent(spark, odd_model):
    dataset, model = odd_model
    release = VocabularyFiles(dataset["vocab_lines"])
    upgraded = TableStore(spark)
    upgraded_twice = TableStore(spark)
    upgrade.upgrade_model(model, release, upgraded)
    concept_cols = ("condition_concept_id", "condition_source_concept_id")
    for store, expected_ids in (
        (model, {(10, 10), (16, 16)}),
        (TableStore(spark, upgraded.folder), {(17, 17)}),
    ):
        conditions_df = store["condition_occurrence"]
        assert (
            set(
                to_sorted_rows(
                    conditions_df.filter(F.col("condition_source_value") == RA),
                    *concept_cols,
                )
            )
            == expected_ids
        )
        assert to_sorted_rows(conditions_df.drop(*concept_cols)) == to_sorted_rows(
            model["condition_occurrence"].drop(*concept_cols)
        )
    assert (
        upgrade.upgrade_model(upgraded, release, upgraded_twice)
        .filter("old_concept_id != new_concept_id")
        .isEmpty()
    )
    assert all(
        to_sorted_rows(upgraded_twice[table]) == to_sorted_rows(upgraded[table])
        for table in upgrade.REMAPPED_TABLES
    )
