"""Skew-safe joins match a plain join under every join strategy and spread hot keys across tasks."""

import pytest
from pyspark.sql import functions as F

from cohortloom.model.events import detect_event_skew, with_surrogate_keys
from cohortloom.operators.frames import create_small_df
from cohortloom.operators.joins import SkewProfile, skew_safe_join
from cohortloom.runtime.scratch import materialize
from cohortloom.runtime.sizes import fits_broadcast, max_input_bytes
from tests.support import get_physical_plan, to_sorted_rows, spark_settings

N_ROWS = 60_000
NO_AQE_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}
# AQE thresholds for splitting and coalescing partitions, scaled down for these small tables.
SKEW_SPLIT_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.fixture(scope="module")
def events(spark):
    """Skewed events: a third are duplicates of one row, a sixth have a null key, and some keys are unmatched."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 'k1' WHEN id % 6 = 1 THEN NULL ELSE concat('k', id % 5003) END AS key"
    return materialize(
        spark.range(N_ROWS, numPartitions=1).selectExpr(
            key_expr, "if(id % 3 = 0, 0, id) AS payload"
        )
    )


@pytest.fixture(scope="module")
def labels(spark):
    """Lookup table in which some keys, including the hot key, have two rows."""
    return materialize(
        spark.range(4100).selectExpr(
            "concat('k', id % 4000) AS key", "md5(string(id)) AS label"
        )
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(events, labels, how, without_broadcasts):
    joined_df = skew_safe_join(events, labels, "key", how)
    assert "_salt" in get_physical_plan(joined_df)
    assert to_sorted_rows(joined_df) == to_sorted_rows(events.join(labels, "key", how))


def test_duplicate_rows_are_spread_across_tasks(
    spark, events, labels, without_broadcasts
):
    def get_max_partition_rows(df):
        return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]

    with spark_settings(spark, NO_AQE_CONF):
        assert len(SkewProfile(events, "key").hot("key")) == 2
        assert (
            get_max_partition_rows(events.join(labels, "key", "left")) >= 2 * N_ROWS / 3
        )
        assert (
            get_max_partition_rows(skew_safe_join(events, labels, "key", "left"))
            < N_ROWS / 3
        )


def test_table_is_broadcast_only_if_measured_size_fits(spark, events, labels):
    input_bytes = max_input_bytes(labels)
    with spark_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": str(input_bytes // 2)}
    ):
        assert fits_broadcast(labels)
        assert "BroadcastHashJoin" in get_physical_plan(
            skew_safe_join(events, labels, "key")
        )
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        assert not fits_broadcast(labels)
        assert "Broadcast" not in get_physical_plan(
            skew_safe_join(events, labels, "key")
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_small_batch_join_does_not_shuffle_large_table(spark, labels, how):
    batch_df = create_small_df(
        spark, [("k1",), ("k1",), ("k3999",), ("unknown",), (None,)], "key string"
    )
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        joined_df = skew_safe_join(batch_df, labels, "key", how)
        assert "hashpartitioning" not in get_physical_plan(joined_df)
        assert to_sorted_rows(joined_df) == to_sorted_rows(
            batch_df.join(labels, "key", how)
        )


def test_join_keys_of_different_integer_types_match(spark, without_broadcasts):
    int_keys_df = materialize(spark.range(1000).selectExpr("int(id % 2) AS id"))
    assert skew_safe_join(int_keys_df, spark.range(2), "id").count() == 1000


def test_salting_is_deterministic_when_task_retry_reorders_rows(
    spark, events, labels, without_broadcasts
):
    def get_partition_assignments(seed):
        reordered_df = events.repartition(1).sortWithinPartitions(
            F.xxhash64(F.lit(seed), "key", "payload")
        )
        return to_sorted_rows(
            skew_safe_join(reordered_df, labels, "key", "left").withColumn(
                "task", F.spark_partition_id()
            )
        )

    with spark_settings(spark, NO_AQE_CONF):
        assert get_partition_assignments(1) == get_partition_assignments(2)


def test_join_handles_empty_inputs(events, labels, without_broadcasts):
    assert skew_safe_join(events.filter("payload < 0"), labels, "key").isEmpty()
    assert (
        skew_safe_join(events, labels.filter("label = ''"), "key", "left").count()
        == N_ROWS
    )


def test_exploded_small_input_is_measured_before_broadcast(spark, labels):
    exploded_df = labels.select("key", F.explode(F.sequence(F.lit(1), F.lit(100))))
    with spark_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": str(max_input_bytes(labels))}
    ):
        assert fits_broadcast(labels) and not fits_broadcast(exploded_df)


def test_later_joins_reuse_cached_sample_and_size(spark, events, labels):
    sc = spark.sparkContext
    skew_profile = SkewProfile(events, "key", "payload")
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        skew_safe_join(events, labels, "key", skew_like=skew_profile)
        sc.setJobGroup("second lookup", "")
        assert "_salt" in get_physical_plan(
            skew_safe_join(events, labels, "key", "left", skew_like=skew_profile)
        )
        assert len(skew_profile.hot("payload")) == 1
        assert not sc.statusTracker().getJobIdsForGroup("second lookup")


def test_distinct_rows_are_salted_without_sorting(
    spark, events, labels, without_broadcasts
):
    def check_join_and_get_plan(df):
        skew_profile = SkewProfile(df, "key", told_apart_by=["payload"])
        joined_df = skew_safe_join(
            df.repartition(3), labels, "key", "left", skew_like=skew_profile
        )
        assert to_sorted_rows(joined_df) == to_sorted_rows(
            df.join(labels, "key", "left")
        )
        return get_physical_plan(joined_df)

    assert "monotonically_increasing_id" in check_join_and_get_plan(events)
    plan = check_join_and_get_plan(events.filter("payload > 0"))
    assert "_salt" in plan and "monotonically_increasing_id" not in plan


def test_hot_patient_and_null_encounter_skew_is_handled_without_sampling(
    spark, without_broadcasts
):
    key_exprs = (
        "if(id % 2 = 0, 0, id % 5003) AS patient",
        "if(id % 3 = 0, id % 7001, NULL) AS encounter",
    )
    payload_exprs = ("'measurement' AS table_name", "md5(string(id)) AS code")
    staged_df = spark.range(N_ROWS, numPartitions=16).selectExpr(
        *key_exprs, *payload_exprs
    )
    key_maps = {
        "person_map": materialize(
            spark.range(5003).selectExpr("id AS patient", "id + 1 AS person_id")
        ),
        "visit_map": materialize(
            spark.range(7001).selectExpr(
                "id AS encounter", "id + 1 AS visit_occurrence_id"
            )
        ),
    }
    fail_on_read_df = staged_df.filter(F.isnull(F.raise_error("A sample was taken.")))
    with spark_settings(spark, SKEW_SPLIT_CONF):
        skew_profile = detect_event_skew(fail_on_read_df, "patient", "encounter")
        with_person_df = materialize(
            skew_safe_join(
                staged_df, key_maps["person_map"], "patient", skew_like=skew_profile
            )
        )
        keyed_df = with_surrogate_keys(staged_df, skew_profile, key_maps)
    assert (
        keyed_df.filter(
            "person_id = patient + 1 AND visit_occurrence_id <=> encounter + 1"
        ).count()
        == N_ROWS
    )
    for written_df in (with_person_df, keyed_df):
        assert (
            written_df.groupBy("_metadata.file_name")
            .count()
            .agg(F.max("count"))
            .first()[0]
            < N_ROWS / 8
        )


@pytest.mark.parametrize(
    ("settings", "is_grouped"),
    [
        ({"spark.sql.adaptive.enabled": "false"}, False),
        ({"spark.sql.adaptive.skewJoin.enabled": "false"}, False),
        ({"spark.sql.shuffle.partitions": "2001"}, False),
        ({}, True),
    ],
)
def test_hot_keys_are_salted_when_aqe_skew_join_does_not_apply(
    spark, events, labels, settings, is_grouped, without_broadcasts
):
    lookup_df = labels.groupBy("key").count() if is_grouped else labels
    with spark_settings(spark, settings):
        assert "_salt" in get_physical_plan(
            skew_safe_join(
                events,
                lookup_df,
                "key",
                skew_like=SkewProfile(events, "key", adaptive=True),
            )
        )


def test_more_shuffle_partitions_yield_more_hot_keys(spark, events):
    with spark_settings(spark, {"spark.sql.shuffle.partitions": "20000"}):
        assert (
            len(SkewProfile(events, "key").hot("key"))
            == events.select("key").distinct().count()
        )
