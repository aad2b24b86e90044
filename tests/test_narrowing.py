"""Key lookups on a large table return exactly the matching rows, at a cost that scales with the requested keys."""

import pytest
from pyspark.sql import functions as F

from cohortloom import PreconditionError, TableStore
from cohortloom.operators.frames import create_small_df
from cohortloom.operators.membership import BloomFilter, KeySet, covering_ranges
from cohortloom.runtime.scratch import materialize
from cohortloom.selection.sampling import restrict_to_patients
from tests.support import (
    assert_rows_equal,
    to_sorted_rows,
    spark_settings,
    collect_row_metrics,
)


def make_keyed_df(spark, step: int, value: str, stop: int = 500_000):
    return (
        spark.range(0, stop, step)
        .selectExpr("md5(string(id)) AS key")
        .withColumn("value", F.lit(value))
    )


@pytest.fixture(scope="module")
def changed_store(spark):
    """Store with 500,000 keys, where every tenth is updated and every thousandth is then updated again."""
    store = TableStore(spark)
    for step, value in ((1, "old"), (10, "new"), (1000, "newer")):
        with store.transaction() as txn:
            txn.upsert("values", make_keyed_df(spark, step, value), "key")
    return store


@pytest.mark.parametrize(("threshold", "most_shuffled"), [("20k", 150), ("-1", 500)])
def test_small_lookup_after_upserts_reads_and_shuffles_few_rows(
    spark, changed_store, threshold, most_shuffled
):
    keys_df = materialize(
        make_keyed_df(spark, 25, "", stop=1250).select("key").coalesce(1)
    )
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        result_df = changed_store.rows_for("values", keys_df)
        metrics = collect_row_metrics(result_df)
        assert_rows_equal(
            result_df.groupBy("value").count(), [("old", 25), ("new", 23), ("newer", 2)]
        )
    assert metrics["shuffled"] <= most_shuffled and metrics["read"] < 150_000


def test_lookup_without_broadcast_shuffles_few_unmatched_rows(
    spark, changed_store, without_broadcasts
):
    keys_df = materialize(make_keyed_df(spark, 99, "").select("key"))
    result_df = changed_store.rows_for("values", keys_df)
    assert collect_row_metrics(result_df)["shuffled"] < 5 * keys_df.count()
    assert to_sorted_rows(result_df) == to_sorted_rows(
        changed_store["values"].join(keys_df, "key")
    )


def test_clustered_key_lookup_reads_few_extra_rows(spark, without_broadcasts):
    store = TableStore(spark)
    for step in (1, 10):
        with store.transaction() as txn:
            txn.upsert(
                "values",
                spark.range(0, 300_000, step).withColumn("step", F.lit(step)),
                "id",
            )
    lookup_keys = [*range(7_000, 9_000), 123_457, *range(290_000, 296_000, 3)]
    keys_df = materialize(
        create_small_df(spark, zip([*lookup_keys, None, 10**6]), "id bigint")
    )
    result_df = store.rows_for("values", keys_df)
    assert collect_row_metrics(result_df)["read"] - keys_df.count() < 20_000
    assert_rows_equal(result_df, [(key, 1 if key % 10 else 10) for key in lookup_keys])


@pytest.mark.parametrize(
    "chosen",
    ["key LIKE 'a0%'", "key LIKE '%0000'"],
    ids=["neighbours", "few_but_repeated"],
)
def test_lookup_with_duplicate_string_keys_skips_pages(
    spark, changed_store, without_broadcasts, chosen
):
    expected_df = materialize(changed_store["values"].filter(chosen))
    result_df = changed_store.rows_for(
        "values", expected_df.selectExpr("explode(array_repeat(key, 100)) AS key")
    )
    assert collect_row_metrics(result_df)["read"] < 75_000
    assert to_sorted_rows(result_df) == to_sorted_rows(expected_df)


def test_ranges_split_at_widest_gaps_and_cover_all_values(spark):
    def get_ranges(values: list, max_ranges: int) -> list[tuple]:
        return covering_ranges(
            create_small_df(spark, zip(values), "id bigint"), max_ranges
        )

    assert get_ranges([-9, -8, 0, 1, 1, 3, None, 50], 3) == [(-9, -8), (0, 3), (50, 50)]
    assert get_ranges([-(2**63), -1, 1, 2**63 - 1], 5) == [
        (-(2**63), -(2**63)),
        (-1, 1),
        (2**63 - 1, 2**63 - 1),
    ]
    assert get_ranges([4, 4], 2) == [(4, 4)] and get_ranges([None], 2) == []


def test_partial_key_lookup_returns_current_rows_and_non_key_lookup_raises(spark):
    store = TableStore(spark)
    initial_rows = [("a", 1, "old"), ("a", 1, "old"), ("a", 2, "old"), ("b", 1, "old")]
    for rows in (initial_rows, [("a", 1, "new"), ("c", 1, "new")]):
        with store.transaction() as txn:
            txn.upsert(
                "eras",
                create_small_df(spark, rows, "patient string, drug int, value string"),
                "patient",
                "drug",
            )
    keys_df = create_small_df(
        spark, zip(["a", "a", "c", "unknown", None]), "patient string"
    )
    assert_rows_equal(
        store.rows_for("eras", keys_df),
        [("a", 1, "new"), ("a", 2, "old"), ("c", 1, "new")],
    )
    assert store.rows_for("eras", keys_df.limit(0)).isEmpty()
    with pytest.raises(PreconditionError, match="by its key"):
        store.rows_for("eras", keys_df.toDF("value"))


def test_patient_sample_without_broadcast_shuffles_few_unmatched_rows(
    spark, without_broadcasts
):
    patient_expr = "CASE id % 30 WHEN 0 THEN 'p0' WHEN 1 THEN NULL ELSE concat('p', id % 50021) END AS patient"
    records_df = materialize(
        spark.range(300_000).selectExpr("id AS code", patient_expr)
    )
    sample_df = materialize(
        spark.range(0, 50_021, 20).selectExpr("concat('p', id) AS patient")
    )
    filtered_df = restrict_to_patients("conditions", records_df, sample_df)
    expected = to_sorted_rows(
        records_df.join(sample_df, "patient", "left_semi"), "code", "patient"
    )
    assert (
        collect_row_metrics(filtered_df)["shuffled"]
        < 1.1 * len(expected) + sample_df.count()
    )
    assert to_sorted_rows(filtered_df) == expected


def test_undersized_bloom_filter_has_bounded_false_positives_and_no_false_negatives(
    spark,
):
    keys_df = spark.range(0, 40_000, 4).selectExpr("int(id) AS id")
    df = spark.range(40_000)
    for max_bytes, max_rows in ((2**20, 10_300), (4000, 25_000)):
        filtered_df = df.filter(BloomFilter(keys_df, max_bytes).might_contain("id"))
        assert (
            filtered_df.filter("id % 4 = 0").count() == 10_000
            and filtered_df.count() < max_rows
        )


def test_empty_key_set_returns_no_rows(spark, without_broadcasts):
    empty_keys = KeySet(spark.range(0))
    assert (
        empty_keys.restrict(spark.range(9)).isEmpty()
        and empty_keys.skip_to(spark.range(9)).isEmpty()
    )
