"""Compare DataFrame operators with brute-force reference implementations on seeded random data."""

import hashlib
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortloom.operators.frames import first_per_key, create_small_df, summarize_each
from cohortloom.operators.graph import nearest_targets, shortest_paths
from cohortloom.operators.intervals import merge_spans
from cohortloom.operators.itemsets import frequent_pairs_and_triples
from cohortloom.operators.quantiles import exact_quantiles
from cohortloom.operators.ranking import hash_rank, number_rows, repeat_rows
from cohortloom.operators.regression import fit_logistic
from cohortloom.operators.runs import run_pieces
from cohortloom.operators.survival import kaplan_meier
from cohortloom.runtime.scratch import materialize
from tests.support import (
    assert_consecutive,
    assert_rows_equal,
    to_sorted_rows,
    spark_settings,
)


@pytest.fixture
def rng():
    return random.Random(7)


def test_first_per_key_sorts_nulls_last_and_returns_entire_row(spark):
    rows = [
        ("a", None, "x"),
        ("a", 2, None),
        ("a", 2, "z"),
        ("b", None, "y"),
        (None, 1, None),
    ]
    result_df = first_per_key(
        create_small_df(spark, rows, "key string, rank int, note string"),
        ["key"],
        ["rank", "note"],
    )
    assert_rows_equal(result_df, [("a", 2, "z"), ("b", None, "y"), (None, 1, None)])


def test_summarize_each_includes_empty_dataframes(spark):
    dfs = {"some": spark.range(3), "none": spark.range(0)}
    assert_rows_equal(
        summarize_each(dfs, "name", F.max("id")), [("some", 3, 2), ("none", 0, None)]
    )


@pytest.mark.parametrize("partitions", ["1", "700"])
def test_hash_rank_follows_md5_order_regardless_of_partitioning(spark, rng, partitions):
    rows = [(rng.choice(["a", "b", None]), f"é{number}") for number in range(2000)]
    ranks = Counter()
    expected = []
    for group, key in sorted(
        rows, key=lambda row: hashlib.md5(f"5:{row[1]}".encode()).hexdigest()
    ):
        ranks[group] += 1
        expected.append((group, key, ranks[group]))
    with spark_settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        df = create_small_df(spark, rows, "stratum string, key string")
        assert_rows_equal(
            hash_rank(df, "key", "rank", seed=5, group=["stratum"]), expected
        )


def test_number_rows_is_consecutive_with_duplicates_and_stable_across_reads(spark):
    numbered_df = number_rows(
        spark.range(5000, numPartitions=7).selectExpr("id % 3 AS kind"), "n", after=10
    )
    rows = to_sorted_rows(numbered_df)
    assert_consecutive(n - 10 for n, _ in rows)
    assert Counter(kind for _, kind in rows) == Counter(
        number % 3 for number in range(5000)
    )
    assert to_sorted_rows(numbered_df.repartition(3)) == rows


def test_repeat_rows(spark):
    counts = {"once": 1, "chunk": 10_000, "many": 25_001}
    repeated_df = repeat_rows(
        create_small_df(spark, counts.items(), "name string, n bigint"), "n", "copy"
    )
    assert_rows_equal(
        repeated_df,
        [(name, n, copy + 1) for name, n in counts.items() for copy in range(n)],
    )


def test_repeat_rows_spreads_large_count_across_tasks(spark):
    repeated_df = repeat_rows(
        create_small_df(spark, [(2_000_000,)], "n bigint"), "n", "copy"
    )
    assert (
        repeated_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 500_000
    )


@pytest.mark.parametrize("gap_days", [0, 30])
def test_merge_spans(spark, rng, gap_days):
    starts = [date(2020, 1, 1) + timedelta(rng.randrange(3000)) for _ in range(250)]
    spans = [
        (
            rng.choice(["a", "b", None]),
            start,
            start + timedelta(rng.choice([0, 1, 5, 90])),
        )
        for start in starts
    ]
    spans += spans[:40]
    periods = defaultdict(list)
    for key, start, end in sorted(spans, key=lambda span: span[1]):
        if periods[key] and (start - periods[key][-1][1]).days <= gap_days:
            prev_start, prev_end, count = periods[key].pop()
            periods[key].append((prev_start, max(prev_end, end), count + 1))
        else:
            periods[key].append((start, end, 1))
    expected = [
        (key, *period) for key, key_periods in periods.items() for period in key_periods
    ]

    def merge_rows(rows):
        return merge_spans(
            create_small_df(spark, rows, "key string, start_date date, end_date date"),
            ["key"],
            gap_days,
        )

    assert_rows_equal(merge_rows(spans), expected)
    assert_rows_equal(
        merge_spans(
            merge_rows(spans[::2]).union(merge_rows(spans[1::2])), ["key"], gap_days
        ),
        expected,
    )


def test_runs_continue_across_partition_boundaries(spark, rng):
    rows = [
        (key, tick, rng.choice("xxxxxy")) for key in "ab" for tick in range(300)
    ] + [("c", 5, "x")]
    expected = [
        (key, run_no, value, len(list(run)))
        for key, key_rows in groupby(rows, lambda row: row[0])
        for run_no, (value, run) in enumerate(groupby(key_rows, lambda row: row[2]), 1)
    ]
    df = create_small_df(
        spark, rng.sample(rows, len(rows)), "key string, tick int, value string"
    )
    with spark_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "60"},
    ):
        segments_df = run_pieces(df, "key", ["tick"], "value", F.count("*").alias("n"))
    assert segments_df.count() > len(expected) + 20
    assert_rows_equal(
        segments_df.groupBy("key", "run_no", "value").agg(F.sum("n")), expected
    )


def distances_from(start, edges):
    distances, frontier = {}, {start}
    for hops in range(len(edges) + 1):
        distances |= dict.fromkeys(frontier, hops)
        frontier = {
            target for source, target in edges if source in frontier
        } - distances.keys()
        if not frontier:
            break
    return distances


@pytest.fixture
def tangle(rng):
    """Edges of a random graph with cycles and self-loops, plus a 40-edge chain leading into it."""
    chain = [(node, node - 1) for node in range(30, 70)]
    return sorted(
        {(rng.randrange(30), rng.randrange(30)) for _ in range(45)}
        | {(3, 3), (29, 0), *chain}
    )


def test_shortest_paths(spark, tangle):
    nodes = [node for node in range(72) if node != 7]
    subgraph_edges = [edge for edge in tangle if 7 not in edge]
    expected = [
        (node, target, hops)
        for node in nodes
        for target, hops in distances_from(node, subgraph_edges).items()
    ]
    nodes_df = create_small_df(spark, ([node] for node in nodes), "node bigint")
    assert_rows_equal(
        shortest_paths(
            nodes_df, create_small_df(spark, tangle, "source bigint, target bigint")
        ),
        expected,
    )


def test_shortest_paths_materializes_each_chain_path_once(spark, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr("cohortloom.operators.graph.materialize", materialize_spy)
    edges_df = create_small_df(
        spark,
        [(node, node + 1) for node in range(8)] * 2,
        "source bigint, target bigint",
    )
    expected = [
        (source, target, target - source)
        for source in range(9)
        for target in range(source, 9)
    ]
    assert_rows_equal(shortest_paths(spark.range(9), edges_df), expected)
    assert sum(paths_df.count() for paths_df in materialized_dfs) == len(expected) - 9


def test_nearest_targets(spark, tangle):
    targets = {0, 1, 2}
    edges = [*tangle, (80, 81), (81, 80), (82, 83), (84, 2), (84, 1)]
    expected = []
    for node in set(range(85)) - targets:
        if reachable := [
            (hops, target)
            for target, hops in distances_from(node, edges).items()
            if target in targets
        ]:
            expected.append((node, *reversed(min(reachable))))
    targets_df = create_small_df(spark, ([target] for target in targets), "goal bigint")
    assert_rows_equal(
        nearest_targets(
            create_small_df(spark, edges, "source bigint, target bigint"), targets_df
        ),
        expected,
    )


def test_exact_quantiles(spark, rng):
    groups = {
        "wide": [rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(400)]
        + [0.0],
        "ties": [float(rng.randrange(-2, 3)) for _ in range(100)],
        "close": [1 + rng.random() * 1e-3 for _ in range(50)],
        None: [4.5],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    levels = {"least": 0.0, "low": 0.25, "middle": 0.5, "high": 0.9, "most": 1.0}
    quantiles_df = exact_quantiles(
        create_small_df(spark, rows, "name string, value double"),
        ["name"],
        "value",
        levels,
    )
    assert_rows_equal(
        quantiles_df,
        [
            (name, *np.quantile(values, list(levels.values())))
            for name, values in groups.items()
        ],
    )


def test_weighted_kaplan_meier(spark):
    rows = [
        (1, True, 1.0),
        (1, False, 1.0),
        (2, False, 4.0),
        (3, True, 1.0),
        (3, False, 1.0),
        (4, True, 2.0),
    ]
    subjects_df = create_small_df(spark, rows, "day int, event boolean, weight double")
    curve_df = kaplan_meier(subjects_df, "day", "event", weight="weight").select(
        "day", "n_at_risk", "survival"
    )
    assert_rows_equal(
        curve_df, [(1, 10.0, 0.9), (2, 8.0, 0.9), (3, 4.0, 0.675), (4, 2.0, 0.0)]
    )


@pytest.mark.parametrize("noise", [1.0, 0.0], ids=["overlapping", "separable"])
def test_logistic_fit_has_zero_penalized_gradient(spark, rng, noise):
    points = [(rng.gauss(5, 2), float(rng.random() < 0.3), 1.0) for _ in range(300)]
    rows = [
        (x, flag, constant, int(x - flag + rng.gauss(0, noise) > 6))
        for x, flag, constant in points
    ]
    df = create_small_df(spark, rows, "x double, flag double, constant double, y int")
    fitted = np.array(
        to_sorted_rows(
            df.withColumn("p", fit_logistic(df, ["x", "flag", "constant"], "y"))
        )
    )
    design = fitted[:, :3]
    label = fitted[:, 3]
    prob = fitted[:, 4]
    unsaturated = (prob > 1e-3) & (prob < 1 - 1e-3)
    slopes = np.linalg.lstsq(
        design[unsaturated], np.log(prob[unsaturated] / (1 - prob[unsaturated]))
    )[0][:2]
    assert design.T @ (label - prob) == pytest.approx([*slopes, 0], abs=1e-8)


def test_logistic_fit_handles_single_class_and_empty_input(spark):
    df = create_small_df(spark, [(1.0, 1), (2.0, 1)], "x double, y int")
    assert_rows_equal(df.select(fit_logistic(df, ["x"], "y")), [(1.0,), (1.0,)])
    assert_rows_equal(
        df.select(fit_logistic(df.limit(0), ["x"], "y")), [(0.5,), (0.5,)]
    )


def test_frequent_itemsets_with_baskets_containing_all_items(spark, rng):
    items = [f"{letter}{number}" for letter in "aZé" for number in range(14)]
    baskets = [
        rng.choices(items, range(len(items)), k=rng.randrange(9)) for _ in range(400)
    ] + [items, items]
    counts = Counter(
        itemset
        for basket in baskets
        for size in (2, 3)
        for itemset in combinations(sorted(set(basket)), size)
    )
    rows = [
        (basket_id, item)
        for basket_id, basket in enumerate(baskets)
        for item in [*basket, None]
    ]
    itemsets_df = frequent_pairs_and_triples(
        create_small_df(spark, rows, "owner int, item string"), "owner", "item", 5
    )
    assert_rows_equal(
        itemsets_df,
        [(list(itemset), count) for itemset, count in counts.items() if count >= 5],
    )
