"""Test mined triplets against brute-force scoring of all rows. All vectors are synthetic."""

import math
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cohortloom.llm.hard_negatives import MiningSettings, mine_hard_negatives
from cohortloom.llm.sorted_lists import SortedLists
from cohortloom.operators.frames import create_small_df
from tests.support import assert_rows_equal, to_sorted_rows

CONFLICTING_COLUMN_NAMES = (
    "vector",
    "is_anchor",
    "score",
    "rank",
    "window",
    "tile",
    "block",
    "shard",
    "row",
    "lows",
)


def embeddings(spark, rows):
    df = create_small_df(
        spark, rows, "vec_id bigint, embedding array<double>, label int"
    )
    return df.withColumns({name: F.lit("theirs") for name in CONFLICTING_COLUMN_NAMES})


def reference_triplets(rows, anchor_stride: int) -> list[tuple]:
    valid_rows = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and all(
            x is not None and math.isfinite(x) for x in vector
        ):
            row = (label, [math.floor(256 * x) for x in vector])
            valid_rows[vec_id] = min(row, valid_rows.get(vec_id, row))
    triplets = []
    for anchor, (label, vector) in (
        (vec_id, row)
        for vec_id, row in valid_rows.items()
        if vec_id % anchor_stride == 0
    ):
        scores = {
            vec_id: sum(x * y for x, y in zip(vector, row[1]))
            for vec_id, row in valid_rows.items()
            if vec_id != anchor
        }
        ranked_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))
        for positive in [
            vec_id for vec_id in ranked_ids if valid_rows[vec_id][0] == label
        ][:5]:
            pos_score = scores[positive]
            negatives = [
                vec_id
                for vec_id in ranked_ids
                if valid_rows[vec_id][0] != label
                and 80 * pos_score <= 100 * scores[vec_id] <= 100 * pos_score
            ]
            triplets += [
                (anchor, positive, rank, negative, pos_score, scores[negative])
                for rank, negative in enumerate(negatives[:5], 1)
            ]
    return triplets


def make_edge_case_vectors() -> list[tuple]:
    """Build rows with many tied scores, a hot vector and a hot label (a third of the rows each), and invalid values."""
    rng = random.Random(1)
    rows = [
        (n, [rng.randint(-3, 3) / 4 for _ in range(5)], max(rng.randint(-2, 6), 0))
        for n in range(-50, 400)
    ]
    rows += [(n, [0.5, -0.25, 0.0, 0.75, 0.5], n % 3) for n in range(400, 620)]
    invalid_vectors = [None, [None] * 5, [math.nan] * 5, [1.0, math.inf], [-math.inf]]
    rows += [
        (700 + 5 * n, vector, 1)
        for n, vector in enumerate([*invalid_vectors, [], [0.0] * 5, [0.7], [0.3] * 9])
    ]
    return [
        *rows,
        (800, [1.0] * 5, None),
        (None, [1.0] * 5, 1),
        rows[0],
        (5, [0.9] * 5, -1),
        (805, [0.1] * 5, 77),
    ]


@pytest.mark.parametrize(
    "mining", [MiningSettings(), MiningSettings(shard_rows=40, block_rows=50)]
)
def test_edge_cases_match_reference_across_tile_sizes(
    spark, without_broadcasts, mining
):
    triplets_df = mine_hard_negatives(
        embeddings(spark, make_edge_case_vectors()), F.col("vec_id") % 5 == 0, mining
    )
    assert_rows_equal(triplets_df, reference_triplets(make_edge_case_vectors(), 5))


def test_sample_data_matches_reference_with_all_rows_as_anchors(spark, data_root):
    path = data_root / "sf0.01" / "embeddings.parquet"
    expected = reference_triplets(
        to_sorted_rows(pq.read_table(path), "vec_id", "embedding", "label"), 1
    )
    assert expected
    assert_rows_equal(
        mine_hard_negatives(spark.read.parquet(str(path)), F.lit(True)), expected
    )


def test_scores_are_exact_beyond_float_precision_and_raise_on_overflow(spark):
    rows = [
        (n, [2.0**20 + n / 256, 2.0**20 - n / 256, n % 5 / 256], n % 2)
        for n in range(40)
    ]
    assert_rows_equal(
        mine_hard_negatives(embeddings(spark, rows), F.col("vec_id") % 3 == 0),
        reference_triplets(rows, 3),
    )
    with pytest.raises(Exception, match="too large for 64-bit scores"):
        mine_hard_negatives(embeddings(spark, [*rows, (99, [1e30], 0)]), F.lit(True))


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0], 0), (2, [1.0], 1)]], ids=["no_rows", "no_anchors"]
)
def test_returns_no_triplets_without_anchors(spark, rows):
    assert mine_hard_negatives(embeddings(spark, rows), F.col("vec_id") == 0).isEmpty()


def test_search_terminates_early_after_resolving_ties():
    vectors = np.random.default_rng(1).integers(-20, 21, (20_000, 3))
    anchors = np.array([[5, -3, 1], [-1, 0, 0], [2, 2, -7]])
    index = SortedLists(vectors)
    lower_bounds = np.full((3, 1), -1000)
    upper_bounds = np.full((3, 1), 1000)
    hits = index.search(
        anchors, lower_bounds, upper_bounds, 5, lambda anchor, row: row % 2 == 0
    )
    expected = 2 * np.argsort(-anchors @ vectors[::2].T, axis=1, kind="stable")[:, :5]
    assert hits.row.tolist() == expected.ravel().tolist()
    assert index.n_accessed < len(anchors) * len(vectors) / 2
