"""Test near-duplicate groups against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from cohortloom.llm import hyperminhash, near_duplicates, queries
from cohortloom.llm.components import connected_components
from cohortloom.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from cohortloom.llm.ragged import Ragged
from cohortloom.operators.frames import create_small_df
from tests.llm.corpus import documents, odd_rows, prose, run_reference_sql
from tests.support import assert_rows_equal, to_sorted_rows


def shingles(text: str | None) -> set:
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_duplicate_groups(rows, min_percent: int) -> list[tuple]:
    shingle_sets = {
        doc_id: shingles(text) for doc_id, text in rows if doc_id is not None
    }
    pairs = combinations([item for item in shingle_sets.items() if item[1]], 2)
    edges = [
        (a, b)
        for (a, x), (b, y) in pairs
        if 100 * len(x & y) >= min_percent * (len(x) + len(y) - len(x & y))
    ]
    component_ids = reference_connected_components(shingle_sets, edges)
    null_id_rows = [
        (None, len(shingles(text)), None, True)
        for doc_id, text in rows
        if doc_id is None
    ]
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            doc_id == component_ids[doc_id],
        )
        for doc_id in shingle_sets
    ] + null_id_rows


def apply_random_edits(text: str, rng: random.Random, n_edits: int) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Build a large cluster near the similarity threshold, a chain with dissimilar ends, boundary pairs and short texts."""
    rng = random.Random(1)
    words = [f"w{i}" for i in range(104)]
    cluster = [
        apply_random_edits(prose("crowd", 200), rng, rng.randint(1, 4))
        for _ in range(150)
    ]
    chain = [prose("chain", 150)]
    for _ in range(40):
        chain.append(apply_random_edits(chain[-1], rng, 2))
    at_threshold = [" ".join(words), " ".join(words[:89])]
    below_threshold = [" x".join(words), " x".join(words[:88])]
    short_texts = ["A b", "a\tB\n", "b a", "É", "é", "a b c d e", "a b c d e a b c d e"]
    texts = [
        *cluster,
        *(apply_random_edits(text, rng, 1) for text in cluster[:60]),
        *chain,
        *at_threshold,
        *below_threshold,
        *short_texts,
    ]
    texts += [chain[7]] * 40
    rng.shuffle(texts)
    return list(enumerate(texts, 1000))


def test_matches_brute_force_when_buckets_span_many_tiles(spark, without_broadcasts):
    rows = make_edge_case_rows() + odd_rows()
    groups_df = find_near_duplicate_groups(
        documents(spark, rows), SimilaritySettings(min_percent=85, block_size=24)
    )
    assert_rows_equal(groups_df, brute_force_duplicate_groups(rows, 85))


@pytest.fixture
def tiled_rows(monkeypatch) -> list[int]:
    """Record the number of rows assigned to tiles in each comparison round."""
    counts = []
    original_tiles = near_duplicates._tiles

    def record_row_count(*args):
        tiles_df = original_tiles(*args)
        counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(near_duplicates, "_tiles", record_row_count)
    return counts


def test_shared_template_does_not_cause_all_pairs_comparison(spark, tiled_rows):
    rng = random.Random(3)
    pages = [
        f"{prose('template', 200)} {prose(page, rng.randint(20, 60))}"
        for page in range(400)
    ]
    # Add two pages with little unique content, which match many others, and two edited copies.
    pages += [
        f"{prose('template', 200)} {prose(page, 6)}" for page in ("brief", "short")
    ]
    rows = list(
        enumerate([*pages, *(apply_random_edits(page, rng, 1) for page in pages[:2])])
    )
    groups_df = find_near_duplicate_groups(
        documents(spark, rows), SimilaritySettings(min_percent=85, block_size=8)
    )
    assert_rows_equal(groups_df, brute_force_duplicate_groups(rows, 85))
    assert sum(tiled_rows) < 3 * len(rows)


def test_matches_brute_force_when_large_cluster_is_sliced(spark, tiled_rows):
    groups_df = find_near_duplicate_groups(
        documents(spark, make_edge_case_rows()),
        SimilaritySettings(min_percent=85, block_size=3),
    )
    assert_rows_equal(
        groups_df, brute_force_duplicate_groups(make_edge_case_rows(), 85)
    )
    assert len(tiled_rows) > 1


def test_documents_connected_within_slice_skip_full_cluster_comparison(
    spark, tiled_rows
):
    words = prose("excerpts", 260).split()
    excerpts = [
        " ".join(words[start : start + length])
        for start in range(50)
        for length in range(200, 208)
    ]
    rows = list(enumerate(excerpts))
    groups_df = find_near_duplicate_groups(
        documents(spark, rows), SimilaritySettings(min_percent=85, block_size=4)
    )
    assert_rows_equal(groups_df, brute_force_duplicate_groups(rows, 85))
    assert tiled_rows[0] and not tiled_rows[-1]


def make_templated_pages(n_pages: int) -> list[tuple]:
    """Build pages from a template with 16 fields of 6 possible values each, so no page has a unique shingle."""
    rng = random.Random(5)
    words = prose("listing", 400).split()
    word_choices = [
        [f"field{i}-{value}" for value in range(6)] if i % 25 == 12 else [word]
        for i, word in enumerate(words)
    ]
    return [
        (doc_id, " ".join(map(rng.choice, word_choices))) for doc_id in range(n_pages)
    ]


def test_templated_pages_are_tiled_as_one_cluster_and_match_brute_force(
    spark, tiled_rows
):
    rows, shingle_ids = make_templated_pages(2000), {}
    bitsets = [
        sum(
            1 << shingle_ids.setdefault(shingle, len(shingle_ids))
            for shingle in shingles(text)
        )
        for _, text in rows
    ]
    pairs = combinations(enumerate(bitsets), 2)
    edges = [
        (a, b)
        for (a, x), (b, y) in pairs
        if 100 * (x & y).bit_count() >= 85 * (x | y).bit_count()
    ]
    groups_df = find_near_duplicate_groups(
        documents(spark, rows), SimilaritySettings(min_percent=85)
    )
    assert_rows_equal(
        groups_df.select("doc_id", "component_id"),
        reference_connected_components(range(len(rows)), edges).items(),
    )
    assert edges and sum(tiled_rows) < 12 * len(rows)


def test_no_pair_is_compared_twice(spark, monkeypatch):
    outputs = {"_spokes": [], "_tiles": []}
    for name, tables in outputs.items():

        def record_output(
            *args, original=getattr(near_duplicates, name), tables=tables
        ):
            df = original(*args)
            tables.append(df.toArrow())
            return df

        monkeypatch.setattr(near_duplicates, name, record_output)
    find_near_duplicate_groups(
        documents(spark, make_templated_pages(200) + make_edge_case_rows()),
        SimilaritySettings(min_percent=85, block_size=8),
    )
    pairs = to_sorted_rows(outputs["_spokes"][0], "doc_id", "hub")
    for round_table in outputs["_tiles"]:
        tile_keys = np.array([str(tile) for tile in round_table["tile"].to_pylist()])
        for tile in (round_table.filter(tile_keys == key) for key in set(tile_keys)):
            pairs += zip(
                *(
                    tile["doc_id"].to_numpy()[indices].tolist()
                    for indices in near_duplicates._find_candidate_pairs(tile)
                )
            )
    assert (
        len(outputs["_tiles"]) > 1
        and len(pairs) == len(set(map(frozenset, pairs))) > 10_000
    )


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    rows = [
        *make_edge_case_rows(),
        *odd_rows(),
        (500, "same id, lesser text"),
        (500, "same id, other text"),
    ]
    kept_ids = {
        doc_id
        for doc_id, *_, is_kept in brute_force_duplicate_groups(rows[:-1], 80)
        if is_kept
    }
    expected_df = documents(spark, {row for row in rows[:-1] if row[0] in kept_ids})
    assert to_sorted_rows(
        drop_near_duplicates(documents(spark, rows))
    ) == to_sorted_rows(expected_df)


def test_sample_data_groups_match_reference_sql(spark, data_root):
    expected = run_reference_sql(data_root / "sf0.01", "near_duplicate_components")
    assert_rows_equal(
        queries.near_duplicate_components(spark, str(data_root / "sf0.01")), expected
    )


def test_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


def sample_jaccard_estimates(size: int, n_shared: int, n_trials: int) -> np.ndarray:
    hashes = np.random.default_rng(size).integers(
        2**64, size=(n_trials, 2 * size - n_shared), dtype=np.uint64
    )
    left, right = (
        hyperminhash.sketch(
            Ragged(np.sort(part).ravel(), np.arange(n_trials + 1) * size)
        )
        for part in (hashes[:, :size], hashes[:, -size:])
    )
    return hyperminhash.estimate_jaccard(
        left, np.full(n_trials, size), right, np.full(n_trials, size)
    )[0]


@pytest.mark.parametrize(
    ("size", "shared"), [(1, 1), (30, 27), (300, 200), (20_000, 18_400), (20_000, 0)]
)
def test_jaccard_estimates_are_unbiased(size, shared):
    assert sample_jaccard_estimates(size, shared, 100).mean() == pytest.approx(
        shared / (2 * size - shared), abs=0.01
    )


def test_random_collisions_match_expected_count():
    size, n_sets = 2000, 400
    hashes = np.sort(
        np.random.default_rng(1).integers(2**64, size=(n_sets, size), dtype=np.uint64)
    )
    registers = hyperminhash.sketch(
        Ragged(hashes.ravel(), np.arange(n_sets + 1) * size)
    )
    observed = (registers[:200, None] == registers[200:]).sum(axis=2).mean()
    assert observed == pytest.approx(
        hyperminhash.expected_collisions(size, size), rel=0.1
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    chain = rng.sample(range(-50, 50), 100)
    edges = [*zip(chain, chain[1:]), *((250, leaf) for leaf in range(100, 200))]
    edges += [tuple(rng.sample(range(300, 400), 2)) for _ in range(50)] * 2
    components_df = connected_components(
        create_small_df(spark, edges, "one bigint, other bigint")
    )
    assert_rows_equal(
        components_df,
        reference_connected_components(
            {node for edge in edges for node in edge}, edges
        ).items(),
    )
