"""Compare repeated passage removal with a brute-force count of all sliding windows. All texts are synthetic."""

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cohortloom.llm import queries
from cohortloom.llm.repeated_passages import (
    group_paths,
    partition_paths,
    remove_repeated_passages,
)
from cohortloom.llm.suffix_trees import BITS_PER_WORD, SuffixTree
from cohortloom.operators.frames import create_small_df
from tests.llm.corpus import documents, odd_rows, prose
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    to_sorted_rows,
    spark_settings,
)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def reference_removed_positions(texts: list[str | None], window: int) -> list[set[int]]:
    doc_ngrams = [
        [" ".join(w[i : i + window]) for i in range(len(w) - window + 1)]
        for w in map(words_of, texts)
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    return [
        {
            i + n
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(window)
        }
        for ngrams in doc_ngrams
    ]


def reference_cleaned_rows(rows: list[tuple], window: int) -> list[tuple]:
    cleaned_rows = []
    for (doc_id, text), removed in zip(
        rows, reference_removed_positions([text for _, text in rows], window)
    ):
        leading_whitespace, *words = re.split(
            r"(?<![^ \t-\r])(?=[^ \t-\r])", text or ""
        )
        cleaned_text = leading_whitespace + "".join(
            word for i, word in enumerate(words) if i not in removed
        )
        starts, ends = (
            sorted(i for i in removed if i + step not in removed) for step in (-1, 1)
        )
        spans = [{"start": start, "end": end + 1} for start, end in zip(starts, ends)]
        cleaned_rows.append((doc_id, cleaned_text, len(words), len(removed), spans))
    return cleaned_rows


def make_edge_case_rows(window: int) -> list[tuple]:
    """Generate documents that cover edge cases in repeated passage detection.

    Includes shared runs near the window size, a frequently quoted passage, overlapping repeats,
    periodic texts with short periods and texts with a two-word vocabulary.
    """
    rng, texts = random.Random(window), []
    for length in (window - 1, window, window + 1, 3 * window):
        run = [f"run{length}-{i}" for i in range(length)]
        texts += [
            " ".join(run),
            f"{prose(length, 40)}\t" + "\r\n".join(run) + f"  {prose(-length, 9)}",
        ]
    passage = words_of(prose("quoted", 3 * window))
    for i in range(150):
        start = rng.randrange(2 * window)
        quote = passage[start : start + rng.randrange(2 * window)]
        texts.append(" ".join([prose(f"a{i}", 20), *quote, str(i)]))
    texts += [
        " ".join(f"p{period}-{pos % period}" for pos in range(window + 7))
        for period in (1, 7, 8)
    ]
    texts += [" ".join(rng.choices("ab", [9, 1], k=200)) for _ in range(20)]
    return list(
        enumerate(
            [
                *texts,
                *[prose("copy", 60)] * 30,
                prose("twice", 50) + " " + prose("twice", 50),
            ],
            100,
        )
    )


@pytest.mark.parametrize(("window", "group_size"), [(35, 65_536), (35, 40), (6, 100)])
def test_removal_matches_reference_regardless_of_group_size(
    spark, without_broadcasts, window, group_size
):
    rows = odd_rows() + make_edge_case_rows(window)
    assert_rows_equal(
        remove_repeated_passages(documents(spark, rows), window, group_size),
        reference_cleaned_rows(rows, window),
    )


def test_each_duplicate_row_produces_an_output_row(spark):
    rows = [(None, prose("again", 40))] * 300 + [(1, prose("alone"))]
    assert_rows_equal(
        remove_repeated_passages(documents(spark, rows), 35),
        reference_cleaned_rows(rows, 35),
    )


def test_sample_dataset_matches_reference_and_shuffles_texts_once(spark, data_root):
    rows = to_sorted_rows(
        pq.read_table(data_root / "sf0.01" / "documents.parquet"), "doc_id", "text"
    )
    expected = [
        (
            doc_id,
            n_words,
            n_removed,
            sha256(" ".join(words_of(text)).encode()).hexdigest(),
        )
        for doc_id, text, n_words, n_removed, _ in reference_cleaned_rows(rows, 35)
    ]
    result_df = queries.texts_without_repeats(spark, str(data_root / "sf0.01"))
    assert_rows_equal(result_df, expected)
    with spark_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = get_physical_plan(result_df.select("doc_id"))
    assert len(re.findall(r"\) ReusedExchange.*\nOutput .*text#", plan)) == 2
    assert len(re.findall(r"\) Exchange\nInput .*passage#", plan)) == 1


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


def make_skewed_paths(spark):
    """Return path counts for 20,000 suffixes drawn from a skewed word distribution."""
    rng = random.Random(1)
    ngram_counts = Counter(
        tuple(rng.choices(range(40), [1 / rank**2 for rank in range(1, 41)], k=4))
        for _ in range(20_000)
    )
    path_counts = {
        sum(word << BITS_PER_WORD * i for i, word in enumerate([*ngram, 1])): n
        for ngram, n in ngram_counts.items()
    }
    return create_small_df(spark, path_counts.items(), "path bigint, count bigint")


def test_prefixes_extend_only_until_partitions_fit_max_size(spark):
    paths_df = make_skewed_paths(spark)
    partitioned_df = partition_paths(paths_df, depth=4, max_size=200)
    assert (
        partitioned_df.count() == paths_df.count()
        and partitioned_df.filter("(prefix IS NULL) != (count > 50)").isEmpty()
    )
    sizes = dict(
        partitioned_df.dropna().groupBy("prefix").agg(F.sum("count")).collect()
    )
    assert (
        max(sizes.values()) <= 200
        and len({prefix.bit_length() for prefix in sizes}) >= 3
    )


def test_small_partitions_are_coalesced_into_balanced_groups(spark):
    paths_df = make_skewed_paths(spark)
    grouped_df = group_paths(paths_df, depth=4, group_size=400, n_tasks=3).join(
        paths_df, "path"
    )
    assert (
        grouped_df.count() == paths_df.count()
        and grouped_df.filter("(`group` IS NULL) != (count > 50)").isEmpty()
    )
    sizes = dict(grouped_df.dropna().groupBy("group").agg(F.sum("count")).collect())
    assert sorted(sizes) == list(range(len(sizes))) and max(sizes.values()) <= 400
    assert len(sizes) <= sum(sizes.values()) / 200 + 1


def test_creates_about_one_group_per_task_for_small_input(spark):
    paths_df = spark.range(2**24, 2**25, 997).selectExpr("id AS path", "2L AS count")
    grouped_df = group_paths(paths_df, depth=4, group_size=65_536, n_tasks=200)
    sizes = [n_paths for _, n_paths in grouped_df.groupBy("group").count().collect()]
    assert 195 <= len(sizes) <= 200 and max(sizes) < 1.1 * np.mean(sizes)


def test_suffix_tree_internal_nodes_match_hand_computed_example():
    banana = np.array([1, 0, 2, 0, 2, 0])
    tree = SuffixTree.build(banana, np.arange(6), 6 - np.arange(6))
    assert (tree.leaves.tolist(), tree.fork_depths.tolist()) == (
        [5, 3, 1, 0, 4, 2],
        [0, 1, 3, 0, 0, 2],
    )
    nodes = tree.nodes_at(2)
    assert nodes[1] == nodes[3] and nodes[2] == nodes[4] and len(set(nodes)) == 4
