"""Compare the conversation prefix trie with a dict-based reference implementation. All chat turns are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cohortloom.llm import prefix_trie
from cohortloom.llm.perfect_hash import ABSENT, PerfectHash
from cohortloom.llm.prefix_trie import (
    ShardingSettings,
    build_prefix_trie,
    with_ends_sha256,
)
from cohortloom.operators.frames import create_small_df
from tests.llm.corpus import prose
from tests.support import assert_rows_equal, to_sorted_rows

COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "ends_sha256",
)
CONFLICTING_COLUMN_NAMES = (
    "node",
    "parent",
    "depth",
    "place",
    "content",
    "digest",
    "length",
    "count",
    "band",
    "top",
)


def conversations(spark, turns):
    df = create_small_df(
        spark, turns, "conv_id bigint, turn bigint, role string, text string"
    )
    return df.withColumns({name: F.lit("theirs") for name in CONFLICTING_COLUMN_NAMES})


def group_turns_by_conversation(turns) -> dict[int, list[tuple[str, str]]]:
    dialogues = defaultdict(list)
    for conv_id, turn, role, text in turns:
        dialogues[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    return {
        conv_id: [row[2:] for row in sorted(rows)]
        for conv_id, rows in dialogues.items()
        if conv_id is not None
    }


def reference_trie_nodes(dialogues: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    rows = []

    def visit(
        conv_ids: list[int], depth: int, parent: int | None, text: str
    ) -> tuple[int, int]:
        children = defaultdict(list)
        for conv_id in conv_ids:
            children[tuple(dialogues[conv_id][depth : depth + 1])].append(conv_id)
        ends_sha256 = sha256(
            ",".join(map(str, children.pop((), []))).encode()
        ).hexdigest()
        child_stats = [
            visit(child_ids, depth + 1, conv_ids[0], turn[1])
            for (turn,), child_ids in children.items()
        ]
        n_leaves = sum(stats[0] for stats in child_stats) or 1
        saved_tokens = sum(stats[1] for stats in child_stats) + (
            len(conv_ids) - 1
        ) * len(text)
        rows.append(
            (
                conv_ids[0],
                depth,
                parent,
                len(conv_ids),
                len(children),
                n_leaves,
                saved_tokens,
                ends_sha256,
            )
        )
        return n_leaves, saved_tokens

    if dialogues:
        visit(sorted(dialogues), 0, None, "")
    return rows


def make_edge_case_turns() -> list[tuple]:
    """Generate turns for a highly branched trie in which a third of the conversations are identical.

    Also includes two long conversations that diverge late, nulls, duplicate turn numbers and extreme IDs.
    """
    rng = random.Random(1)
    turns = [
        (conv_id, turn, "user", rng.choices(["hi", "😀é", "", "well"], [8, 2, 1, 1])[0])
        for conv_id in range(-20, 280)
        for turn in range(rng.randint(1, 7))
    ]
    turns += [
        (1000 + 97 * n, turn, "user", "hi") for n in range(150) for turn in range(3)
    ]
    turns += [
        (n, turn, "user", str(turn if turn < 180 else n))
        for n in (300, 301)
        for turn in range(200)
    ]
    for conv_id, texts in (
        (2**63 - 1, (None, "b", "a", "a")),
        (-(2**63), ("", "a", "b", "a")),
    ):
        turns += [
            (conv_id, turn, None, text) for turn, text in zip((None, -3, -3, -3), texts)
        ]
    turns += [
        (conv_id, 0, "user", prose("very long", 60_000)) for conv_id in (302, 303)
    ]
    return [*turns, (304, 0, "a:", "b"), (305, 0, "a", ":b"), (None, 0, "user", "hi")]


@pytest.mark.parametrize(
    "sharding",
    [ShardingSettings(), ShardingSettings(max_paths=3, max_depth=4, shard_rows=50)],
)
def test_edge_cases_match_reference_regardless_of_sharding(
    spark, without_broadcasts, sharding
):
    conv_ids_df = create_small_df(
        spark, zip([0, 900, 900, 901, None]), "conv_id bigint"
    )
    trie = build_prefix_trie(
        conversations(spark, make_edge_case_turns()), conv_ids_df, sharding
    )
    dialogues = group_turns_by_conversation(make_edge_case_turns()) | {900: [], 901: []}
    assert_rows_equal(
        with_ends_sha256(trie).select(*COLUMNS), reference_trie_nodes(dialogues)
    )
    depths_df = trie.ends.join(trie.nodes.select("node", "depth"), "node").drop("node")
    assert_rows_equal(
        depths_df, [(conv_id, len(turns)) for conv_id, turns in dialogues.items()]
    )


def test_subtrie_size_is_bounded_for_frequent_and_long_conversations(
    spark, monkeypatch
):
    captured, original = [], prefix_trie._in_pieces
    monkeypatch.setattr(
        prefix_trie,
        "_in_pieces",
        lambda *args: captured.append(original(*args)) or captured[0],
    )
    build_prefix_trie(
        conversations(spark, make_edge_case_turns()),
        sharding=ShardingSettings(max_paths=4, max_depth=5),
    )
    assert (
        captured[0]
        .dropna(subset="n_convs")
        .groupBy("top")
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 4 * 5
    )


def test_sample_dataset_matches_reference(spark, data_root):
    path = data_root / "sf0.01" / "conversations.parquet"
    nodes_df = with_ends_sha256(build_prefix_trie(spark.read.parquet(str(path))))
    assert_rows_equal(
        nodes_df.select(*COLUMNS),
        reference_trie_nodes(
            group_turns_by_conversation(to_sorted_rows(pq.read_table(path)))
        ),
    )


def test_empty_input_returns_no_nodes(spark):
    assert with_ends_sha256(build_prefix_trie(conversations(spark, []))).isEmpty()


@pytest.mark.parametrize("size", [0, 1, 2, 50_000])
def test_perfect_hash_is_minimal_and_rejects_unknown_digests(size):
    digests, unknown_digests = np.random.default_rng(size).integers(
        2**64, size=(2, size, 2), dtype=np.uint64
    )
    unknown_digests[:, 0] = digests[:, 0]
    hash_table = PerfectHash(np.concatenate([digests, digests[::3]]))
    assert sorted(hash_table.slots(digests)) == list(range(size))
    assert (hash_table.slots(unknown_digests) == ABSENT).all()
