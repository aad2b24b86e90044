"""Build a prefix trie of conversation turns as flat node tables indexed by a minimal perfect hash.

1. Hash turns before shuffling. Each conversation visits one node per turn, identified by the digest of its prefix.
2. Split the trie into pieces of bounded size: a new piece starts where the conversation count drops by an order of
   magnitude, and at fixed depth intervals. Visits to a hot node, such as the root or a common greeting, are
   pre-aggregated into one row.
3. Hash-partition the pieces into shards. Each shard maps its distinct digests to `PerfectHash` slots, scatters the
   visits into arrays by slot, and aggregates each node into its parent's slot, bottom-up.
4. Propagate each piece's totals to its parent node, then repeat step 3 with those totals included.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.llm.documents import range_partitioned_running_total
from cohortloom.llm.perfect_hash import ABSENT, PerfectHash
from cohortloom.llm.workers import CHUNK_ROWS, prepare_workers
from cohortloom.operators.frames import union_all
from cohortloom.operators.joins import skew_safe_join
from cohortloom.operators.ranking import earlier, cumulative_window
from cohortloom.runtime.scratch import materialize

_DIGEST_FIELDS = ("high", "low")
_DIGEST_SCHEMA = "struct<high bigint, low bigint>"
# Totals over a node's child subtrees that belong to other pieces.
_SUBTREE_TOTAL_COLUMNS = ("children_below", "leaves_below", "saved_below")
_NODES_SCHEMA = f"""node {_DIGEST_SCHEMA}, parent {_DIGEST_SCHEMA}, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint,
    n_ends bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, is_top boolean, has_pieces boolean"""
_ID_BITS_PER_RUN = 12


@dataclass(frozen=True)
class ShardingSettings:
    """Size limits for trie pieces and shards.

    A piece has fewer than ``max_paths`` paths of at most ``max_depth`` nodes. A shard has about ``shard_rows`` visits.
    """

    max_paths: int = 256
    max_depth: int = 1024
    shard_rows: int = 250_000


class PrefixTrie(NamedTuple):
    """A trie's ``nodes``, plus ``ends``, which maps each ``conv_id`` to its terminal ``node``."""

    nodes: DataFrame
    ends: DataFrame


def _number_turns(conversations: DataFrame) -> DataFrame:
    """Return each turn's ``conv_id``, ``depth``, ``digest`` and ``length``, with ``is_end`` flagging the last turn."""
    turns = conversations.dropna(subset="conv_id").selectExpr(
        # Wrap the join key in a struct so that null turns match each other.
        "named_struct('conv_id', bigint(conv_id), 'turn', turn) AS place",
        "named_struct('role', coalesce(role, ''), 'text', coalesce(text, '')) AS content",
    )
    digest = F.unhex(
        F.md5(
            F.concat_ws(":", F.length("content.role"), "content.role", "content.text")
        )
    )
    turns = turns.withColumns({"digest": digest, "length": F.length("content.text")})
    hashed_turns = materialize(turns.drop("content"))
    order_cols = ["turn"]
    duplicate_keys = hashed_turns.groupBy("place").count().filter("count > 1")
    if not duplicate_keys.isEmpty():
        # Only turns with duplicate turn numbers need their content as a tiebreaker.
        joined = skew_safe_join(
            turns, materialize(duplicate_keys), "place", "left", skew_like=hashed_turns
        )
        hashed_turns = joined.withColumn(
            "content", F.when(F.col("count") > 1, F.col("content"))
        )
        order_cols = ["turn", "content"]
    numbered = range_partitioned_running_total(
        hashed_turns.select("place.*", "*").drop("place"),
        ["conv_id"],
        order_cols,
        F.lit(1),
    )
    return numbered.selectExpr(
        "conv_id",
        "running_total AS depth",
        "digest",
        "length",
        "running_total = group_total AS is_end",
    )


def _build_node_visits(
    turns: DataFrame, conv_ids: DataFrame | None, max_depth: int
) -> DataFrame:
    """Return each conversation's ``node`` and ``parent`` at every ``depth``, in ``band``s of ``max_depth`` levels.

    A prefix digest is the XOR of one hash per (turn, depth) pair, so bands can be hashed independently.
    """
    root_visits = turns.filter("depth = 1").selectExpr("conv_id", "false AS is_end")
    if conv_ids is not None:
        provided_ids = conv_ids.dropna(subset="conv_id").selectExpr(
            "bigint(conv_id) AS conv_id", "true AS is_end"
        )
        root_visits = (
            root_visits.union(provided_ids)
            .groupBy("conv_id")
            .agg(F.bool_and("is_end").alias("is_end"))
        )
    turn_hashes = {
        field: F.xxhash64(F.lit(field), "depth", "digest") for field in _DIGEST_FIELDS
    }
    visits = union_all(
        [turns, root_visits.selectExpr("*", "0L AS depth", "0 AS length")]
    )
    visits = visits.withColumns(
        turn_hashes | {"band": F.ceil(F.col("depth") / max_depth)}
    )
    band_keys = ["conv_id", "band"]
    preceding_bands = earlier(Window.partitionBy("conv_id").orderBy("band"))
    band_hashes = visits.groupBy(*band_keys).agg(
        *(F.bit_xor(field).alias(field) for field in _DIGEST_FIELDS)
    )
    preceding_hashes = band_hashes.select(
        *band_keys,
        *(
            F.zeroifnull(F.bit_xor(field).over(preceding_bands)).alias(
                f"{field}_before"
            )
            for field in turn_hashes
        ),
    )
    band_window = cumulative_window(Window.partitionBy(*band_keys).orderBy("depth"))
    prefix_hashes = {
        field: F.bit_xor(field).over(band_window).bitwiseXOR(F.col(f"{field}_before"))
        for field in _DIGEST_FIELDS
    }
    return visits.join(preceding_hashes, band_keys).select(
        *band_keys,
        "depth",
        "length",
        "is_end",
        F.struct(
            *(prefix_hashes[field].alias(field) for field in _DIGEST_FIELDS)
        ).alias("node"),
        F.struct(
            *(
                prefix_hashes[field].bitwiseXOR(F.col(field)).alias(field)
                for field in _DIGEST_FIELDS
            )
        ).alias("parent"),
    )


def _in_pieces(visits: DataFrame, max_paths: int) -> DataFrame:
    """Add each visit's piece key ``top``, and the ``n_convs`` and ``n_ends`` counts it represents, if any."""
    node_counts = visits.groupBy("node").agg(
        F.count("*").alias("members"),
        F.count_if("is_end").alias("enders"),
        F.min("conv_id").alias("speaker"),
    )
    annotated = skew_safe_join(
        visits,
        materialize(node_counts.filter(F.col("members") >= max_paths)),
        "node",
        "left",
    )
    depth_window = Window.partitionBy("conv_id", "band").orderBy("depth")
    magnitude = F.floor(F.log(float(max_paths), F.coalesce("members", F.lit(1))))
    annotated = annotated.withColumn(
        "is_top", ~magnitude.eqNullSafe(F.lag(magnitude).over(depth_window))
    )
    return annotated.withColumns(
        {
            "top": F.last(
                F.when(F.col("is_top"), F.xxhash64("node")), ignorenulls=True
            ).over(cumulative_window(depth_window)),
            "n_convs": F.expr(
                "CASE WHEN speaker IS NULL THEN 1 WHEN speaker = conv_id THEN members END"
            ),
            "n_ends": F.expr("coalesce(enders, bigint(is_end))"),
        }
    ).drop("band", "is_end", "members", "enders", "speaker")


def _digests_to_numpy(column: pa.ChunkedArray) -> np.ndarray:
    return np.stack([field.to_numpy() for field in column.flatten()], axis=1).view(
        np.uint64
    )


def _build_node_table(visits: pa.Table) -> pa.Table:
    """Aggregate a shard's visits into one row per node, with subtree totals that include descendant pieces."""
    nodes = _digests_to_numpy(visits["node"])
    parents = _digests_to_numpy(visits["parent"])
    node_index = PerfectHash(nodes)
    slots = node_index.slots(nodes)
    visit_by_slot = np.empty(len(node_index), np.int64)
    visit_by_slot[slots] = np.arange(len(slots))

    def get_node_values(name: str) -> np.ndarray:
        return visits[name].to_numpy()[visit_by_slot]

    depths = get_node_values("depth")
    is_piece_root = get_node_values("is_top")
    parent_slots = np.where(
        is_piece_root, ABSENT, node_index.slots(parents[visit_by_slot])
    )
    if (parents[visit_by_slot][slots] != parents).any() or (
        parent_slots[~is_piece_root] == ABSENT
    ).any():
        raise RuntimeError("Two different prefixes have the same digest.")

    min_conv_ids, n_convs, n_ends = get_node_values("conv_id"), *np.zeros(
        (2, len(node_index)), np.int64
    )
    np.minimum.at(min_conv_ids, slots, visits["conv_id"].to_numpy())
    np.add.at(n_convs, slots, visits["n_convs"].to_numpy())
    np.add.at(n_ends, slots, visits["n_ends"].to_numpy())
    n_leaves = get_node_values("leaves_below") + (n_ends == n_convs)
    saved_tokens = get_node_values("saved_below") + (n_convs - 1) * get_node_values(
        "length"
    )

    child_slots = np.flatnonzero(~is_piece_root)
    child_slots = child_slots[np.argsort(-depths[child_slots])]
    for level in np.split(
        child_slots, np.flatnonzero(np.diff(depths[child_slots])) + 1
    ):
        for totals in (n_leaves, saved_tokens):
            np.add.at(totals, parent_slots[level], totals[level])
    return pa.table(
        {
            "node": visits["node"].take(visit_by_slot),
            "parent": visits["parent"].take(visit_by_slot),
            "conv_id": min_conv_ids,
            "depth": depths,
            "parent_conv_id": pa.array(min_conv_ids[parent_slots], mask=is_piece_root),
            "n_convs": n_convs,
            "n_ends": n_ends,
            "n_children": get_node_values("children_below")
            + np.bincount(parent_slots[child_slots], minlength=len(node_index)),
            "n_leaves": n_leaves,
            "saved_tokens": saved_tokens,
            "is_top": is_piece_root,
            "has_pieces": get_node_values("children_below") > 0,
        }
    )


def _propagate_subtree_totals(visits: DataFrame, piece_roots: DataFrame) -> DataFrame:
    """For each ``node`` with child pieces, return their count and the totals over them and their descendant pieces.

    A piece's totals propagate along the path of its smallest ``conv_id``, which passes through every ancestor piece.
    """
    root_visits = visits.filter("is_top AND depth > 0").select(
        "conv_id", "depth", "parent"
    )
    piece_totals = root_visits.join(
        piece_roots.select("conv_id", "depth", "n_leaves", "saved_tokens"),
        ["conv_id", "depth"],
        "left",
    )
    bottom_up_window = cumulative_window(
        Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    )
    n_leaves, saved_tokens = (
        F.sum(name).over(bottom_up_window) for name in ("n_leaves", "saved_tokens")
    )
    running_totals = piece_totals.withColumns(
        {"leaves": n_leaves, "saved": saved_tokens}
    )
    return (
        running_totals.groupBy("parent")
        .agg(F.count("n_leaves"), F.sum("leaves"), F.sum("saved"))
        .toDF("node", *_SUBTREE_TOTAL_COLUMNS)
    )


def build_prefix_trie(
    conversations: DataFrame,
    conv_ids: DataFrame | None = None,
    sharding: ShardingSettings = ShardingSettings(),
) -> PrefixTrie:
    """Build a trie with one node per distinct conversation prefix from ``conv_id``, ``turn``, ``role`` and ``text``.

    Each node has its digest (``node``), its parent's digest (``parent``) and its ``depth``. ``conv_id`` is the smallest
    id among the conversations with that prefix, and ``parent_conv_id`` is the same for the parent. Both parent columns
    are null at the root. ``n_convs`` counts those conversations, ``n_ends`` the ones that end at the node, and
    ``n_children`` its children. ``n_leaves`` and ``saved_tokens`` are subtree totals; the latter counts the code points
    saved by processing each shared turn only once. ``conv_ids`` may include conversations without turns, which end at
    the root. The result does not depend on ``sharding``.

    Null turns sort first, ties are broken by role and then text, and a duplicate row counts as an additional turn. A
    null role or text is treated as empty, and long texts and conversations are not truncated. Turns with a null
    ``conv_id`` are dropped. With no conversations, the trie is empty and has no root. Other columns are ignored.
    """
    spark = conversations.sparkSession
    prepare_workers(spark)
    paths = materialize(
        _build_node_visits(
            materialize(_number_turns(conversations)), conv_ids, sharding.max_depth
        )
    )
    visits = materialize(_in_pieces(paths, sharding.max_paths))
    weighted_visits = visits.dropna(subset="n_convs")
    n_shards = max(
        math.ceil(weighted_visits.count() / sharding.shard_rows),
        spark.sparkContext.defaultParallelism,
    )

    def build_sharded_nodes(df: DataFrame) -> DataFrame:
        shards = df.withColumn("shard", F.pmod("top", F.lit(n_shards))).groupBy("shard")
        return shards.applyInArrow(_build_node_table, _NODES_SCHEMA)

    piece_roots = build_sharded_nodes(
        weighted_visits.withColumns(
            dict.fromkeys(_SUBTREE_TOTAL_COLUMNS, F.lit(0).cast("bigint"))
        )
    ).filter("is_top")
    subtree_totals = materialize(_propagate_subtree_totals(visits, piece_roots))
    nodes = materialize(
        build_sharded_nodes(
            skew_safe_join(
                weighted_visits, subtree_totals, "node", "left", even=True
            ).fillna(0, list(_SUBTREE_TOTAL_COLUMNS))
        )
    )
    piece_parents = nodes.filter("has_pieces").selectExpr(
        "node AS parent", "conv_id AS conv_id_above"
    )
    linked_nodes = skew_safe_join(nodes, piece_parents, "parent", "left").withColumn(
        "parent", F.expr("if(depth > 0, parent, NULL)")
    )
    linked_nodes = linked_nodes.withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "conv_id_above")
    )
    output_cols = nodes.drop("is_top", "has_pieces").columns
    return PrefixTrie(
        linked_nodes.select(*output_cols),
        paths.filter("is_end").select("conv_id", "node"),
    )


def with_ends_sha256(trie: PrefixTrie) -> DataFrame:
    """Add ``ends_sha256`` to each node: the hash of the sorted, comma-separated ids of conversations that end there.

    Ids are sorted and serialized in runs of bounded size, and each node's runs are then hashed incrementally.
    """

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        runs = (run for batch in batches for run in batch.to_pylist())
        for node, node_runs in groupby(runs, itemgetter("node")):
            digest = hashlib.sha256(next(node_runs)["ids"].encode())
            for run in node_runs:
                digest.update(f",{run['ids']}".encode())
            yield {"node": node, "ends_sha256": digest.hexdigest()}

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = iter_digests(batches)
        while chunk := list(islice(rows, CHUNK_ROWS)):
            yield pa.RecordBatch.from_pylist(chunk)

    runs = trie.ends.groupBy(
        "node", F.shiftright("conv_id", _ID_BITS_PER_RUN).alias("run")
    )
    serialized_runs = runs.agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")
    )
    sorted_runs = (
        serialized_runs.repartition("node")
        .sortWithinPartitions("node", "run")
        .drop("run")
    )
    hashed_nodes = trie.nodes.join(
        sorted_runs.mapInArrow(
            hash_partition, f"node {_DIGEST_SCHEMA}, ends_sha256 string"
        ),
        "node",
        "left",
    )
    return hashed_nodes.fillna({"ends_sha256": hashlib.sha256().hexdigest()})
