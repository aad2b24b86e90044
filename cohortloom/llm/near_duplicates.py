"""Near-duplicate detection with HyperMinHash LSH, verifying every edge against the full shingle sets.

1. Sketch the texts without a shuffle. Collapse documents with identical shingle sets into one representative.
2. Assign documents to LSH buckets by banding their registers. Near duplicates share many buckets, so they still collide
   if every document skips its largest ones, which come from boilerplate. Shingles are stored only for candidates.
3. Compare each bucket's members with its hub, the member with the most bucket collisions. This resolves a cluster of
   nearly identical documents of any size with one comparison per member.
4. Compare members that are still disconnected from their hub with the rest of the hub's group, in bounded-size tiles.
   A tile returns only edges that merge components, so buckets are never capped and pairs are never materialized.
5. Three lossless optimizations eliminate most tiles of a large group. Pairs in which both members have too many private
   shingles are pruned. Heavily overlapping groups, such as those of listings from one template, are merged. And each
   group is tiled in slices that grow every round, so only members that no slice could connect are compared with the
   whole group.
6. The connected components of the edges are the duplicate groups.

A pair is compared only the first time it co-occurs. Jaccard similarity is estimated from the registers, and the exact
intersection is computed only if the pair could reach the threshold.
"""

import math
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from cohortloom.llm import hyperminhash
from cohortloom.llm.components import connected_components
from cohortloom.llm.documents import (
    wrap_rows_in_struct,
    select_id_and_text,
    deduplicate_by_id,
)
from cohortloom.llm.hyperminhash import N_BUCKETS, REGISTER_DTYPE
from cohortloom.llm.ragged import Ragged
from cohortloom.llm.workers import make_batched_text_udf
from cohortloom.operators.joins import SkewProfile, skew_safe_join
from cohortloom.operators.ranking import earlier
from cohortloom.runtime.scratch import materialize, new_scratch_path, scratch_step

_MAX_BAND_WIDTH = 4
# Prune a pair only if its estimate is more than this many standard deviations below the threshold.
_ESTIMATE_SLACK = 6
# A document with more shingles than this counts as multiple documents when sizing blocks.
_ORDINARY_SHINGLES = 4096
# Blocks of each kind per slice in the first round, and the growth factor for each later round.
_SLICE_BLOCKS = 8
# A member's kind is a bitmask of its loose and close flags. A new edge needs both bits set across its two endpoints.
_N_KINDS = 4
_BOTH_BITS = 3
_PAIR_BATCH_SIZE = 1024


class _Sets(NamedTuple):
    registers: np.ndarray
    shingles: Ragged
    sizes: np.ndarray

    @classmethod
    def of(cls, registers: pa.Array, shingles: pa.Array) -> "_Sets":
        hashes = Ragged.from_binary(shingles, "u8")
        return cls(
            Ragged.from_binary(registers, REGISTER_DTYPE).values.reshape(-1, N_BUCKETS),
            hashes,
            hashes.lengths,
        )


@dataclass(frozen=True)
class SimilaritySettings:
    """Documents match if their ``shingle_words``-word shingles have a Jaccard similarity of at least ``min_percent``.

    LSH misses a pair exactly at the threshold with probability about ``max_miss_rate``, and more similar pairs far less
    often. A tile holds two blocks of about ``block_size`` documents, or fewer if the documents are long.
    """

    min_percent: int = 80
    shingle_words: int = 5
    max_miss_rate: float = 1e-6
    block_size: int = 256

    def banding(self) -> tuple[int, int]:
        """Return the registers per band and the number of bands a matching pair shares with high probability."""

        def min_shared_bands(width: int) -> int:
            n_bands = N_BUCKETS // width
            p_match = (self.min_percent / 100) ** width
            pmf = (
                math.comb(n_bands, n) * p_match**n * (1 - p_match) ** (n_bands - n)
                for n in range(n_bands)
            )
            return sum(cdf <= self.max_miss_rate for cdf in accumulate(pmf))

        width = next(
            (
                width
                for width in range(_MAX_BAND_WIDTH, 1, -1)
                if min_shared_bands(width)
            ),
            1,
        )
        return width, max(min_shared_bands(width), 1)

    def plausible(self, left: _Sets, left_rows, right: _Sets, right_rows) -> np.ndarray:
        """Return a mask of the pairs that could match, based on set sizes and estimated Jaccard similarity."""
        threshold = self.min_percent / 100
        left_sizes = left.sizes[left_rows]
        right_sizes = right.sizes[right_rows]
        estimates, n_buckets = hyperminhash.estimate_jaccard(
            left.registers[left_rows],
            left_sizes,
            right.registers[right_rows],
            right_sizes,
        )
        passes_size_filter = 100 * np.minimum(
            left_sizes, right_sizes
        ) >= self.min_percent * np.maximum(left_sizes, right_sizes)
        tolerance = (
            _ESTIMATE_SLACK * np.sqrt(threshold * (1 - threshold) / n_buckets)
            + 1 / n_buckets
        )
        return passes_size_filter & (estimates >= threshold - tolerance)

    def confirmed(self, shingles: np.ndarray, other_shingles: np.ndarray) -> bool:
        # Both inputs are sorted, so a stable sort only has to merge two runs.
        merged = np.concatenate([shingles, other_shingles])
        merged.sort(kind="stable")
        n_shared = np.count_nonzero(merged[1:] == merged[:-1])
        return 100 * n_shared >= self.min_percent * (len(merged) - n_shared)

    def links(
        self, sets: _Sets, left_rows: np.ndarray, right_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs that pass `plausible` and the exact Jaccard check. Suited to many pairs over few ``sets``."""
        batches = (
            slice(start, start + _PAIR_BATCH_SIZE)
            for start in range(0, len(left_rows) + 1, _PAIR_BATCH_SIZE)
        )
        is_candidate = np.concatenate(
            [
                self.plausible(sets, left_rows[batch], sets, right_rows[batch])
                for batch in batches
            ]
        )
        left_rows, right_rows = left_rows[is_candidate], right_rows[is_candidate]
        if len(left_rows) <= len(sets.sizes):
            is_match = np.fromiter(
                map(
                    self.confirmed,
                    *(map(sets.shingles.row, side) for side in (left_rows, right_rows)),
                ),
                bool,
            )
        else:
            n_shared = sets.shingles.in_common(left_rows, right_rows)
            is_match = 100 * n_shared >= self.min_percent * (
                sets.sizes[left_rows] + sets.sizes[right_rows] - n_shared
            )
        return left_rows[is_match], right_rows[is_match]


def _compute_shingle_features(
    texts: DataFrame, similarity: SimilaritySettings, *fields: str
) -> DataFrame:
    """Return ``doc_id`` and the given ``fields``: ``n_shingles``, ``digest`` (of the set), ``registers``, ``shingles``."""

    def compute_features(chunk: pa.Array) -> pa.StructArray:
        sets = hyperminhash.compute_shingle_sets(chunk, similarity.shingle_words)
        columns = {
            "n_shingles": sets.lengths,
            "digest": pa.array(map(xxh3_128_digest, sets.rows()), pa.binary()),
            "registers": pa.array(map(bytes, hyperminhash.sketch(sets)), pa.binary()),
            "shingles": sets.to_binary(),
        }
        return pa.StructArray.from_arrays([columns[name] for name in fields], fields)

    schema = ", ".join(
        f"{name} {'bigint' if name == 'n_shingles' else 'binary'}" for name in fields
    )
    features = make_batched_text_udf(texts.sparkSession, compute_features, schema)(
        "text"
    )
    return texts.select("doc_id", features.alias("set")).select("doc_id", "set.*")


def _assign_lsh_buckets(
    representatives: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return each ``doc_id`` with the ``bucket``s to search and its ``reach``, the total size of its shared buckets.

    If two documents share n buckets, the smallest of those is not among the n - 1 largest of either document.
    """
    band_width, min_shared_bands = similarity.banding()
    band_bytes = band_width * REGISTER_DTYPE.itemsize
    bands = representatives.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(N_BUCKETS // band_width - 1)))
    )
    bucket = F.xxhash64(
        "band", F.substring("registers", F.col("band") * band_bytes + 1, band_bytes)
    )
    doc_buckets = bands.select("doc_id", bucket.alias("bucket"))
    shared_buckets = materialize(
        doc_buckets.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    doc_window = Window.partitionBy("doc_id")
    ranked = skew_safe_join(doc_buckets, shared_buckets, "bucket").withColumns(
        {
            "place": F.row_number().over(doc_window.orderBy(F.desc("size"), "bucket")),
            "reach": F.sum("size").over(doc_window),
        }
    )
    return materialize(
        ranked.filter(F.col("place") >= min_shared_bands).select(
            "bucket", "doc_id", "reach"
        )
    )


def _spokes(members: DataFrame) -> DataFrame:
    """Pair each ``doc_id`` with the ``hub`` of each of its buckets and that hub's ``reach``, deduplicating the pairs."""
    best_member = F.max(F.struct("reach", F.col("doc_id").alias("hub")))
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("size"), best_member.alias("best")
    )
    hubs = materialize(buckets.filter("size > 1").select("bucket", "best.*"))
    return materialize(
        skew_safe_join(members.drop("reach"), hubs, "bucket")
        .filter("doc_id != hub")
        .drop("bucket")
        .distinct()
    )


def _find_hub_edges(
    hub_pairs: DataFrame, sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    def matches_hub(
        registers: pa.Array,
        shingles: pa.Array,
        hub_registers: pa.Array,
        hub_shingles: pa.Array,
    ) -> pa.Array:
        members = _Sets.of(registers, shingles)
        hubs = _Sets.of(hub_registers, hub_shingles)
        is_match = similarity.plausible(members, slice(None), hubs, slice(None))
        for row in np.flatnonzero(is_match):
            is_match[row] = similarity.confirmed(
                members.shingles.row(row), hubs.shingles.row(row)
            )
        return pa.array(is_match)

    pairs = hub_pairs.join(sets, "doc_id")
    hub_sets = sets.selectExpr(
        "doc_id AS hub", "registers AS hub_registers", "shingles AS hub_shingles"
    )
    pair_features = skew_safe_join(
        pairs,
        hub_sets,
        "hub",
        skew_like=SkewProfile(hub_pairs, "hub", told_apart_by=["doc_id"]),
    )
    is_match = F.arrow_udf(matches_hub, "boolean")(
        "registers", "shingles", "hub_registers", "hub_shingles"
    )
    return materialize(pair_features.filter(is_match).select(*hub_pairs.columns))


def _with_anchors(members: DataFrame, anchors: DataFrame) -> DataFrame:
    """Add ``anchor``, a node the member is known to be connected to, and ``loose``, true if its hub's anchor differs."""
    with_hub_anchor = skew_safe_join(
        members.drop("anchor"), anchors.toDF("hub", "hub_anchor"), "hub", "left"
    )
    with_both_anchors = with_hub_anchor.join(
        anchors.toDF("doc_id", "anchor"), "doc_id", "left"
    )
    anchor = F.coalesce("anchor", "doc_id")
    flagged = with_both_anchors.withColumns(
        {"anchor": anchor, "loose": anchor != F.coalesce("hub_anchor", "hub")}
    )
    return materialize(flagged.drop("hub_anchor"))


def _count_private_shingles(sets: DataFrame) -> DataFrame:
    """Count the shingles unique to each ``doc_id`` within ``sets`` as ``n_private``, omitting documents with none."""

    def unpack_hashes(shingles: pa.Array) -> pa.Array:
        hashes = Ragged.from_binary(shingles, "i8")
        return pa.ListArray.from_arrays(hashes.offsets.astype(np.int32), hashes.values)

    shingle = F.explode(F.arrow_udf(unpack_hashes, "array<bigint>")("shingles"))
    by_shingle = sets.select("doc_id", shingle.alias("shingle")).groupBy("shingle")
    private_shingles = by_shingle.agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("n")
    ).filter("n = 1")
    return private_shingles.groupBy("doc_id").agg(F.count("*").alias("n_private"))


def _filter_candidate_members(
    members: DataFrame, sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Keep members that could match another, adding ``n_shingles`` and ``close``. Every edge has a close endpoint.

    If p of a member's n shingles are private, its similarity to a member with q private shingles is at most
    (n - p) / (n + q). It is close if this bound meets the threshold for q = p, which must hold for the endpoint with
    fewer private shingles. These are counted only in groups larger than one block; elsewhere p is taken to be zero.
    """
    group_sizes = members.groupBy("hub").agg(
        F.count("*").alias("size"), F.bool_or("loose").alias("is_counted")
    )
    large_groups = materialize(
        group_sizes.filter(
            F.col("is_counted") & (F.col("size") > similarity.block_size)
        ).drop("size")
    )
    large_group_docs = materialize(
        skew_safe_join(members, large_groups, "hub", "left_semi")
        .select("doc_id")
        .distinct()
    )
    private_counts = _count_private_shingles(
        skew_safe_join(sets, large_group_docs, "doc_id", "left_semi", even=True)
    )
    with_sizes = skew_safe_join(members, large_groups, "hub", "left").join(
        sets.select("doc_id", "n_shingles"), "doc_id"
    )

    n_shingles = F.col("n_shingles")
    n_private = F.zeroifnull(F.when(F.col("is_counted"), F.col("n_private")))
    margin = 100 * (n_shingles - n_private) - similarity.min_percent * n_shingles
    is_close = (margin >= similarity.min_percent * n_private).alias("close")
    return materialize(
        with_sizes.join(private_counts, "doc_id", "left")
        .filter(margin >= 0)
        .select(*members.columns, n_shingles, is_close)
    )


def _member_kind() -> Column:
    return F.expr("int(loose) + 2 * int(close)")


def _may_have_new_edges() -> Column:
    """Return an aggregate that is true if a group is open, meaning its members may have undiscovered edges."""
    return (F.min("anchor") != F.max("anchor")) & (
        F.bit_or(_member_kind()) == _BOTH_BITS
    )


def _estimate_tiling_costs(members: DataFrame, block_size: int) -> DataFrame:
    """Estimate ``cost``, the total number of tile rows, for the ``hub`` of each open group."""
    n_neither, n_loose, n_close, n_both = (
        F.count_if(_member_kind() == kind).cast("double") for kind in range(_N_KINDS)
    )
    n_pairs = n_loose * n_close + n_both * (n_neither + n_loose + n_close + n_both / 2)
    cost = F.greatest(F.count("*"), 2 * n_pairs / block_size)
    costs = members.groupBy("hub").agg(
        cost.alias("cost"), _may_have_new_edges().alias("is_open")
    )
    return materialize(costs.filter("is_open").drop("is_open"))


def _merge_overlapping_groups(
    members: DataFrame, anchors: DataFrame, block_size: int
) -> DataFrame:
    """Return the members of open groups, merging overlapping groups into the costliest when that needs fewer tiles."""
    costs = _estimate_tiling_costs(members, block_size)
    with_costs = skew_safe_join(members, costs, "hub")
    if costs.filter(F.col("cost") > block_size).isEmpty():
        return with_costs.drop("cost")
    costliest = F.max(F.struct("cost", "hub")).over(Window.partitionBy("doc_id"))
    by_hub = with_costs.withColumn("costliest", costliest).groupBy("hub", "cost")
    leaders = materialize(by_hub.agg(F.max("costliest").hub.alias("leader")))
    by_leader = skew_safe_join(members, leaders, "hub").groupBy(
        F.col("leader").alias("hub"), "doc_id", "n_shingles"
    )
    merged = _with_anchors(
        materialize(by_leader.agg(F.bool_or("close").alias("close"))), anchors
    )

    unmerged_costs = leaders.groupBy(F.col("leader").alias("hub")).agg(
        F.sum("cost").alias("cost_apart")
    )
    cost_comparison = _estimate_tiling_costs(merged, block_size).join(
        unmerged_costs, "hub"
    )
    merged_hubs = materialize(cost_comparison.filter("cost < cost_apart").select("hub"))
    unmerged_hubs = materialize(
        skew_safe_join(
            leaders, merged_hubs.toDF("leader"), "leader", "left_anti"
        ).select("hub")
    )
    combined = skew_safe_join(members, unmerged_hubs, "hub", "left_semi").unionByName(
        skew_safe_join(merged, merged_hubs, "hub", "left_semi")
    )
    # Deduplicate: a leader's own group may remain unmerged and overlap the merged group under the same hub.
    return combined.groupBy(*members.drop("close").columns).agg(
        F.bool_or("close").alias("close")
    )


def _with_comparison_history(members: DataFrame, hub_pairs: DataFrame) -> DataFrame:
    """Add ``hubs``, the hubs a member was already compared with, and ``met``, the hashes of its preceding groups."""
    compared_hubs = hub_pairs.groupBy("doc_id").agg(F.collect_list("hub").alias("hubs"))
    preceding_groups = F.collect_list(F.xxhash64("hub")).over(
        earlier(Window.partitionBy("doc_id").orderBy("hub"))
    )
    return materialize(
        members.join(compared_hubs, "doc_id").withColumn("met", preceding_groups)
    )


def _plan_tiling(
    members: DataFrame, block_size: int, blocks_per_slice: int
) -> DataFrame:
    """Compute the number of ``blocks`` of each kind and ``n_slices`` for the ``hub`` of each open group."""
    block_fraction = F.least(
        F.greatest(F.lit(1), F.col("n_shingles") / _ORDINARY_SHINGLES) / block_size,
        F.lit(1),
    )
    block_counts = F.array(
        *(
            F.ceil(F.sum(F.when(_member_kind() == kind, block_fraction).otherwise(0)))
            for kind in range(_N_KINDS)
        )
    )
    plans = (
        members.groupBy("hub")
        .agg(block_counts.alias("blocks"), _may_have_new_edges().alias("is_open"))
        .filter("is_open")
    )
    return materialize(
        plans.select(
            "hub",
            "blocks",
            F.ceil(F.array_max("blocks") / blocks_per_slice).alias("n_slices"),
        )
    )


def _block_number() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.get("blocks", _member_kind()))


def _slice_number() -> Column:
    return _block_number() % F.col("n_slices")


def _tiles(members: DataFrame, plans: DataFrame, sets: DataFrame) -> DataFrame:
    """Assign members to each ``tile``: a ``block`` and a ``partner`` in the same slice whose kinds allow new edges."""

    def partner_blocks(n_blocks: Column, kind: Column) -> Column:
        first_block = _slice_number()
        slice_blocks = F.sequence(
            first_block * _N_KINDS + kind,
            n_blocks * _N_KINDS - 1,
            F.col("n_slices") * _N_KINDS,
        )
        return F.when(
            (kind.bitwiseOR(_member_kind()) == _BOTH_BITS) & (first_block < n_blocks),
            slice_blocks,
        ).otherwise(F.array())

    member_columns = ("doc_id", "anchor", "hubs", "met")
    with_blocks = skew_safe_join(members, plans, "hub").select(
        "hub",
        *member_columns,
        (_block_number() * _N_KINDS + _member_kind()).alias("block"),
        F.flatten(F.transform("blocks", partner_blocks)).alias("partners"),
    )
    exploded = with_blocks.join(sets, "doc_id").withColumn(
        "partner", F.explode("partners")
    )
    tile = F.struct(
        "hub",
        F.least("block", "partner").alias("low"),
        F.greatest("block", "partner").alias("high"),
    )
    return exploded.select(
        tile.alias("tile"), *member_columns, "block", "partner", "registers", "shingles"
    )


def _find_candidate_pairs(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row pairs across a tile's two blocks (or within its only block) not yet connected or compared."""
    doc_ids, anchors, blocks, partners = (
        tile[name].to_numpy() for name in ("doc_id", "anchor", "block", "partner")
    )
    hubs, history = (
        Ragged.from_arrow(tile[name].combine_chunks()) for name in ("hubs", "met")
    )
    is_candidate = (blocks[:, None] == partners) & (anchors[:, None] != anchors)
    hub_rows = pc.index_in(hubs.values, pa.array(doc_ids)).fill_null(-1).to_numpy()
    member_rows = hubs.owners()[hub_rows >= 0]
    hub_rows = hub_rows[hub_rows >= 0]
    is_candidate[member_rows, hub_rows] = is_candidate[hub_rows, member_rows] = False
    left_rows, right_rows = np.nonzero(np.triu(is_candidate))
    is_first_comparison = history.in_common(left_rows, right_rows) == 0
    return left_rows[is_first_comparison], right_rows[is_first_comparison]


def _find_edges_in_tile(tile: pa.Table, similarity: SimilaritySettings) -> pa.Table:
    """Return a spanning forest of the matching pairs from `_find_candidate_pairs`, treating each anchor as one node."""
    sets = _Sets.of(
        tile["registers"].combine_chunks(), tile["shingles"].combine_chunks()
    )
    left_rows, right_rows = similarity.links(sets, *_find_candidate_pairs(tile))
    doc_ids = tile["doc_id"].to_numpy()
    components = tile["anchor"].to_numpy().copy()
    endpoints = []
    while len(left_rows):
        endpoints += [left_rows[0], right_rows[0]]
        components[components == components[right_rows[0]]] = components[left_rows[0]]
        is_disconnected = components[left_rows] != components[right_rows]
        left_rows = left_rows[is_disconnected]
        right_rows = right_rows[is_disconnected]
    return pa.table(
        {"doc_id": doc_ids[endpoints[0::2]], "other": doc_ids[endpoints[1::2]]}
    )


def _connect_in_rounds(
    members: DataFrame,
    edges: DataFrame,
    sets: DataFrame,
    similarity: SimilaritySettings,
) -> DataFrame:
    """Compute connected components of ``edges`` plus those found in each group. A group's last round uses one slice."""
    blocks_per_slice = _SLICE_BLOCKS
    while True:
        plans = _plan_tiling(members, similarity.block_size, blocks_per_slice)
        tiles = _tiles(members, plans, sets).groupBy("tile")
        new_edges = tiles.applyInArrow(
            lambda tile: _find_edges_in_tile(tile, similarity),
            "doc_id bigint, other bigint",
        )
        components = connected_components(edges.union(new_edges))
        pending_plans = plans.filter("n_slices > 1")
        if pending_plans.isEmpty():
            return components
        history = F.array_append(
            "met", F.xxhash64("hub", F.lit(blocks_per_slice), _slice_number())
        )
        members = _with_anchors(
            skew_safe_join(members, pending_plans, "hub")
            .withColumn("met", history)
            .select(*members.columns),
            components,
        )
        edges = components.filter("node != component")
        blocks_per_slice = blocks_per_slice * _SLICE_BLOCKS


def _find_components(
    texts: DataFrame, representatives: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    hub_pairs = _spokes(_assign_lsh_buckets(representatives, similarity))
    candidate_ids = materialize(
        hub_pairs.selectExpr("explode(array(doc_id, hub)) AS doc_id").distinct()
    )
    candidates = skew_safe_join(texts, candidate_ids, "doc_id", "left_semi", even=True)
    sets = materialize(
        _compute_shingle_features(
            candidates, similarity, "n_shingles", "registers", "shingles"
        )
    )
    hub_edges = _find_hub_edges(hub_pairs, sets, similarity)
    anchors = materialize(
        hub_edges.groupBy("doc_id").agg(
            F.max(F.struct("reach", "hub")).hub.alias("anchor")
        )
    )
    members = _filter_candidate_members(
        _with_anchors(hub_pairs.drop("reach"), anchors), sets, similarity
    )
    members = _with_comparison_history(
        _merge_overlapping_groups(members, anchors, similarity.block_size), hub_pairs
    )
    return _connect_in_rounds(
        members, hub_edges.select("doc_id", "hub"), sets, similarity
    )


def _assign_duplicate_groups(
    documents: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    spark = documents.sparkSession
    texts = select_id_and_text(documents)
    path = new_scratch_path(spark)
    with scratch_step(spark):
        sketches = materialize(
            _compute_shingle_features(
                texts, similarity, "n_shingles", "digest", "registers"
            )
        )
        is_eligible = F.isnotnull("doc_id") & (F.col("n_shingles") > 0)
        sketches = sketches.withColumn("digest", F.when(is_eligible, F.col("digest")))
        digest_groups = sketches.groupBy("digest").agg(
            F.min("doc_id").alias("node"), F.count("*").alias("n")
        )
        duplicate_digests = materialize(
            digest_groups.filter("digest IS NOT NULL AND n > 1").drop("n")
        )
        nodes = skew_safe_join(
            sketches, duplicate_digests, "digest", "left"
        ).withColumn("node", F.coalesce("node", "doc_id"))
        components = _find_components(
            texts, nodes.filter(is_eligible).filter("node = doc_id"), similarity
        )
        with_components = skew_safe_join(
            nodes.select("doc_id", "n_shingles", "node"), components, "node", "left"
        )
        with_components.selectExpr(
            "doc_id", "n_shingles", "coalesce(component, node) AS component_id"
        ).write.parquet(path)
    assignments = spark.read.schema(
        "doc_id bigint, n_shingles bigint, component_id bigint"
    ).parquet(path)
    return assignments.withColumn("kept", F.expr("doc_id <=> component_id"))


def find_near_duplicate_groups(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles``, ``component_id`` (its component's minimum id) and ``kept``.

    The document with the minimum id is kept, which also breaks ties. Null texts and texts without words match
    nothing; very long texts are shingled in full. Rows that share an id are deduplicated to the one whose text sorts
    first. Rows with a null id match nothing and are kept. Empty input returns no rows, and other columns
    are ignored.
    """
    return _assign_duplicate_groups(
        deduplicate_by_id(documents.select("doc_id", "text")), similarity
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the rows kept by `find_near_duplicate_groups`, preserving all columns regardless of their names."""
    documents = deduplicate_by_id(documents)
    dropped_ids = (
        _assign_duplicate_groups(documents, similarity)
        .filter("NOT kept")
        .select("doc_id")
    )
    return skew_safe_join(
        wrap_rows_in_struct(documents, doc_id=F.col("doc_id")),
        dropped_ids,
        "doc_id",
        "left_anti",
    ).select("document.*")
