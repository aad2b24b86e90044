"""Hard negative mining: find rows with a different label that score almost as high as an anchor's positives.

Candidates are hash-partitioned into shards and anchors into blocks. Each block searches each shard's `SortedLists` in a
task of bounded size, which emits only the top-k rows per score window. Partitioning does not depend on labels, so
frequent labels cause no skew. The search is exact and runs twice: once for the positives, then for the negatives in
score windows derived from those positives.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.llm.sorted_lists import SortedLists
from cohortloom.llm.workers import prepare_workers
from cohortloom.runtime.scratch import materialize
from cohortloom.runtime.sizes import shuffle_partitions

_SCORE_LIMITS = np.iinfo(np.int64)
# Number of anchors per vectorized search of the sorted lists.
_ANCHOR_BATCH_SIZE = 128
_SEARCH_RESULT_COLUMNS = ("anchor_id", "window", "vec_id", "score")


@dataclass(frozen=True)
class MiningSettings:
    """Settings for hard negative mining.

    Each anchor gets up to ``n_positives`` positives, and each positive gets up to ``n_negatives`` negatives scoring
    between ``min_percent`` and ``max_percent`` of its score. A vector component x is quantized to floor(``scale`` * x).
    A task holds about ``shard_rows`` candidates and ``block_rows`` anchors; neither setting affects the result.
    """

    n_positives: int = 5
    n_negatives: int = 5
    min_percent: int = 80
    max_percent: int = 100
    scale: int = 256
    shard_rows: int = 16_384
    block_rows: int = 16_384


def _prepare_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    """Return valid rows deduplicated by ``vec_id``, with ``label``, the quantized ``vector`` and ``is_anchor``."""
    vector = F.col("embedding").cast("array<double>")
    quantized = embeddings.filter(
        F.forall(vector, lambda x: F.abs(x) < math.inf)
    ).select(
        F.col("vec_id").cast("bigint").alias("vec_id"),
        "label",
        F.transform(vector, lambda x: F.floor(scale * x)).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    deduped = (
        quantized.dropna()
        .groupBy("vec_id")
        .agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row"))
    )
    return materialize(deduped.select("vec_id", "row.*"))


def _pad_lists(lists: pa.ChunkedArray, width: int, filling: int = 0) -> np.ndarray:
    matrix = np.full((len(lists), width), filling, np.int64)
    matrix[np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]] = (
        pc.list_flatten(lists).to_numpy()
    )
    return matrix


def _max_list_length(*columns: pa.ChunkedArray) -> int:
    return max(1, *(pc.max(pc.list_value_length(column)).as_py() for column in columns))


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, same_label: bool
) -> pa.Table:
    """Return the shard's top ``k`` rows per anchor and score window. ``window`` is a 0-based index into ``lows``."""
    results = [np.zeros((len(_SEARCH_RESULT_COLUMNS), 0), np.int64)]
    if len(block) and len(shard):
        shard = shard.sort_by("vec_id")
        anchor_ids = block["vec_id"].to_numpy()
        candidate_ids = shard["vec_id"].to_numpy()
        classes = pc.unique(shard["label"])
        anchor_labels, labels = (
            pc.index_in(t["label"], classes).fill_null(-1).to_numpy()
            for t in (block, shard)
        )
        n_dims = _max_list_length(block["vector"], shard["vector"])
        n_windows = _max_list_length(block["lows"])
        index = SortedLists(_pad_lists(shard["vector"], n_dims))
        anchors = _pad_lists(block["vector"], n_dims)
        lows = _pad_lists(block["lows"], n_windows, filling=1)
        highs = _pad_lists(block["highs"], n_windows)
        for batch in np.array_split(
            np.arange(len(block)), math.ceil(len(block) / _ANCHOR_BATCH_SIZE)
        ):

            def is_eligible(anchor_idx: np.ndarray, row_idx: np.ndarray) -> np.ndarray:
                labels_match = anchor_labels[batch[anchor_idx]] == labels[row_idx]
                return (labels_match == same_label) & (
                    anchor_ids[batch[anchor_idx]] != candidate_ids[row_idx]
                )

            hits = index.search(
                anchors[batch], lows[batch], highs[batch], k, is_eligible
            )
            anchor_idx, window_idx = np.divmod(hits.window, n_windows)
            results.append(
                np.stack(
                    [
                        anchor_ids[batch[anchor_idx]],
                        window_idx,
                        candidate_ids[hits.row],
                        hits.score,
                    ]
                )
            )
    return pa.table(list(np.concatenate(results, axis=1)), _SEARCH_RESULT_COLUMNS)


def _find_top_k(
    anchors: DataFrame,
    corpus: DataFrame,
    grid: tuple[int, int],
    k: int,
    same_label: bool,
) -> DataFrame:
    """Return the top ``k`` corpus rows per anchor and score window across all shards, with a 1-based ``rank``."""
    axis_sizes = dict(zip(("block", "shard"), grid))
    n_tiles = math.prod(grid)

    def group_by_tile(df: DataFrame, hash_axis: str, replica_axis: str) -> DataFrame:
        hashed = df.withColumn(
            hash_axis, F.pmod(F.xxhash64("vec_id"), F.lit(axis_sizes[hash_axis]))
        )
        replicas = hashed.withColumn(
            replica_axis,
            F.explode(F.sequence(F.lit(0), F.lit(axis_sizes[replica_axis] - 1))),
        )
        tile = F.col("block") * axis_sizes["shard"] + F.col("shard")
        # Both sides derive from the same DataFrame, so re-alias the columns to avoid ambiguous references.
        tiled = replicas.select(tile, *df.columns).toDF("tile", *df.columns)
        # Tiles are small but compute-heavy, so Spark must not coalesce their partitions.
        return tiled.repartition(
            min(4 * n_tiles, 4 * shuffle_partitions(corpus.sparkSession)), "tile"
        ).groupBy("tile")

    tiles = group_by_tile(anchors, "block", "shard").cogroup(
        group_by_tile(corpus, "shard", "block")
    )
    schema = ", ".join(f"{name} bigint" for name in _SEARCH_RESULT_COLUMNS)
    hits = tiles.applyInArrow(
        lambda block, shard: _search_shard(block, shard, k, same_label), schema
    )
    rank_window = Window.partitionBy("anchor_id", "window").orderBy(
        F.desc("score"), "vec_id"
    )
    return hits.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    settings: MiningSettings = MiningSettings(),
) -> DataFrame:
    """Mine (anchor, positive, negative) triplets for the rows that satisfy ``is_anchor``.

    Reads ``vec_id``, ``embedding`` and ``label``. A row's score is its quantized inner product with the anchor.
    Positives are the top-scoring other rows with the anchor's label. A positive's negatives are the top-scoring rows
    with a different label within its score window. Returns ``anchor_id``, ``positive_id``, the negative's 1-based
    ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``. An empty window, such as that of a positive
    scoring below zero, produces no triplets.

    Ties are broken by lowest id. Rows with a null id, label or vector, or a null or non-finite component, are dropped.
    Duplicate ids resolve to the row with the smallest (label, vector). Shorter vectors, including empty ones, are
    zero-padded. Empty input returns no rows, and other columns are ignored. Fails if scores could overflow 64 bits.
    """
    spark = embeddings.sparkSession
    prepare_workers(spark)
    corpus = _prepare_embeddings(embeddings, is_anchor, settings.scale)
    anchors = corpus.filter("is_anchor")
    n_rows, n_anchors = corpus.agg(F.count("*"), F.count_if("is_anchor")).first()
    n_blocks = max(math.ceil(n_anchors / settings.block_rows), 1)
    grid = n_blocks, math.ceil(
        max(
            n_rows / settings.shard_rows,
            spark.sparkContext.defaultParallelism / n_blocks,
        )
    )

    full_score_range = {
        "lows": F.array(F.lit(_SCORE_LIMITS.min)),
        "highs": F.array(F.lit(_SCORE_LIMITS.max)),
    }
    top_k = _find_top_k(
        anchors.withColumns(full_score_range),
        corpus,
        grid,
        settings.n_positives,
        same_label=True,
    )
    positives = materialize(
        top_k.selectExpr(
            "anchor_id",
            "bigint(rank - 1) AS window",
            "vec_id AS positive_id",
            "score AS positive_score",
        )
    )

    def percent_of_score(percent: int) -> Column:
        return F.col("positive_score").cast("decimal(20,0)") * percent / 100

    bounds = F.ceil(percent_of_score(settings.min_percent)), F.floor(
        percent_of_score(settings.max_percent)
    )
    window = F.struct(
        "window",
        *(
            bound.cast("bigint").alias(name)
            for bound, name in zip(bounds, ("low", "high"))
        ),
    )
    per_anchor = positives.groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(window)).alias("windows")
    )
    windows = per_anchor.selectExpr(
        "anchor_id AS vec_id", "windows.low AS lows", "windows.high AS highs"
    )
    negatives = _find_top_k(
        anchors.join(windows, "vec_id"),
        corpus,
        grid,
        settings.n_negatives,
        same_label=False,
    )
    return negatives.join(positives, ["anchor_id", "window"]).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )
