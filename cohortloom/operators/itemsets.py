"""Exact frequent itemset mining for pairs and triples.

Implements Apriori (Agrawal and Srikant, 1994) without expanding any owner's basket into all its combinations.
MLlib's FP-growth is unsuitable because it cannot limit itemsets to three items: two owners who share a few dozen
items would produce billions of itemsets.
"""

from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.operators.joins import skew_safe_join
from cohortloom.runtime.scratch import materialize
from cohortloom.runtime.sizes import shuffle_partitions

_BATCHES_PER_BITMAP = 32
# Triple counting is distributed across tasks for baskets larger than this.
_MAX_SMALL_BASKET_ITEMS = 32


def _count_pairs(baskets: DataFrame) -> DataFrame:
    """Count pairs with one bitmap of owners per item and task, as in Eclat (Zaki, 2000)."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def count_partition_pairs(batches):
        while chunk := [
            batch.column("items") for batch in islice(batches, _BATCHES_PER_BITMAP)
        ]:
            items = pa.concat_arrays(chunk)
            owner_indices = items.value_parent_indices().to_numpy().astype(np.uint64)
            encoded = items.flatten().dictionary_encode()
            item_names = encoded.dictionary
            bitmaps = np.zeros((len(item_names), len(items) // 64 + 1), np.uint64)
            np.bitwise_or.at(
                bitmaps,
                (encoded.indices.to_numpy(), owner_indices // 64),
                np.uint64(1) << owner_indices % 64,
            )
            for i in range(1, len(item_names)):
                counts = np.bitwise_count(bitmaps[:i] & bitmaps[i]).sum(
                    axis=1, dtype=np.int64
                )
                pair_indices = counts.nonzero()[0]
                columns = [
                    pa.repeat(item_names[i], len(pair_indices)),
                    item_names.take(pair_indices),
                    counts[pair_indices],
                ]
                yield pa.record_batch(columns, names=["one", "other", "n_owners"])

    return (
        baskets.mapInArrow(
            count_partition_pairs, "one string, other string, n_owners bigint"
        )
        .groupBy(
            F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b")
        )
        .agg(F.sum("n_owners").alias("n_owners"))
    )


def _count_triples(baskets: DataFrame, frequent_pairs: DataFrame) -> DataFrame:
    """Count the triples whose three pairs are all frequent, pruning each basket's candidates one item at a time."""
    partners = frequent_pairs.groupBy("a").agg(
        F.sort_array(F.collect_list("b")).alias("partners")
    )

    def extend_prefix(df: DataFrame, item_col: str) -> DataFrame:
        exploded = df.withColumn(item_col, F.explode("items"))
        basket_items = baskets.select(F.explode("items").alias(item_col))
        joined = skew_safe_join(
            exploded,
            partners.toDF(item_col, "partners"),
            item_col,
            skew_like=basket_items,
        )
        return joined.withColumn("items", F.array_intersect("partners", "items")).drop(
            "partners"
        )

    small = extend_prefix(
        baskets.filter(F.size("items").between(3, _MAX_SMALL_BASKET_ITEMS)), "a"
    )
    large = (
        extend_prefix(baskets.filter(F.size("items") > _MAX_SMALL_BASKET_ITEMS), "a")
        .groupBy("a", "items")
        .count()
    )
    # An explicit partition count prevents AQE coalescing: these rows are small until they are exploded.
    repartitioned = large.repartition(
        shuffle_partitions(baskets.sparkSession), "a", "items"
    )
    prefixes = small.withColumn("count", F.lit(1)).unionByName(repartitioned)
    triples = extend_prefix(prefixes, "b").select(
        "a", "b", F.explode("items").alias("c"), "count"
    )
    return triples.groupBy("a", "b", "c").agg(F.sum("count").alias("n_owners"))


def frequent_pairs_and_triples(
    df: DataFrame, owner_col: str, item_col: str, min_owners: int
) -> DataFrame:
    """Return pairs and triples of string items shared by at least ``min_owners``, as sorted ``items`` and ``n_owners``.

    Baskets contain only frequent items. At a fixed support, the number of frequent items does not grow with the
    number of owners: it is at most the mean number of items per owner divided by the support.
    """
    owner_items = materialize(df.select(owner_col, item_col).dropna().distinct())
    frequent_items = (
        owner_items.groupBy(item_col)
        .count()
        .filter(F.col("count") >= min_owners)
        .select(item_col)
    )
    baskets = materialize(
        skew_safe_join(owner_items, frequent_items, item_col, "left_semi")
        .groupBy(owner_col)
        .agg(F.collect_list(item_col).alias("items"))
        .filter("size(items) >= 2")
        .select("items")
    )
    is_frequent = F.col("n_owners") >= min_owners
    pairs = materialize(_count_pairs(baskets).filter(is_frequent))
    triples = _count_triples(baskets, pairs).filter(is_frequent)
    return pairs.selectExpr("array(a, b) AS items", "n_owners").unionByName(
        triples.selectExpr("array(a, b, c) AS items", "n_owners")
    )
