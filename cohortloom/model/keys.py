"""Dense integer surrogate keys for the export's string ids, shared by all model tables.

Key maps are hash-bucketed by source id, so joins shuffle only the other side regardless of map size.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.operators.joins import SkewProfile, skew_safe_join
from cohortloom.operators.ranking import hash_rank
from cohortloom.runtime.sizes import is_bucketed, is_tiny, shuffle_partitions
from cohortloom.sources.buckets import BucketSpec, supports_bucketing
from cohortloom.sources.store import Snapshot, Transaction


class KeyMap(NamedTuple):
    """A table that maps each distinct ``id`` of a staging table to a surrogate key from 1 to N.

    ``n_joins`` is the number of jobs that may join to it concurrently, and that share the broadcast size limit.
    """

    table: str
    source_table: str
    text_id: str
    key: str
    n_joins: int = 1

    def number(self, staged_df: DataFrame, after: int = 0) -> DataFrame:
        """Assign keys from ``after + 1`` to the ids in ``staged_df``. The result depends only on the set of ids."""
        ids = staged_df.selectExpr(f"id AS {self.text_id}").filter(
            f"{self.text_id} IS NOT NULL"
        )
        return hash_rank(ids, self.text_id, self.key, distinct=True).withColumn(
            self.key, F.col(self.key) + after
        )

    def store(self, txn: Transaction, keys: DataFrame) -> None:
        """Append ``keys`` to the map, using one bucket per shuffle partition, or fewer for a small map.

        The map is rewritten if it is unbucketed or has too few buckets. If the folder does not support bucketing, the
        map is stored unbucketed and large joins shuffle it.
        """
        all_keys = txn[self.table].unionByName(keys) if self.table in txn else keys
        n_buckets = shuffle_partitions(txn.spark)
        if is_tiny(all_keys):
            n_buckets = min(n_buckets, 4 * txn.spark.sparkContext.defaultParallelism)
        old_spec = txn.entries[self.table].buckets if self.table in txn else None
        new_spec = (
            BucketSpec(self.text_id, n_buckets)
            if supports_bucketing(txn.spark, txn.folder)
            else None
        )
        can_append = (
            BucketSpec(*old_spec).count >= n_buckets
            if old_spec and new_spec
            else old_spec == new_spec
        )
        if can_append:
            txn.append(self.table, keys)
        else:
            txn.drop(self.table)
            txn.append(self.table, all_keys, buckets=new_spec)

    def open(self, snapshot: Snapshot) -> DataFrame:
        """Read the stored map as a bucketed table for joins, unless it is small enough to broadcast."""
        return (
            snapshot[self.table]
            if is_tiny(snapshot[self.table], self.n_joins)
            else snapshot.in_buckets(self.table)
        )

    def unseen(self, staged_df: DataFrame, snapshot: Snapshot) -> DataFrame:
        """Return the rows of ``staged_df`` whose id has no surrogate key yet."""
        if self.table not in snapshot:
            return staged_df
        existing_ids = self.open(snapshot).select(self.text_id).toDF("id")
        return skew_safe_join(
            staged_df,
            existing_ids,
            "id",
            "left_anti",
            in_place=is_bucketed(existing_ids),
        )

    def attach(
        self,
        df: DataFrame,
        key_maps: Mapping[str, DataFrame],
        how: str = "inner",
        skew_like: DataFrame | SkewProfile | None = None,
        even: bool = False,
    ) -> DataFrame:
        """Join the surrogate key onto ``df``. Unmatched rows are dropped, or get a null key with ``how="left"``."""
        key_map_df = key_maps[self.table]
        join_options = {"in_place": is_bucketed(key_map_df), "n_joins": self.n_joins}
        return skew_safe_join(
            df,
            key_map_df,
            self.text_id,
            how,
            skew_like=skew_like,
            even=even,
            **join_options,
        )


PERSONS = KeyMap("person_map", "patients", "patient", "person_id")
# Each of the five core event tables joins to the visit map in a separate job.
VISITS = KeyMap(
    "visit_map", "encounters", "encounter", "visit_occurrence_id", n_joins=5
)
KEY_MAPS = (PERSONS, VISITS)


def open_key_maps(snapshot: Snapshot) -> dict[str, DataFrame]:
    return {
        key_map.table: key_map.open(snapshot)
        for key_map in KEY_MAPS
        if key_map.table in snapshot
    }
