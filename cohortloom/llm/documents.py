"""Helpers for preparing operator input from documents and computing running totals over documents or turns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.operators.frames import first_per_key, union_all
from cohortloom.operators.joins import skew_safe_join
from cohortloom.operators.ranking import repeat_rows, running_total
from cohortloom.runtime.scratch import materialize

# Maximum number of rows with the same id that may go to a single task without salting.
_SMALL_ROW_COUNT = 100


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` cast to bigint and ``text`` with nulls replaced by empty strings."""
    return documents.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id", "coalesce(text, '') AS text"
    )


def wrap_rows_in_struct(documents: DataFrame, **keys: Column) -> DataFrame:
    """Wrap each row in a ``document`` struct alongside ``keys``, so input column names cannot collide with internal ones."""
    return documents.select(
        F.struct("*").alias("document"),
        *(key.alias(name) for name, key in keys.items()),
    )


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row whose text sorts first. All rows with a null id are kept.

    If there are no duplicates, only the ids are shuffled.
    """
    id_counts = documents.dropna(subset="doc_id").groupBy("doc_id").count()
    duplicate_ids = id_counts.filter("count > 1").select("doc_id")
    if duplicate_ids.isEmpty():
        return documents
    wrapped = wrap_rows_in_struct(documents, doc_id=F.col("doc_id"))
    duplicate_ids = materialize(duplicate_ids)
    order_by = ["document.text", F.to_json("document")]
    deduplicated = first_per_key(
        skew_safe_join(wrapped, duplicate_ids, "doc_id", "left_semi"),
        ["doc_id"],
        order_by,
    )
    return (
        skew_safe_join(wrapped, duplicate_ids, "doc_id", "left_anti")
        .unionByName(deduplicated)
        .select("document.*")
    )


def salt_duplicate_ids(documents: DataFrame) -> DataFrame:
    """Apply `select_id_and_text` and add a ``copy`` salt column for distributing identical rows across tasks.

    The salt is null unless the id (including the null id) is skewed. If no id is skewed, only the ids are shuffled.
    """
    # Wrap the id in a struct to make the join key null-safe.
    df = select_id_and_text(documents).withColumns(
        {"copy": F.lit(None).cast("bigint"), "key": F.struct("doc_id")}
    )
    skewed_keys = (
        df.groupBy("key")
        .count()
        .filter(F.col("count") > _SMALL_ROW_COUNT)
        .select("key")
    )
    if not skewed_keys.isEmpty():
        skewed_keys = materialize(skewed_keys)
        row_counts = materialize(
            skew_safe_join(df, skewed_keys, "key", "left_semi")
            .groupBy("doc_id", "text")
            .count()
        )
        df = union_all(
            [
                skew_safe_join(df, skewed_keys, "key", "left_anti"),
                repeat_rows(row_counts, "count", "copy"),
            ]
        )
    return df.select("doc_id", "text", "copy")


def range_partitioned_running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    weight: Column,
) -> DataFrame:
    """Compute `running_total` for any value distribution by range partitioning each group.

    The range boundaries are sampled, so the partitions are materialized to keep them stable.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    return running_total(partitioned, group_by, F.col("_range"), order_by, weight).drop(
        "_range"
    )
