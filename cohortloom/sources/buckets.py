"""Bucketed Parquet files, which can be joined on the bucket column without a shuffle.

Spark supports bucketing only through its catalog, so the files are temporarily registered as an external table.
Dropping that table does not delete its files, and any other reader sees them as plain Parquet.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cohortloom.runtime.filesystem import literal_pattern, qualify_path
from cohortloom.runtime.scratch import COMPACT_CODEC, materialize, new_scratch_path
from cohortloom.runtime.sizes import shuffle_partitions
from cohortloom.schemas import to_ddl


class BucketSpec(NamedTuple):
    column: str
    count: int


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"spark_catalog.default.cohortloom_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def supports_bucketing(spark: SparkSession, path: str) -> bool:
    """Return whether the catalog can find files under ``path``. It treats brackets, braces and asterisks as globs."""
    location = qualify_path(spark, path)
    return literal_pattern(location) == location


def repartition_by_bucket(df: DataFrame, bucket_col: str, n_buckets: int) -> DataFrame:
    """Repartition ``df`` into one partition per bucket."""
    return df.repartition(n_buckets, bucket_col)


def write_buckets(df: DataFrame, path: str, bucket_col: str, n_buckets: int) -> None:
    """Write a DataFrame partitioned by `repartition_by_bucket` to a new directory, one file per bucket."""
    spark = df.sparkSession
    writer = df.write.bucketBy(n_buckets, bucket_col).sortBy(bucket_col)
    with _temp_table_name(spark) as table_name:
        writer.saveAsTable(
            table_name,
            "parquet",
            path=qualify_path(spark, path),
            compression=COMPACT_CODEC,
        )


def read_buckets(
    spark: SparkSession,
    paths: Sequence[str],
    schema: str,
    bucket_col: str,
    n_buckets: int,
) -> DataFrame:
    """Read sibling directories written by `write_buckets` with the same bucket spec. Each has one file per bucket."""
    parent = qualify_path(spark, paths[0]).rpartition("/")[0]
    location = f"{parent}/{{{','.join(path.rpartition('/')[2] for path in paths)}}}"
    escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
    storage_clause = f"CLUSTERED BY (`{bucket_col}`) INTO {n_buckets} BUCKETS LOCATION '{escaped_location}'"
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet {storage_clause}"
        )
        return spark.table(table_name)


def materialize_in_buckets(df: DataFrame, bucket_col: str) -> DataFrame:
    """Materialize with one bucket per shuffle partition, or unbucketed if the scratch path cannot support bucketing."""
    spark = df.sparkSession
    path = new_scratch_path(spark)
    n_buckets = shuffle_partitions(spark)
    if not supports_bucketing(spark, path):
        return materialize(df)
    write_buckets(
        repartition_by_bucket(df, bucket_col, n_buckets), path, bucket_col, n_buckets
    )
    return read_buckets(spark, [path], to_ddl(dict(df.dtypes)), bucket_col, n_buckets)
