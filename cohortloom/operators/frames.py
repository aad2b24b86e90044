"""Helpers for creating, conforming, unioning and deduplicating DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.schemas import Columns, parse_columns, to_ddl


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows via Arrow, so its size is known and reading it needs no Python worker."""
    rows = list(rows)
    column_values = {
        name: [row[index] for row in rows]
        for index, name in enumerate(parse_columns(schema))
    }
    return spark.createDataFrame(pa.table(column_values), schema)


def create_empty_df(spark: SparkSession, columns: Columns) -> DataFrame:
    return spark.createDataFrame(
        pa.table({name: [] for name in columns}), to_ddl(columns)
    )


def conform_to_schema(
    df: DataFrame, columns: Columns, **computed: Column | str
) -> DataFrame:
    """Select exactly the declared columns, in order, and cast them to their declared types.

    ``computed`` defines the columns missing from ``df``, each as an expression or the name of another column.
    """
    expressions = {
        name: F.col(value) if isinstance(value, str) else value
        for name, value in computed.items()
    }
    casts = (
        f"CAST({name} AS {sql_type}) AS {name}" for name, sql_type in columns.items()
    )
    return (df.withColumns(expressions) if expressions else df).selectExpr(*casts)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union named DataFrames, recording each row's source name in ``label_col``."""
    return union_all(df.withColumn(label_col, F.lit(name)) for name, df in dfs.items())


def summarize_groups(
    df: DataFrame, label_col: str, labels: Iterable[str], *aggregates: Column
) -> DataFrame:
    """Compute ``n_rows`` and ``aggregates`` per ``label_col``, including any ``labels`` that have no rows.

    Each group is padded with one row of nulls, which the aggregates must ignore.
    """
    placeholders = create_small_df(df.sparkSession, zip(labels), f"{label_col} string")
    padded = union_all([df.withColumn("_real", F.lit(True)), placeholders])
    return padded.groupBy(label_col).agg(F.count("_real").alias("n_rows"), *aggregates)


def summarize_each(
    dfs: Mapping[str, DataFrame], label_col: str, *aggregates: Column
) -> DataFrame:
    """Apply `summarize_groups` with one group per named DataFrame, including empty ones."""
    return summarize_groups(
        union_with_label(dfs, label_col), label_col, dfs, *aggregates
    )


def merge_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate to one row per non-null key, taking the minimum non-null value of each column."""
    min_values = [F.min(name).alias(name) for name in df.columns if name != key]
    return df.dropna(subset=key).groupBy(key).agg(*min_values)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, sorted by ``order_by`` ascending with nulls last.

    Unlike a ranking window, this reduces every partition to one row per key before the shuffle.
    """
    sort_key = F.struct(
        *(part for column in order_by for part in (F.isnull(column), column))
    )
    payload = F.struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(F.min_by(payload, sort_key).alias("_first"))
        .select(*keys, "_first.*")
    )


def with_column_evaluated_once(
    df: DataFrame, output_col: str, expression: Column
) -> DataFrame:
    """Add an expensive column, ensuring that it is evaluated only once per row.

    Catalyst inlines a regular column's expression into every filter on it, but does not inline generators.
    """
    return df.withColumn(output_col, F.explode(F.array(expression)))
