"""Find runs of consecutive rows with the same value (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.operators.ranking import cumulative_window
from cohortloom.runtime.scratch import materialize


def whole_runs(
    rows: DataFrame, key: str, order: Sequence[str], value: str, *aggregates: Column
) -> DataFrame:
    """Like `run_pieces`, but with one row per run and at most one shuffle. Each key's rows must fit in one task."""
    key_window = Window.partitionBy(key).orderBy(*order)
    return (
        rows.withColumn(
            "_changed", ~F.col(value).eqNullSafe(F.lag(value).over(key_window))
        )
        .withColumn(
            "run_no", F.count_if("_changed").over(cumulative_window(key_window))
        )
        .groupBy(key, "run_no", value)
        .agg(*aggregates)
    )


def run_pieces(
    rows: DataFrame, key: str, order: Sequence[str], value: str, *aggregates: Column
) -> DataFrame:
    """Aggregate each key's runs of consecutive rows with the same ``value``, numbered from 1 in ``run_no``.

    ``value`` must be non-null and ``order`` must be unique. Rows are range-partitioned into equal-sized blocks, so a
    hot key spans many. Runs are detected within each block and linked across blocks using one summary row per key
    and block. Returns one partial aggregate per run and block; group by ``key`` and ``run_no`` to combine them.
    """
    within_block_window = Window.partitionBy(key, "_block").orderBy(*order)
    partial_runs = materialize(
        rows.repartitionByRange(key, *order)
        .withColumn("_block", F.spark_partition_id())
        .withColumn(
            "_changed", ~F.col(value).eqNullSafe(F.lag(value).over(within_block_window))
        )
        .withColumn(
            "_piece",
            F.count_if("_changed").over(cumulative_window(within_block_window)),
        )
        .groupBy(key, "_block", "_piece", value)
        .agg(*aggregates)
    )
    block_summaries = partial_runs.groupBy(key, "_block").agg(
        F.max("_piece").alias("_pieces"),
        F.min_by(value, "_piece").alias("_first"),
        F.max_by(value, "_piece").alias("_last"),
    )
    key_window = Window.partitionBy(key).orderBy("_block")
    continues_run = F.col("_first").eqNullSafe(F.lag("_last").over(key_window))
    offsets = block_summaries.withColumn(
        "_opened", F.col("_pieces") - continues_run.cast("int")
    ).select(
        key,
        "_block",
        (F.sum("_opened").over(cumulative_window(key_window)) - F.col("_pieces")).alias(
            "_offset"
        ),
    )
    return (
        partial_runs.join(offsets, [key, "_block"])
        .withColumn("run_no", F.expr("_offset + _piece"))
        .drop("_block", "_offset", "_piece")
    )
