"""Running totals, ranks and sequential IDs, computed without moving a whole table or group into one task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cohortloom.operators.joins import skew_safe_join
from cohortloom.runtime.scratch import materialize, materialize_unless_tiny
from cohortloom.runtime.sizes import shuffle_partitions

_BLOCKS_PER_PARTITION = 8
_COPIES_PER_CHUNK = 10_000


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Set an ordered window's frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def earlier(window: WindowSpec) -> WindowSpec:
    """Set an ordered window's frame to all rows preceding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def running_total(
    df: DataFrame,
    group: Sequence[str],
    block: Column,
    order_by: Sequence[Column | str],
    weight: Column,
) -> DataFrame:
    """Add ``running_total``, the cumulative sum of ``weight`` per group sorted by ``order_by``, and ``group_total``.

    ``block`` splits each group into a bounded number of ranges and must be non-decreasing in ``order_by``.
    Blocks are sorted independently; only their totals, one row per block, are combined in a single task.
    """
    blocked = _with_block_key(df, group, block)
    return _with_running_totals(blocked, blocked, group, order_by, weight)


def _with_block_key(df: DataFrame, group: Sequence[str], block: Column) -> DataFrame:
    return df.withColumn("_block", F.struct(*group, block.alias("_position")))


def _with_running_totals(
    blocked: DataFrame,
    to_sort: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column | str],
    weight: Column,
) -> DataFrame:
    """Compute `running_total` over ``to_sort``, with block totals from ``blocked``, which must contain the same rows."""
    group_window = Window.partitionBy(*(f"_block.{name}" for name in group))
    offsets = (
        blocked.groupBy("_block")
        .agg(F.sum(weight).alias("_weight"))
        .select(
            "_block",
            F.sum("_weight")
            .over(earlier(group_window.orderBy("_block._position")))
            .alias("_before"),
            F.sum("_weight").over(group_window).alias("group_total"),
        )
    )
    block_running_total = F.sum(weight).over(
        cumulative_window(Window.partitionBy("_block").orderBy(*order_by))
    )
    return (
        to_sort.withColumn("_within", block_running_total)
        .join(offsets, "_block")
        .withColumn("running_total", F.expr("coalesce(_before, 0) + _within"))
        .drop("_block", "_before", "_within")
    )


def hash_rank(
    df: DataFrame,
    key: Column | str,
    output_col: str,
    *,
    seed: int = 0,
    group: Sequence[str] = (),
    distinct: bool = False,
) -> DataFrame:
    """Number each group's rows from 1, ordered by ``md5("<seed>:<key>")``. ``key`` must be a unique string.

    The order is pseudorandom and depends only on the seed and the set of keys. With ``distinct``, the input may
    contain duplicate rows, which are dropped in the same shuffle.
    """
    prefix_length = math.ceil(
        math.log(_BLOCKS_PER_PARTITION * shuffle_partitions(df.sparkSession), 16)
    )
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    blocked = _with_block_key(df, group, F.substring(digest, 1, prefix_length))
    # The digest is as long as a key, so recompute it after the shuffle instead of shuffling it.
    repartitioned = blocked.repartition("_block")
    if distinct:
        blocked = repartitioned = repartitioned.distinct()
    ranked = _with_running_totals(
        blocked, repartitioned, group, [digest, key], F.lit(1)
    )
    return ranked.withColumnRenamed("running_total", output_col).drop("group_total")


def number_rows(df: DataFrame, output_col: str, after: int = 0) -> DataFrame:
    """Assign sequential IDs starting at ``after + 1`` to rows that have no key, without shuffling them.

    The rows are first written to scratch files, since a row's position in a file is stable across task retries.
    """
    return number_stored_rows(materialize(df, compact=True), output_col, after)


def number_stored_rows(df: DataFrame, output_col: str, after: int = 0) -> DataFrame:
    """Assign IDs as in `number_rows` to a scan of whole Parquet files, using cumulative footer row counts as offsets."""
    indexed = df.selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS _index"
    )
    offset = F.zeroifnull(F.sum("count").over(earlier(Window.orderBy("_file"))))
    offsets = materialize_unless_tiny(
        indexed.groupBy("_file")
        .count()
        .select("_file", (offset + after + 1).alias("_first"))
    )
    return skew_safe_join(indexed, offsets, "_file").selectExpr(
        f"_first + _index AS {output_col}", *df.columns
    )


def repeat_rows(df: DataFrame, count_col: str, output_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, numbered from 1 in ``output_col``. Large counts are split across tasks."""
    chunks = df.withColumn(
        "_from", F.expr(f"explode(sequence(1L, {count_col}, {_COPIES_PER_CHUNK}))")
    )
    copy_number = F.expr(
        f"explode(sequence(_from, least(_from + {_COPIES_PER_CHUNK - 1}, {count_col})))"
    )
    # An explicit partition count prevents AQE coalescing: chunks are tiny until they are exploded.
    repartitioned = chunks.repartition(
        shuffle_partitions(df.sparkSession), *chunks.columns
    )
    return repartitioned.withColumn(output_col, copy_number).drop("_from")
