"""Interval merging (gaps and islands) for date spans that overlap or are separated by a small gap.

A span is a row with ``start_date <= end_date``. Merging aggregates spans to one row per key and start date before
applying any window, so the window size for even the hottest key is bounded by the number of calendar days.

If present, the ``n_spans`` column weights each row, so merged periods can be merged again with new rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.operators.ranking import earlier, cumulative_window


def label_periods(spans: DataFrame, keys: Sequence[str], gap_days: int) -> DataFrame:
    """Label each span with the ``period_no`` of its merged period. All spans for a key are processed in one task.

    A span starts a new period if it begins more than ``gap_days`` after the latest end of the spans that start earlier.
    """
    window = Window.partitionBy(*keys).orderBy("start_date")
    gaps = spans.withColumn(
        "_gap", F.datediff("start_date", F.max("end_date").over(earlier(window)))
    )
    is_new_day = ~F.col("start_date").eqNullSafe(F.lag("start_date").over(window))
    flagged = gaps.withColumn(
        "_opens", F.isnull("_gap") | is_new_day & (F.col("_gap") > gap_days)
    )
    return flagged.withColumn(
        "period_no", F.count_if("_opens").over(cumulative_window(window))
    ).drop("_gap", "_opens")


def label_start_days(
    spans: DataFrame, keys: Sequence[str], gap_days: int, least: Sequence[str] = ()
) -> DataFrame:
    """Aggregate spans to one row per key and start date, labeled with the ``period_no`` of its merged period.

    A day starts a new period if it is more than ``gap_days`` after the latest preceding end date. Each row also has
    the day's latest ``end_date``, its ``n_spans`` and the minimum of each column in ``least``.
    """
    span_count = F.sum("n_spans") if "n_spans" in spans.columns else F.count("*")
    daily_spans = spans.groupBy(*keys, "start_date").agg(
        F.max("end_date").alias("end_date"),
        span_count.alias("n_spans"),
        *(F.min(name).alias(name) for name in least),
    )
    return label_periods(daily_spans, keys, gap_days)


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap_days: int, least: Sequence[str] = ()
) -> DataFrame:
    """Return one row per key and merged period with its date range, ``n_spans`` and the minimum of each ``least`` column."""
    return (
        label_start_days(spans, keys, gap_days, least)
        .groupBy(*keys, "period_no")
        .agg(
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            F.sum("n_spans").alias("n_spans"),
            *(F.min(name).alias(name) for name in least),
        )
        .drop("period_no")
    )
