"""Time-to-event estimates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.operators.ranking import cumulative_window


def kaplan_meier(
    subjects: DataFrame,
    day_col: str,
    event_col: str,
    *,
    group: Sequence[str] = (),
    weight: str | None = None
) -> DataFrame:
    """Estimate the Kaplan-Meier curve from event or censoring times (``day_col``) and event flags (``event_col``).

    Returns ``n_at_risk``, ``n_events``, ``n_censored`` and ``survival`` for each group and day with an event or
    censoring. Subjects are aggregated by day first, so each window partition has at most one row per calendar day.
    """
    subject_weight = F.col(weight) if weight else F.lit(1)
    daily_counts = subjects.groupBy(*group, day_col).agg(
        F.sum(F.when(F.col(event_col), subject_weight).otherwise(0)).alias("n_events"),
        F.sum(F.when(F.col(event_col), 0).otherwise(subject_weight)).alias(
            "n_censored"
        ),
    )
    window = Window.partitionBy(*group)
    at_risk = F.expr("sum(n_events + n_censored)").over(
        cumulative_window(window.orderBy(F.desc(day_col)))
    )
    survival = F.product(1 - F.try_divide("n_events", "n_at_risk")).over(
        cumulative_window(window.orderBy(day_col))
    )
    return daily_counts.withColumn("n_at_risk", at_risk).withColumn(
        "survival", survival
    )
