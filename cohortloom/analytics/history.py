"""Patient timelines and charges relative to the index date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.model.costs import CHARGED_TABLES, COST_DOMAINS, get_event_charges
from cohortloom.operators.frames import union_all
from cohortloom.operators.joins import skew_safe_join, split_hot_keys
from cohortloom.operators.ranking import earlier, repeat_rows
from cohortloom.runtime.scratch import materialize_unless_tiny
from cohortloom.staging import Staging, union_coded_events, union_patient_ids


def _number_events_by_patient(events: DataFrame) -> DataFrame:
    """Add ``event_no`` and ``previous_date`` in one shuffle, processing each patient in a single task."""
    patient_window = Window.partitionBy("patient").orderBy(
        "event_date", "event_kind", F.asc_nulls_last("code")
    )
    return events.withColumns(
        {
            "event_no": F.row_number().over(patient_window).cast("bigint"),
            "previous_date": F.lag("event_date").over(patient_window),
        }
    )


def _number_events_by_day(events: DataFrame, cohort: DataFrame) -> DataFrame:
    """Add ``event_no`` and ``previous_date`` for members with too many events for a single task.

    Identical events are aggregated into counts, ordered within each day, and offset by the total of earlier days.
    """
    day_keys = ["patient", "event_date"]
    event_counts = materialize_unless_tiny(events.groupBy(*events.columns).count())
    patient_window = Window.partitionBy("patient").orderBy("event_date")
    day_offsets = (
        event_counts.groupBy(*day_keys)
        .agg(F.sum("count").alias("count"))
        .join(cohort, "patient")
        .select(
            *day_keys,
            "index_date",
            F.sum("count").over(earlier(patient_window)).alias("n_earlier_days"),
            F.lag("event_date").over(patient_window).alias("previous_day"),
        )
    )
    day_window = Window.partitionBy(*day_keys).orderBy(
        "event_kind", F.asc_nulls_last("code")
    )
    event_offsets = event_counts.withColumn(
        "n_earlier_today", F.sum("count").over(earlier(day_window))
    ).join(day_offsets, day_keys)
    return repeat_rows(event_offsets, "count", "copy_no").selectExpr(
        *events.columns,
        "index_date",
        "coalesce(n_earlier_days, 0) + coalesce(n_earlier_today, 0) + copy_no AS event_no",
        "if(n_earlier_today IS NULL AND copy_no = 1, previous_day, event_date) AS previous_date",
    )


def build_timeline(staging: Staging, cohort: DataFrame) -> DataFrame:
    """Number each member's dated events by date, kind and code, and add the days since the previous event.

    Only hot keys (patients who would overload a task) incur the extra shuffles needed to partition by day.
    """
    dated_events = union_coded_events(staging).filter(
        "event_date IS NOT NULL AND patient IS NOT NULL"
    )
    regular_events, hot_key_events = split_hot_keys(
        dated_events.select("patient", "event_date", "event_kind", "code"), ["patient"]
    )
    numbered = _number_events_by_patient(
        skew_safe_join(regular_events, cohort, "patient", even=True)
    )
    if hot_key_events is not None:
        numbered = numbered.unionByName(_number_events_by_day(hot_key_events, cohort))
    return numbered.selectExpr(
        "patient",
        "event_no",
        "event_date",
        "event_kind",
        "code",
        "datediff(event_date, index_date) AS days_from_index",
        "datediff(event_date, previous_date) AS days_since_previous",
    )


def sum_charges_around_index(
    staging: Staging, cohort: DataFrame, window_days: int = 365
) -> DataFrame:
    """Count events and sum charges per member and cost domain for ``window_days`` on each side of the index date.

    The index date belongs to the post-index window. Members without an index date are excluded.
    """
    members = cohort.filter("index_date IS NOT NULL")
    charges = get_event_charges(staging).select(
        "patient", "cost_domain_id", "event_date", "total_charge"
    )
    charges_in_window = (
        skew_safe_join(
            charges,
            members,
            "patient",
            skew_like=union_patient_ids(staging, *CHARGED_TABLES),
        )
        .selectExpr(
            "patient",
            "cost_domain_id",
            "total_charge",
            "datediff(event_date, index_date) AS day",
        )
        .filter(F.col("day").between(-window_days, window_days - 1))
    )
    # Placeholders ensure a row per member and domain. Their null day excludes them from both windows.
    placeholders = members.select(
        "patient", F.explode(F.lit(list(COST_DOMAINS))).alias("cost_domain_id")
    )
    return (
        union_all([charges_in_window, placeholders])
        .groupBy("patient", "cost_domain_id")
        .agg(
            F.expr("count_if(day < 0) AS n_before"),
            F.expr("count_if(day >= 0) AS n_after"),
            F.expr(
                "coalesce(sum(total_charge) FILTER (WHERE day < 0), 0) AS charge_before"
            ),
            F.expr(
                "coalesce(sum(total_charge) FILTER (WHERE day >= 0), 0) AS charge_after"
            ),
        )
    )
