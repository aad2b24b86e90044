"""Data quality and value range profiles for staged events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.dates import to_calendar_date
from cohortloom.functions.parsing import parse_number
from cohortloom.operators.frames import create_small_df, union_with_label, union_all
from cohortloom.operators.joins import SkewProfile, skew_safe_join
from cohortloom.runtime.scratch import materialize_unless_tiny
from cohortloom.schemas import PROVENANCE
from cohortloom.sources.dataset import stored_name
from cohortloom.staging import (
    EVENT_SOURCES,
    EventSource,
    Staging,
    deduplicate_patients,
    filter_measurements,
    filter_known_patients,
)

# Exports are monthly, so a row that arrives later than this missed its scheduled export.
LATE_AFTER_DAYS = 31

_COUNT_COLUMNS = (
    "n_rows",
    "n_unknown_patient",
    "n_unlinked",
    "n_other_patient",
    "n_undated",
    "n_reversed",
    "n_outside_life",
    "n_late",
    "n_repeats",
)

_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
# The relative rank error of each quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def _deduplicate_events(events: DataFrame, source: EventSource) -> DataFrame:
    """Return one row per distinct event, with its total (``n_rows``) and late-arriving (``n_late``) row counts.

    Duplicates are identified by a row hash to avoid shuffling long notes.
    """
    # Cast to string to preserve full timestamp precision.
    content = F.array(
        *(
            F.col(name).cast("string")
            for name in events.columns
            if name not in PROVENANCE
        )
    )
    exported_on = (
        F.col("exported_on") if "exported_on" in events.columns else F.lit(None)
    )
    is_late = F.datediff(exported_on, to_calendar_date(source.start)) > LATE_AFTER_DAYS
    return events.groupBy(
        "patient",
        "encounter",
        to_calendar_date(source.start).alias("day"),
        (
            F.col(source.stop) < F.col(source.start) if source.stop else F.lit(False)
        ).alias("is_reversed"),
        F.unhex(F.sha2(F.to_json(content), 256)).alias("digest"),
    ).agg(F.count("*").alias("n_rows"), F.count_if(is_late).alias("n_late"))


def _violation_counts(**checks: str) -> list[Column]:
    return [
        F.expr(f"sum(n_rows) FILTER (WHERE {condition})").alias(name)
        for name, condition in checks.items()
    ]


def profile_event_quality(staging: Staging) -> DataFrame:
    """Count the rows per event table that the mapping would drop, leave unlinked or load with invalid dates.

    Each violation is counted independently, as are late-arriving and duplicate rows. Events are pre-aggregated
    by patient, encounter and day before their foreign keys are checked.
    """
    deduplicated = {
        stored_name(table): _deduplicate_events(staging[table], source)
        for table, source in EVENT_SOURCES.items()
    }
    events = (
        union_with_label(deduplicated, "table_name")
        .groupBy("table_name", "patient", "encounter", "day")
        .agg(
            *_violation_counts(n_rows="true", n_reversed="is_reversed"),
            F.sum("n_late").alias("n_late"),
            F.expr("sum(n_rows - 1) AS n_repeats"),
        )
    )
    event_keys = union_all(
        staging[table].select("patient", "encounter") for table in EVENT_SOURCES
    )
    skew = SkewProfile(event_keys, "patient", "encounter", ["encounter", "patient"])
    lifespans = deduplicate_patients(staging["patients"]).select(
        "patient", "birthdate", "deathdate"
    )
    # Few encounters have multiple patients, so only the lookup of the first patient needs to shuffle the events.
    encounter_patients = staging["encounters"].selectExpr("id AS encounter", "patient")
    patient_bounds = materialize_unless_tiny(
        encounter_patients.groupBy("encounter").agg(
            F.min("patient").alias("attendee"), F.max("patient").alias("last")
        )
    )
    multi_patient_encounters = skew_safe_join(
        encounter_patients,
        patient_bounds.filter("attendee != last").select("encounter"),
        "encounter",
    ).distinct()
    for lookup, join_keys, match_flag in (
        (lifespans, ["patient"], "known_patient"),
        (patient_bounds.drop("last"), ["encounter"], "known_encounter"),
        (
            materialize_unless_tiny(multi_patient_encounters),
            ["encounter", "patient"],
            "also_named",
        ),
    ):
        events = skew_safe_join(
            events,
            lookup.withColumn(match_flag, F.lit(True)),
            join_keys,
            "left",
            skew_like=skew,
        )
    placeholder_rows = create_small_df(
        event_keys.sparkSession,
        ([stored_name(t)] for t in EVENT_SOURCES),
        "table_name string",
    )
    violation_exprs = _violation_counts(
        n_unknown_patient="known_patient IS NULL",
        n_unlinked="known_encounter IS NULL",
        n_other_patient="known_encounter AND patient IS NOT NULL AND NOT (patient <=> attendee OR also_named IS TRUE)",
        n_undated="day IS NULL",
        n_outside_life="day < birthdate OR day > deathdate",
    )
    sum_exprs = (
        F.sum(name).alias(name)
        for name in ("n_rows", "n_reversed", "n_late", "n_repeats")
    )
    report = (
        union_all([events, placeholder_rows])
        .groupBy("table_name")
        .agg(*violation_exprs, *sum_exprs)
    )
    return report.select("table_name", *_COUNT_COLUMNS).fillna(0)


def profile_numeric_values(staging: Staging) -> DataFrame:
    """Return the exact count, min and max and the approximate quantiles of numeric results per test code and unit."""
    measurements = filter_measurements(staging["observations"]).filter(
        "code IS NOT NULL"
    )
    values = measurements.select(
        "patient", "code", "units", parse_number(F.col("obs_value")).alias("value")
    )
    return (
        filter_known_patients(values, staging["patients"])
        .groupBy("code", "units")
        .agg(
            F.count("value").alias("n_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.percentile_approx(
                "value", list(_QUANTILES.values()), _QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
        .filter("n_values > 0")
        .withColumns(
            {name: F.col("quantiles")[index] for index, name in enumerate(_QUANTILES)}
        )
        .drop("quantiles")
    )
