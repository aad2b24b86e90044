"""Longitudinal analysis of laboratory markers of disease activity in a cohort."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.analytics.cohort import with_days_from_index
from cohortloom.analytics.records import Records
from cohortloom.functions.dates import DAYS_PER_YEAR
from cohortloom.functions.labels import translate
from cohortloom.model.eras import ERA_GAP_DAYS
from cohortloom.operators.frames import union_all
from cohortloom.operators.intervals import merge_spans
from cohortloom.operators.joins import skew_safe_join
from cohortloom.operators.quantiles import exact_quantiles
from cohortloom.runtime.scratch import materialize, materialize_unless_tiny
from cohortloom.vocabulary.concepts import LOINC


def marker_results(records: Records, markers: Mapping[str, str]) -> DataFrame:
    """Return all patients' results for the labelled LOINC codes, with the label as ``marker``.

    Descendant concepts are not matched and unresolved markers are skipped. Results without a numeric value are kept.
    """
    test_concepts = records.vocabulary.resolve(markers.values(), LOINC)
    labels = {
        test_concepts[code]: label
        for label, code in markers.items()
        if code in test_concepts
    }
    return records.measurements(test_concepts).withColumn(
        "marker", translate(F.col("measurement_concept_id"), labels)
    )


def progression(results: DataFrame, cohort: DataFrame) -> DataFrame:
    """Restrict `marker_results` to cohort members and add the signed number of days from diagnosis."""
    return with_days_from_index(
        skew_safe_join(results, cohort, "patient"), "measurement_date"
    ).select(
        "measurement_concept_id",
        "patient",
        "measurement_date",
        "days_from_index",
        "value_as_number",
        "marker",
    )


def compute_trajectory(results: DataFrame, period_days: int = 90) -> DataFrame:
    """Compute counts, mean and exact quartiles of `progression` results per marker and period around diagnosis."""
    group_keys = ["marker", "period_no"]
    readings = materialize(
        results.dropna(subset=["value_as_number", "days_from_index"]).selectExpr(
            "marker",
            f"int(floor(days_from_index / {period_days:d})) AS period_no",
            "patient",
            "value_as_number",
        )
    )
    period_stats = readings.groupBy(*group_keys).agg(
        F.count("*").alias("n_readings"),
        F.count_distinct("patient").alias("n_persons"),
        F.avg("value_as_number").alias("mean_value"),
    )
    quartiles = {"q1_value": 0.25, "median_value": 0.5, "q3_value": 0.75}
    return period_stats.join(
        exact_quantiles(readings, group_keys, "value_as_number", quartiles), group_keys
    )


def fit_patient_trends(results: DataFrame, min_readings: int = 3) -> DataFrame:
    """Fit a least-squares line per member and marker to `progression` results on or after the index date.

    The fit uses running moments, so a member's readings do not need to be in a single partition.
    """
    years = F.col("days_from_index") / DAYS_PER_YEAR
    return (
        results.filter("value_as_number IS NOT NULL AND days_from_index >= 0")
        .groupBy("patient", "marker")
        .agg(
            F.count("*").alias("n_readings"),
            F.regr_slope("value_as_number", years).alias("slope_per_year"),
            F.regr_intercept("value_as_number", years).alias("value_at_index"),
            F.expr("min(days_from_index) < max(days_from_index) AS spans_days"),
        )
        .filter(f"n_readings >= {min_readings:d} AND spans_days")
        .drop("spans_days")
    )


def compute_treatment_response(
    results: DataFrame,
    first_treatments: DataFrame,
    baseline_days: tuple[int, int] = (-180, 0),
    followup_days: tuple[int, int] = (90, 365),
    target_day: int = 180,
) -> DataFrame:
    """Compare each treated member's last baseline daily mean with the follow-up daily mean nearest ``target_day``.

    Days are relative to the member's first treatment.
    """
    day, value = F.col("day"), F.col("value")
    treated = materialize_unless_tiny(
        first_treatments.select("patient", "first_agent", "first_treatment_date")
    )
    daily_means = (
        skew_safe_join(
            results.select(
                "patient", "marker", "measurement_date", "value_as_number"
            ).dropna(),
            treated,
            "patient",
        )
        .withColumn("day", F.datediff("measurement_date", "first_treatment_date"))
        .filter(day.between(*baseline_days) | day.between(*followup_days))
        .groupBy("patient", "marker", "first_agent", "day")
        .agg(F.avg("value_as_number").alias("value"))
    )
    paired_readings = daily_means.groupBy("patient", "marker", "first_agent").agg(
        F.max(F.when(day.between(*baseline_days), F.struct(day, value))).alias(
            "baseline"
        ),
        F.min(
            F.when(
                day.between(*followup_days),
                F.struct(F.abs(day - target_day), day, value),
            )
        ).alias("followup"),
    )
    return paired_readings.filter("baseline IS NOT NULL").selectExpr(
        "patient",
        "marker",
        "first_agent",
        "baseline.day AS baseline_day",
        "baseline.value AS baseline_value",
        "followup.day AS followup_day",
        "followup.value AS followup_value",
        "try_divide(followup.value, baseline.value) AS value_ratio",
    )


def summarize_levels_by_regimen(
    results: DataFrame, supplies: DataFrame, drug_classes: Sequence[str]
) -> DataFrame:
    """Summarize marker levels by the drug classes with an active era on the test date.

    The regimen is ``none``, a single class name, or ``both``. If more than two classes are configured, active class
    names are joined with ``+``. To avoid a range join, a running sum scans each patient's test days and era boundaries
    once in date order. Results are pre-aggregated by day, so partition size is bounded by the date range.
    """
    boundaries = merge_spans(
        supplies.filter("start_date IS NOT NULL"),
        ["patient", "ingredient_concept_id", "drug_class"],
        ERA_GAP_DAYS,
    ).selectExpr(
        "patient",
        "drug_class",
        "stack(2, start_date, 1, date_add(end_date, 1), -1) AS (day, change)",
    )
    daily_totals = (
        results.dropna(subset=["value_as_number", "measurement_date"])
        .groupBy("patient", "marker", F.col("measurement_date").alias("day"))
        .agg(F.count("*").alias("n"), F.sum("value_as_number").alias("total"))
    )
    cumulative_window = Window.partitionBy("patient").orderBy("day")
    open_eras = {
        name: F.sum(F.when(F.col("drug_class") == name, F.col("change"))).over(
            cumulative_window
        )
        for name in drug_classes
    }
    active_classes = F.array_compact(
        F.array(*(F.when(n_open > 0, name) for name, n_open in open_eras.items()))
    )
    regimen = f"""CASE WHEN size(taken) = 0 THEN 'none'
                       WHEN size(taken) = 2 AND {len(drug_classes)} = 2 THEN 'both'
                       ELSE array_join(taken, '+') END AS regimen"""
    return (
        union_all([daily_totals, boundaries])
        .withColumn("taken", active_classes.cast("array<string>"))
        .filter("marker IS NOT NULL")
        .groupBy("marker", F.expr(regimen))
        .agg(
            F.sum("n").alias("n_readings"),
            F.count_distinct("patient").alias("n_persons"),
            F.expr("sum(total) / sum(n) AS mean_value"),
        )
    )
