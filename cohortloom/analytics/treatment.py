"""Drug treatment analytics for a cohort: first exposures, pathways, adherence and persistence."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.analytics.cohort import with_days_from_index
from cohortloom.analytics.records import Records
from cohortloom.functions.dates import record_end
from cohortloom.operators.frames import first_per_key
from cohortloom.operators.intervals import merge_spans
from cohortloom.operators.survival import kaplan_meier
from cohortloom.runtime.scratch import materialize
from cohortloom.staging import deduplicate_patients

_INGREDIENT_COLUMNS = ("ingredient_concept_id", "ingredient", "drug_class")


def get_drug_supplies(
    records: Records, drug_classes: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return all patients' supplies of the given ingredients in a single scan.

    A combination product counts once per ingredient. The result has the columns of `Records.drugs` plus
    ``ingredient_concept_id``, ``ingredient`` and ``drug_class``.
    """
    products = records.vocabulary.expand(
        records.vocabulary.classed_ingredients(drug_classes)
    )
    return records.drugs(
        products.withColumnRenamed("root_concept_id", "ingredient_concept_id")
    )


def get_first_exposures(supplies: DataFrame, cohort: DataFrame) -> DataFrame:
    """Return each cohort member's first exposure to each ingredient, even if it precedes the diagnosis."""
    exposures = supplies.groupBy("patient", *_INGREDIENT_COLUMNS).agg(
        F.min("start_date").alias("first_exposure_date")
    )
    return with_days_from_index(
        exposures.join(cohort, "patient"), "first_exposure_date"
    )


def first_treatments(exposures: DataFrame) -> DataFrame:
    """Return each treated patient's earliest exposure from the output of `get_first_exposures`.

    Null dates sort last, and ties are broken by ingredient name.
    """
    return first_per_key(
        exposures, ["patient"], ["first_exposure_date", "ingredient"]
    ).selectExpr(
        "patient",
        "first_exposure_date AS first_treatment_date",
        "ingredient AS first_agent",
        "drug_class AS first_agent_class",
        "days_from_index",
    )


def count_pathways(exposures: DataFrame) -> DataFrame:
    """Count patients per treatment pathway, e.g. ``methotrexate > adalimumab+leflunomide``.

    Each ingredient name appears at most once per patient, so the study's ingredient list bounds the collected arrays.
    """
    pathway_counts = materialize(
        exposures.filter("first_exposure_date IS NOT NULL")
        .groupBy("patient", "ingredient")
        .agg(F.min("first_exposure_date").alias("day"))
        .groupBy("patient", "day")
        .agg(F.expr("array_join(sort_array(collect_list(ingredient)), '+') AS step"))
        .groupBy("patient")
        .agg(F.expr("sort_array(collect_list(struct(day, step))).step AS steps"))
        .groupBy(
            F.array_join("steps", " > ").alias("pathway"),
            F.size("steps").alias("n_steps"),
        )
        .agg(F.count("*").alias("n_persons"))
    )
    return pathway_counts.withColumn(
        "share", F.col("n_persons") / pathway_counts.agg(F.sum("n_persons")).scalar()
    )


def compute_adherence(
    supplies: DataFrame, cohort: DataFrame, period_days: int = 365
) -> DataFrame:
    """Compute the proportion of days covered (PDC) in each cohort member's first ``period_days`` on an ingredient.

    Overlapping supply is not carried forward.
    """
    group_keys = ["patient", "ingredient_concept_id", "ingredient"]
    covered_spans = merge_spans(
        supplies.filter("start_date IS NOT NULL"), group_keys, gap_days=0
    )
    capped_end = F.least("end_date", F.date_add("first_exposure_date", period_days - 1))
    return (
        covered_spans.withColumn(
            "first_exposure_date",
            F.min("start_date").over(Window.partitionBy(*group_keys)),
        )
        .groupBy(*group_keys, "first_exposure_date")
        .agg(
            F.sum(F.greatest(F.datediff(capped_end, "start_date") + 1, F.lit(0)))
            .cast("int")
            .alias("days_covered")
        )
        .withColumn("proportion_covered", F.col("days_covered") / period_days)
        .join(cohort.select("patient"), "patient")
    )


def compute_persistence(
    supplies: DataFrame,
    cohort: DataFrame,
    patients: DataFrame,
    as_of: date,
    gap_days: int = 90,
) -> DataFrame:
    """Compute a Kaplan-Meier persistence curve per ingredient, by days since the first supply.

    A patient discontinues at the end of the last supply before the first gap longer than ``gap_days``. If the record
    ends before such a gap could be observed, the patient is censored on the last covered day within the record. The
    same applies if that last supply has no stop date: treatment is probably ongoing, but its duration is unknown.
    """
    group_keys = ["patient", "ingredient", "drug_class"]
    # The minimum struct identifies the latest-starting supply; ties prefer a supply with no stop date.
    last_supply = F.expr("struct(-unix_date(start_date) AS recency, has_stop)")
    dated_supplies = supplies.filter("start_date IS NOT NULL").withColumn(
        "last_supply", last_supply
    )
    subjects = (
        first_per_key(
            merge_spans(dated_supplies, group_keys, gap_days, least=["last_supply"]),
            group_keys,
            ["start_date"],
        )
        .join(cohort.join(deduplicate_patients(patients), "patient"), "patient")
        .withColumn("record_end", record_end("deathdate", as_of))
        .filter("start_date <= record_end")
        .withColumn(
            "days_on_drug", F.datediff(F.least("end_date", "record_end"), "start_date")
        )
        .withColumn(
            "stopped",
            (F.datediff("record_end", "end_date") > gap_days)
            & F.col("last_supply.has_stop"),
        )
    )
    return kaplan_meier(
        subjects, "days_on_drug", "stopped", group=group_keys[1:]
    ).selectExpr(
        *group_keys[1:],
        "days_on_drug",
        "n_at_risk",
        "n_events AS n_stopped",
        "n_censored",
        "survival AS persistent_share"
    )


def compute_untreated_curve(
    cohort: DataFrame, supplies: DataFrame, patients: DataFrame, as_of: date
) -> DataFrame:
    """Compute the Kaplan-Meier share of the cohort still untreated after diagnosis, censoring at each record's end.

    Patients treated before their diagnosis are excluded.
    """
    treatment_starts = supplies.groupBy("patient").agg(
        F.min("start_date").alias("treated_on")
    )
    subjects = (
        cohort.join(deduplicate_patients(patients), "patient")
        .join(treatment_starts, "patient", "left")
        .withColumn("leaves_on", F.least("treated_on", record_end("deathdate", as_of)))
        .filter("index_date <= leaves_on")
        .selectExpr(
            "datediff(leaves_on, index_date) AS days_from_index",
            "treated_on <=> leaves_on AS treated",
        )
    )
    return kaplan_meier(subjects, "days_from_index", "treated").selectExpr(
        "days_from_index",
        "n_at_risk",
        "n_events AS n_treated",
        "n_censored",
        "survival AS untreated_share",
    )
