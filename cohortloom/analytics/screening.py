"""Screen all drug-condition pairs using sequence symmetry analysis (Hallas, 1996).

If a drug has no effect on a condition, the first diagnosis is about as likely to occur shortly before drug initiation
as shortly after it. The design is self-controlled and does not adjust for trends in prescribing or diagnosis.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.analytics.cohort import get_all_disease_index_dates
from cohortloom.functions.dates import to_calendar_date, record_end
from cohortloom.operators.joins import skew_safe_join
from cohortloom.runtime.scratch import materialize
from cohortloom.staging import Staging, deduplicate_patients
from cohortloom.vocabulary.concepts import RXNORM, Vocabulary


def _get_ingredient_start_dates(
    staging: Staging, vocabulary: Vocabulary, as_of: date, window_days: int
) -> DataFrame:
    """Return the first supply date per patient and ingredient, requiring at least ``window_days`` of follow-up."""
    ingredients = vocabulary.roots_of_codes(RXNORM, vocabulary.ingredients()).toDF(
        "code", "ingredient_concept_id"
    )
    supplies = staging["medications"].select(
        "patient", "code", to_calendar_date("start_time").alias("start_date")
    )
    return (
        skew_safe_join(supplies, ingredients, "code")
        .groupBy("patient", "ingredient_concept_id")
        .agg(F.min("start_date").alias("start_date"))
        .join(deduplicate_patients(staging["patients"]), "patient")
        .filter(F.datediff(record_end("deathdate", as_of), "start_date") >= window_days)
        .select("patient", "ingredient_concept_id", "start_date")
    )


def compute_sequence_symmetry(
    staging: Staging, vocabulary: Vocabulary, as_of: date, window_days: int = 365
) -> DataFrame:
    """Count first diagnoses in the window before and after drug initiation, per ingredient and condition group.

    Both sides are aggregated to their earliest dates and joined on patient and time bucket. Each drug start matches
    only nearby onsets, and the vocabulary size bounds the join fan-out even for a catch-all patient ID.
    """
    drug_starts = materialize(
        _get_ingredient_start_dates(staging, vocabulary, as_of, window_days)
    )
    onsets = get_all_disease_index_dates(staging, vocabulary).filter(
        "index_date IS NOT NULL"
    )

    def to_time_bucket(date_col: str, offset_days: int = 0) -> Column:
        return F.floor((F.unix_date(date_col) + offset_days) / (2 * window_days))

    overlapping_buckets = F.explode(
        F.array(
            to_time_bucket("start_date", -window_days),
            to_time_bucket("start_date", window_days),
        )
    )
    days_to_onset = F.datediff("index_date", "start_date")
    counts = (
        drug_starts.withColumn("stretch", overlapping_buckets)
        .join(
            onsets.withColumn("stretch", to_time_bucket("index_date")),
            ["patient", "stretch"],
        )
        .filter(F.abs(days_to_onset).between(1, window_days))
        .groupBy(
            "ingredient_concept_id",
            F.col("root_concept_id").alias("condition_concept_id"),
        )
        .agg(
            F.count_if(days_to_onset < 0).alias("n_before"),
            F.count_if(days_to_onset > 0).alias("n_after"),
        )
    )
    exposed_counts = drug_starts.groupBy("ingredient_concept_id").agg(
        F.count("*").alias("n_exposed")
    )
    return counts.join(exposed_counts, "ingredient_concept_id").selectExpr(
        "ingredient_concept_id",
        "condition_concept_id",
        "n_exposed",
        "n_before",
        "n_after",
        "try_divide(n_after, n_before) AS sequence_ratio",
    )
