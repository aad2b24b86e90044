"""Disease cohort selection, index dates and control matching."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.analytics.records import Records
from cohortloom.errors import PreconditionError
from cohortloom.operators.joins import skew_safe_join
from cohortloom.operators.ranking import hash_rank
from cohortloom.operators.rollup import with_root_concepts
from cohortloom.runtime.scratch import materialize
from cohortloom.staging import Staging, deduplicate_patients, distinct_patient_ids
from cohortloom.vocabulary.concepts import SNOMED, Vocabulary


def get_diagnoses_for_code(records: Records, code: str) -> DataFrame:
    """Return ``patient`` and ``start_date`` for every diagnosis of a SNOMED code or its descendants."""
    root = records.vocabulary.resolve([code], SNOMED)
    descendants = records.vocabulary.hierarchy.filter(
        F.col("root_concept_id").isin(list(root.values()))
    )
    return records.conditions(descendants.select("concept_id"))


def find_cohort(records: Records, code: str) -> DataFrame:
    """Return each known ``patient`` with the disease, using the earliest diagnosis date as ``index_date``.

    The index date is null if all of a member's diagnoses are undated. An unresolved code yields an empty cohort.
    """
    diagnosed = (
        get_diagnoses_for_code(records, code)
        .groupBy("patient")
        .agg(F.min("start_date").alias("index_date"))
    )
    # Avoid a semi join: Catalyst would push it below the aggregation and shuffle every diagnosis by patient.
    return diagnosed.join(records.patients(), "patient")


def get_validated_cohort(records: Records, code: str) -> DataFrame:
    """Materialize `find_cohort` for reuse. Raise `PreconditionError` for an unresolved code or an empty cohort."""
    cohort = materialize(find_cohort(records, code))
    if not cohort.isEmpty():
        return cohort
    if not records.vocabulary.resolve([code], SNOMED):
        raise PreconditionError(
            f"SNOMED code {code} has no standard concept in the loaded vocabulary."
        )
    raise PreconditionError(
        f"The cohort is empty: nobody has a diagnosis under SNOMED code {code}."
    )


def with_days_from_index(df: DataFrame, date_col: str) -> DataFrame:
    """Replace ``index_date`` with ``days_from_index``, the signed number of days from it to ``date_col``."""
    return df.withColumn("days_from_index", F.datediff(date_col, "index_date")).drop(
        "index_date"
    )


def get_all_disease_index_dates(staging: Staging, vocabulary: Vocabulary) -> DataFrame:
    """Roll up diagnoses to an ``index_date`` per known ``patient`` and standard SNOMED ``root_concept_id``."""
    conditions = staging["conditions"].select("patient", "code", "start_date")
    first_diagnoses = conditions.groupBy("patient", "code").agg(
        F.min("start_date").alias("start_date")
    )
    matched_diagnoses = skew_safe_join(
        first_diagnoses, distinct_patient_ids(staging["patients"]), "patient", even=True
    )
    roots = vocabulary.roots_of_codes(
        SNOMED, vocabulary.codes(SNOMED).toDF("concept_code", "root_concept_id")
    )
    by_root = with_root_concepts(
        matched_diagnoses, roots, "code", "patient", skew_like=conditions
    ).groupBy("patient", "root_concept_id")
    return by_root.agg(F.min("start_date").alias("index_date"))


def count_new_members_by_cohort(staging: Staging, vocabulary: Vocabulary) -> DataFrame:
    """Count new members per year and total members for the cohort of every standard SNOMED concept."""
    roots = vocabulary.codes(SNOMED).toDF("concept_code", "root_concept_id")
    yearly_counts = (
        get_all_disease_index_dates(staging, vocabulary)
        .groupBy("root_concept_id", F.year("index_date").alias("index_year"))
        .agg(F.count("*").alias("n_new"))
        .withColumn(
            "n_cohort", F.sum("n_new").over(Window.partitionBy("root_concept_id"))
        )
    )
    return yearly_counts.join(roots, "root_concept_id").selectExpr(
        "root_concept_id AS concept_id",
        "concept_code",
        "index_year",
        "n_new",
        "n_cohort",
    )


def match_controls(cohort: DataFrame, patients: DataFrame, seed: int) -> DataFrame:
    """Match each member to a ``control_patient`` outside the cohort by gender and birth year.

    Members and candidates are ranked separately in random order within each stratum and paired by rank, so matching
    is without replacement. The control is null if the member's gender or birth year is null or no candidates remain.
    """
    population = (
        deduplicate_patients(patients)
        .selectExpr("patient", "gender", "year(birthdate) AS birth_year")
        .join(cohort.withColumn("is_member", F.lit(True)), "patient", "left")
        .fillna({"is_member": False})
        .filter("is_member OR (gender IS NOT NULL AND birth_year IS NOT NULL)")
    )
    return (
        hash_rank(
            materialize(population),
            "patient",
            "rank",
            seed=seed,
            group=["gender", "birth_year", "is_member"],
        )
        .groupBy("gender", "birth_year", "rank")
        .agg(
            F.expr("max(patient) FILTER (WHERE is_member) AS member"),
            F.expr("max(patient) FILTER (WHERE NOT is_member) AS control_patient"),
            F.max("index_date").alias("index_date"),
        )
        .filter("member IS NOT NULL")
        .selectExpr(
            "member AS patient", "index_date", "gender", "birth_year", "control_patient"
        )
    )
