"""Comorbidity prevalence, incidence and co-occurrence within a cohort."""

import math
from collections.abc import Iterable, Mapping
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.analytics.records import Records
from cohortloom.functions.dates import DAYS_PER_YEAR, record_end
from cohortloom.functions.labels import translate
from cohortloom.functions.numbers import rounded_ratio
from cohortloom.operators.frames import create_small_df
from cohortloom.operators.itemsets import frequent_pairs_and_triples
from cohortloom.operators.joins import skew_safe_join
from cohortloom.operators.rollup import with_root_concepts
from cohortloom.runtime.scratch import materialize
from cohortloom.staging import Staging, deduplicate_patients, distinct_patient_ids
from cohortloom.vocabulary.concepts import SNOMED, Vocabulary


def resolve_comorbidity_concepts(
    vocabulary: Vocabulary, comorbidities: Mapping[str, str]
) -> dict[str, int]:
    """Map each comorbidity label to its concept ID, skipping unresolved SNOMED codes."""
    resolved = vocabulary.resolve(comorbidities.values(), SNOMED)
    return {
        label: resolved[code]
        for label, code in comorbidities.items()
        if code in resolved
    }


def comorbidity_status(
    records: Records, cohort: DataFrame, comorbidities: Mapping[str, str]
) -> DataFrame:
    """Return one row per member and labelled SNOMED code, using a single scan of the diagnoses.

    Adds ``comorbidity``, ``snomed_code``, ``concept_id`` (null if unresolved), ``has_it`` (whether the member was
    ever diagnosed with the concept or a descendant) and ``onset_date`` (the earliest dated diagnosis).
    """
    roots = resolve_comorbidity_concepts(records.vocabulary, comorbidities)
    predicates = [F.col("comorbidity") == label for label in comorbidities]
    history = (
        records.conditions(records.vocabulary.descendants(roots, "comorbidity"))
        .groupBy("patient")
        .agg(
            F.array(*map(F.bool_or, predicates))
            .cast("array<boolean>")
            .alias("diagnosed"),
            F.array(*(F.min(F.when(pred, F.col("start_date"))) for pred in predicates))
            .cast("array<date>")
            .alias("onsets"),
        )
    )
    labels = F.lit(list(comorbidities)).cast("array<string>")
    return (
        cohort.join(history, "patient", "left")
        .select("*", F.posexplode(labels).alias("position", "comorbidity"))
        .select(
            *cohort.columns,
            "comorbidity",
            translate(F.col("comorbidity"), comorbidities).alias("snomed_code"),
            translate(F.col("comorbidity"), roots, "bigint").alias("concept_id"),
            F.expr("coalesce(get(diagnosed, position), false) AS has_it"),
            F.expr("get(onsets, position) AS onset_date"),
        )
    )


def _count_with_comorbidity() -> Column:
    """Count members with the comorbidity. An unresolved code yields null to distinguish it from zero cases."""
    return F.expr("if(concept_id IS NULL, NULL, count_if(has_it)) AS n_with")


def prevalence(status: DataFrame) -> DataFrame:
    """Compute the share of the cohort ever diagnosed with each comorbidity, before or after the index date."""
    counts = status.groupBy("comorbidity", "snomed_code", "concept_id").agg(
        _count_with_comorbidity(), F.count("*").alias("n_cohort")
    )
    return counts.withColumn(
        "prevalence", rounded_ratio(F.col("n_with"), F.col("n_cohort"))
    )


def compute_prevalence_by_age_and_gender(
    status: DataFrame, patients: DataFrame
) -> DataFrame:
    """Compute prevalence by gender and ten-year age band at diagnosis."""
    return (
        status.join(deduplicate_patients(patients), "patient")
        .groupBy(
            "comorbidity",
            "concept_id",
            F.expr("if(gender IN ('F', 'M'), gender, 'unknown') AS gender"),
            F.expr(
                "int(floor((year(index_date) - year(birthdate)) / 10) * 10) AS age_band"
            ),
        )
        .agg(F.count("*").alias("n_members"), _count_with_comorbidity())
        .withColumn("prevalence", F.expr("n_with / n_members"))
        .drop("concept_id")
    )


def compute_incidence(
    status: DataFrame, resolved_labels: Iterable[str], patients: DataFrame, as_of: date
) -> DataFrame:
    """Compute prevalent cases at the index date and the incidence rate over follow-up, per resolved comorbidity."""
    counts = (
        status.join(deduplicate_patients(patients), "patient")
        .withColumn("record_end", record_end("deathdate", as_of))
        .filter("index_date <= record_end")
        .withColumn("at_risk", F.expr("onset_date IS NULL OR onset_date > index_date"))
        .groupBy("comorbidity")
        .agg(
            F.expr("count_if(NOT at_risk) AS n_prevalent"),
            F.expr("count_if(at_risk) AS n_at_risk"),
            F.expr("count_if(at_risk AND onset_date <= record_end) AS n_incident"),
            F.expr(
                "sum(if(at_risk, datediff(least(onset_date, record_end), index_date), 0)) AS person_days"
            ),
        )
    )
    labels = create_small_df(
        status.sparkSession, zip(resolved_labels), "comorbidity string"
    )
    rate = F.try_divide(F.col("n_incident") * (1000 * DAYS_PER_YEAR), "person_days")
    return (
        labels.join(counts, "comorbidity", "left")
        .fillna(0)
        .withColumn("rate_per_1000_years", rate)
    )


def compute_condition_group_prevalence(
    staging: Staging, vocabulary: Vocabulary, cohort: DataFrame
) -> DataFrame:
    """Roll up diagnoses to their ancestor concepts and compare prevalence between members and non-members."""
    population = materialize(
        distinct_patient_ids(staging["patients"])
        .join(cohort.selectExpr("patient", "true AS is_member"), "patient", "left")
        .fillna({"is_member": False})
    )
    n_members, n_others = population.selectExpr(
        "count_if(is_member)", "count_if(NOT is_member)"
    ).first()
    conditions = staging["conditions"].select("patient", "code")
    patient_codes = skew_safe_join(
        conditions.distinct(), population, "patient", even=True
    )
    return (
        with_root_concepts(
            patient_codes,
            vocabulary.roots_of_codes(SNOMED),
            "code",
            "patient",
            skew_like=conditions,
        )
        .selectExpr("root_concept_id AS concept_id", "patient", "is_member")
        .distinct()
        .groupBy("concept_id")
        .agg(
            F.expr("count_if(is_member) AS n_members_with"),
            F.expr("count_if(NOT is_member) AS n_others_with"),
        )
        .withColumn(
            "member_prevalence", F.try_divide("n_members_with", F.lit(n_members))
        )
        .withColumn("other_prevalence", F.try_divide("n_others_with", F.lit(n_others)))
        .withColumn(
            "prevalence_ratio", F.try_divide("member_prevalence", "other_prevalence")
        )
    )


def find_frequent_itemsets(
    staging: Staging,
    vocabulary: Vocabulary,
    cohort: DataFrame,
    disease_code: str,
    min_support: float = 0.005,
) -> DataFrame:
    """Find pairs and triples of comorbid diagnoses that meet ``min_support`` and occur in at least two members."""
    members = cohort.select("patient")
    n_members = members.count()
    min_members = max(2, math.ceil(Fraction(str(min_support)) * n_members))
    disease_concepts = vocabulary.descendants(
        vocabulary.resolve([disease_code], SNOMED), "disease"
    )
    disease_codes = (
        vocabulary.codes(SNOMED)
        .join(disease_concepts, "concept_id", "left_semi")
        .select("code")
    )
    other_codes = (
        vocabulary.codes(SNOMED).select("code").join(disease_codes, "code", "left_anti")
    )
    conditions = staging["conditions"].select("patient", "code")
    patient_codes = skew_safe_join(
        skew_safe_join(conditions, other_codes, "code", "left_semi"),
        members,
        "patient",
        "left_semi",
        skew_like=conditions,
    )
    return frequent_pairs_and_triples(
        patient_codes, "patient", "code", min_members
    ).select(
        F.array_join("items", "+").alias("codes"),
        F.size("items").alias("n_codes"),
        F.col("n_owners").alias("n_persons"),
        F.try_divide("n_owners", F.lit(n_members)).alias("support"),
    )
