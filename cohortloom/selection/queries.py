"""Predefined patient selection queries over a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortloom.selection import rules
from cohortloom.selection.quota import count_patients_per_code
from cohortloom.selection.rules import KeepRule
from cohortloom.selection.sampling import sample_exact
from cohortloom.sources.dataset import Dataset
from cohortloom.staging import distinct_patient_ids
from cohortloom.study import DEFAULT_DEMOGRAPHICS, DEFAULT_STUDY, Demographics, Study

DEFAULT_RULES = (
    KeepRule("has_marital", "marital", "present"),
    KeepRule("married", "marital", "equals", "M"),
    KeepRule("had_disease", "had_disease", "equals", True),
)


def _select_patients(dataset: Dataset) -> DataFrame:
    return dataset["patients"].select(
        "id", "birthdate", "deathdate", "gender", "state_name"
    )


def keep_ever_diagnosed(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the patients ever diagnosed with the disease, including those in remission."""
    dataset = Dataset(spark, data_dir)
    return rules.ever_diagnosed(
        _select_patients(dataset), dataset["conditions"], study.disease_code
    )


def keep_active_condition(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the patients whose disease is still active at their death or on the run date."""
    dataset = Dataset(spark, data_dir)
    return rules.still_active(
        _select_patients(dataset),
        dataset["conditions"],
        study.disease_code,
        as_of=study.as_of,
    )


def keep_by_attribute(
    spark: SparkSession,
    data_dir: str,
    keep_rules: Sequence[KeepRule] = DEFAULT_RULES,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Return the patients who pass each rule. A rule may test any patient column or the ``had_disease`` flag."""
    dataset = Dataset(spark, data_dir)
    patients = rules.with_diagnosis_flag(
        dataset["patients"], "had_disease", dataset["conditions"], study.disease_code
    )
    return rules.evaluate_rules(patients, keep_rules)


def keep_demographics(
    spark: SparkSession,
    data_dir: str,
    criteria: Demographics = DEFAULT_DEMOGRAPHICS,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Return the patients in the given state and age range, with their age on the run date."""
    return rules.filter_by_demographics(
        _select_patients(Dataset(spark, data_dir)), criteria, study.as_of
    )


def cohort_attrition(
    spark: SparkSession,
    data_dir: str,
    criteria: Demographics = DEFAULT_DEMOGRAPHICS,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Report how many patients each selection rule excludes from the study population."""
    dataset = Dataset(spark, data_dir)
    return rules.compute_attrition(
        dataset["patients"],
        dataset["conditions"],
        study.disease_code,
        criteria,
        study.as_of,
    )


def count_qualifying_by_code(
    spark: SparkSession, data_dir: str, quota: int = 1000
) -> DataFrame:
    """Count the patients per diagnosis code and flag the codes that meet the quota."""
    return count_patients_per_code(Dataset(spark, data_dir)["conditions"], quota)


def sample_patients_exact(
    spark: SparkSession,
    data_dir: str,
    size: int | None = None,
    seed: int = DEFAULT_STUDY.seed,
) -> DataFrame:
    """Return a reproducible random sample of exactly ``size`` patients, by default half of them."""
    patient_ids = distinct_patient_ids(Dataset(spark, data_dir)["patients"])
    return sample_exact(
        patient_ids,
        patient_ids.selectExpr("count(*) div 2").scalar() if size is None else size,
        seed,
    )
