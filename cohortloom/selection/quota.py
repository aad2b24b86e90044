"""Check whether enough patients have a disease to meet a study's quota."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.errors import PreconditionError
from cohortloom.staging import distinct_patient_ids

# Percentage of patients to sample when a study does not specify a count.
DEFAULT_QUOTA_PERCENT = 20


def default_quota(patients: DataFrame) -> int:
    return distinct_patient_ids(patients).count() * DEFAULT_QUOTA_PERCENT // 100


def count_patients_per_code(conditions: DataFrame, quota: int) -> DataFrame:
    """Return the exact distinct patient count and a ``meets_quota`` flag for each diagnosis code."""
    diagnoses = conditions.filter("code IS NOT NULL AND patient IS NOT NULL")
    counts = diagnoses.groupBy("code").agg(
        F.count_distinct("patient").alias("n_patients")
    )
    return counts.withColumn("meets_quota", F.col("n_patients") >= quota)


def require_quota(n_qualifying: int, quota: int) -> None:
    if n_qualifying < quota:
        raise PreconditionError(
            f"Only {n_qualifying} patients qualify, but {quota} are needed."
        )
