"""Predefined data quality checks for the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from cohortloom.model.build import ensure_core
from cohortloom.quality import integrity, preconditions, profiles
from cohortloom.selection.quota import DEFAULT_QUOTA_PERCENT
from cohortloom.sources.dataset import Dataset
from cohortloom.sources.store import TableStore
from cohortloom.staging import distinct_patient_ids
from cohortloom.study import DEFAULT_STUDY, Study
from cohortloom.vocabulary.concepts import Vocabulary


def check_run_preconditions(
    spark: SparkSession,
    data_dir: str,
    quota: int | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Report the row counts and precondition checks for extraction, mapping and analysis.

    The quota defaults to 20% of the patients. Pass the report to `preconditions.raise_on_error` to fail on errors.
    """
    dataset = Dataset(spark, data_dir)
    default_quota = (
        distinct_patient_ids(dataset["patients"])
        .selectExpr(f"count(*) * {DEFAULT_QUOTA_PERCENT} div 100")
        .scalar()
    )
    return preconditions.check_study(
        dataset,
        Vocabulary(dataset),
        study.disease_code,
        default_quota if quota is None else quota,
    )


def staging_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged events that the mapping would drop, leave unlinked or load with invalid dates."""
    return profiles.profile_event_quality(Dataset(spark, data_dir))


def model_integrity_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the stored events that violate each constraint on ids, foreign keys, observation periods and domains.

    If ``output`` has no model, one is first built from the staged tables.
    """
    dataset = Dataset(spark, data_dir)
    store = TableStore(spark, output)
    ensure_core(store, dataset, Vocabulary(dataset), DEFAULT_STUDY.as_of)
    return integrity.integrity_report(store, Vocabulary(dataset))


def approx_measurement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the value distribution per test and unit to help detect implausible results."""
    return profiles.profile_numeric_values(Dataset(spark, data_dir))
