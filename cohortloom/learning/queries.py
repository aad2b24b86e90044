"""Entry points that run the predefined models on the disease cohort in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortloom.analytics.workup import open_study
from cohortloom.learning import courses, prescribing
from cohortloom.learning.comparison import TreatmentComparison
from cohortloom.study import CRP, DEFAULT_STUDY, Study


def predict_biologic_start(
    spark: SparkSession,
    data_dir: str,
    train_before: date = date(2020, 1, 1),
    diagnosed_before: date = date(2023, 1, 1),
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Predict which newly diagnosed members will start a biologic within two years, training on earlier diagnoses."""
    data, workup = open_study(spark, data_dir, study)
    return prescribing.biologic_start_scores(
        workup, data["patients"], train_before, diagnosed_before
    )


def first_line_propensity(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Estimate each treated member's propensity score for a first-line biologic, for balancing the treatment groups."""
    data, workup = open_study(spark, data_dir, study)
    return prescribing.estimate_biologic_first_propensity(workup, data["patients"], CRP)


def cluster_marker_courses(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Cluster members into three groups by their inflammation (CRP) trajectory around diagnosis."""
    _, workup = open_study(spark, data_dir, study)
    return courses.cluster_courses(workup.progression, CRP, study.seed)


def compare_treatment_outcomes(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Estimate the effect of a first-line biologic versus a DMARD on the risk of each new comorbidity.

    The estimates are adjusted for each member's full prior history; see `TreatmentComparison.effects`.
    """
    data, workup = open_study(spark, data_dir, study)
    return TreatmentComparison(workup, data).effects()


def treatment_covariate_balance(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Report covariate balance between the two first-line treatment groups, before and after weighting."""
    data, workup = open_study(spark, data_dir, study)
    return TreatmentComparison(workup, data).balance()
