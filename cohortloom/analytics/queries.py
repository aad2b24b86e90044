"""Predefined analyses of the disease cohort in a data directory.

The four study results are also written as CSV to ``output``, or to scratch space if that is not given.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortloom.analytics import (
    cohort,
    comorbidity,
    history,
    markers,
    screening,
    treatment,
)
from cohortloom.analytics.workup import open_study
from cohortloom.sources.dataset import Dataset
from cohortloom.sources.store import TableStore
from cohortloom.study import DEFAULT_STUDY, Study
from cohortloom.vocabulary.concepts import Vocabulary


def disease_cohort(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return patients diagnosed with the disease or a descendant concept, with their first diagnosis date."""
    _, workup = open_study(spark, data_dir, study, strict=True)
    return workup.cohort


def comorbidity_prevalence(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Compute the share of the cohort ever diagnosed with each comorbidity."""
    _, workup = open_study(spark, data_dir, study, strict=True)
    result = comorbidity.prevalence(workup.comorbidity_status)
    return TableStore(spark, output).save("comorbidity_prevalence", result, "csv")


def disease_progression(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Return the cohort's marker measurements with the number of days from diagnosis."""
    _, workup = open_study(spark, data_dir, study)
    return TableStore(spark, output).save(
        "disease_progression", workup.progression, "csv"
    )


def treatment_exposures(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Return each member's first exposure to each study ingredient."""
    _, workup = open_study(spark, data_dir, study)
    return TableStore(spark, output).save(
        "treatment_exposures", workup.exposures, "csv"
    )


def time_to_first_treatment(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Return each treated member's first agent and the days from diagnosis to treatment."""
    _, workup = open_study(spark, data_dir, study)
    return TableStore(spark, output).save(
        "time_to_first_treatment", workup.first_treatments, "csv"
    )


def all_disease_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new cohort members per year for every possible target disease."""
    data = Dataset(spark, data_dir)
    return cohort.count_new_members_by_cohort(data, Vocabulary(data))


def drug_outcome_screen(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count first diagnoses in the year before and after drug initiation, per ingredient and condition group."""
    data = Dataset(spark, data_dir)
    return screening.compute_sequence_symmetry(data, Vocabulary(data), study.as_of)


def matched_controls(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Match each member to one control outside the cohort by gender and birth year, without replacement."""
    data, workup = open_study(spark, data_dir, study)
    return cohort.match_controls(workup.cohort, data["patients"], study.seed)


def comorbidity_scan(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute the prevalence of every condition group in the cohort and among all other patients."""
    data, workup = open_study(spark, data_dir, study)
    return comorbidity.compute_condition_group_prevalence(
        data, Vocabulary(data), workup.cohort
    )


def comorbidity_by_age_and_gender(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute comorbidity prevalence by gender and age at diagnosis."""
    data, workup = open_study(spark, data_dir, study)
    return comorbidity.compute_prevalence_by_age_and_gender(
        workup.comorbidity_status, data["patients"]
    )


def comorbidity_incidence(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute prevalent cases at diagnosis and the person-time incidence rate for each comorbidity."""
    data, workup = open_study(spark, data_dir, study)
    resolved = comorbidity.resolve_comorbidity_concepts(
        workup.records.vocabulary, study.comorbidities
    )
    return comorbidity.compute_incidence(
        workup.comorbidity_status, resolved, data["patients"], study.as_of
    )


def frequent_comorbidity_sets(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Find pairs and triples of comorbidities that co-occur in at least 0.5% of members."""
    data, workup = open_study(spark, data_dir, study)
    return comorbidity.find_frequent_itemsets(
        data, workup.records.vocabulary, workup.cohort, study.disease_code
    )


def patient_timeline(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Build an ordered timeline of each member's diagnoses, drugs, procedures and observations."""
    data, workup = open_study(spark, data_dir, study)
    return history.build_timeline(data, workup.cohort)


def cost_around_index(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Sum each member's visit, drug and procedure charges for the year before and the year starting at diagnosis."""
    data, workup = open_study(spark, data_dir, study)
    return history.sum_charges_around_index(data, workup.cohort)


def marker_trajectory(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute the mean and quartiles of the cohort's markers in 90-day periods around diagnosis."""
    _, workup = open_study(spark, data_dir, study)
    return markers.compute_trajectory(workup.progression)


def marker_trend_by_person(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Fit a linear trend to each member's markers after diagnosis to distinguish improving from worsening disease."""
    _, workup = open_study(spark, data_dir, study)
    return markers.fit_patient_trends(workup.progression)


def marker_response_to_treatment(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compare each treated member's markers at baseline and about six months after the first treatment."""
    _, workup = open_study(spark, data_dir, study)
    return markers.compute_treatment_response(
        workup.marker_results, workup.first_treatments
    )


def markers_on_treatment(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Summarize marker levels by the drug classes the member was taking on the test date."""
    _, workup = open_study(spark, data_dir, study)
    return markers.summarize_levels_by_regimen(
        workup.progression, workup.supplies, list(study.drug_classes)
    )


def treatment_pathways(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count members by treatment pathway, the order in which they start the study ingredients."""
    _, workup = open_study(spark, data_dir, study)
    return treatment.count_pathways(workup.exposures)


def treatment_adherence(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute the proportion of days covered (PDC) in each member's first year on an ingredient."""
    _, workup = open_study(spark, data_dir, study)
    return treatment.compute_adherence(workup.supplies, workup.cohort)


def treatment_persistence(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute time to discontinuation (a gap of over 90 days) for each ingredient, accounting for censoring."""
    data, workup = open_study(spark, data_dir, study)
    return treatment.compute_persistence(
        workup.supplies, workup.cohort, data["patients"], study.as_of
    )


def time_to_treatment_curve(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Estimate the share of the cohort still untreated after diagnosis, censoring at death or the end of the data."""
    data, workup = open_study(spark, data_dir, study)
    return treatment.compute_untreated_curve(
        workup.cohort, workup.supplies, data["patients"], study.as_of
    )
