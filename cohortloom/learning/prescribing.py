"""Logistic regression models of biologic prescribing."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.analytics.workup import StudyTables
from cohortloom.learning.features import (
    get_level_columns,
    standardize_features,
    with_demographics,
    with_marker_levels,
)
from cohortloom.operators.regression import fit_logistic
from cohortloom.runtime.scratch import materialize
from cohortloom.study import BIOLOGIC, DMARD


def get_class_start_dates(workup: StudyTables) -> DataFrame:
    """Return the cohort with each member's first supply date per drug class (``biologic_date``, ``dmard_date``), or null."""
    start_dates = workup.supplies.groupBy("patient").agg(
        F.min(F.when(F.col("drug_class") == BIOLOGIC, F.col("start_date"))).alias(
            "biologic_date"
        ),
        F.min(F.when(F.col("drug_class") == DMARD, F.col("start_date"))).alias(
            "dmard_date"
        ),
    )
    return workup.cohort.join(start_dates, "patient", "left")


def estimate_biologic_first_propensity(
    workup: StudyTables, patients: DataFrame, marker: str
) -> DataFrame:
    """Estimate each treated member's propensity for a first-line biologic from age, gender and recent marker level.

    Members with no birth date, or no marker result in the six months before treatment, are excluded.
    """
    date_col = "first_treatment_date"
    treated = materialize(
        with_demographics(workup.first_treatments, date_col, patients)
    )
    features_df = materialize(
        with_marker_levels(treated, date_col, workup.marker_results, [marker])
        .select(
            "patient",
            "age_decades",
            "female",
            F.col(get_level_columns([marker])[marker]).alias("log_crp"),
            (F.col("first_agent_class") == BIOLOGIC)
            .cast("int")
            .alias("biologic_first"),
        )
        .dropna()
    )
    return features_df.withColumn(
        "propensity",
        fit_logistic(
            features_df, ["age_decades", "female", "log_crp"], "biologic_first"
        ),
    )


def biologic_start_scores(
    workup: StudyTables,
    patients: DataFrame,
    train_before: date,
    diagnosed_before: date,
    horizon_days: int = 730,
) -> DataFrame:
    """Score how likely members are to start a biologic within ``horizon_days`` of their diagnosis.

    The model is trained on members diagnosed before ``train_before`` and scores the rest, up to ``diagnosed_before``,
    which should allow a full horizon of follow-up for everyone. Features are limited to what was known on the diagnosis
    date: age, gender, recent marker levels and prior DMARD use. The output includes the true ``label`` for validation.
    """
    candidates = get_class_start_dates(workup).filter(
        F.col("index_date") < diagnosed_before
    )
    labelled = candidates.filter(
        "biologic_date IS NULL OR biologic_date > index_date"
    ).selectExpr(
        "patient",
        "index_date",
        f"if(datediff(biologic_date, index_date) <= {horizon_days:d}, 1, 0) AS label",
        "if(dmard_date <= index_date, 1, 0) AS had_dmard",
    )
    markers = workup.study.markers
    members = materialize(with_demographics(labelled, "index_date", patients))
    features_df = materialize(
        with_marker_levels(members, "index_date", workup.marker_results, markers)
    )
    feature_cols = [
        "age_decades",
        "female",
        "had_dmard",
        *get_level_columns(markers).values(),
    ]
    is_training = F.col("index_date") < train_before
    scaled = standardize_features(
        features_df, feature_cols, like=features_df.filter(is_training)
    )
    score = fit_logistic(scaled.filter(is_training), feature_cols, "label")
    return scaled.filter(~is_training).select(
        "patient", "index_date", "label", score.alias("score")
    )
