"""Compute and write a study's four result tables from a stored model."""

from collections import ChainMap
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.analytics.characterization import CHARACTERIZED_TABLES, characterize
from cohortloom.analytics.cohort import get_validated_cohort
from cohortloom.analytics.comorbidity import prevalence
from cohortloom.analytics.records import ModelRecords
from cohortloom.analytics.treatment import first_treatments
from cohortloom.analytics.workup import StudyTables
from cohortloom.operators.frames import union_with_label
from cohortloom.runtime.threads import run_concurrently
from cohortloom.sources.store import TableStore
from cohortloom.study import Study
from cohortloom.vocabulary.concepts import Vocabulary

# Maps each patient-level or event-level result table to its label column.
_LABEL_COLUMNS = {
    "disease_progression": "marker",
    "treatment_exposures": "ingredient",
    "time_to_first_treatment": "first_agent",
}
RESULTS = ("comorbidity_prevalence", *_LABEL_COLUMNS)


def open_model(
    spark: SparkSession, model_dir: str, vocabulary: Vocabulary | None, *tables: str
) -> ModelRecords:
    """Open a stored model for reading. ``vocabulary`` is the fallback for a model stored without one."""
    model = TableStore(spark, model_dir)
    model.require(
        *ModelRecords.TABLES,
        *tables,
        *(() if vocabulary else ModelRecords.VOCABULARY_TABLES),
    )
    return ModelRecords(ChainMap(model, vocabulary.tables) if vocabulary else model)


def run_analyses(
    spark: SparkSession,
    model_dir: str,
    results_dir: str,
    study: Study,
    *,
    sort_progression: bool = False,
    vocabulary: Vocabulary | None = None,
) -> TableStore:
    """Find the cohort in a stored model and write the `RESULTS` as CSV, atomically replacing earlier results.

    Scans diagnoses twice and measurements and drugs once, regardless of the size of the study's code lists.
    Fails if the model is missing, the disease code is unresolved or the cohort is empty. ``sort_progression``
    sorts the marker results by patient and date, which costs an extra shuffle.
    """
    study_tables = StudyTables(
        open_model(spark, model_dir, vocabulary), study, strict=True
    )
    results = TableStore(spark, results_dir)

    with results.transaction() as txn:

        def write_comorbidity() -> None:
            txn.replace(
                "comorbidity_prevalence",
                prevalence(study_tables.comorbidity_status),
                "csv",
            )

        def write_progression() -> None:
            df = study_tables.progression
            output_df = (
                df.orderBy("patient", F.asc_nulls_last("measurement_date"))
                if sort_progression
                else df
            )
            txn.replace("disease_progression", output_df, "csv")

        def write_treatments() -> None:
            txn.replace("treatment_exposures", study_tables.exposures, "csv")
            txn.replace(
                "time_to_first_treatment",
                first_treatments(txn["treatment_exposures"]),
                "csv",
            )

        run_concurrently(spark, write_treatments, write_progression, write_comorbidity)
    return results


def run_characterization(
    spark: SparkSession,
    model_dir: str,
    results_dir: str,
    disease_code: str,
    vocabulary: Vocabulary | None = None,
) -> DataFrame:
    """Run `characterize` on a disease cohort in a stored model and write the CSV table ``cohort_characterization``.

    Fails if the model is missing, the disease code is unresolved or the cohort is empty.
    """
    records = open_model(spark, model_dir, vocabulary, *CHARACTERIZED_TABLES)
    characterization = characterize(
        records.model, records.vocabulary, get_validated_cohort(records, disease_code)
    )
    return TableStore(spark, results_dir).save(
        "cohort_characterization", characterization, "csv"
    )


def summarize_results(results: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, person count and total days from diagnosis for each result table and label."""
    labelled = {
        name: results[name].selectExpr(
            f"{label} AS label", "patient", "days_from_index"
        )
        for name, label in _LABEL_COLUMNS.items()
    }
    by_label = union_with_label(labelled, "result").groupBy("result", "label")
    summary = by_label.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("patient").alias("n_persons"),
        F.sum("days_from_index").alias("sum_days"),
    )
    comorbidities = results["comorbidity_prevalence"].selectExpr(
        "'comorbidity_prevalence' AS result",
        "comorbidity AS label",
        "1L AS n_rows",
        "n_with AS n_persons",
    )
    return summary.unionByName(comorbidities, allowMissingColumns=True)
