"""Row counts and precondition checks that determine whether a study can run."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.analytics.cohort import find_cohort
from cohortloom.analytics.records import StagedRecords
from cohortloom.errors import PreconditionError
from cohortloom.operators.frames import summarize_each
from cohortloom.selection.rules import get_qualifying_patients
from cohortloom.sources.dataset import STAGED_TABLES, VOCABULARY_TABLES, stored_name
from cohortloom.staging import Staging
from cohortloom.vocabulary.concepts import SNOMED, Vocabulary

_NON_EMPTY_CHECKS = ("patients", "concept", "disease_concept", "cohort")


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``n_rows`` for each ``table_name``, computed in a single job."""
    return summarize_each(
        {name: df.select() for name, df in tables.items()}, "table_name"
    )


def check_study(
    staging: Staging, vocabulary: Vocabulary, disease_code: str, quota: int | Column
) -> DataFrame:
    """Return one row per check, with the ``observed`` count, the ``required`` minimum and the ``status``.

    Every table is counted. In addition, at least ``quota`` patients must have the exact disease code, the code must
    resolve to a concept, and the cohort must not be empty. All checks are reported even if some fail.
    """
    check_inputs = {
        **{stored_name(table): staging[table] for table in STAGED_TABLES},
        **{table: vocabulary.tables[table] for table in VOCABULARY_TABLES},
        "quota": get_qualifying_patients(staging["conditions"], disease_code),
        "disease_concept": vocabulary.codes(SNOMED).filter(
            F.col("code") == disease_code
        ),
        "cohort": find_cohort(StagedRecords(staging, vocabulary), disease_code),
    }
    check_name = F.col("check_name")
    required = (
        F.when(check_name == "quota", quota)
        .when(check_name.isin(*_NON_EMPTY_CHECKS), 1)
        .otherwise(0)
    )
    return (
        table_counts(check_inputs)
        .toDF("check_name", "observed")
        .withColumn("required", required.cast("bigint"))
        .withColumn("status", F.expr("if(observed >= required, 'ok', 'error')"))
    )


def raise_on_error(report: DataFrame) -> None:
    """Raise `PreconditionError` listing each failed check if a `check_study` report has errors."""
    failed_checks = sorted(report.filter("status = 'error'").collect())
    if failed_checks:
        details = (
            f"{row.check_name} (found {row.observed}, need {row.required})"
            for row in failed_checks
        )
        raise PreconditionError(f"Failed checks: {'; '.join(details)}")
