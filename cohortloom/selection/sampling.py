"""Randomly sample patients and filter related tables to the sample."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.operators.membership import KeySet
from cohortloom.operators.ranking import hash_rank
from cohortloom.runtime.threads import map_concurrently
from cohortloom.schemas import patient_column
from cohortloom.staging import Staging


def sample_exact(candidates: DataFrame, size: int | Column, seed: int) -> DataFrame:
    """Sample ``size`` rows from candidates with distinct ``patient`` values, adding a 1-based ``draw_rank``.

    The sample depends only on the seed and the candidates, and a smaller sample is a subset of a larger one. It uses
    a distributed rank rather than a limit, which would move the whole sample into a single partition.
    """
    return hash_rank(candidates, "patient", "draw_rank", seed=seed).filter(
        F.col("draw_rank") <= size
    )


def restrict_to_patients(
    table: str, df: DataFrame, cohort: DataFrame | KeySet
) -> DataFrame:
    """Filter a staging table to the patients in ``cohort``. A table with no patient column is returned unchanged."""
    join_key = patient_column(table, df.columns)
    if join_key is None:
        return df
    return (
        cohort if isinstance(cohort, KeySet) else KeySet(cohort.select("patient"))
    ).restrict(df, join_key)


def restrict_tables_to_patients(
    staging: Staging, cohort: DataFrame
) -> dict[str, DataFrame]:
    """Apply `restrict_to_patients` to every table. Few non-matching rows are shuffled, regardless of cohort size."""
    patient_keys = KeySet(cohort.select("patient"))

    def restrict_table(table: str) -> tuple[str, DataFrame]:
        return table, restrict_to_patients(table, staging[table], patient_keys)

    return dict(map_concurrently(cohort.sparkSession, restrict_table, staging))
