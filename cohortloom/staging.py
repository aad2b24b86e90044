"""Shared staging table logic: deduplication, patient filtering and coded event extraction."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.dates import to_calendar_date
from cohortloom.operators.frames import first_per_key, merge_duplicates, union_all
from cohortloom.operators.joins import SkewProfile, skew_safe_join
from cohortloom.schemas import STAGING
from cohortloom.sources.dataset import stored_name
from cohortloom.vocabulary.concepts import LOINC, RXNORM, SNOMED

Staging = Mapping[str, DataFrame]

# Observation types with text values. Any other type, including null, is a measurement.
TEXTUAL_TYPES = ("text", "string", "social-history")


class EventSource(NamedTuple):
    """Metadata for a staging table of coded, dated events."""

    kind: str
    vocabulary_id: str
    start: str
    stop: str | None = None


EVENT_SOURCES = {
    "conditions": EventSource("condition", SNOMED, "start_date", "stop_date"),
    "medications": EventSource("drug", RXNORM, "start_time", "stop_time"),
    "procedures": EventSource("procedure", SNOMED, "start_time"),
    "observations": EventSource("observation", LOINC, "obs_time"),
}
EVENT_VOCABULARIES = (SNOMED, RXNORM, LOINC)


def is_textual() -> Column:
    return F.coalesce(F.col("obs_type").isin(*TEXTUAL_TYPES), F.lit(False))


def filter_measurements(observations: DataFrame) -> DataFrame:
    return observations.filter(~is_textual())


def filter_text_observations(observations: DataFrame) -> DataFrame:
    return observations.filter(F.col("obs_type").isin(*TEXTUAL_TYPES))


def distinct_patient_ids(patients: DataFrame) -> DataFrame:
    """Return the distinct non-null patient ids as a ``patient`` column."""
    return patients.selectExpr("id AS patient").filter("patient IS NOT NULL").distinct()


def _merge_duplicates(df: DataFrame, table: str, key: str) -> DataFrame:
    # Drop site-specific columns to avoid name collisions with the model's columns.
    declared_columns = [name for name in df.columns if name in STAGING[table]]
    return merge_duplicates(
        df.select(*declared_columns).withColumnRenamed("id", key), key
    )


def deduplicate_patients(patients: DataFrame) -> DataFrame:
    """Return one row per ``patient``, taking each column's minimum non-null value across duplicates."""
    return _merge_duplicates(patients, "patients", "patient")


def deduplicate_encounters(encounters: DataFrame) -> DataFrame:
    """Return one row per ``encounter``, merging duplicates as in `deduplicate_patients`."""
    return _merge_duplicates(encounters, "encounters", "encounter")


def get_latest_records(df: DataFrame) -> DataFrame:
    """Return the latest export record for each non-null ``id``, by batch and line number.

    A batch can contain several files for one table, so ties are broken by a hash of the row.
    """
    order = [-F.col("batch_id"), -F.col("line_no"), F.xxhash64(*df.columns)]
    return first_per_key(df.filter("id IS NOT NULL"), ["id"], order)


def filter_known_patients(
    df: DataFrame, patients: DataFrame, skew_like: DataFrame | SkewProfile | None = None
) -> DataFrame:
    """Keep the rows whose ``patient`` is in the patients table.

    Uses an inner join on the distinct ids, because Catalyst pushes a semi join below any aggregation in ``df``.
    """
    return skew_safe_join(
        df, distinct_patient_ids(patients), "patient", skew_like=skew_like
    )


def union_patient_ids(staging: Staging, *tables: str) -> DataFrame:
    """Union the ``patient`` column of the given tables, as a cheap input for detecting skewed keys."""
    return union_all(staging[table].select("patient") for table in tables)


def union_coded_events(staging: Staging) -> DataFrame:
    """Union all four event tables, projected to patient, code, event date and source metadata."""
    return union_all(
        staging[table].select(
            F.lit(stored_name(table)).alias("source_table"),
            F.lit(source.kind).alias("event_kind"),
            F.lit(source.vocabulary_id).alias("vocabulary_id"),
            "patient",
            "code",
            to_calendar_date(source.start).alias("event_date"),
            (is_textual() if table == "observations" else F.lit(False)).alias(
                "is_textual"
            ),
        )
        for table, source in EVENT_SOURCES.items()
    )
