"""Summary statistics for model tables."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.labels import translate
from cohortloom.operators.frames import summarize_each
from cohortloom.operators.joins import skew_safe_join
from cohortloom.schemas import MODEL
from cohortloom.staging import Staging, union_coded_events
from cohortloom.vocabulary.concepts import (
    UNMAPPED_CONCEPT_ID,
    Vocabulary,
    coalesce_to_unmapped,
)
from cohortloom.vocabulary.coverage import (
    CODE_KEY,
    get_standard_event_codes,
    count_usage,
)

# The primary concept column and date column of each core table.
CONCEPT_AND_DATE = {
    "person": ("gender_concept_id", "birth_datetime"),
    "observation_period": (None, "observation_period_start_date"),
    "visit_occurrence": ("visit_concept_id", "visit_start_date"),
    "condition_occurrence": ("condition_concept_id", "condition_start_date"),
    "drug_exposure": ("drug_concept_id", "drug_exposure_start_date"),
    "measurement": ("measurement_concept_id", "measurement_date"),
    "procedure_occurrence": ("procedure_concept_id", "procedure_date"),
    "observation": ("observation_concept_id", "observation_date"),
    "death": (None, "death_date"),
}

_KIND_TO_TABLE = {
    "condition": "condition_occurrence",
    "drug": "drug_exposure",
    "procedure": "procedure_occurrence",
    "observation": "measurement",
}


def summarize_core_tables(model: Mapping[str, DataFrame]) -> DataFrame:
    """Return each core table's date range and its counts of rows, persons, unmapped rows and rows with a visit."""
    projections = {
        table: model[table].selectExpr(
            *(
                key
                for key in ("person_id", "visit_occurrence_id")
                if key in MODEL[table]
            ),
            (
                f"{concept_col} = {UNMAPPED_CONCEPT_ID} AS unmapped"
                if concept_col
                else "false AS unmapped"
            ),
            f"CAST({date_col} AS date) AS day",
        )
        for table, (concept_col, date_col) in CONCEPT_AND_DATE.items()
    }
    return summarize_each(
        projections,
        "table_name",
        F.count_distinct("person_id").alias("n_persons"),
        F.count_if("unmapped").alias("n_unmapped"),
        F.count("visit_occurrence_id").alias("n_with_visit"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
    )


def count_rows_and_persons(
    model: Mapping[str, DataFrame], tables: Iterable[str]
) -> DataFrame:
    """Return ``n_rows`` and ``n_persons`` per table. ``n_persons`` is null for tables without ``person_id``."""
    dfs = {table: model[table] for table in tables}
    person_tables = [table for table, df in dfs.items() if "person_id" in df.columns]
    projections = {
        table: df.select(["person_id"] if table in person_tables else [])
        for table, df in dfs.items()
    }
    n_persons = F.when(
        F.col("table_name").isin(person_tables), F.count_distinct("person_id")
    )
    return summarize_each(projections, "table_name", n_persons.alias("n_persons"))


def events_by_concept(staging: Staging, vocabulary: Vocabulary) -> DataFrame:
    """Return one row per staged event and ``concept_id`` (0 if unmapped), with its ``table_name`` and ``patient``."""
    target_table = F.when(F.col("is_textual"), "observation").otherwise(
        translate(F.col("event_kind"), _KIND_TO_TABLE)
    )
    events = union_coded_events(staging).select(
        target_table.alias("table_name"), "patient", *CODE_KEY
    )
    mapped_df = skew_safe_join(
        events, get_standard_event_codes(vocabulary), CODE_KEY, "left"
    )
    return mapped_df.withColumn("concept_id", coalesce_to_unmapped("concept_id"))


def count_records_per_concept(staging: Staging, vocabulary: Vocabulary) -> DataFrame:
    """Return record counts and exact distinct person counts per event table and concept, including concept 0."""
    counts = count_usage(
        events_by_concept(staging, vocabulary),
        staging["patients"],
        "table_name",
        "concept_id",
    )
    return counts.withColumnsRenamed({"n_rows": "n_records", "n_patients": "n_persons"})
