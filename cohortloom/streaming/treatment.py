"""Streaming jobs that maintain drug eras and each cohort member's first treatment.

Neither job uses a watermark, because diagnoses can be exported years late and must not be dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cohortloom.analytics.cohort import get_diagnoses_for_code
from cohortloom.analytics.records import StagedRecords
from cohortloom.analytics.treatment import get_drug_supplies
from cohortloom.model.eras import drug_era, merge_drug_eras
from cohortloom.operators.frames import conform_to_schema, union_all
from cohortloom.runtime.scratch import materialize
from cohortloom.schemas import parse_columns
from cohortloom.sources.store import TableStore, Transaction
from cohortloom.streaming.sink import create_store_writer
from cohortloom.study import Study
from cohortloom.vocabulary.concepts import Vocabulary

# Separate from the model's drug era table, which may be in the same store.
DRUG_ERAS = "streamed_drug_era"
FIRST_TREATMENTS = "first_treatment"
FIRST_TREATMENT_COLUMNS = parse_columns("""
    patient string, index_date date, first_treatment_date date, first_agent string, first_agent_class string,
    days_from_index int""")


def maintain_drug_eras(
    medications: DataFrame,
    patients: DataFrame,
    vocabulary: Vocabulary,
    store: TableStore,
) -> DataStreamWriter:
    """Incrementally update the stored drug eras to reflect all medication records received so far.

    The stored eras are the only state. Each batch's eras are merged with the stored eras for the same patient and
    ingredient, then upserted, so a late refill that closes the gap between two eras merges them into one.
    """
    upsert_key = ["patient", "ingredient_concept_id"]

    def merge_batch(batch: DataFrame, txn: Transaction) -> None:
        eras = drug_era({"medications": batch, "patients": patients}, vocabulary)
        if DRUG_ERAS in txn:
            eras = materialize(eras)
            eras = merge_drug_eras(
                eras.unionByName(txn.rows_for(DRUG_ERAS, eras.select(*upsert_key)))
            )
        txn.upsert(DRUG_ERAS, eras, *upsert_key)

    return create_store_writer(medications, store, DRUG_ERAS, merge_batch)


def maintain_first_treatments(
    records: StagedRecords, study: Study, store: TableStore
) -> DataStreamWriter:
    """Maintain one row per cohort member from the condition and medication streams in ``records``.

    A stream-stream join would buffer both inputs indefinitely. Instead, they are unioned and aggregated into one
    small state row per patient, holding the earliest diagnosis and exposure so far. Either may arrive first.
    """
    diagnoses = get_diagnoses_for_code(records, study.disease_code).selectExpr(
        "patient", "start_date", "true diagnosed"
    )
    # The minimum struct is the earliest exposure: null dates sort last, and ties are broken by ingredient name.
    exposures = get_drug_supplies(records, study.drug_classes).selectExpr(
        "patient",
        "struct(start_date IS NULL AS undated, start_date, ingredient, drug_class) AS exposure",
    )
    earliest_events = (
        union_all([diagnoses, exposures])
        .groupBy("patient")
        .agg(
            F.bool_or("diagnosed").alias("diagnosed"),
            F.min("start_date").alias("index_date"),
            F.min("exposure").alias("exposure"),
        )
    )

    def upsert_batch(updates: DataFrame, txn: Transaction) -> None:
        members = (
            materialize(updates)
            .filter("diagnosed")
            .join(records.patients(), "patient", "left_semi")
        )
        first_treatments = conform_to_schema(
            members,
            FIRST_TREATMENT_COLUMNS,
            first_treatment_date="exposure.start_date",
            first_agent="exposure.ingredient",
            first_agent_class="exposure.drug_class",
            days_from_index=F.datediff("exposure.start_date", "index_date"),
        )
        txn.upsert(FIRST_TREATMENTS, first_treatments, "patient")

    return create_store_writer(
        earliest_events, store, FIRST_TREATMENTS, upsert_batch
    ).outputMode("update")
