"""Incrementally update stored tables from new deliveries, without a full rebuild."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.analytics.cohort import find_cohort
from cohortloom.analytics.records import Records
from cohortloom.model import tallies
from cohortloom.model.build import extend_key_maps
from cohortloom.model.keys import PERSONS
from cohortloom.operators.ranking import hash_rank
from cohortloom.runtime.scratch import materialize, materialize_unless_tiny
from cohortloom.sources.export_files import read_export_table
from cohortloom.sources.store import TableStore
from cohortloom.staging import Staging, deduplicate_patients, get_latest_records
from cohortloom.vocabulary.concepts import Vocabulary

PERSON_REGISTRY = "person_register"
COHORT = "disease_cohort"
INITIAL_COUNTS = "first_concept_counts"
_COUNTED_DELIVERIES = "counted_deliveries"
_DEMOGRAPHICS = ("birthdate", "deathdate", "gender", "race", "ethnicity")


def init_registry(patients: DataFrame, store: TableStore) -> None:
    """Write one demographics row per staged patient, using the same ``person_id`` as the model's person key map."""
    persons = hash_rank(
        deduplicate_patients(patients).select("patient", *_DEMOGRAPHICS),
        "patient",
        "person_id",
    )
    with store.transaction() as txn:
        txn.drop(PERSON_REGISTRY)
        registry = persons.selectExpr(
            "patient", "person_id", *_DEMOGRAPHICS, "bigint(NULL) AS batch_id"
        )
        txn.upsert(PERSON_REGISTRY, registry, "patient")


def upsert_registry(lines: DataFrame, store: TableStore) -> DataFrame:
    """Upsert each patient's latest incoming record into the registry. Nulls overwrite stored values.

    Existing patients keep their ``person_id`` and new patients get the next IDs in sequence. Records from a batch
    no newer than the patient's stored batch are ignored. Returns the merged table with each row's ``action``.
    """
    store.require(PERSON_REGISTRY)
    before = store[PERSON_REGISTRY]
    incoming = read_export_table(lines, "patients").select(
        "id", "batch_id", "line_no", *_DEMOGRAPHICS
    )
    latest = materialize_unless_tiny(
        get_latest_records(incoming).withColumnRenamed("id", "patient")
    )
    existing = store.rows_for(PERSON_REGISTRY, latest.select("patient"))
    upserts = materialize(
        latest.join(
            existing.selectExpr("patient", "person_id", "batch_id AS stored_batch"),
            "patient",
            "left",
        )
        .filter("stored_batch IS NULL OR batch_id > stored_batch")
        .select(*before.columns)
    )
    max_id = before.selectExpr("coalesce(max(person_id), 0)").scalar()
    inserts = hash_rank(
        upserts.filter("person_id IS NULL").drop("person_id"), "patient", "person_id"
    )
    changes = upserts.filter("person_id IS NOT NULL").unionByName(
        inserts.withColumn("person_id", F.col("person_id") + max_id)
    )
    with store.transaction() as txn:
        txn.upsert(PERSON_REGISTRY, changes, "patient")
    after = store[PERSON_REGISTRY]
    values = F.struct(*_DEMOGRAPHICS)
    action = (
        F.when(F.isnull("old"), "inserted")
        .when(F.col("old") == values, "unchanged")
        .otherwise("updated")
    )
    return after.join(
        before.select("patient", values.alias("old")), "patient", "left"
    ).select("patient", "person_id", *_DEMOGRAPHICS, action.alias("action"), "batch_id")


def refresh_cohort(new_records: Records, code: str, store: TableStore) -> DataFrame:
    """Merge new diagnoses into the stored cohort, creating it if it does not exist.

    Earlier diagnoses are not rescanned, only changed rows are upserted, and reprocessing a delivery is a no-op.
    Returns the cohort with each member's ``previous_index_date`` and ``change_kind``.
    """
    incoming = materialize_unless_tiny(find_cohort(new_records, code))
    before = existing = incoming.limit(0)
    if COHORT in store:
        before = store[COHORT]
        existing = store.rows_for(COHORT, incoming.select("patient"))
    previous_exprs = (
        "patient",
        "index_date AS previous_index_date",
        "true AS was_member",
    )
    change_kind = F.expr("""
        CASE WHEN was_member IS NULL THEN 'new'
             WHEN least(index_date, previous_index_date) <=> previous_index_date THEN 'same'
             ELSE 'moved' END""")
    changes = incoming.join(
        existing.selectExpr(*previous_exprs), "patient", "left"
    ).filter(change_kind != "same")
    with store.transaction() as txn:
        txn.upsert(COHORT, changes.select(*incoming.columns), "patient")
    joined = store[COHORT].join(before.selectExpr(*previous_exprs), "patient", "left")
    return joined.withColumn("change_kind", change_kind).drop("was_member")


def add_delivery_counts(
    delivery_name: str, staging: Staging, vocabulary: Vocabulary, store: TableStore
) -> None:
    """Add a delivery's events to the stored concept counts, unless ``delivery_name`` was already processed.

    Its patients are added to the person key map. Counts, bitmaps and the delivery name are committed atomically.
    """
    processed_deliveries = store.marks.get(_COUNTED_DELIVERIES, [])
    if delivery_name in processed_deliveries:
        return
    with store.transaction() as txn:
        extend_key_maps(txn, staging, [PERSONS])
        tallies.update_concept_counts(txn, staging, vocabulary)
        if not processed_deliveries:
            txn.replace(INITIAL_COUNTS, txn[tallies.CONCEPT_COUNTS])
        txn.marks[_COUNTED_DELIVERIES] = [*processed_deliveries, delivery_name]


def compare_initial_and_current_counts(store: TableStore) -> DataFrame:
    """Compare each concept's current record and person counts with those after the first `add_delivery_counts`."""
    initial_counts = store[INITIAL_COUNTS].toDF(
        *tallies.CONCEPT, "n_records_before", "n_persons_before"
    )
    return initial_counts.join(
        store[tallies.CONCEPT_COUNTS], tallies.CONCEPT, "right"
    ).fillna(0)
