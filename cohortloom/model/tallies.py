"""Incremental record counts and exact distinct person counts per concept, updated without rescanning old records.

Distinct counts are not additive, so each concept's persons are also stored as a bitmap over their dense surrogate keys.
The bitmap is sparse, with one row per non-zero 64-bit word. A concept shared by all persons takes one bit per person
and can be spread over as many tasks as there are words, while a rare concept takes at most one row per person.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.model.keys import PERSONS, open_key_maps
from cohortloom.model.summary import events_by_concept
from cohortloom.runtime.scratch import materialize, scratch_step
from cohortloom.runtime.threads import run_concurrently
from cohortloom.schemas import parse_columns
from cohortloom.sources.store import Transaction
from cohortloom.staging import EVENT_SOURCES, Staging, union_patient_ids
from cohortloom.vocabulary.concepts import Vocabulary

CONCEPT_COUNTS = "concept_counts"
PERSON_BITMAPS = "concept_person_bitmaps"

CONCEPT = ["table_name", "concept_id"]
_BITMAP_WORD_KEY = ["concept_id", "table_name", "word"]
_COUNT_COLUMNS = parse_columns(
    "table_name string, concept_id bigint, n_records bigint, n_persons bigint"
)


def _build_bitmaps(
    txn: Transaction, staging: Staging, vocabulary: Vocabulary
) -> DataFrame:
    """Aggregate staged events into person bitmaps, with ``bits`` and ``n_records`` per concept and 64-bit word."""
    events = events_by_concept(staging, vocabulary)
    keyed_df = PERSONS.attach(
        events, open_key_maps(txn), skew_like=union_patient_ids(staging, *EVENT_SOURCES)
    )
    return keyed_df.groupBy(*CONCEPT, F.shiftright("person_id", 6).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, int(person_id & 63))) AS bits"),
        F.count("*").alias("n_records"),
    )


def update_concept_counts(
    txn: Transaction, staging: Staging, vocabulary: Vocabulary
) -> None:
    """Add the staged events of persons in the store to `CONCEPT_COUNTS`, creating the table if it is missing.

    Only the affected bitmap words are read, and only those with new persons are upserted. The result does not depend
    on the order in which records are processed.
    """
    with scratch_step(txn.spark):
        batch_bitmaps = materialize(_build_bitmaps(txn, staging, vocabulary))
        merged_df = batch_bitmaps.withColumn("known", F.expr("0L"))
        if PERSON_BITMAPS in txn:
            stored_bitmaps = txn.rows_for(
                PERSON_BITMAPS, batch_bitmaps.select(*_BITMAP_WORD_KEY)
            ).withColumnRenamed("bits", "known")
            merged_df = materialize(
                batch_bitmaps.join(stored_bitmaps, _BITMAP_WORD_KEY, "left").fillna(
                    {"known": 0}
                )
            )
        bitmap_updates = merged_df.filter("bits & ~known != 0").selectExpr(
            *_BITMAP_WORD_KEY, "bits | known AS bits"
        )
        count_deltas = merged_df.selectExpr(
            *CONCEPT, "n_records", "bit_count(bits & ~known) AS n_persons"
        )
        by_concept = (
            txn.get_or_empty(CONCEPT_COUNTS, _COUNT_COLUMNS)
            .unionByName(count_deltas)
            .groupBy(*CONCEPT)
        )
        counts = by_concept.agg(
            *(F.sum(name).alias(name) for name in ("n_records", "n_persons"))
        )
        run_concurrently(
            txn.spark,
            lambda: txn.upsert(PERSON_BITMAPS, bitmap_updates, *_BITMAP_WORD_KEY),
            lambda: txn.replace(CONCEPT_COUNTS, counts),
        )


def rebuild_concept_counts(
    txn: Transaction, staging: Staging, vocabulary: Vocabulary
) -> None:
    """Drop the stored counts and bitmaps, and recompute them from all staged events."""
    txn.drop(CONCEPT_COUNTS, PERSON_BITMAPS)
    update_concept_counts(txn, staging, vocabulary)
