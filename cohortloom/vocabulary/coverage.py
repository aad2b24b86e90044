"""Vocabulary coverage of the codes used in clinical records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.operators.frames import union_with_label
from cohortloom.operators.joins import skew_safe_join
from cohortloom.staging import (
    EVENT_VOCABULARIES,
    Staging,
    union_coded_events,
    filter_known_patients,
)
from cohortloom.vocabulary.concepts import MAPS_TO, UNMAPPED_CONCEPT_ID, Vocabulary

CODE_KEY = ["vocabulary_id", "code"]
# 2^14 registers give a relative standard error of 0.8% in at most 8 kB per sketch.
_SKETCH_BITS = 14


def get_standard_event_codes(vocabulary: Vocabulary) -> DataFrame:
    """Return the ``vocabulary_id``, ``code`` and ``concept_id`` of every standard concept an event can map to."""
    concepts = vocabulary.standard(*EVENT_VOCABULARIES)
    return concepts.selectExpr("vocabulary_id", "concept_code AS code", "concept_id")


def count_usage(events: DataFrame, patients: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``n_rows`` and exact ``n_patients`` for each group of events, counting known patients only.

    Events are pre-aggregated to one row per group and patient before the join with the patients table.
    """
    per_patient = filter_known_patients(
        events.groupBy(*group_cols, "patient").count(), patients, skew_like=events
    )
    return per_patient.groupBy(*group_cols).agg(
        F.sum("count").alias("n_rows"), F.count("*").alias("n_patients")
    )


def find_unmapped_codes(staging: Staging, vocabulary: Vocabulary) -> DataFrame:
    """The recorded codes that have no standard concept, with their volume, the reason and any 'Maps to' target."""
    events = (
        union_coded_events(staging)
        .filter("code IS NOT NULL")
        .select("source_table", "patient", *CODE_KEY)
    )
    unmapped = skew_safe_join(
        events,
        get_standard_event_codes(vocabulary).select(*CODE_KEY),
        CODE_KEY,
        "left_anti",
    )
    standard_ids = vocabulary.standard().selectExpr("concept_id AS target")
    edges = skew_safe_join(
        vocabulary.edges(MAPS_TO), standard_ids, "target", "left_semi"
    )
    non_standard = (
        vocabulary.concepts.filter("standard_concept IS DISTINCT FROM 'S'")
        .filter(F.col("vocabulary_id").isin(*EVENT_VOCABULARIES))
        .selectExpr("vocabulary_id", "concept_code AS code", "concept_id AS source")
        .join(edges, "source", "left")
        .groupBy(*CODE_KEY)
        .agg(
            F.min("target").alias("maps_to_concept_id"),
            F.lit("non_standard").alias("reason"),
        )
    )
    return (
        count_usage(unmapped, staging["patients"], "source_table", *CODE_KEY)
        .join(non_standard, CODE_KEY, "left")
        .fillna({"reason": "unknown"})
        .select(
            "source_table",
            "code",
            "n_rows",
            "n_patients",
            "reason",
            "maps_to_concept_id",
        )
    )


def compute_release_impact(
    staging: Staging, old: Vocabulary, new: Vocabulary
) -> DataFrame:
    """Return source codes whose mapping changes in a new release, with counts of the affected rows and patients."""
    changed_codes = (
        union_with_label(
            {
                "old": get_standard_event_codes(old),
                "new": get_standard_event_codes(new),
            },
            "release",
        )
        .groupBy(*CODE_KEY)
        .agg(
            F.expr(
                f"coalesce(min(concept_id) FILTER (WHERE release = 'old'), {UNMAPPED_CONCEPT_ID}) AS old_concept_id"
            ),
            F.expr(
                f"coalesce(min(concept_id) FILTER (WHERE release = 'new'), {UNMAPPED_CONCEPT_ID}) AS new_concept_id"
            ),
        )
        .filter("old_concept_id != new_concept_id")
    )
    events = skew_safe_join(
        union_coded_events(staging).select("source_table", "patient", *CODE_KEY),
        changed_codes,
        CODE_KEY,
    )
    group_cols = ("source_table", "code", "old_concept_id", "new_concept_id")
    kind = f"""CASE WHEN old_concept_id = {UNMAPPED_CONCEPT_ID} THEN 'gained'
                    WHEN new_concept_id = {UNMAPPED_CONCEPT_ID} THEN 'lost' ELSE 'moved' END AS change_kind"""
    return count_usage(events, staging["patients"], *group_cols).selectExpr(
        *group_cols, kind, "n_rows", "n_patients"
    )


def estimate_persons_under_concepts(
    staging: Staging, vocabulary: Vocabulary
) -> DataFrame:
    """Estimate the number of distinct patients with a record of each concept or any of its descendants.

    Patients are aggregated into one HyperLogLog sketch per code. Only the sketches are rolled up the hierarchy, so
    the cost of processing the records does not depend on its depth.
    """
    events = filter_known_patients(
        union_coded_events(staging).select("patient", *CODE_KEY), staging["patients"]
    )
    # Hash the ids first because sketches ignore the empty string, which is a valid patient id.
    sketches = events.groupBy(*CODE_KEY).agg(
        F.hll_sketch_agg(F.xxhash64("patient"), _SKETCH_BITS).alias("sketch")
    )
    return (
        sketches.join(get_standard_event_codes(vocabulary), CODE_KEY)
        .join(vocabulary.hierarchy, "concept_id")
        .groupBy(F.col("root_concept_id").alias("concept_id"))
        .agg(
            F.count("*").alias("n_used_concepts"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_persons"),
        )
    )
