"""Integrity checks for a stored model, for example after appending batches."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.model.summary import CONCEPT_AND_DATE
from cohortloom.operators.frames import union_with_label, summarize_groups
from cohortloom.operators.joins import SkewProfile, skew_safe_join
from cohortloom.runtime.scratch import materialize_unless_tiny
from cohortloom.vocabulary.concepts import UNMAPPED_CONCEPT_ID, Vocabulary

# Expected concept domain for each event table.
EVENT_DOMAINS = {
    "condition_occurrence": "Condition",
    "drug_exposure": "Drug",
    "measurement": "Measurement",
    "procedure_occurrence": "Procedure",
    "observation": "Observation",
    "device_exposure": "Device",
}
_CONCEPT_AND_DATE = CONCEPT_AND_DATE | {
    "device_exposure": ("device_concept_id", "device_exposure_start_date")
}

_PERSON_CHECKS = {
    "n_unknown_person": "is_person IS NULL",
    "n_missing_period": "period_end IS NULL",
    "n_outside_period": "day < period_start OR day > period_end",
}
_VISIT_CHECKS = {
    "n_missing_visit": "visit_occurrence_id IS NOT NULL AND visitor IS NULL",
    "n_foreign_visit": "visitor != person_id",
}
_CONCEPT_CHECKS = {
    "n_wrong_domain": f"concept_id != {UNMAPPED_CONCEPT_ID} AND domain_id IS DISTINCT FROM own_domain"
}
_CHECK_NAMES = (*_PERSON_CHECKS, *_VISIT_CHECKS, *_CONCEPT_CHECKS)
_CHECK_BITMASKS = {name: 1 << position for position, name in enumerate(_CHECK_NAMES)}


def integrity_report(
    model: Mapping[str, DataFrame], vocabulary: Vocabulary
) -> DataFrame:
    """Count the rows that violate each integrity constraint, per stored event table.

    ``n_misnumbered`` (duplicate ids or ids outside 1 to N), ``n_unknown_person`` and ``n_missing_period`` indicate a
    corrupt model. The other violations originate in the source data and affect queries that join on visits or filter by
    domain: dates outside the person's observation period, visits that are missing or belong to another person, and
    concepts that belong in another table.
    """
    domains = {
        table: domain for table, domain in EVENT_DOMAINS.items() if table in model
    }
    events = union_with_label(
        {
            table: model[table].selectExpr(
                f"{table}_id AS row_id",
                "person_id",
                "visit_occurrence_id",
                f"{_CONCEPT_AND_DATE[table][0]} AS concept_id",
                f"{_CONCEPT_AND_DATE[table][1]} AS day",
                f"'{domain}' AS own_domain",
                f"{table_index << len(_CHECK_BITMASKS)} AS verdict",
            )
            for table_index, (table, domain) in enumerate(domains.items())
        },
        "table_name",
    )
    periods = model["observation_period"].selectExpr(
        "person_id",
        "observation_period_start_date AS period_start",
        "observation_period_end_date AS period_end",
    )
    persons = materialize_unless_tiny(
        model["person"]
        .selectExpr("person_id", "true AS is_person")
        .join(periods, "person_id", "full")
    )
    visits = materialize_unless_tiny(
        model["visit_occurrence"]
        .selectExpr("visit_occurrence_id", "person_id AS visitor")
        .distinct()
    )
    flagged_events = events
    skew = SkewProfile(
        events,
        "concept_id",
        "person_id",
        "visit_occurrence_id",
        told_apart_by=["row_id"],
    )
    concepts = vocabulary.standard().select("concept_id", "domain_id")
    # Pack the table index and violation flags into one integer so later shuffles can omit the underlying columns.
    for lookup, checks in (
        (concepts, _CONCEPT_CHECKS),
        (persons, _PERSON_CHECKS),
        (visits, _VISIT_CHECKS),
    ):
        mask_expr = " | ".join(
            f"if({condition}, {_CHECK_BITMASKS[name]}, 0)"
            for name, condition in checks.items()
        )
        flagged_events = skew_safe_join(
            flagged_events, lookup, lookup.columns[0], "left", skew_like=skew
        )
        flagged_events = flagged_events.withColumn(
            "verdict", F.expr(f"verdict | {mask_expr}")
        )
    table_name = F.get(
        F.lit(list(domains)), F.shiftright("verdict", len(_CHECK_BITMASKS))
    ).alias("table_name")
    count_exprs = (
        F.expr(f"count_if(verdict & {mask} != 0)").alias(name)
        for name, mask in _CHECK_BITMASKS.items()
    )
    violations = summarize_groups(
        flagged_events.select(table_name, "verdict"),
        "table_name",
        domains,
        *count_exprs,
    )

    row_counts = events.groupBy("table_name").count()
    in_range_ids = skew_safe_join(
        events.select("table_name", "row_id"), row_counts, "table_name"
    ).filter("row_id BETWEEN 1 AND count")
    # Each bitmap covers thousands of consecutive ids, so the distinct count shuffles very little data.
    distinct_id_counts = (
        in_range_ids.groupBy("table_name", F.bitmap_bucket_number("row_id"))
        .agg(
            F.bitmap_count(
                F.bitmap_construct_agg(F.bitmap_bit_position("row_id"))
            ).alias("n_ids")
        )
        .groupBy("table_name")
        .agg(F.sum("n_ids").alias("n_ids"))
    )
    return violations.join(distinct_id_counts, "table_name", "left").selectExpr(
        "table_name",
        "n_rows",
        "n_rows - coalesce(n_ids, 0) AS n_misnumbered",
        *_CHECK_NAMES,
    )
