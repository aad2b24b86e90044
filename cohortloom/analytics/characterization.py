"""Cohort characterization: clinical events before and after the index date."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.model.keys import PERSONS
from cohortloom.model.summary import CONCEPT_AND_DATE
from cohortloom.operators.frames import union_with_label
from cohortloom.operators.joins import skew_safe_join
from cohortloom.operators.rollup import with_root_concepts
from cohortloom.runtime.scratch import materialize
from cohortloom.vocabulary.concepts import UNMAPPED_CONCEPT_ID, Vocabulary

CHARACTERIZED_TABLES = (
    "condition_occurrence",
    "drug_exposure",
    "procedure_occurrence",
    "measurement",
    "observation",
)

_TIME_WINDOW = """
    CASE WHEN days < -365 THEN 'earlier' WHEN days < 0 THEN 'year_before' WHEN days < 365 THEN 'first_year'
         ELSE 'later' END"""


def characterize(
    model: Mapping[str, DataFrame], vocabulary: Vocabulary, cohort: DataFrame
) -> DataFrame:
    """Compute the exact share of members with each concept or a descendant, per event table and time window.

    Members without an index date and undated or unmapped events are excluded. Events are deduplicated by member,
    table, window and concept before the hierarchy rollup, which uses the integer ``person_id`` because it is much
    smaller than the source patient ID.
    """
    members = cohort.filter("index_date IS NOT NULL")
    persons = materialize(
        members.join(model[PERSONS.table], "patient").select("person_id", "index_date")
    )
    events_by_table = {
        table: model[table]
        .select("person_id", *CONCEPT_AND_DATE[table])
        .toDF("person_id", "concept_id", "day")
        for table in CHARACTERIZED_TABLES
    }
    events = union_with_label(events_by_table, "table_name").filter(
        f"day IS NOT NULL AND concept_id != {UNMAPPED_CONCEPT_ID}"
    )
    person_concepts = materialize(
        skew_safe_join(events, persons, "person_id")
        .withColumn("days", F.datediff("day", "index_date"))
        .select(
            "person_id",
            "table_name",
            F.expr(_TIME_WINDOW).alias("time_window"),
            "concept_id",
        )
        .distinct()
    )
    # Map each concept to itself so it is counted even if it is missing from the hierarchy.
    self_mappings = person_concepts.selectExpr(
        "concept_id", "concept_id AS root_concept_id"
    )
    hierarchy = vocabulary.hierarchy.unionByName(self_mappings.distinct())
    n_cohort = F.lit(members.count()).cast("bigint")
    return (
        with_root_concepts(
            person_concepts,
            hierarchy,
            "concept_id",
            "person_id",
            skew_like=person_concepts,
        )
        .selectExpr(
            "person_id", "table_name", "time_window", "root_concept_id AS concept_id"
        )
        .distinct()
        .groupBy("table_name", "time_window", "concept_id")
        .agg(F.count("*").alias("n_persons"))
        .withColumns({"n_cohort": n_cohort, "share": F.col("n_persons") / n_cohort})
    )
