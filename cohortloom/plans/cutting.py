"""Subset a stored model to a study's cohort, so it can be analysed without exposing other patients' data."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.analytics.cohort import get_validated_cohort
from cohortloom.errors import PreconditionError
from cohortloom.functions.labels import translate
from cohortloom.model.build import CORE_TABLES, IS_SUBSET
from cohortloom.model.events import EVENT_TABLES, cluster_events
from cohortloom.model.keys import PERSONS, VISITS
from cohortloom.operators.frames import summarize_each, union_all
from cohortloom.operators.joins import SkewProfile, skew_safe_join
from cohortloom.operators.membership import KeySet
from cohortloom.plans.analyse import open_model
from cohortloom.runtime.filesystem import qualify_path
from cohortloom.runtime.scratch import materialize, scratch_step
from cohortloom.runtime.threads import map_concurrently
from cohortloom.sources.store import Snapshot, TableStore, Transaction
from cohortloom.study import Study
from cohortloom.vocabulary.concept_sets import build_study_concept_sets
from cohortloom.vocabulary.concepts import Vocabulary

# Maps each vocabulary table that links two concepts to its pair of concept ID columns.
_CONCEPT_LINK_COLUMNS = {
    "concept_ancestor": ("ancestor_concept_id", "descendant_concept_id"),
    "concept_relationship": ("concept_id_1", "concept_id_2"),
}
_VOCABULARY_TABLES = ("concept", *_CONCEPT_LINK_COLUMNS)


def _subset_records(model: Snapshot, cohort: DataFrame, txn: Transaction) -> None:
    """Write the cohort's rows and key maps. Events linked to a visit outside the cohort get a null visit ID."""
    PERSONS.store(txn, KeySet(cohort.select("patient")).restrict(model[PERSONS.table]))
    person_ids = KeySet(txn[PERSONS.table].select(PERSONS.key))
    txn.append_all(
        {
            table: person_ids.restrict(model[table])
            for table in CORE_TABLES
            if table not in EVENT_TABLES
        }
    )
    VISITS.store(
        txn,
        txn["visit_occurrence"]
        .groupBy(VISITS.text_id)
        .agg(F.min(VISITS.key).alias(VISITS.key)),
    )
    events = {
        table: person_ids.restrict(model[table])
        for table in CORE_TABLES
        if table in EVENT_TABLES
    }
    # Find orphaned references using only the visit IDs. If they can be broadcast, the join does not shuffle events.
    visit_refs = (
        union_all(df.select(VISITS.key) for df in events.values())
        .dropna()
        .withColumn("is_lost", F.lit(True))
    )
    cohort_visits = txn[VISITS.table].select(VISITS.key, F.lit(False).alias("is_lost"))
    visit_flags = (
        visit_refs.unionByName(cohort_visits)
        .groupBy(VISITS.key)
        .agg(F.every("is_lost").alias("is_lost"))
    )
    orphaned_refs = materialize(visit_flags.filter("is_lost"))

    def write_event_subset(table: str) -> None:
        skew = SkewProfile(model[table], VISITS.key, told_apart_by=[f"{table}_id"])
        joined = skew_safe_join(
            events[table], orphaned_refs, VISITS.key, "left", skew_like=skew
        )
        joined = joined.withColumn(
            VISITS.key, F.when(F.isnull("is_lost"), F.col(VISITS.key))
        )
        txn.append(table, cluster_events(table, joined.select(*model[table].columns)))

    map_concurrently(txn.spark, write_event_subset, events)


def _get_referenced_concepts(tables: Iterable[DataFrame]) -> DataFrame:
    """Return the distinct ``concept_id`` values across all concept columns of the tables."""
    id_arrays = (
        (df, F.array(*(name for name in df.columns if name.endswith("concept_id"))))
        for df in tables
    )
    return union_all(
        df.select(F.explode(ids).alias("concept_id")) for df, ids in id_arrays
    ).distinct()


def _subset_vocabulary(vocabulary: Vocabulary, study: Study, txn: Transaction) -> None:
    """Write the concepts used by the stored records or the study, their ancestors, and the links between them."""
    study_concepts = build_study_concept_sets(vocabulary, study).select("concept_id")
    referenced = materialize(
        _get_referenced_concepts(
            [study_concepts, *(txn[table] for table in CORE_TABLES)]
        )
    )
    ancestors = (
        KeySet(referenced).restrict(vocabulary.hierarchy).select("root_concept_id")
    )
    txn.append(
        "concept",
        KeySet(materialize(referenced.union(ancestors).distinct())).restrict(
            vocabulary.concepts
        ),
    )
    concept_ids = KeySet(txn["concept"].select("concept_id"))
    links = {
        table: concept_ids.restrict(
            concept_ids.restrict(vocabulary.tables[table], a), b
        )
        for table, (a, b) in _CONCEPT_LINK_COLUMNS.items()
    }
    txn.append_all(links)


def subset_model(
    spark: SparkSession,
    model_dir: str,
    output_dir: str,
    study: Study,
    vocabulary: Vocabulary | None = None,
) -> DataFrame:
    """Write a model containing only the study's cohort and the vocabulary needed to reproduce the analysis results.

    Original IDs are preserved, so they have gaps and no records can be appended to the subset. ``vocabulary`` is the
    fallback for a model stored without one. Fails before writing if the disease code is unresolved or the cohort is
    empty. Returns each table's row counts before and after, its person count and its count of rows with a visit.
    """
    model = TableStore(spark, model_dir)
    subset = TableStore(spark, output_dir)
    if (
        qualify_path(spark, model.folder) == qualify_path(spark, subset.folder)
        or subset
        and IS_SUBSET not in subset.marks
    ):
        raise PreconditionError("The cut model needs a folder of its own.")
    records = open_model(
        spark,
        model_dir,
        vocabulary,
        VISITS.table,
        *CORE_TABLES,
        *(() if vocabulary else _CONCEPT_LINK_COLUMNS),
    )
    with scratch_step(spark), subset.transaction() as txn:
        cohort = get_validated_cohort(records, study.disease_code)
        txn.drop(*subset)
        txn.marks[IS_SUBSET] = True
        _subset_records(model, cohort, txn)
        _subset_vocabulary(records.vocabulary, study, txn)

    def count_source_rows(table: str) -> tuple[str, int]:
        return table, (
            model.row_count(table) if table in model else records.model[table].count()
        )

    tables = (*CORE_TABLES, *_VOCABULARY_TABLES)
    n_before = translate(
        F.col("table_name"),
        dict(map_concurrently(spark, count_source_rows, tables)),
        "bigint",
    )
    keys = {
        table: subset[table].select(
            *{PERSONS.key, VISITS.key}.intersection(subset[table].columns)
        )
        for table in tables
    }
    counts = F.count_distinct(PERSONS.key).alias("n_persons"), F.count(
        VISITS.key
    ).alias("n_with_visit")
    summary = summarize_each(keys, "table_name", *counts)
    return summary.select(
        "table_name", n_before.alias("n_before"), "n_rows", "n_persons", "n_with_visit"
    )
