"""Upgrade a stored model to a new vocabulary release without reloading its exports or changing any row id."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.errors import PreconditionError
from cohortloom.model.build import CORE_TABLES
from cohortloom.model.events import EVENT_TABLES, cluster_events, get_column_names
from cohortloom.operators.frames import union_with_label
from cohortloom.operators.joins import skew_safe_join
from cohortloom.runtime.filesystem import qualify_path
from cohortloom.runtime.scratch import materialize_unless_tiny
from cohortloom.runtime.threads import map_concurrently
from cohortloom.schemas import VOCABULARY
from cohortloom.sources.lines import read_vocabulary_folder
from cohortloom.sources.store import TableStore
from cohortloom.sources.vocabulary_files import VocabularyFiles
from cohortloom.vocabulary.concepts import UNMAPPED_CONCEPT_ID, Vocabulary

REMAPPED_TABLES = tuple(table for table in CORE_TABLES if table in EVENT_TABLES)


def _remap_events(table: str, events: DataFrame, release: Vocabulary) -> DataFrame:
    """Remap events to the release's concepts by source code, keeping the previous concept in ``old_concept_id``.

    An event keeps its concept if it is still a standard concept for the code. Otherwise it gets the code's lowest
    standard concept id, or 0 if there is none.
    """
    mapping = EVENT_TABLES[table]
    join_key = f"{mapping.prefix}_source_value"
    old_concept = F.col(f"{mapping.prefix}_concept_id")
    by_code = release.codes(mapping.vocabulary_id).groupBy(
        F.col("code").alias(join_key)
    )
    candidates = materialize_unless_tiny(
        by_code.agg(F.collect_set("concept_id").alias("candidates"))
    )
    new_concept = F.coalesce(
        F.when(F.array_contains("candidates", old_concept), old_concept),
        F.array_min("candidates"),
        F.lit(UNMAPPED_CONCEPT_ID),
    )
    updates = dict.fromkeys(
        (f"{mapping.prefix}_concept_id", f"{mapping.prefix}_source_concept_id"),
        new_concept,
    )
    remapped = (
        skew_safe_join(events, candidates, join_key, "left")
        .withColumn("old_concept_id", old_concept)
        .withColumns(updates)
    )
    return cluster_events(table, remapped.select(*events.columns, "old_concept_id"))


def upgrade_model(
    model: TableStore, release: VocabularyFiles, target: TableStore
) -> DataFrame:
    """Atomically overwrite ``target`` with the release and a copy of the model remapped to its concepts.

    Only the concept and source concept columns of `REMAPPED_TABLES` change. All other tables are copied unchanged, so
    derived tables should be rebuilt. Returns row and person counts per table, old concept and new concept, computed
    from the written files. The files keep the old concept in an extra column that is not part of the table schema.
    """
    spark = model.spark
    model.require(*CORE_TABLES)
    if qualify_path(spark, model.folder) == qualify_path(spark, target.folder):
        raise PreconditionError("The upgraded model needs a folder of its own.")
    remapped_by_table = {}
    with target.transaction() as txn:
        txn.drop(*target)
        txn.marks = dict(model.marks)
        txn.append_all(release.tables())

        def copy_table(table: str) -> None:
            entry = model.entries[table]
            if table in REMAPPED_TABLES:
                txn.append(table, _remap_events(table, model[table], Vocabulary(txn)))
                new_concept = F.col(get_column_names(table)["concept_id"]).alias(
                    "new_concept_id"
                )
                remapped_by_table[table] = txn[table].select(
                    "old_concept_id", new_concept, "person_id"
                )
                txn.entries[table] = replace(txn.entries[table], columns=entry.columns)
            else:
                txn.append(
                    table, model[table], entry.file_format, buckets=entry.buckets
                )

        map_concurrently(
            spark, copy_table, [table for table in model if table not in VOCABULARY]
        )
    return (
        union_with_label(remapped_by_table, "table_name")
        .groupBy("table_name", "old_concept_id", "new_concept_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("person_id").alias("n_persons"),
        )
    )


def run_upgrade(
    spark: SparkSession,
    model_dir: str,
    release_dir: str,
    output_dir: str,
    delimiter: str = "\t",
) -> DataFrame:
    """Run `upgrade_model` on a folder of release files. Fails before writing if the concept file is missing."""
    release = VocabularyFiles(read_vocabulary_folder(spark, release_dir), delimiter)
    return upgrade_model(
        TableStore(spark, model_dir), release, TableStore(spark, output_dir)
    )
