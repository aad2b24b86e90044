"""Map events through the standard and local code maps, and route each to the table for its target domain.

Unlike the core mapping, this resolves deprecated and site-specific codes, and derives the target table from the code.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.labels import translate
from cohortloom.model import events
from cohortloom.model.build import extend_key_maps
from cohortloom.model.events import EVENT_TABLES
from cohortloom.model.keys import KEY_MAPS, open_key_maps
from cohortloom.operators.frames import union_with_label, summarize_groups
from cohortloom.operators.joins import skew_safe_join
from cohortloom.runtime.scratch import materialize, scratch_step
from cohortloom.runtime.sizes import repartition_small_input
from cohortloom.runtime.threads import map_concurrently
from cohortloom.sources.dataset import stored_name
from cohortloom.sources.store import TableStore
from cohortloom.staging import EVENT_SOURCES, EVENT_VOCABULARIES, Staging
from cohortloom.vocabulary.concepts import (
    UCUM,
    UNMAPPED_CONCEPT_ID,
    Vocabulary,
    coalesce_to_unmapped,
    with_concept_id,
)
from cohortloom.vocabulary.coverage import CODE_KEY

ROUTING_REPORT = "routing_report"

# Target table for each domain. All other domains default to the observation table.
DOMAIN_TO_TABLE = {
    "Condition": "condition_occurrence",
    "Drug": "drug_exposure",
    "Procedure": "procedure_occurrence",
    "Measurement": "measurement",
    "Device": "device_exposure",
}


def _resolve_targets(code_map: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Resolve each event code's targets in its own vocabulary, falling back to local mappings from any vocabulary."""
    mappings = code_map.withColumnsRenamed(
        {"source_vocabulary_id": "vocabulary_id", "source_code": "code"}
    )
    direct_df = mappings.filter(F.col("vocabulary_id").isin(*EVENT_VOCABULARIES))
    fallback_df = mappings.filter("origin = 'local'").withColumn(
        "vocabulary_id", F.explode(F.lit(list(EVENT_VOCABULARIES)))
    )
    target_table = F.coalesce(
        translate(F.col("target_domain_id"), DOMAIN_TO_TABLE), F.lit("observation")
    )
    concepts_by_code = vocabulary.concepts.groupBy(
        "vocabulary_id", F.col("concept_code").alias("code")
    )
    return (
        direct_df.unionByName(fallback_df.join(direct_df, CODE_KEY, "left_anti"))
        .select(
            *CODE_KEY,
            F.col("target_concept_id").alias("concept_id"),
            target_table.alias("target_table")
        )
        .distinct()
        .join(
            concepts_by_code.agg(F.min("concept_id").alias("source_concept_id")),
            CODE_KEY,
            "left",
        )
    )


def _build_routed_events(
    staging: Staging, vocabulary: Vocabulary, code_map: DataFrame, key_maps: Mapping
) -> DataFrame:
    """Return one row per event and target for known patients, with surrogate keys, parsed values and ``table_name``."""
    sources = {
        stored_name(name): events.normalize_events(
            repartition_small_input(staging[name]), name
        )
        for name in EVENT_SOURCES
    }
    skew = events.detect_event_skew(
        union_with_label(sources, "source_table"),
        CODE_KEY,
        "units",
        "patient",
        "encounter",
    )
    routed_df = skew_safe_join(
        skew.rows,
        materialize(_resolve_targets(code_map, vocabulary)),
        CODE_KEY,
        "left",
        skew_like=skew,
    )
    routed_df = with_concept_id(
        routed_df,
        "units",
        vocabulary.unique_codes(UCUM),
        "unit_concept_id",
        skew_like=skew,
    )
    concept_cols = {
        name: coalesce_to_unmapped(name) for name in ("concept_id", "source_concept_id")
    }
    routed_df = routed_df.withColumns(
        concept_cols | {"table_name": F.coalesce("target_table", "table_name")}
    )
    parsed_df = events.with_parsed_values(
        routed_df.drop("target_table"), with_numbers=("measurement", "observation")
    )
    return events.with_surrogate_keys(parsed_df, skew, key_maps)


def route_events(
    store: TableStore,
    staging: Staging,
    vocabulary: Vocabulary,
    code_map: DataFrame,
    keys_from: Mapping[str, DataFrame],
) -> None:
    """Atomically replace the six event tables, key maps and `ROUTING_REPORT`. Events keep their ``source_table``.

    ``code_map`` is the output of `maps.merge_mappings`. Unmapped events get concept 0 and stay in their default table.
    Key maps in ``keys_from`` are copied and extended, so that the output can be joined to that model's tables.
    """
    with scratch_step(store.spark), store.transaction() as txn:
        txn.drop(*EVENT_TABLES, *(key_map.table for key_map in KEY_MAPS))
        maps_to_copy = [key_map for key_map in KEY_MAPS if key_map.table in keys_from]
        map_concurrently(
            store.spark,
            lambda key_map: key_map.store(txn, keys_from[key_map.table]),
            maps_to_copy,
        )
        extend_key_maps(txn, staging)
        routed_df = _build_routed_events(
            staging, vocabulary, materialize(code_map), open_key_maps(txn)
        )

        def write_table(table: str) -> None:
            txn.append(
                table,
                events.build_event_table(
                    table,
                    events.assign_ids_from_files(routed_df),
                    source_table="string",
                ),
            )

        map_concurrently(store.spark, write_table, EVENT_TABLES)
        n_unmapped = F.count_if(F.col("concept_id") == UNMAPPED_CONCEPT_ID).alias(
            "n_unmapped"
        )
        txn.replace(
            ROUTING_REPORT,
            summarize_groups(routed_df, "table_name", EVENT_TABLES, n_unmapped),
        )


def read_routed_events(store: Mapping[str, DataFrame]) -> DataFrame:
    """Union the six tables written by `route_events`, keeping source, patient, encounter, code, concept and date."""
    columns = (
        "source_table",
        "patient",
        "encounter",
        "code",
        "concept_id",
        "event_date",
    )
    tables = {
        table: store[table].select(
            *(
                F.col(events.get_column_names(table).get(name, name)).alias(name)
                for name in columns
            )
        )
        for table in EVENT_TABLES
    }
    return union_with_label(tables, "table_name").select("table_name", *columns)
