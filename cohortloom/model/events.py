"""Map staged events to the model's event tables.

All event types are normalized to one schema and go through the same joins. Each file of an event table is sorted by
concept, code and date, so that selective filters on those columns can skip nearly all of its pages.

Only events of unknown patients are dropped. A code without a standard concept maps to 0, an unknown encounter gets a
null visit id, and dates are passed through as recorded.
"""

from collections.abc import Callable, Collection, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.functions.dates import to_calendar_date
from cohortloom.functions.parsing import parse_number
from cohortloom.model.core import EHR_RECORD
from cohortloom.model.keys import PERSONS, VISITS
from cohortloom.operators.frames import conform_to_schema, union_all
from cohortloom.operators.joins import Keys, SkewProfile, skew_safe_join
from cohortloom.operators.ranking import number_stored_rows, running_total
from cohortloom.runtime.scratch import materialize
from cohortloom.runtime.sizes import is_tiny, shuffle_partitions
from cohortloom.schemas import MODEL
from cohortloom.staging import EVENT_SOURCES, EventSource, Staging, is_textual
from cohortloom.vocabulary.concepts import (
    SNOMED,
    UCUM,
    UNMAPPED_CONCEPT_ID,
    Vocabulary,
    with_concept_id,
)

_SOURCES = EVENT_SOURCES | {
    "devices": EventSource("device", SNOMED, "start_time", "stop_time")
}
_PERSONS_PER_BLOCK = 100_000

# Takes a table name and its last assigned id, and returns the table's new events with surrogate keys and the next ids.
IdAssigner = Callable[[str, int], DataFrame]


class EventTable(NamedTuple):
    """An event table definition: its source staging table and the ``prefix`` of its table-specific columns."""

    source_table: str
    prefix: str

    @property
    def vocabulary_id(self) -> str:
        return _SOURCES[self.source_table].vocabulary_id


EVENT_TABLES = {
    "condition_occurrence": EventTable("conditions", "condition"),
    "drug_exposure": EventTable("medications", "drug"),
    "measurement": EventTable("observations", "measurement"),
    "procedure_occurrence": EventTable("procedures", "procedure"),
    "observation": EventTable("observations", "observation"),
    "device_exposure": EventTable("devices", "device"),
}


def normalize_events(staged_df: DataFrame, source_table: str) -> DataFrame:
    """Project a staging table onto the common event schema, adding each row's target ``table_name``."""
    source = _SOURCES[source_table]
    is_observations = source_table == "observations"
    if is_observations:
        target_table = F.when(is_textual(), "observation").otherwise("measurement")
    else:
        target_table = F.lit(
            next(
                name
                for name, spec in EVENT_TABLES.items()
                if spec.source_table == source_table
            )
        )
    return staged_df.select(
        target_table.alias("table_name"),
        F.lit(source.vocabulary_id).alias("vocabulary_id"),
        "patient",
        "encounter",
        "code",
        to_calendar_date(source.start).alias("event_date"),
        (
            to_calendar_date(source.stop) if source.stop else F.lit(None).cast("date")
        ).alias("end_date"),
        *(
            (F.col(c) if is_observations else F.lit(None).cast("string")).alias(c)
            for c in ("obs_value", "units")
        ),
    )


def detect_event_skew(events: DataFrame, *keys: Keys) -> SkewProfile:
    """Profile hot keys in `normalize_events` output that will be joined on each of ``keys`` in turn, then written."""
    return SkewProfile(
        events,
        *keys,
        told_apart_by=["patient", "encounter", "code", "event_date"],
        adaptive=True,
    )


def with_parsed_values(
    events: DataFrame, with_numbers: Collection[str] = ("measurement",)
) -> DataFrame:
    """Derive numeric and string values by target table, then drop the raw value and the concept lookup columns."""
    value_cols = {
        "value_as_number": F.when(
            F.col("table_name").isin(*with_numbers), parse_number(F.col("obs_value"))
        ),
        "value_as_string": F.when(
            F.col("table_name") == "observation", F.col("obs_value")
        ),
    }
    return events.withColumns(value_cols).drop("vocabulary_id", "obs_value", "units")


def map_events(
    tables: Collection[str], staging: Staging, vocabulary: Vocabulary
) -> tuple[DataFrame, SkewProfile]:
    """Return the parsed events for ``tables``, one row per event, concept and unit concept, and their skew profile."""
    sources = dict.fromkeys(EVENT_TABLES[table].source_table for table in tables)
    staged = {
        name: normalize_events(staging[name], name).filter(
            F.col("table_name").isin(*tables)
        )
        for name in sources
    }
    skew = detect_event_skew(
        union_all(staged.values()), "code", "units", "patient", "encounter"
    )
    mapped_dfs = []
    # Look up codes before the union: one vocabulary is more likely to fit the broadcast threshold than all combined.
    for source, events in staged.items():
        codes = vocabulary.codes(_SOURCES[source].vocabulary_id)
        events = with_concept_id(events, "code", codes, "concept_id", skew_like=skew)
        if source == "observations":
            events = with_concept_id(
                events,
                "units",
                vocabulary.codes(UCUM),
                "unit_concept_id",
                skew_like=skew,
            )
        mapped_dfs.append(with_parsed_values(events))
    return union_all(mapped_dfs), skew


def with_surrogate_keys(
    events: DataFrame, skew: SkewProfile, key_maps: Mapping[str, DataFrame]
) -> DataFrame:
    """Add person and visit keys, drop unknown patients, and materialize to scratch files partitioned by ``table_name``.

    Persons are joined last so that, if the join shuffles, files are clustered by patient and the ids compress well.
    """
    keyed_df = PERSONS.attach(
        VISITS.attach(events, key_maps, "left", skew_like=skew),
        key_maps,
        skew_like=skew,
    )
    return materialize(keyed_df, "table_name", compact=True)


def assign_ids_from_files(keyed_df: DataFrame) -> IdAssigner:
    """Return an `IdAssigner` that numbers `with_surrogate_keys` output by row position in the scratch files."""
    return lambda table, after: number_stored_rows(
        keyed_df.filter(F.col("table_name") == table), f"{table}_id", after
    )


def assign_ids_in_person_join(
    events: DataFrame, skew: SkewProfile, key_maps: Mapping[str, DataFrame]
) -> IdAssigner:
    """Return an `IdAssigner` that reuses the person join's shuffle, so that events are written only once.

    A first pass over a few columns counts each patient's events and reserves an id range for them. The join co-locates
    each range's events, which are then numbered in column value order, so ids do not depend on partitioning or task
    retries. Hot patients are salted by row hash into multiple ranges. A row hash cannot spread exact duplicates, so if
    those cause the skew, this falls back to `assign_ids_from_files`.
    """
    range_key = ["patient"]
    if not is_tiny(skew.rows) and (hot_hashes := skew.hot("patient")):
        if skew.row_hash() is None:
            return assign_ids_from_files(with_surrogate_keys(events, skew, key_maps))
        salt = F.pmod(
            skew.row_hash(), F.lit(4 * shuffle_partitions(events.sparkSession))
        )
        events = events.withColumn(
            "run_no", F.when(F.xxhash64("patient").isin(*hot_hashes), salt).otherwise(0)
        )
        range_key.append("run_no")
    range_sizes = PERSONS.attach(
        events.groupBy("table_name", *range_key).count(), key_maps, even=True
    )
    person_block = F.expr(f"person_id div {_PERSONS_PER_BLOCK}")
    totals = running_total(
        range_sizes,
        ["table_name"],
        person_block,
        ["person_id", *range_key[1:]],
        F.col("count"),
    )
    offsets = materialize(
        totals.selectExpr(
            "table_name", *range_key, "person_id", "running_total - count AS n_before"
        )
    )
    window = Window.partitionBy(*range_key).orderBy(
        "event_date", *events.drop("table_name", "event_date", *range_key).columns
    )

    def assign_ids(table: str, after: int) -> DataFrame:
        table_events, table_offsets = (
            df.filter(F.col("table_name") == table).drop("table_name")
            for df in (events, offsets)
        )
        keyed_df = skew_safe_join(
            VISITS.attach(table_events, key_maps, "left", skew_like=skew),
            table_offsets,
            range_key,
            even=True,
        )
        return keyed_df.withColumn(
            f"{table}_id", F.col("n_before") + after + F.row_number().over(window)
        )

    return assign_ids


def get_column_names(table: str) -> dict[str, str]:
    """Map the common code, concept, date and (if present) end date columns to their names in a model table."""
    prefix = EVENT_TABLES[table].prefix
    date_cols = (name for name, dtype in MODEL[table].items() if dtype == "date")
    code_cols = {"code": f"{prefix}_source_value", "concept_id": f"{prefix}_concept_id"}
    return code_cols | dict(zip(("event_date", "end_date"), date_cols))


def cluster_events(table: str, df: DataFrame) -> DataFrame:
    """Sort an event table within partitions by concept, code and date, the sort order of its files."""
    return df.sortWithinPartitions(
        *(
            get_column_names(table)[name]
            for name in ("concept_id", "code", "event_date")
        )
    )


def build_event_table(
    table: str, assign_ids: IdAssigner, after: int = 0, **extra_columns: str
) -> DataFrame:
    """Build an event table in its storage schema and order, with ids from ``after + 1``. Duplicate rows are kept."""
    prefix = EVENT_TABLES[table].prefix
    events = assign_ids(table, after)
    # Add constant and duplicated columns last to avoid shuffling them or writing them twice.
    column_exprs = {
        model_col: event_col for event_col, model_col in get_column_names(table).items()
    } | {
        f"{prefix}_type_concept_id": F.lit(EHR_RECORD),
        f"{prefix}_source_concept_id": (
            "source_concept_id"
            if "source_concept_id" in events.columns
            else "concept_id"
        ),
        "condition_status_concept_id": F.lit(UNMAPPED_CONCEPT_ID),
    }
    return cluster_events(
        table, conform_to_schema(events, MODEL[table] | extra_columns, **column_exprs)
    )
