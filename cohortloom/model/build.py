"""Build and store a model: key maps first, then the core tables, then the tables derived from the same records."""

import logging
from collections import ChainMap
from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from cohortloom.errors import PreconditionError
from cohortloom.model import core, costs, directory, eras, events, tallies, visits
from cohortloom.model.core import MappingInputs
from cohortloom.model.keys import KEY_MAPS, PERSONS, KeyMap, open_key_maps
from cohortloom.operators.frames import union_all
from cohortloom.operators.joins import SkewProfile
from cohortloom.runtime.scratch import scratch_step
from cohortloom.runtime.threads import map_concurrently, run_concurrently
from cohortloom.sources.dataset import STAGED_TABLES
from cohortloom.sources.staging_store import MODEL_FOLLOWS_STAGING, staged_tables
from cohortloom.sources.store import Snapshot, TableStore, Transaction
from cohortloom.staging import Staging, union_patient_ids
from cohortloom.vocabulary import maps
from cohortloom.vocabulary.concepts import Vocabulary

log = logging.getLogger(__name__)

_PERSON_TABLES = {
    "person": core.person,
    "observation_period": core.observation_period,
    "death": core.death,
}
_KEYED_TABLES = _PERSON_TABLES | {"visit_occurrence": core.visit_occurrence}

# List the largest tables first so that they are scheduled first.
CORE_TABLES = (
    "measurement",
    "observation",
    "condition_occurrence",
    "drug_exposure",
    "procedure_occurrence",
    *_KEYED_TABLES,
)
DERIVED_TABLES = (
    "visit_detail",
    "cost",
    "payer_plan_period",
    tallies.CONCEPT_COUNTS,
    "device_exposure",
    "drug_era",
    "dose_era",
    "condition_era",
    "location",
    "care_site",
    "provider",
    "source_to_standard_vocab_map",
    "source_to_source_vocab_map",
    "source_to_concept_map",
)
VISIT_ROLLUP = "visit_rollup"

# Ingestion log of the export files that have been loaded into the model.
MAPPED_FILES = "mapped_files"
# Marks a model that was initially built from export files rather than typed tables.
BUILT_FROM_FILES = "made_from_files"
# Marks a model that is a subset of another and retains the source model's ids.
IS_SUBSET = "is_cut"
# Tables holding the appended records and unparseable lines of a model built from typed tables.
APPENDED_RECORDS = {table: f"appended_{table}" for table in STAGED_TABLES}
APPENDED_QUARANTINE = "appended_quarantine"


def extend_key_maps(
    txn: Transaction, staging: Staging, key_maps: Iterable[KeyMap] = KEY_MAPS
) -> Staging:
    """Assign the next surrogate keys to new ids. Return ``staging`` without already keyed patients and encounters."""
    if IS_SUBSET in txn.marks:
        raise PreconditionError(
            f"The model in {txn.folder} is a cut, whose ids have gaps; add to its source."
        )

    def extend(key_map: KeyMap) -> tuple[str, DataFrame]:
        new_records = key_map.unseen(staging[key_map.source_table], txn)
        key_map.store(
            txn, key_map.number(new_records, after=txn.row_count(key_map.table))
        )
        return key_map.source_table, new_records

    return ChainMap(dict(map_concurrently(txn.spark, extend, key_maps)), staging)


def _append_mapped(
    txn: Transaction,
    staging: Staging,
    vocabulary: Vocabulary,
    as_of: date | None,
    tables: Sequence[str],
    assign_keys: Callable[[], Staging],
) -> Staging:
    """Map records and append them to the given core tables.

    ``assign_keys`` extends the key maps and returns the patients and encounters to map.
    """
    event_tables = [table for table in tables if table in events.EVENT_TABLES]
    records_to_map, mapped_events = run_concurrently(
        txn.spark,
        assign_keys,
        lambda: event_tables and events.map_events(event_tables, staging, vocabulary),
    )
    sources = MappingInputs(
        records_to_map, vocabulary, open_key_maps(txn), as_of or date.today()
    )

    def append_events() -> None:
        with scratch_step(txn.spark):
            numbered_events = events.assign_ids_in_person_join(
                *mapped_events, sources.key_maps
            )

            def append(table: str) -> None:
                txn.append(
                    table,
                    events.build_event_table(
                        table, numbered_events, after=txn.row_count(table)
                    ),
                )

            map_concurrently(txn.spark, append, event_tables)

    def append_keyed_tables() -> None:
        keyed_tables = (table for table in tables if table in _KEYED_TABLES)
        map_concurrently(
            txn.spark,
            lambda table: txn.append(table, _KEYED_TABLES[table](sources)),
            keyed_tables,
        )

    run_concurrently(
        txn.spark, *([append_events] if event_tables else []), append_keyed_tables
    )
    return records_to_map


def append_records(
    txn: Transaction,
    staging: Staging,
    vocabulary: Vocabulary,
    as_of: date | None = None,
) -> None:
    """Map additional records and append them to the core tables. ``as_of`` defaults to today.

    Existing rows and keys never change, and all id sequences continue without gaps. Patients and encounters already
    in the model are skipped; events are linked to both existing and new ones. The concept counts are the only derived
    table that is updated.
    """
    new_records = _append_mapped(
        txn,
        staging,
        vocabulary,
        as_of,
        CORE_TABLES,
        lambda: extend_key_maps(txn, staging),
    )
    if tallies.PERSON_BITMAPS in txn:
        tallies.update_concept_counts(txn, new_records, vocabulary)
    if not txn.marks.get(BUILT_FROM_FILES):
        txn.append_all(
            {
                stored_name: new_records[table]
                for table, stored_name in APPENDED_RECORDS.items()
            }
        )


def get_source_records(model: Snapshot, base_staging: Staging | None = None) -> Staging:
    """Return all staged records a model was mapped from. Models built from typed tables require ``base_staging``."""
    if model.marks.get(MODEL_FOLLOWS_STAGING):
        return staged_tables(model)
    if base_staging is None or model.marks.get(BUILT_FROM_FILES):
        raise PreconditionError(
            f"{model.folder} does not hold the staged records that its model was made from."
        )
    appended = {
        table: model[stored_name]
        for table, stored_name in APPENDED_RECORDS.items()
        if stored_name in model
    }
    return ChainMap(
        {table: union_all([base_staging[table], df]) for table, df in appended.items()},
        base_staging,
    )


def replace_tables(
    txn: Transaction,
    tables: Sequence[str],
    staging: Staging,
    vocabulary: Vocabulary,
    as_of: date | None = None,
) -> None:
    """Rebuild the given core tables from all staged records. ``as_of`` defaults to today.

    Existing keys are preserved and extended, so the tables stay consistent with the rest of the model. Fails if the
    model contains records from export files, since its other tables would keep rows that the rebuilt ones lose.
    """
    if MAPPED_FILES in txn and set(tables) & set(CORE_TABLES):
        raise PreconditionError(
            f"The model in {txn.folder} has export batches; rebuild all of it, or none."
        )

    def assign_keys() -> Staging:
        extend_key_maps(
            txn,
            staging,
            [PERSONS] if set(tables) <= _PERSON_TABLES.keys() else KEY_MAPS,
        )
        if not txn.row_count(PERSONS.table):
            log.warning("The model has no persons: no staged patient has an id.")
        return staging

    txn.drop(*tables)
    _append_mapped(txn, staging, vocabulary, as_of, tables, assign_keys)


def clear_model(txn: Transaction) -> None:
    """Drop the key maps and every table built with them."""
    txn.drop(*(key_map.table for key_map in KEY_MAPS), *CORE_TABLES)
    txn.drop(*DERIVED_TABLES, VISIT_ROLLUP, tallies.PERSON_BITMAPS)
    # Drop the old model's append history too, so the same files can be appended again.
    txn.drop(MAPPED_FILES, APPENDED_QUARANTINE, *APPENDED_RECORDS.values())
    for mark in (BUILT_FROM_FILES, MODEL_FOLLOWS_STAGING, IS_SUBSET):
        txn.marks.pop(mark, None)


def require_patients(staging: Staging) -> None:
    if staging["patients"].isEmpty():
        raise PreconditionError("The staged patients table is empty.")


def build_core(
    store: TableStore,
    staging: Staging,
    vocabulary: Vocabulary,
    as_of: date | None = None,
) -> None:
    """Replace the store's model with both key maps and the nine core tables in a single transaction."""
    require_patients(staging)
    with store.transaction() as txn:
        clear_model(txn)
        replace_tables(txn, CORE_TABLES, staging, vocabulary, as_of)


def ensure_tables(
    store: TableStore,
    tables: Sequence[str],
    staging: Staging,
    vocabulary: Vocabulary,
    as_of: date | None = None,
) -> None:
    """Build any of the given core tables that are missing from the store. No-op if they all exist."""
    if missing := [table for table in tables if table not in store]:
        with store.transaction() as txn:
            replace_tables(txn, missing, staging, vocabulary, as_of)


def ensure_core(
    store: TableStore,
    staging: Staging,
    vocabulary: Vocabulary,
    as_of: date | None = None,
) -> None:
    """Run `ensure_tables` for all nine core tables."""
    if not all(table in store for table in CORE_TABLES):
        require_patients(staging)
        ensure_tables(store, CORE_TABLES, staging, vocabulary, as_of)


def build_derived(
    store: TableStore,
    staging: Staging,
    vocabulary: Vocabulary,
    local_mappings: DataFrame,
) -> None:
    """Create or replace the `DERIVED_TABLES` and the visit rollup, leaving the core tables unchanged.

    ``staging`` holds the model's source records (see `get_source_records`), plus devices, organizations and providers.
    Rows that reference a patient get that patient's ``person_id``.
    """
    store.require(*(key_map.table for key_map in KEY_MAPS))
    key_maps = open_key_maps(store)
    encounters = visits.build_keyed_encounters(staging, key_maps)
    care_sites = directory.care_site(staging["organizations"])
    standard_map = maps.build_source_to_standard_map(vocabulary)
    validated_mappings = maps.validate_local_mappings(local_mappings, vocabulary)
    patient_skew = SkewProfile(
        union_patient_ids(
            staging, "encounters", "conditions", "medications", "procedures"
        ),
        "patient",
    )

    def build_device_exposure() -> DataFrame:
        devices = events.map_events(["device_exposure"], staging, vocabulary)
        return events.build_event_table(
            "device_exposure", events.assign_ids_in_person_join(*devices, key_maps)
        )

    builders: dict[str, Callable[[], DataFrame]] = {
        "visit_detail": lambda: visits.build_visit_detail(encounters, key_maps),
        "cost": lambda: costs.build_cost(staging, encounters, key_maps),
        "payer_plan_period": lambda: visits.build_payer_plan_periods(encounters),
        "device_exposure": build_device_exposure,
        "provider": lambda: directory.provider(
            staging["providers"], care_sites, vocabulary
        ),
        VISIT_ROLLUP: lambda: visits.build_keyed_visits(encounters),
        "drug_era": lambda: eras.drug_era(staging, vocabulary),
        "dose_era": lambda: eras.dose_era(staging, vocabulary),
        "condition_era": lambda: eras.condition_era(staging, vocabulary),
        "location": lambda: directory.location(staging["patients"]),
        "care_site": lambda: care_sites,
        "source_to_concept_map": lambda: maps.merge_mappings(
            validated_mappings, standard_map
        ),
        "source_to_standard_vocab_map": lambda: standard_map,
        "source_to_source_vocab_map": lambda: maps.build_source_to_source_map(
            vocabulary
        ),
    }

    with scratch_step(store.spark), store.transaction() as txn:

        def build_table(table: str) -> None:
            df = builders[table]()
            if "patient" in df.columns and "person_id" not in df.columns:
                df = PERSONS.attach(df, key_maps, skew_like=patient_skew)
            txn.replace(table, df)

        run_concurrently(
            store.spark,
            lambda: map_concurrently(store.spark, build_table, builders),
            lambda: tallies.rebuild_concept_counts(txn, staging, vocabulary),
        )
