"""Predefined jobs that map the records in a data folder to the common data model (CDM).

Jobs that persist tables write them to ``output``, or to scratch space if it is omitted, and return the
stored result. Jobs with the same ``output`` share their key maps.
"""

from collections import ChainMap
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortloom.model import build, costs, directory, eras, routing, summary, visits
from cohortloom.model.keys import KEY_MAPS, PERSONS, VISITS
from cohortloom.operators.frames import union_with_label
from cohortloom.runtime.scratch import materialize
from cohortloom.sources.adhoc import run_sql
from cohortloom.sources.dataset import Dataset
from cohortloom.sources.export_files import read_export_table
from cohortloom.sources.store import TableStore
from cohortloom.sources.vocabulary_files import read_local_mappings
from cohortloom.staging import Staging
from cohortloom.study import DEFAULT_STUDY
from cohortloom.vocabulary import maps as code_maps
from cohortloom.vocabulary.concepts import Vocabulary

RUN_DATE = DEFAULT_STUDY.as_of

# Pre-aggregate by person and year so that a person with many measurements cannot skew the join.
RESULTS_BY_GENDER_AND_YEAR = """
    WITH yearly AS (
        SELECT person_id, year(measurement_date) AS measurement_year,
               count(*) AS n_rows, count(value_as_number) AS n_values, sum(value_as_number) AS total
        FROM measurement
        WHERE measurement_source_value = ? AND measurement_date BETWEEN ? AND ?
        GROUP BY ALL
    )
    SELECT gender_source_value, measurement_year,
           sum(n_rows) AS n_rows, count(*) AS n_persons, try_divide(sum(total), sum(n_values)) AS mean_value
    FROM yearly JOIN person USING (person_id)
    GROUP BY ALL
"""
CRP_OVER_TEN_YEARS = ("1988-5", date(2015, 1, 1), date(2024, 12, 31))


def _with_export_tables(dataset: Dataset, *tables: str) -> Staging:
    """Return the dataset's tables plus ``tables``, which are parsed from its raw export lines."""
    return ChainMap(
        {table: read_export_table(dataset["export_lines"], table) for table in tables},
        dataset,
    )


def _ensure_model_store(
    spark: SparkSession,
    staging: Staging,
    output: str | None,
    *tables: str,
    as_of: date | None = RUN_DATE,
) -> TableStore:
    store = TableStore(spark, output)
    with store.transaction() as txn:
        build.replace_tables(txn, tables, staging, Vocabulary(staging), as_of)
    return store


def surrogate_key_maps(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return a dense, deterministic surrogate key for every patient and encounter id.

    If ``output`` already contains key maps, existing keys are preserved and new ids continue the sequence.
    """
    store = TableStore(spark, output)
    with store.transaction() as txn:
        build.extend_key_maps(txn, Dataset(spark, data_dir))
    key_maps = {
        name: store[key_map.table].selectExpr(
            f"{key_map.text_id} AS source_id", f"{key_map.key} AS surrogate_id"
        )
        for name, key_map in (("person", PERSONS), ("visit", VISITS))
    }
    return union_with_label(key_maps, "map_name").select(
        "map_name", "source_id", "surrogate_id"
    )


def cdm_person(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one person row per patient, with birth date components and gender, race and ethnicity concepts."""
    return _ensure_model_store(spark, Dataset(spark, data_dir), output, "person")[
        "person"
    ]


def cdm_observation_period(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date | None = RUN_DATE,
) -> DataFrame:
    """Write one observation period per person, from birth to death or to ``as_of`` (today if None)."""
    return _ensure_model_store(
        spark, Dataset(spark, data_dir), output, "observation_period", as_of=as_of
    )["observation_period"]


def cdm_death(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one row per deceased person, with the date of death."""
    return _ensure_model_store(spark, Dataset(spark, data_dir), output, "death")[
        "death"
    ]


def cdm_visit_occurrence(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write encounters as visits, resolving each visit code through a single 'Maps to' relationship."""
    return _ensure_model_store(
        spark, Dataset(spark, data_dir), output, "visit_occurrence"
    )["visit_occurrence"]


def cdm_condition_occurrence(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write diagnoses with their standard SNOMED concepts and person and visit keys."""
    return _ensure_model_store(
        spark, Dataset(spark, data_dir), output, "condition_occurrence"
    )["condition_occurrence"]


def cdm_drug_exposure(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write medication records with their standard RxNorm concepts and person and visit keys."""
    return _ensure_model_store(
        spark, Dataset(spark, data_dir), output, "drug_exposure"
    )["drug_exposure"]


def cdm_measurement(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write non-textual observations with their numeric values, test concepts and unit concepts."""
    return _ensure_model_store(spark, Dataset(spark, data_dir), output, "measurement")[
        "measurement"
    ]


def cdm_procedure_occurrence(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write procedures with their standard SNOMED concepts and person and visit keys."""
    return _ensure_model_store(
        spark, Dataset(spark, data_dir), output, "procedure_occurrence"
    )["procedure_occurrence"]


def cdm_observation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write textual observations without truncating their values."""
    return _ensure_model_store(spark, Dataset(spark, data_dir), output, "observation")[
        "observation"
    ]


def cdm_device_exposure(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write device exposures for staged patients from the device records in the export batches."""
    staging = _with_export_tables(Dataset(spark, data_dir), "devices")
    return _ensure_model_store(spark, staging, output, "device_exposure")[
        "device_exposure"
    ]


def visit_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each patient's overlapping or adjacent encounters of the same class into single visits."""
    return visits.merge_visits(visits.get_encounter_spans(Dataset(spark, data_dir)))


def cdm_visit_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one visit detail row per encounter, linked to its merged visit."""
    dataset = Dataset(spark, data_dir)
    key_maps = {
        key_map.table: key_map.number(dataset[key_map.source_table])
        for key_map in KEY_MAPS
    }
    return visits.visit_detail(
        materialize(visits.get_encounter_spans(dataset)), key_maps
    )


def cdm_payer_plan_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer coverage periods from each patient's consecutive encounters with the same payer."""
    return visits.payer_plan_period(
        visits.get_encounter_spans(Dataset(spark, data_dir))
    )


def cdm_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct patient addresses with their location ids."""
    return directory.location(Dataset(spark, data_dir)["patients"])


def cdm_care_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one care site per organization, deduplicating the organizations repeated in every export batch."""
    return directory.care_site(
        read_export_table(Dataset(spark, data_dir)["export_lines"], "organizations")
    )


def cdm_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one provider per clinician in the export batches, with care site and gender concept."""
    staging = _with_export_tables(
        Dataset(spark, data_dir), "providers", "organizations"
    )
    care_sites = directory.care_site(staging["organizations"])
    return directory.provider(staging["providers"], care_sites, Vocabulary(staging))


def cdm_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the charge for every visit, drug and procedure, with the payer and patient shares."""
    return costs.cost(Dataset(spark, data_dir))


def cdm_drug_era(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return continuous exposure periods per patient and ingredient, allowing gaps of up to 30 days."""
    dataset = Dataset(spark, data_dir)
    return eras.drug_era(dataset, Vocabulary(dataset))


def cdm_dose_era(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exposure periods per patient, ingredient and strength, allowing gaps of up to 30 days."""
    dataset = Dataset(spark, data_dir)
    return eras.dose_era(dataset, Vocabulary(dataset))


def cdm_condition_era(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return continuous episodes per patient and condition, allowing gaps of up to 30 days."""
    dataset = Dataset(spark, data_dir)
    return eras.condition_era(dataset, Vocabulary(dataset))


def concept_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and distinct persons per concept in each mapped event table."""
    dataset = Dataset(spark, data_dir)
    return summary.count_records_per_concept(dataset, Vocabulary(dataset))


def build_cdm(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date | None = RUN_DATE,
) -> DataFrame:
    """Write both key maps and the nine core tables, and return a summary of each stored core table."""
    dataset = Dataset(spark, data_dir)
    store = TableStore(spark, output)
    build.build_core(store, dataset, Vocabulary(dataset), as_of)
    return summary.summarize_core_tables(store)


def build_derived_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the model's fourteen derived tables, and return their stored row and person counts.

    The core tables are built first unless ``output`` already contains them. Batches appended to them are included.
    """
    dataset = Dataset(spark, data_dir)
    store = TableStore(spark, output)
    build.ensure_core(store, dataset, Vocabulary(dataset), RUN_DATE)
    staging = build.get_source_records(
        store, _with_export_tables(dataset, "devices", "organizations", "providers")
    )
    build.build_derived(
        store, staging, Vocabulary(dataset), read_local_mappings(dataset["vocab_lines"])
    )
    return summary.count_rows_and_persons(store, build.DERIVED_TABLES)


def map_events_by_domain(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Map each event through the standard and local code maps, and write it to the table for its target domain.

    Tables are written to ``<output>/by_domain``. An existing model in ``output`` is unchanged, and its keys are reused.
    """
    dataset = Dataset(spark, data_dir)
    model_store = TableStore(spark, output)
    domain_store = TableStore(spark, f"{model_store.folder}/by_domain")
    vocabulary = Vocabulary(dataset)
    local_mappings = code_maps.validate_local_mappings(
        read_local_mappings(dataset["vocab_lines"]), vocabulary
    )
    code_map = code_maps.merge_mappings(
        local_mappings, code_maps.build_source_to_standard_map(vocabulary)
    )
    routing.route_events(
        domain_store, dataset, vocabulary, code_map, keys_from=model_store
    )
    return routing.read_routed_events(domain_store)


def query_stored_cdm(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sql: str = RESULTS_BY_GENDER_AND_YEAR,
    parameters: Sequence = CRP_OVER_TEN_YEARS,
) -> DataFrame:
    """Run a parameterized SQL query against the tables in ``output`` without modifying them.

    The person and measurement tables are written first if they are missing.
    """
    dataset = Dataset(spark, data_dir)
    store = TableStore(spark, output)
    build.ensure_tables(
        store, ["measurement", "person"], dataset, Vocabulary(dataset), RUN_DATE
    )
    return run_sql(spark, TableStore(spark, store.folder), sql, parameters)
