"""The end-to-end study pipeline: extract a sample, map it to the model and analyse it.

Stages communicate only through their stored output, so a run can resume from any stage.
"""

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.errors import PreconditionError
from cohortloom.plans.analyse import run_analyses
from cohortloom.plans.config import RunConfig
from cohortloom.plans.etl import map_staged
from cohortloom.plans.extract import extract_sample, merge_batches
from cohortloom.plans.inputs import open_staging, open_vocabulary
from cohortloom.runtime.scratch import materialize_unless_tiny, scratch_step
from cohortloom.runtime.threads import map_concurrently
from cohortloom.selection import rules
from cohortloom.selection.quota import default_quota
from cohortloom.sources.dataset import STAGED_TABLES
from cohortloom.sources.lines import read_export_folder
from cohortloom.sources.publishing import publish_export
from cohortloom.sources.staging_store import staged_tables
from cohortloom.sources.store import TableStore
from cohortloom.staging import Staging, distinct_patient_ids
from cohortloom.study import Demographics

log = logging.getLogger(__name__)


def get_eligible_patients(staging: Staging, config: RunConfig) -> DataFrame:
    """Return the sampling pool: patients with the exact disease code who pass the configured keep rules."""
    disease_code = config.study.disease_code
    as_of = config.study.as_of
    diagnosed_patients = rules.get_qualifying_patients(
        staging["conditions"], disease_code
    )
    if (
        config.keep == "ever_diagnosed"
        and config.demographics == Demographics()
        and not config.attribute_rules
    ):
        return diagnosed_patients
    filtered_patients = rules.filter_by_demographics(
        staging["patients"], config.demographics, as_of
    )
    # The final join keeps only diagnosed patients, so had_disease is true for anyone who can be sampled.
    filtered_patients = filtered_patients.withColumn("had_disease", F.lit(True))
    for rule in config.attribute_rules:
        if rule.attribute not in filtered_patients.columns:
            raise PreconditionError(
                f"Rule {rule.name!r} tests {rule.attribute!r}, which patients do not have."
            )
        filtered_patients = filtered_patients.filter(rule.passes())
    if config.keep == "still_active":
        filtered_patients = rules.still_active(
            filtered_patients, staging["conditions"], disease_code, as_of=as_of
        )
    return diagnosed_patients.join(distinct_patient_ids(filtered_patients), "patient")


def resolve_sample_size(
    staging: Staging, config: RunConfig, eligible_patients: DataFrame
) -> int:
    if config.n_patients is not None:
        return config.n_patients
    if config.pool_percent is not None:
        return math.ceil(eligible_patients.count() * config.pool_percent / 100)
    return default_quota(staging["patients"])


def extract(spark: SparkSession, config: RunConfig) -> None:
    """Sample the configured number of eligible patients, adding the reserve if needed, and store their records."""
    staging = open_staging(spark, config.source_dir, config.multiline)
    eligible_patients = get_eligible_patients(staging, config)
    sample_size = resolve_sample_size(staging, config, eligible_patients)
    if config.reserve_dir and eligible_patients.count() < sample_size:
        log.info(
            "Fewer than %d patients are eligible; adding the reserve.", sample_size
        )
        merged_store = TableStore(spark)
        merge_batches(
            staging,
            read_export_folder(spark, config.reserve_dir, config.multiline),
            merged_store,
        )
        staging = staged_tables(merged_store)
        eligible_patients = get_eligible_patients(staging, config)
    extract_store = TableStore(spark, config.extract_dir)
    extract_sample(
        staging, eligible_patients, sample_size, config.study.seed, extract_store
    )
    if config.export_dir:
        publish_export(
            staged_tables(extract_store), TableStore(spark, config.export_dir)
        )


def map_to_model(spark: SparkSession, config: RunConfig) -> None:
    """Build the model from the extracted files."""
    extract_store = TableStore(spark, config.extract_dir)
    extract_store.require(*STAGED_TABLES)
    vocabulary = open_vocabulary(spark, config.vocabulary_dir)
    with scratch_step(spark):
        # The mapping reads each table several times, so materialize it to avoid reparsing the full CSV.
        parsed_tables = map_concurrently(
            spark,
            lambda table: materialize_unless_tiny(extract_store[table]),
            STAGED_TABLES,
        )
        staging = dict(zip(STAGED_TABLES, parsed_tables))
        map_staged(
            staging, vocabulary, TableStore(spark, config.model_dir), config.study.as_of
        )


def analyse(spark: SparkSession, config: RunConfig) -> None:
    """Run the four analyses on the stored model and write their results."""
    run_analyses(spark, config.model_dir, config.results_dir, config.study)


STAGES = {"extract": extract, "map": map_to_model, "analyse": analyse}


def run_study(
    spark: SparkSession,
    config: RunConfig,
    first: str = "extract",
    last: str = "analyse",
) -> None:
    """Run stages ``first`` through ``last``. Each validates its inputs, and the run stops at the first failure."""
    stage_names = list(STAGES)
    for name in stage_names[stage_names.index(first) : stage_names.index(last) + 1]:
        log.info("Stage %s", name)
        STAGES[name](spark, config)


def summarize_study(results: TableStore) -> DataFrame:
    """Return the stored comorbidity result, with the row counts of the other three results as constant columns."""
    table_by_column = {
        "n_progression": "disease_progression",
        "n_exposures": "treatment_exposures",
        "n_treated": "time_to_first_treatment",
    }
    counts = {
        column: F.lit(results.row_count(table)).cast("bigint")
        for column, table in table_by_column.items()
    }
    return results["comorbidity_prevalence"].withColumns(counts)
