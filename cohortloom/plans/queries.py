"""Predefined multi-step jobs that run on a data folder.

Each job writes its tables under ``output`` (scratch space by default) and returns a summary of them.
"""

from collections import ChainMap
from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.analytics.records import StagedRecords
from cohortloom.model.build import ensure_core, ensure_tables
from cohortloom.model.summary import summarize_core_tables
from cohortloom.plans import (
    analyse,
    cutting,
    etl,
    extract,
    incremental,
    stages,
    upgrade,
)
from cohortloom.plans.config import RunConfig
from cohortloom.runtime.scratch import new_scratch_path, scratch_step
from cohortloom.selection.quota import default_quota
from cohortloom.selection.rules import KeepRule, get_qualifying_patients
from cohortloom.sources.dataset import Dataset
from cohortloom.sources.export_files import ExportFiles
from cohortloom.sources.staging_store import summarize_staged_records
from cohortloom.sources.store import TableStore
from cohortloom.sources.vocabulary_files import VocabularyFiles
from cohortloom.staging import EVENT_SOURCES, distinct_patient_ids
from cohortloom.study import DEFAULT_DEMOGRAPHICS, DEFAULT_STUDY, Demographics, Study
from cohortloom.vocabulary.concepts import Vocabulary


def run_study_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_patients: int | None = None,
    study: Study = DEFAULT_STUDY,
    first_stage: str = "extract",
) -> DataFrame:
    """Extract a disease sample, map it to the model, write the four results and return the comorbidity result."""
    config = RunConfig(
        data_dir,
        data_dir,
        output or new_scratch_path(spark),
        n_patients=n_patients,
        study=study,
    )
    stages.run_study(spark, config, first_stage)
    return stages.summarize_study(TableStore(spark, config.results_dir))


def extract_cohort_dataset(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_patients: int | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Sample exactly ``n_patients`` with the disease, write their records as CSV and return row counts per patient."""
    output_dir = output or new_scratch_path(spark)
    stages.extract(
        spark,
        RunConfig(
            data_dir,
            data_dir,
            output_dir,
            output_dir,
            n_patients=n_patients,
            study=study,
        ),
    )
    return extract.count_rows_per_sampled_patient(TableStore(spark, output_dir))


def etl_files_to_cdm(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date | None = DEFAULT_STUDY.as_of,
) -> DataFrame:
    """Build and store the model from the folder's raw export and vocabulary lines, and return its summary.

    Use `etl.run_etl` to load from folders of files instead.
    """
    dataset = Dataset(spark, data_dir)
    store = TableStore(spark, output)
    etl.load_model(dataset["export_lines"], dataset["vocab_lines"], store, as_of)
    return summarize_core_tables(store)


def run_cohort_analyses(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Run the four analyses on ``<output>/model``, write the results to ``<output>/results`` and summarize them.

    Existing model tables are not modified. Missing tables that the analyses need are first built from staging.
    """
    dataset = Dataset(spark, data_dir)
    output_dir = output or new_scratch_path(spark)
    model = TableStore(spark, f"{output_dir}/model")
    vocabulary = Vocabulary(dataset)
    ensure_tables(
        model,
        ("measurement", "condition_occurrence", "drug_exposure"),
        dataset,
        vocabulary,
        study.as_of,
    )
    results = analyse.run_analyses(
        spark, model.folder, f"{output_dir}/results", study, vocabulary=vocabulary
    )
    return analyse.summarize_results(results)


def characterize_stored_cohort(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Compute the cohort prevalence of each diagnosis, drug, procedure and test around the index diagnosis.

    Prevalence is reported at every hierarchy level and written to ``<output>/results``. The model in ``output`` is
    built if missing and is otherwise not modified.
    """
    dataset = Dataset(spark, data_dir)
    model = TableStore(spark, output)
    vocabulary = Vocabulary(dataset)
    ensure_core(model, dataset, vocabulary, study.as_of)
    return analyse.run_characterization(
        spark, model.folder, f"{model.folder}/results", study.disease_code, vocabulary
    )


def upgrade_cdm_vocabulary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Remap a model's events to the next vocabulary release and return row counts per old and new concept.

    The model in ``output`` is built if missing and is otherwise not modified. The upgraded model is written to
    ``<output>/upgraded``. Use `upgrade.run_upgrade` to upgrade from a folder of release files instead.
    """
    dataset = Dataset(spark, data_dir)
    model = TableStore(spark, output)
    ensure_core(model, dataset, Vocabulary(dataset), DEFAULT_STUDY.as_of)
    upgraded_model = TableStore(spark, f"{model.folder}/upgraded")
    return upgrade.upgrade_model(
        model, VocabularyFiles(dataset["vocab_lines"]), upgraded_model
    )


def subset_study_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Subset a model to the cohort and the vocabulary it needs, and return row counts per table before and after.

    The model in ``output`` is built if missing and is otherwise not modified. The subset is written to
    ``<output>/cut``.
    """
    dataset = Dataset(spark, data_dir)
    model = TableStore(spark, output)
    ensure_core(model, dataset, Vocabulary(dataset), study.as_of)
    return cutting.subset_model(
        spark, model.folder, f"{model.folder}/cut", study, Vocabulary(dataset)
    )


def extract_study_from_exports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_patients: int | None = None,
    demographics: Demographics = DEFAULT_DEMOGRAPHICS,
    attribute_rules: Sequence[KeepRule] = (
        KeepRule("has_marital", "marital", "present"),
    ),
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Append successive exports, sample the patients who pass the keep rules and count their published rows.

    Half of the eligible patients are sampled unless ``n_patients`` is given. Exports accumulate in
    ``<output>/staging``, and reloading a file is a no-op. Each table is published as CSV in
    ``<output>/extract/<table>``.
    """
    output_dir = output or new_scratch_path(spark)
    staging_store = TableStore(spark, f"{output_dir}/staging")
    extract.append_exports(Dataset(spark, data_dir)["export_lines"], staging_store)
    sampling_options = {
        "n_patients": n_patients,
        "pool_percent": 50,
        "demographics": demographics,
        "attribute_rules": attribute_rules,
    }
    config = RunConfig(
        staging_store.folder, data_dir, output_dir, study=study, **sampling_options
    )
    stages.extract(spark, config)
    return extract.count_rows_per_table_and_patient(
        TableStore(spark, config.extract_dir)
    )


def reload_published_extract(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_patients: int | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Publish a sample of the staged tables and export batches as an export, then build a model from it.

    The export is written to ``<output>/export`` and the model to ``<output>/model``. Returns a summary of every
    reloaded record, which shows what a receiving site will get from the export.
    """
    dataset = Dataset(spark, data_dir)
    output_dir = output or new_scratch_path(spark)
    export_store = TableStore(spark, f"{output_dir}/export")
    model_dir = f"{output_dir}/model"
    with scratch_step(spark):
        merged = extract.merge_tables(
            dataset.staging, ExportFiles(dataset["export_lines"])
        )
        eligible_patients = get_qualifying_patients(
            merged["conditions"], study.disease_code
        )
        sample_size = (
            default_quota(merged["patients"]) if n_patients is None else n_patients
        )
        extract.publish_sample(
            merged, eligible_patients, sample_size, study.seed, export_store
        )
    etl.run_etl(
        spark, export_store.folder, dataset["vocab_lines"], model_dir, study.as_of
    )
    return summarize_staged_records(TableStore(spark, model_dir))


def merge_export_batches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append the export batches to the staged tables as CSV and return row counts per table before and after."""
    dataset = Dataset(spark, data_dir)
    return extract.merge_batches(
        dataset.staging, dataset["export_lines"], TableStore(spark, output)
    )


def top_up_to_quota(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    percentages: Sequence[int] = (20, 48, 80),
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """For each quota, a percentage of the staged patients, add the export batches if too few have the disease."""
    dataset = Dataset(spark, data_dir)
    store = TableStore(spark, output)
    n_patients = distinct_patient_ids(dataset["patients"]).count()
    quotas = {percent: n_patients * percent // 100 for percent in percentages}
    decisions = extract.top_up_from_reserve(
        dataset.staging, dataset["export_lines"], study.disease_code, quotas, store
    )
    return decisions.withColumnRenamed("label", "quota_pct")


def append_batches_to_cdm(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date | None = DEFAULT_STUDY.as_of,
) -> DataFrame:
    """Append the export batches to a stored model and return row counts per table before and after.

    Existing ids are preserved. If ``output`` has no model, one is first built from the staged tables.
    """
    dataset = Dataset(spark, data_dir)
    store = TableStore(spark, output)
    ensure_core(store, dataset, Vocabulary(dataset), as_of)
    return etl.append_batches(
        dataset["export_lines"], Vocabulary(dataset), store, as_of
    )


def upsert_persons(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert new and corrected patients from the export batches into the person registry, keeping ids stable.

    If ``output`` has no registry, one is first built from the staged patients.
    """
    dataset = Dataset(spark, data_dir)
    store = TableStore(spark, output)
    if incremental.PERSON_REGISTRY not in store:
        incremental.init_registry(dataset["patients"], store)
    return incremental.upsert_registry(dataset["export_lines"], store)


def refresh_cohort_incrementally(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: date = date(2021, 1, 1),
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Update a stored cohort from the diagnoses exported on or after ``since`` and report how each member changed.

    If ``output`` has no cohort, one is first built from the earlier exports.
    """
    dataset = Dataset(spark, data_dir)
    store = TableStore(spark, output)

    def apply_exports(predicate: Column) -> DataFrame:
        delivery = ChainMap(
            {"conditions": dataset["conditions"].filter(predicate)}, dataset
        )
        return incremental.refresh_cohort(
            StagedRecords(delivery, Vocabulary(dataset)), study.disease_code, store
        )

    if incremental.COHORT not in store:
        apply_exports(F.col("exported_on") < since)
    return apply_exports(F.col("exported_on") >= since)


def refresh_concept_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    delivery_start_dates: Sequence[date] = (date(2021, 1, 1), date(2023, 1, 1)),
) -> DataFrame:
    """Count records and persons per concept in the initial exports, then update incrementally from later ones.

    Each date in ``delivery_start_dates``, which must be ascending, starts a new delivery. The counts are stored in
    ``<output>/counts``, and reprocessing a delivery is a no-op.
    """
    dataset = Dataset(spark, data_dir)
    store = TableStore(spark, f"{output or new_scratch_path(spark)}/counts")
    for start, stop in pairwise([None, *delivery_start_dates, None]):
        in_range = F.lit(True) if start is None else F.col("exported_on") >= start
        in_range = (
            in_range if stop is None else in_range & (F.col("exported_on") < stop)
        )
        delivery = ChainMap(
            {table: dataset[table].filter(in_range) for table in EVENT_SOURCES}, dataset
        )
        incremental.add_delivery_counts(
            f"{start or ''}..{stop or ''}", delivery, Vocabulary(dataset), store
        )
    return incremental.compare_initial_and_current_counts(store)
