"""Predefined load jobs for the raw export and vocabulary lines in a data folder.

Jobs that persist tables write them to ``output``, or to scratch space if it is not set.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortloom.sources import export_files, staging_store, vocabulary_files
from cohortloom.sources.dataset import Dataset
from cohortloom.sources.delimited import validate_lines
from cohortloom.sources.store import TableStore


def load_staging_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all export files into typed staging tables and return loaded, padded and rejected counts per file."""
    return staging_store.load_staging(
        Dataset(spark, data_dir)["export_lines"], TableStore(spark, output)
    )


def read_patient_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed patient rows from all batches, regardless of each file's quoting and column order."""
    return export_files.read_export_table(
        Dataset(spark, data_dir)["export_lines"], "patients"
    )


def read_duplicate_header_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed claim transactions. Their header has duplicate names; the first occurrence of each is used."""
    return export_files.read_export_table(
        Dataset(spark, data_dir)["export_lines"], "claims_transactions"
    )


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store and return every rejected export line with its rejection reason, so that it can be repaired."""
    validated_df = validate_lines(
        Dataset(spark, data_dir)["export_lines"],
        export_files.EXPORT_DIALECT,
        layouts={},
    )
    return TableStore(spark, output).save(
        staging_store.QUARANTINE, export_files.get_rejected_lines(validated_df)
    )


def load_vocabulary_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load a vocabulary release into nine typed tables and return loaded and excluded counts per table."""
    return vocabulary_files.load_vocabulary(
        Dataset(spark, data_dir)["vocab_lines"], TableStore(spark, output)
    )


def load_concepts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store and return a release's concept table, built from its main file and the procedure codes that have a name."""
    concepts = vocabulary_files.read_vocabulary_table(
        Dataset(spark, data_dir)["vocab_lines"], "concept"
    )
    return TableStore(spark, output).save("concept", concepts)


def conform_drug_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return drug strengths with typed dates and decimal amounts. Malformed and overflowing amounts become null."""
    strengths = vocabulary_files.conform_vocabulary_table(
        Dataset(spark, data_dir)["drug_strength"], "drug_strength"
    )
    amount_columns = (
        "drug_concept_id",
        "ingredient_concept_id",
        "amount_value",
        "amount_unit_concept_id",
    )
    return strengths.select(
        *amount_columns, "valid_start_date", "valid_end_date", "invalid_reason"
    )
