"""Predefined queries over the vocabulary tables in a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession

from cohortloom.sources.dataset import Dataset
from cohortloom.sources.store import TableStore
from cohortloom.sources.vocabulary_files import (
    read_local_mappings,
    read_vocabulary_table,
)
from cohortloom.study import DEFAULT_STUDY, Study
from cohortloom.vocabulary import coverage, hierarchy, maps
from cohortloom.vocabulary.concept_sets import build_study_concept_sets
from cohortloom.vocabulary.concepts import Vocabulary

log = logging.getLogger(__name__)


def resolve_concept_sets(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Resolve the study's codes and ingredient names to concepts and their descendants."""
    return build_study_concept_sets(Vocabulary(Dataset(spark, data_dir)), study)


def source_to_standard_vocab_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map source codes to their valid standard concepts and domains."""
    return maps.build_source_to_standard_map(Vocabulary(Dataset(spark, data_dir)))


def source_to_source_vocab_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every code to its own concept, for populating source concept columns."""
    return maps.build_source_to_source_map(Vocabulary(Dataset(spark, data_dir)))


def source_to_concept_map(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the standard map with valid local mappings, saving invalid ones to ``output`` for correction."""
    dataset = Dataset(spark, data_dir)
    store = TableStore(spark, output)
    vocabulary = Vocabulary(dataset)
    validated = maps.validate_local_mappings(
        read_local_mappings(dataset["vocab_lines"]), vocabulary
    )
    store.save("failed_local_mappings", validated.filter("problem IS NOT NULL"))
    if n_failed := store.row_count("failed_local_mappings"):
        log.warning(
            "%d local mappings failed the check; see %s",
            n_failed,
            *store.paths("failed_local_mappings"),
        )
    return maps.merge_mappings(validated, maps.build_source_to_standard_map(vocabulary))


def failed_local_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the local code mappings that fail validation, each with its line number and failure reason."""
    dataset = Dataset(spark, data_dir)
    validated = maps.validate_local_mappings(
        read_local_mappings(dataset["vocab_lines"]), Vocabulary(dataset)
    )
    return validated.filter("problem IS NOT NULL")


def unmapped_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source codes that map to concept 0, with usage counts, the reason and any standard target."""
    dataset = Dataset(spark, data_dir)
    return coverage.find_unmapped_codes(dataset, Vocabulary(dataset))


def vocabulary_release_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source codes that would map differently under the vocabulary release in ``vocab_lines``."""
    dataset = Dataset(spark, data_dir)
    next_release = Vocabulary(
        {"concept": read_vocabulary_table(dataset["vocab_lines"], "concept")}
    )
    return coverage.compute_release_impact(dataset, Vocabulary(dataset), next_release)


def approx_persons_by_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patients per concept, including its descendants, to assess study feasibility."""
    dataset = Dataset(spark, data_dir)
    return coverage.estimate_persons_under_concepts(dataset, Vocabulary(dataset))


def source_code_hierarchy(
    spark: SparkSession, data_dir: str, vocabulary_id: str = "ICD10CM"
) -> DataFrame:
    """Build the ancestor table of a billing vocabulary, which the supplied hierarchy omits."""
    return hierarchy.build_vocabulary_hierarchy(
        Vocabulary(Dataset(spark, data_dir)), vocabulary_id
    )


def audit_concept_ancestor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the supplied hierarchy, which every cohort depends on, against the one derived from the edges."""
    return hierarchy.audit_hierarchy(Vocabulary(Dataset(spark, data_dir)))


def resolve_replaced_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each retired concept to its nearest current successor, so that records with old codes can be remapped."""
    return hierarchy.find_current_successors(Vocabulary(Dataset(spark, data_dir)))
