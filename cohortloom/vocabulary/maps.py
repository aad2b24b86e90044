"""Mapping tables from source codes to concepts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.parsing import parse_integer
from cohortloom.operators.frames import union_with_label
from cohortloom.operators.joins import skew_safe_join
from cohortloom.vocabulary.concepts import MAPS_TO, Vocabulary


def build_source_to_source_map(vocabulary: Vocabulary) -> DataFrame:
    """Map every code to its own concept, including non-standard and retired concepts."""
    return vocabulary.concepts.selectExpr(
        "concept_id AS source_concept_id",
        "concept_code AS source_code",
        "concept_name AS source_code_description",
        "vocabulary_id AS source_vocabulary_id",
        "domain_id AS source_domain_id",
        "invalid_reason AS source_invalid_reason",
        "concept_id AS target_concept_id",
        "standard_concept AS target_standard_concept",
    )


def build_source_to_standard_map(vocabulary: Vocabulary) -> DataFrame:
    """Map source codes to current standard concepts through a single valid 'Maps to' edge."""
    edges = vocabulary.edges(MAPS_TO).toDF("source_concept_id", "target_concept_id")
    sources = build_source_to_source_map(vocabulary).select(
        "source_concept_id", "source_code", "source_vocabulary_id", "source_domain_id"
    )
    targets = vocabulary.current().selectExpr(
        "concept_id AS target_concept_id",
        "concept_name AS target_concept_name",
        "vocabulary_id AS target_vocabulary_id",
        "domain_id AS target_domain_id",
    )
    mapped = skew_safe_join(
        skew_safe_join(edges, sources, "source_concept_id"),
        targets,
        "target_concept_id",
        skew_like=edges,
    )
    return mapped.select(*sources.columns, *targets.columns)


def validate_local_mappings(mappings: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Validate site-specific mappings, adding ``target_domain_id`` and a ``problem`` that is null for valid rows."""
    targets = vocabulary.concepts.selectExpr(
        "concept_id AS target_concept_id",
        "domain_id AS target_domain_id",
        "standard_concept <=> 'S' AND invalid_reason IS NULL AS is_current",
    )
    parsed = mappings.withColumn(
        "target_concept_id", parse_integer(F.col("target_concept_id"))
    )
    return skew_safe_join(parsed, targets, "target_concept_id", "left").selectExpr(
        "line_no",
        "source_vocabulary_id",
        "source_code",
        "target_concept_id",
        "target_domain_id",
        """CASE WHEN too_long THEN 'too_many_fields'
                WHEN source_code IS NULL OR source_vocabulary_id IS NULL THEN 'no_source'
                WHEN invalid_reason IS NOT NULL THEN 'withdrawn'
                WHEN is_current IS NULL THEN 'unknown_target'
                WHEN NOT is_current THEN 'target_not_current' END AS problem""",
    )


def merge_mappings(validated_mappings: DataFrame, standard_map: DataFrame) -> DataFrame:
    """Union and deduplicate the standard map and valid local mappings. Rows in both get ``origin`` 'vocabulary'."""
    key_cols = (
        "source_vocabulary_id",
        "source_code",
        "target_concept_id",
        "target_domain_id",
    )
    maps_by_origin = {
        "vocabulary": standard_map,
        "local": validated_mappings.filter("problem IS NULL"),
    }
    combined = union_with_label(
        {origin: df.select(*key_cols) for origin, df in maps_by_origin.items()},
        "origin",
    )
    return combined.groupBy(*key_cols).agg(
        F.expr("if(bool_or(origin = 'vocabulary'), 'vocabulary', 'local') AS origin")
    )
