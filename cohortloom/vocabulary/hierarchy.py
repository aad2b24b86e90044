"""Derive concept hierarchies and successors from vocabulary relationships."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.operators.graph import nearest_targets, shortest_paths
from cohortloom.vocabulary.concepts import Vocabulary

# The relationships that lead from a narrower concept to a broader one.
IS_A = "Is a"
HIERARCHICAL_RELATIONSHIPS = (IS_A, "Has ingredient", "Tradename of")
REPLACED_BY = "Concept replaced by"


def _build_ancestor_table(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    return shortest_paths(nodes.select("concept_id"), edges).selectExpr(
        "target AS ancestor_concept_id",
        "source AS descendant_concept_id",
        "steps AS min_levels_of_separation",
    )


def build_vocabulary_hierarchy(vocabulary: Vocabulary, vocabulary_id: str) -> DataFrame:
    """Build a vocabulary's ancestor table from the 'Is a' edges between its own concepts, including self pairs."""
    nodes = vocabulary.concepts.filter(F.col("vocabulary_id") == vocabulary_id)
    return _build_ancestor_table(nodes, vocabulary.edges(IS_A))


def audit_hierarchy(vocabulary: Vocabulary) -> DataFrame:
    """Return the concept pairs that differ between the supplied ancestor table and one derived from the edges."""
    join_keys = ["ancestor_concept_id", "descendant_concept_id"]
    nodes = vocabulary.concepts.filter("standard_concept IN ('S', 'C')")
    derived = _build_ancestor_table(
        nodes, vocabulary.edges(*HIERARCHICAL_RELATIONSHIPS)
    ).toDF(*join_keys, "derived_levels")
    supplied = vocabulary.tables["concept_ancestor"].selectExpr(
        *join_keys, "min_levels_of_separation AS supplied_levels"
    )
    finding = """CASE WHEN supplied_levels IS NULL THEN 'missing'
                      WHEN derived_levels IS NULL THEN 'unsupported' ELSE 'wrong_level' END"""
    return (
        supplied.join(derived, join_keys, "full")
        .filter("supplied_levels IS DISTINCT FROM derived_levels")
        .withColumn("finding", F.expr(finding))
    )


def find_current_successors(vocabulary: Vocabulary) -> DataFrame:
    """Return each retired concept with the nearest current concept in its replacement chain, or null if none."""
    successors = nearest_targets(
        vocabulary.edges(REPLACED_BY), vocabulary.current().select("concept_id")
    )
    retired = vocabulary.concepts.filter("invalid_reason IS NOT NULL")
    return retired.select("concept_id", "vocabulary_id", "concept_code").join(
        successors.selectExpr(
            "source AS concept_id", "target AS current_concept_id", "steps AS n_steps"
        ),
        "concept_id",
        "left",
    )
