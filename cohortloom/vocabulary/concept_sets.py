"""Resolve a study's codes and names to concept sets in the loaded vocabulary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.operators.frames import create_small_df, union_all
from cohortloom.study import Study
from cohortloom.vocabulary.concepts import LOINC, SNOMED, Vocabulary


def _resolved(
    vocabulary: Vocabulary, terms: list[tuple[str, str]], vocabulary_id: str
) -> DataFrame:
    terms_df = create_small_df(
        vocabulary.concepts.sparkSession,
        dict.fromkeys(terms),
        "set_kind string, term string",
    )
    code_lookup = vocabulary.unique_codes(vocabulary_id).toDF("term", "root_concept_id")
    return terms_df.join(
        code_lookup.filter(F.col("term").isin([code for _, code in terms])),
        "term",
        "left",
    )


def build_study_concept_sets(vocabulary: Vocabulary, study: Study) -> DataFrame:
    """Return one row per study term, resolved ``concept_id`` and ``covered_concept_id``.

    A marker covers only itself; other concepts cover their descendants in the hierarchy. A code that is
    unresolved or covers no concepts keeps one row with nulls, so that missing coverage is visible.
    """
    conditions = [
        ("disease", study.disease_code),
        *(("comorbidity", c) for c in study.comorbidities.values()),
    ]
    drugs = vocabulary.classed_ingredients(study.drug_classes)
    roots = _resolved(vocabulary, conditions, SNOMED).unionByName(
        drugs.selectExpr(
            "drug_class AS set_kind", "ingredient AS term", "root_concept_id"
        )
    )
    unmatched_roots = roots.join(
        vocabulary.hierarchy.select("root_concept_id").distinct(),
        "root_concept_id",
        "left_anti",
    )
    markers = _resolved(
        vocabulary, [("marker", code) for code in study.markers.values()], LOINC
    )
    concept_sets = [
        vocabulary.expand(roots),
        unmatched_roots,
        markers.withColumn("concept_id", F.col("root_concept_id")),
    ]
    return union_all(concept_sets).selectExpr(
        "set_kind",
        "term",
        "root_concept_id AS concept_id",
        "concept_id AS covered_concept_id",
    )
