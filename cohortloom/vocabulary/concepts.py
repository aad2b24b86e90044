"""Concept lookups by code, name and hierarchy."""

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.labels import translate
from cohortloom.operators.joins import SkewProfile, skew_safe_join

SNOMED = "SNOMED"
RXNORM = "RxNorm"
LOINC = "LOINC"
UCUM = "UCUM"
MAPS_TO = "Maps to"
UNMAPPED_CONCEPT_ID = 0


def coalesce_to_unmapped(concept_id_col: str) -> Column:
    return F.coalesce(concept_id_col, F.lit(UNMAPPED_CONCEPT_ID))


class Vocabulary:
    """Views over the vocabulary tables in any name-to-DataFrame mapping, such as a dataset or a table store.

    Code matching is exact: it is sensitive to case and whitespace.
    """

    def __init__(self, tables: Mapping[str, DataFrame]):
        self.tables = tables
        self._resolved: dict[str, dict[str, int]] = {}

    @property
    def concepts(self) -> DataFrame:
        return self.tables["concept"]

    @property
    def hierarchy(self) -> DataFrame:
        """All ancestor (``root_concept_id``) and descendant (``concept_id``) pairs, including self pairs."""
        return self.tables["concept_ancestor"].selectExpr(
            "ancestor_concept_id AS root_concept_id",
            "descendant_concept_id AS concept_id",
        )

    def standard(self, *vocabulary_ids: str) -> DataFrame:
        """Return the standard concepts of the given vocabularies, or of all vocabularies if none is given."""
        concepts = self.concepts.filter("standard_concept = 'S'")
        return (
            concepts.filter(F.col("vocabulary_id").isin(*vocabulary_ids))
            if vocabulary_ids
            else concepts
        )

    def current(self) -> DataFrame:
        """Return the standard concepts that have been neither withdrawn nor replaced."""
        return self.standard().filter("invalid_reason IS NULL")

    def codes(self, vocabulary_id: str) -> DataFrame:
        """Return the ``code`` and ``concept_id`` of a vocabulary's standard concepts. Codes may not be unique."""
        return self.standard(vocabulary_id).selectExpr(
            "concept_code AS code", "concept_id"
        )

    def unique_codes(self, vocabulary_id: str) -> DataFrame:
        """Return one row per ``code`` of a vocabulary, with its lowest standard ``concept_id``."""
        return (
            self.codes(vocabulary_id)
            .groupBy("code")
            .agg(F.min("concept_id").alias("concept_id"))
        )

    def edges(self, *relationship_ids: str, withdrawn_too: bool = False) -> DataFrame:
        """Return the ``source`` and ``target`` concept ids of the edges with the given relationship types."""
        edges = self.tables["concept_relationship"].filter(
            F.col("relationship_id").isin(*relationship_ids)
        )
        filtered_edges = (
            edges if withdrawn_too else edges.filter("invalid_reason IS NULL")
        )
        return filtered_edges.selectExpr(
            "concept_id_1 AS source", "concept_id_2 AS target"
        )

    def prefetch(self, codes: Iterable[str]) -> None:
        """Populate the `resolve` cache for a small set of codes across vocabularies, fetching misses in one job."""
        if uncached := {code: {} for code in codes if code not in self._resolved}:
            matches = self.standard().filter(
                F.col("concept_code").isin(list(uncached)) & F.isnotnull("concept_id")
            )
            min_ids = matches.groupBy("concept_code", "vocabulary_id").agg(
                F.min("concept_id")
            )
            for code, vocabulary_id, concept_id in min_ids.collect():
                uncached[code][vocabulary_id] = concept_id
            self._resolved.update(uncached)

    def resolve(self, codes: Collection[str], vocabulary_id: str) -> dict[str, int]:
        """Map a small set of codes to their lowest standard concept ids, omitting unresolved codes.

        The ids are collected to the driver so that later filters on them are pushed down to the Parquet scans.
        """
        self.prefetch(codes)
        cached = {code: self._resolved[code] for code in codes}
        return {
            code: concepts[vocabulary_id]
            for code, concepts in cached.items()
            if vocabulary_id in concepts
        }

    def descendants(self, roots: Mapping[str, int], label_col: str) -> DataFrame:
        """Return the ``concept_id`` of each labelled root and its descendants, with the root's label."""
        labels_by_root: dict[int, list[str]] = {}
        for label, root_id in roots.items():
            labels_by_root.setdefault(root_id, []).append(label)
        labels = F.explode(
            translate(F.col("root_concept_id"), labels_by_root, "array<string>")
        )
        descendants = self.hierarchy.filter(
            F.col("root_concept_id").isin(list(labels_by_root))
        )
        return descendants.select("concept_id", labels.alias(label_col))

    def expand(self, roots: DataFrame) -> DataFrame:
        """Expand each ``root_concept_id`` row to one row per descendant ``concept_id``, including the root."""
        return skew_safe_join(self.hierarchy, roots, "root_concept_id")

    def roots_of_codes(
        self, vocabulary_id: str, roots: DataFrame | None = None
    ) -> DataFrame:
        """Return distinct pairs of ``code`` and ancestor ``root_concept_id``, optionally limited to ``roots``."""
        hierarchy = (
            self.hierarchy
            if roots is None
            else self.expand(roots.select("root_concept_id"))
        )
        return (
            hierarchy.join(self.codes(vocabulary_id), "concept_id")
            .select("code", "root_concept_id")
            .distinct()
        )

    def ingredients(self) -> DataFrame:
        """Return the ``root_concept_id`` and lowercase ``ingredient`` name of every standard drug ingredient."""
        ingredients = self.standard(RXNORM).filter("concept_class_id = 'Ingredient'")
        return ingredients.selectExpr(
            "concept_id AS root_concept_id", "lower(concept_name) AS ingredient"
        )

    def classed_ingredients(
        self, drug_classes: Mapping[str, Sequence[str]]
    ) -> DataFrame:
        """Return the named `ingredients` (case-insensitive) with their ``drug_class``, omitting unknown names."""
        class_by_name = {
            name.lower(): drug_class
            for drug_class, names in drug_classes.items()
            for name in names
        }
        matched = self.ingredients().filter(
            F.col("ingredient").isin(list(class_by_name))
        )
        return matched.withColumn(
            "drug_class", translate(F.col("ingredient"), class_by_name)
        )


def with_concept_id(
    df: DataFrame,
    code_col: str,
    lookup: DataFrame,
    id_col: str,
    *,
    skew_like: DataFrame | SkewProfile | None = None,
) -> DataFrame:
    """Look up the concept id of ``code_col`` and add it as ``id_col``: one row per match, or id 0 if unmatched."""
    joined = skew_safe_join(
        df, lookup.toDF(code_col, id_col), code_col, "left", skew_like=skew_like
    )
    return joined.withColumn(id_col, coalesce_to_unmapped(id_col))
