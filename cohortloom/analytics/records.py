"""A common interface for reading patient records from staging tables or a stored model."""

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.dates import to_calendar_date, event_end_date
from cohortloom.functions.labels import translate
from cohortloom.functions.parsing import parse_number
from cohortloom.operators.joins import skew_safe_join
from cohortloom.operators.membership import KeySet
from cohortloom.staging import filter_measurements, distinct_patient_ids
from cohortloom.vocabulary.concepts import RXNORM, SNOMED, Vocabulary


class Records(Protocol):
    """Interface for selecting events by concept. Unknown patients are only excluded later, by the cohort join.

    ``concepts`` has a ``concept_id`` and optional label columns. Each event is returned once per matching row, with
    that row's labels.
    """

    vocabulary: Vocabulary

    def patients(self) -> DataFrame:
        """Return one row per known ``patient``."""

    def conditions(self, concepts: DataFrame) -> DataFrame:
        """Return ``patient`` and ``start_date`` for matching diagnoses."""

    def drugs(self, concepts: DataFrame) -> DataFrame:
        """Return ``patient``, ``start_date``, ``end_date`` and the ``has_stop`` flag for matching drug supplies."""

    def measurements(self, test_concepts: Mapping[str, int]) -> DataFrame:
        """Return results for a mapping of test codes to concept IDs. A model has one row per result and unit concept.

        Columns: ``measurement_concept_id``, ``patient``, ``measurement_date`` and ``value_as_number``.
        """


class StagedRecords:
    """`Records` backed by staging tables. Concepts are translated to source codes to avoid mapping every event."""

    def __init__(self, staging: Mapping[str, DataFrame], vocabulary: Vocabulary):
        self.staging = staging
        self.vocabulary = vocabulary

    def _matching(
        self, events: DataFrame, concepts: DataFrame, vocabulary_id: str
    ) -> DataFrame:
        codes = (
            self.vocabulary.codes(vocabulary_id)
            .join(concepts, "concept_id")
            .drop("concept_id")
        )
        return skew_safe_join(events, codes, "code").drop("code")

    def patients(self) -> DataFrame:
        return distinct_patient_ids(self.staging["patients"])

    def conditions(self, concepts: DataFrame) -> DataFrame:
        return self._matching(
            self.staging["conditions"].select("patient", "start_date", "code"),
            concepts,
            SNOMED,
        )

    def drugs(self, concepts: DataFrame) -> DataFrame:
        supplies = self.staging["medications"].select(
            "patient",
            to_calendar_date("start_time").alias("start_date"),
            event_end_date("start_time", "stop_time").alias("end_date"),
            F.isnotnull("stop_time").alias("has_stop"),
            "code",
        )
        return self._matching(supplies, concepts, RXNORM)

    def measurements(self, test_concepts: Mapping[str, int]) -> DataFrame:
        results = filter_measurements(self.staging["observations"]).filter(
            F.col("code").isin(list(test_concepts))
        )
        return results.select(
            translate(F.col("code"), test_concepts, "bigint").alias(
                "measurement_concept_id"
            ),
            "patient",
            to_calendar_date("obs_time").alias("measurement_date"),
            parse_number(F.col("obs_value")).alias("value_as_number"),
        )


class ModelRecords:
    """`Records` backed by a stored model that includes its vocabulary."""

    TABLES = ("person_map", "condition_occurrence", "drug_exposure", "measurement")
    VOCABULARY_TABLES = ("concept", "concept_ancestor")

    def __init__(self, model: Mapping[str, DataFrame]):
        self.model = model
        self.vocabulary = Vocabulary(model)

    def _matching(self, events: DataFrame, concepts: DataFrame) -> DataFrame:
        return skew_safe_join(
            KeySet(concepts.select("concept_id")).skip_to(events),
            concepts,
            "concept_id",
        ).drop("concept_id")

    def patients(self) -> DataFrame:
        return self.model["person_map"].select("patient")

    def conditions(self, concepts: DataFrame) -> DataFrame:
        diagnoses = self.model["condition_occurrence"].selectExpr(
            "patient",
            "condition_start_date AS start_date",
            "condition_concept_id AS concept_id",
        )
        return self._matching(diagnoses, concepts)

    def drugs(self, concepts: DataFrame) -> DataFrame:
        supplies = self.model["drug_exposure"].select(
            "patient",
            F.col("drug_exposure_start_date").alias("start_date"),
            event_end_date("drug_exposure_start_date", "drug_exposure_end_date").alias(
                "end_date"
            ),
            F.isnotnull("drug_exposure_end_date").alias("has_stop"),
            F.col("drug_concept_id").alias("concept_id"),
        )
        return self._matching(supplies, concepts)

    def measurements(self, test_concepts: Mapping[str, int]) -> DataFrame:
        columns = (
            "measurement_concept_id",
            "patient",
            "measurement_date",
            "value_as_number",
        )
        results = self.model["measurement"].filter(
            F.col("measurement_concept_id").isin(list(test_concepts.values()))
        )
        return results.select(*columns)
