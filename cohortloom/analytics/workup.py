"""Shared intermediate tables for running a study on a set of records."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cohortloom.analytics import comorbidity, markers, treatment
from cohortloom.analytics.cohort import find_cohort, get_validated_cohort
from cohortloom.analytics.records import Records, StagedRecords
from cohortloom.runtime.scratch import materialize_unless_tiny
from cohortloom.sources.dataset import Dataset
from cohortloom.study import Study
from cohortloom.vocabulary.concepts import Vocabulary


class StudyTables:
    """Base tables shared by most analyses. All but the cohort are built lazily on first access.

    With ``strict``, the disease code must resolve and the cohort must not be empty.
    """

    def __init__(self, records: Records, study: Study, *, strict: bool = False):
        self.records = records
        self.study = study
        records.vocabulary.prefetch(
            [study.disease_code, *study.comorbidities.values(), *study.markers.values()]
        )
        if strict:
            self.cohort = get_validated_cohort(records, study.disease_code)
        else:
            self.cohort = materialize_unless_tiny(
                find_cohort(records, study.disease_code)
            )

    @cached_property
    def comorbidity_status(self) -> DataFrame:
        return comorbidity.comorbidity_status(
            self.records, self.cohort, self.study.comorbidities
        )

    @cached_property
    def marker_results(self) -> DataFrame:
        return markers.marker_results(self.records, self.study.markers)

    @cached_property
    def progression(self) -> DataFrame:
        return markers.progression(self.marker_results, self.cohort)

    @cached_property
    def supplies(self) -> DataFrame:
        return treatment.get_drug_supplies(self.records, self.study.drug_classes)

    @cached_property
    def exposures(self) -> DataFrame:
        return treatment.get_first_exposures(self.supplies, self.cohort)

    @cached_property
    def first_treatments(self) -> DataFrame:
        return treatment.first_treatments(self.exposures)


def open_study(
    spark: SparkSession, data_dir: str, study: Study, *, strict: bool = False
) -> tuple[Dataset, StudyTables]:
    """Return the dataset in ``data_dir`` and the study tables built from its staged records."""
    dataset = Dataset(spark, data_dir)
    return dataset, StudyTables(
        StagedRecords(dataset, Vocabulary(dataset)), study, strict=strict
    )
