"""Map staging tables to the model's person and visit tables.

Only encounters of unknown patients are dropped. Codes without a standard concept map to 0, and dates are passed
through unchanged.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.model.keys import PERSONS, VISITS
from cohortloom.operators.frames import conform_to_schema
from cohortloom.operators.joins import SkewProfile, skew_safe_join
from cohortloom.runtime.scratch import materialize_unless_tiny
from cohortloom.schemas import MODEL
from cohortloom.staging import Staging, deduplicate_encounters, deduplicate_patients
from cohortloom.vocabulary.concepts import (
    MAPS_TO,
    Vocabulary,
    coalesce_to_unmapped,
    with_concept_id,
)

# Type concept id for records sourced from an electronic health record.
EHR_RECORD = 32817


@dataclass(frozen=True)
class MappingInputs:
    """Inputs to a table mapping: staged rows, the vocabulary, the key maps by table name, and the run date."""

    staging: Staging
    vocabulary: Vocabulary
    key_maps: Mapping[str, DataFrame]
    as_of: date = field(default_factory=date.today)


def _get_keyed_patients(sources: MappingInputs) -> DataFrame:
    return deduplicate_patients(sources.staging["patients"]).join(
        sources.key_maps[PERSONS.table], "patient"
    )


def person(sources: MappingInputs) -> DataFrame:
    """Return one row per patient, with birth date components and demographic concepts."""
    patients = _get_keyed_patients(sources)
    attributes = ("gender", "race", "ethnicity")
    skew = SkewProfile(sources.staging["patients"], *attributes)
    for attribute in attributes:
        codes = sources.vocabulary.unique_codes(attribute.capitalize())
        patients = with_concept_id(
            patients, attribute, codes, f"{attribute}_concept_id", skew_like=skew
        )
        patients = patients.withColumnRenamed(attribute, f"{attribute}_source_value")
    return conform_to_schema(
        patients,
        MODEL["person"],
        year_of_birth=F.year("birthdate"),
        month_of_birth=F.month("birthdate"),
        day_of_birth=F.dayofmonth("birthdate"),
        birth_datetime="birthdate",
    )


def observation_period(sources: MappingInputs) -> DataFrame:
    """Return one period per person, from birth to death or the run date, using ``person_id`` as the period id."""
    return conform_to_schema(
        _get_keyed_patients(sources),
        MODEL["observation_period"],
        observation_period_id="person_id",
        observation_period_start_date="birthdate",
        observation_period_end_date=F.coalesce("deathdate", F.lit(sources.as_of)),
        period_type_concept_id=F.lit(EHR_RECORD),
    )


def death(sources: MappingInputs) -> DataFrame:
    """Return one row per person with a death date."""
    deceased = _get_keyed_patients(sources).filter("deathdate IS NOT NULL")
    return conform_to_schema(
        deceased,
        MODEL["death"],
        death_date="deathdate",
        death_type_concept_id=F.lit(EHR_RECORD),
    )


def _get_visit_concepts(vocabulary: Vocabulary) -> DataFrame:
    """Return each visit ``code`` with its ``source`` concept and each ``standard_target`` within one 'Maps to' hop."""
    return (
        vocabulary.codes("Visit")
        .toDF("code", "source")
        .join(vocabulary.edges(MAPS_TO, withdrawn_too=True), "source", "left")
        .join(
            vocabulary.standard().selectExpr("concept_id AS standard_target"),
            F.expr("standard_target = coalesce(target, source)"),
            "left",
        )
        .drop("target")
    )


def visit_occurrence(sources: MappingInputs) -> DataFrame:
    """Return one row per encounter and visit concept. Distinct encounters are never merged here."""
    staged = sources.staging["encounters"].select(
        "id", "patient", "code", "start_time", "stop_time"
    )
    visits = deduplicate_encounters(staged).join(
        sources.key_maps[VISITS.table], "encounter"
    )
    skew = SkewProfile(
        staged.withColumnRenamed("id", "encounter"),
        "code",
        "patient",
        told_apart_by=["encounter"],
    )
    visits = skew_safe_join(
        visits,
        materialize_unless_tiny(_get_visit_concepts(sources.vocabulary)),
        "code",
        "left",
        skew_like=skew,
    )
    return conform_to_schema(
        PERSONS.attach(visits, sources.key_maps, skew_like=skew),
        MODEL["visit_occurrence"],
        visit_concept_id=coalesce_to_unmapped("standard_target"),
        visit_start_date="start_time",
        visit_end_date="stop_time",
        visit_type_concept_id=F.lit(EHR_RECORD),
        visit_source_value="code",
        visit_source_concept_id=coalesce_to_unmapped("source"),
    )
