"""Charges for visits, drugs and procedures, with the amounts paid by payer and patient."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.dates import to_calendar_date
from cohortloom.model.keys import PERSONS
from cohortloom.operators.frames import conform_to_schema
from cohortloom.operators.gathering import KeySplit
from cohortloom.operators.joins import skew_safe_join
from cohortloom.operators.ranking import number_rows
from cohortloom.runtime.scratch import materialize_unless_tiny
from cohortloom.schemas import MODEL, MONEY
from cohortloom.staging import (
    Staging,
    deduplicate_encounters,
    filter_known_patients,
    distinct_patient_ids,
    union_patient_ids,
)

COST_DOMAINS = ("Visit", "Drug", "Procedure")
CHARGED_TABLES = ("encounters", "medications", "procedures")
_CHARGE_COLUMNS = dict(
    zip(COST_DOMAINS, ("total_claim_cost", "totalcost", "base_cost"))
)


def _select_charges(df: DataFrame, domain: str, *extra_columns: str) -> DataFrame:
    return df.select(
        "patient",
        "encounter",
        "code",
        to_calendar_date("start_time").alias("event_date"),
        F.col(_CHARGE_COLUMNS[domain]).alias("total_charge"),
        F.col("payer_coverage").alias("paid_by_payer"),
        F.lit(domain).alias("cost_domain_id"),
        *extra_columns,
    )


def _get_treatment_charges(staging: Staging) -> DataFrame:
    uncovered_procedures = staging["procedures"].withColumn(
        "payer_coverage", F.lit(None).cast(MONEY)
    )
    return _select_charges(staging["medications"], "Drug").unionByName(
        _select_charges(uncovered_procedures, "Procedure")
    )


def get_event_charges(staging: Staging) -> DataFrame:
    """Return the charge and payer coverage for each distinct encounter, medication row and procedure row."""
    return _select_charges(
        deduplicate_encounters(staging["encounters"]), "Visit"
    ).unionByName(_get_treatment_charges(staging))


def _to_cost_table(charges: DataFrame, **extra_column_types: str) -> DataFrame:
    patient_share = F.expr("total_charge - paid_by_payer")
    return conform_to_schema(
        number_rows(charges, "cost_id"),
        MODEL["cost"] | extra_column_types,
        paid_by_patient=patient_share,
    )


def cost(staging: Staging) -> DataFrame:
    """Return `get_event_charges` for known patients, with cost ids. The patient pays what the payer does not cover."""
    patient_ids = union_patient_ids(staging, *CHARGED_TABLES)
    return _to_cost_table(
        filter_known_patients(
            get_event_charges(staging), staging["patients"], patient_ids
        )
    )


def build_cost(
    staging: Staging, encounters: KeySplit, key_maps: Mapping[str, DataFrame]
) -> DataFrame:
    """Build `cost` with ``person_id``. Visit charges come from `build_keyed_encounters` to avoid another shuffle."""
    persons = materialize_unless_tiny(
        distinct_patient_ids(staging["patients"]).join(
            key_maps[PERSONS.table], "patient"
        )
    )
    patient_ids = union_patient_ids(staging, "medications", "procedures")
    treatment_charges = skew_safe_join(
        _get_treatment_charges(staging), persons, "patient", skew_like=patient_ids
    )
    visit_charges = encounters.transform(
        lambda df: _select_charges(df, "Visit", PERSONS.key)
    )
    return _to_cost_table(
        visit_charges.unionByName(treatment_charges), person_id="bigint"
    )
