"""Health system dimension tables: locations, care sites and providers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.operators.frames import conform_to_schema
from cohortloom.operators.joins import skew_safe_join
from cohortloom.operators.ranking import hash_rank
from cohortloom.runtime.scratch import materialize_unless_tiny
from cohortloom.schemas import MODEL, STAGING
from cohortloom.staging import get_latest_records
from cohortloom.vocabulary.concepts import Vocabulary, with_concept_id

_ADDRESS = ("address", "city", "state_name", "zip")


def location(patients: DataFrame) -> DataFrame:
    """Return one row per distinct patient address, with a deterministic id and a patient count."""
    patients_with_address = patients.dropna(how="all", subset=_ADDRESS)
    locations = patients_with_address.groupBy(*_ADDRESS).agg(
        F.count_distinct("id").alias("n_patients")
    )
    return conform_to_schema(
        hash_rank(locations, F.to_json(F.struct(*_ADDRESS)), "location_id"),
        MODEL["location"],
    )


def _get_latest_records(staged_df: DataFrame, table: str) -> DataFrame:
    return materialize_unless_tiny(
        get_latest_records(staged_df.select("batch_id", "line_no", *STAGING[table]))
    )


def care_site(organizations: DataFrame) -> DataFrame:
    """Return one care site per organization, using the name from its latest record."""
    sites = hash_rank(
        _get_latest_records(organizations, "organizations"), "id", "care_site_id"
    )
    return conform_to_schema(
        sites, MODEL["care_site"], care_site_source_value="id", care_site_name="name"
    )


def provider(
    providers: DataFrame, care_sites: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Return the latest record for each provider, with a gender concept and the care site, if known."""
    latest_providers = hash_rank(
        _get_latest_records(providers, "providers"), "id", "provider_id"
    )
    genders = vocabulary.unique_codes("Gender")
    latest_providers = with_concept_id(
        latest_providers, "gender", genders, "gender_concept_id", skew_like=providers
    )
    sites = care_sites.withColumnRenamed("care_site_source_value", "organization")
    return conform_to_schema(
        skew_safe_join(
            latest_providers, sites, "organization", "left", skew_like=providers
        ),
        MODEL["provider"],
        provider_source_value="id",
        provider_name="name",
        gender_source_value="gender",
    )
