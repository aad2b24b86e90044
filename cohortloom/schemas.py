"""Schemas of the export files and of the staging, vocabulary and model tables."""

import re
from collections.abc import Mapping
from typing import NamedTuple

Columns = Mapping[str, str]

MONEY = "decimal(18,2)"
STRENGTH = "decimal(38,10)"


def parse_columns(ddl: str) -> dict[str, str]:
    """Parse ``"name type, name type"`` into a mapping from column name to SQL type."""
    return dict(entry.split() for entry in re.split(r",\s+", ddl.strip()))


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


# Expected header names for each export file. Files may list them in any order and include extra columns.
EXPORT_HEADERS = {
    "patients": "Id BIRTHDATE DEATHDATE MARITAL RACE ETHNICITY GENDER ADDRESS CITY STATE ZIP".split(),
    "encounters": (
        "Id START STOP PATIENT ORGANIZATION PROVIDER PAYER ENCOUNTERCLASS CODE "
        "TOTAL_CLAIM_COST PAYER_COVERAGE"
    ).split(),
    "conditions": "START STOP PATIENT ENCOUNTER CODE DESCRIPTION".split(),
    "medications": "START STOP PATIENT ENCOUNTER CODE TOTALCOST PAYER_COVERAGE".split(),
    "procedures": "START PATIENT ENCOUNTER CODE BASE_COST".split(),
    "observations": "DATE PATIENT ENCOUNTER CODE VALUE UNITS TYPE".split(),
    "immunizations": "DATE PATIENT ENCOUNTER CODE DESCRIPTION BASE_COST".split(),
    "allergies": "START STOP PATIENT ENCOUNTER CODE DESCRIPTION".split(),
    "careplans": "Id START STOP PATIENT ENCOUNTER CODE DESCRIPTION".split(),
    "devices": "START STOP PATIENT ENCOUNTER CODE".split(),
    "supplies": "DATE PATIENT ENCOUNTER CODE DESCRIPTION".split(),
    "imaging_studies": "Id DATE PATIENT ENCOUNTER".split(),
    "organizations": "Id NAME".split(),
    "providers": "Id ORGANIZATION NAME GENDER".split(),
    "payers": "Id NAME".split(),
    "claims": "Id PATIENTID".split(),
    "claims_transactions": "Id CLAIMID PATIENTID TYPE AMOUNT NOTES".split(),
}

# Export column types by header name, shared across files. Unlisted columns are strings.
EXPORT_TYPES = {
    "BIRTHDATE": "date",
    "DEATHDATE": "date",
    "DATE": "timestamp_ntz",
    "START": "timestamp_ntz",
    "STOP": "timestamp_ntz",
    "TOTAL_CLAIM_COST": MONEY,
    "TOTALCOST": MONEY,
    "BASE_COST": MONEY,
    "PAYER_COVERAGE": MONEY,
    "AMOUNT": MONEY,
}
EXPORT_TYPE_OVERRIDES = {
    ("conditions", "START"): "date",
    ("conditions", "STOP"): "date",
}

# Staging column names default to the lowercased header name, with these overrides.
_STAGING_NAMES = {"Id": "id", "START": "start_time", "STOP": "stop_time"}
_STAGING_NAMES_BY_TABLE = {
    "patients": {"STATE": "state_name"},
    "conditions": {"START": "start_date", "STOP": "stop_date"},
    "observations": {"DATE": "obs_time", "VALUE": "obs_value", "TYPE": "obs_type"},
    "claims": {"PATIENTID": "patient"},
    "claims_transactions": {
        "CLAIMID": "claim",
        "PATIENTID": "patient",
        "TYPE": "transaction_type",
    },
}

# Staging metadata columns that record each row's provenance.
SOURCE_POSITION_COLUMNS = ("batch_id", "file_name", "line_no", "n_lines")
PROVENANCE = (*SOURCE_POSITION_COLUMNS, "exported_on")


class ExportColumn(NamedTuple):
    """A column of an export file and the staging column that it maps to."""

    header: str
    name: str
    sql_type: str


def export_column(table: str, header: str) -> ExportColumn:
    """Resolve the staging column name and type for any header, declared or not.

    The name is derived from the header alone, so it is stable across batches. A header that is not a plain
    identifier, or could collide with another column, is suffixed with its hex-encoded bytes.
    """
    name_overrides = _STAGING_NAMES | _STAGING_NAMES_BY_TABLE.get(table, {})
    if header in name_overrides:
        name = name_overrides[header]
    elif re.fullmatch(r"[A-Z][A-Z0-9_]*", header) and header.lower() not in (
        *name_overrides.values(),
        *PROVENANCE,
    ):
        name = header.lower()
    else:
        name = f"{re.sub('[^a-z0-9]', '_', header.lower())}_x{header.encode().hex()}"
    sql_type = EXPORT_TYPE_OVERRIDES.get((table, header)) or EXPORT_TYPES.get(
        header, "string"
    )
    return ExportColumn(header, name, sql_type)


def export_header(table: str, name: str) -> str:
    """Return the export header for a staging column. Inverse of `export_column`."""
    candidates = [*_STAGING_NAMES, *_STAGING_NAMES_BY_TABLE.get(table, ())]
    if hex_match := re.search(r"_x((?:[0-9a-f]{2})*)\Z", name):
        candidates.append(bytes.fromhex(hex_match[1]).decode(errors="replace"))
    return next(
        (header for header in candidates if export_column(table, header).name == name),
        name.upper(),
    )


def _staging_columns(table: str) -> dict[str, str]:
    columns = (export_column(table, header) for header in EXPORT_HEADERS[table])
    return {column.name: column.sql_type for column in columns}


STAGING = {table: _staging_columns(table) for table in EXPORT_HEADERS}


def patient_column(table: str, columns: list[str]) -> str | None:
    """Return the patient id column of a staging table, or None if it has none."""
    candidates = ("id",) if table == "patients" else ("patient", "patientid")
    return next((name for name in candidates if name in columns), None)


EXPORT_LINES = parse_columns(
    "batch_id bigint, file_name string, line_no bigint, line_text string"
)
VOCABULARY_LINES = parse_columns("file_name string, line_no bigint, line_text string")

_VALIDITY = "valid_start_date date, valid_end_date date, invalid_reason string"

VOCABULARY = {
    "concept": parse_columns(
        f"""
        concept_id bigint, concept_name string, domain_id string, vocabulary_id string,
        concept_class_id string, standard_concept string, concept_code string, {_VALIDITY}"""
    ),
    "vocabulary": parse_columns("""
        vocabulary_id string, vocabulary_name string, vocabulary_reference string, vocabulary_version string,
        vocabulary_concept_id bigint"""),
    "domain": parse_columns(
        "domain_id string, domain_name string, domain_concept_id bigint"
    ),
    "concept_class": parse_columns(
        """
        concept_class_id string, concept_class_name string, concept_class_concept_id bigint"""
    ),
    "relationship": parse_columns("""
        relationship_id string, relationship_name string, is_hierarchical string, defines_ancestry string,
        reverse_relationship_id string, relationship_concept_id bigint"""),
    "concept_synonym": parse_columns("""
        concept_id bigint, concept_synonym_name string, language_concept_id bigint"""),
    "drug_strength": parse_columns(
        f"""
        drug_concept_id bigint, ingredient_concept_id bigint, amount_value {STRENGTH},
        amount_unit_concept_id bigint, numerator_value {STRENGTH}, numerator_unit_concept_id bigint,
        denominator_value {STRENGTH}, denominator_unit_concept_id bigint, box_size int, {_VALIDITY}"""
    ),
    "concept_relationship": parse_columns(
        f"""
        concept_id_1 bigint, concept_id_2 bigint, relationship_id string, {_VALIDITY}"""
    ),
    "concept_ancestor": parse_columns("""
        ancestor_concept_id bigint, descendant_concept_id bigint, min_levels_of_separation int,
        max_levels_of_separation int"""),
}

# Model rows keep the source string ids alongside the integer keys, so that any row can be traced to its source.
_FOREIGN_KEYS = (
    "person_id bigint, visit_occurrence_id bigint, patient string, encounter string"
)

MODEL = {
    "person": parse_columns(
        """
        person_id bigint, patient string, gender_concept_id bigint, year_of_birth int, month_of_birth int,
        day_of_birth int, birth_datetime timestamp_ntz, race_concept_id bigint, ethnicity_concept_id bigint,
        gender_source_value string, race_source_value string, ethnicity_source_value string"""
    ),
    "observation_period": parse_columns("""
        observation_period_id bigint, person_id bigint, patient string, observation_period_start_date date,
        observation_period_end_date date, period_type_concept_id bigint"""),
    "visit_occurrence": parse_columns("""
        visit_occurrence_id bigint, person_id bigint, encounter string, patient string,
        visit_concept_id bigint, visit_start_date date, visit_end_date date, visit_type_concept_id bigint,
        visit_source_value string, visit_source_concept_id bigint"""),
    "condition_occurrence": parse_columns(f"""
        condition_occurrence_id bigint, {_FOREIGN_KEYS}, condition_concept_id bigint, condition_start_date date,
        condition_end_date date, condition_type_concept_id bigint, condition_status_concept_id bigint,
        condition_source_value string, condition_source_concept_id bigint"""),
    "drug_exposure": parse_columns(f"""
        drug_exposure_id bigint, {_FOREIGN_KEYS}, drug_concept_id bigint, drug_exposure_start_date date,
        drug_exposure_end_date date, drug_type_concept_id bigint, drug_source_value string,
        drug_source_concept_id bigint"""),
    "measurement": parse_columns(f"""
        measurement_id bigint, {_FOREIGN_KEYS}, measurement_concept_id bigint, measurement_date date,
        measurement_type_concept_id bigint, value_as_number double, unit_concept_id bigint,
        measurement_source_value string, measurement_source_concept_id bigint"""),
    "procedure_occurrence": parse_columns(f"""
        procedure_occurrence_id bigint, {_FOREIGN_KEYS}, procedure_concept_id bigint, procedure_date date,
        procedure_type_concept_id bigint, procedure_source_value string,
        procedure_source_concept_id bigint"""),
    "observation": parse_columns(
        f"""
        observation_id bigint, {_FOREIGN_KEYS}, observation_concept_id bigint, observation_date date,
        observation_type_concept_id bigint, value_as_string string, value_as_number double,
        unit_concept_id bigint, observation_source_value string, observation_source_concept_id bigint"""
    ),
    "death": parse_columns(
        "person_id bigint, patient string, death_date date, death_type_concept_id bigint"
    ),
    "device_exposure": parse_columns(f"""
        device_exposure_id bigint, {_FOREIGN_KEYS}, device_concept_id bigint, device_exposure_start_date date,
        device_exposure_end_date date, device_type_concept_id bigint, device_source_value string,
        device_source_concept_id bigint"""),
    "visit_detail": parse_columns("""
        visit_detail_id bigint, person_id bigint, visit_occurrence_id bigint, encounter string,
        patient string, lead_encounter string, visit_detail_start_date date, visit_detail_end_date date,
        visit_detail_type_concept_id bigint"""),
    "location": parse_columns(
        """
        location_id bigint, address string, city string, state_name string, zip string, n_patients bigint"""
    ),
    "care_site": parse_columns(
        "care_site_id bigint, care_site_source_value string, care_site_name string"
    ),
    "provider": parse_columns(
        """
        provider_id bigint, provider_source_value string, provider_name string, organization string,
        care_site_id bigint, care_site_name string, gender_concept_id bigint, gender_source_value string"""
    ),
    "payer_plan_period": parse_columns("""
        patient string, period_no bigint, payer string, payer_plan_period_start_date date,
        payer_plan_period_end_date date, n_encounters bigint"""),
    "cost": parse_columns(f"""
        cost_id bigint, cost_domain_id string, patient string, encounter string, code string, event_date date,
        total_charge {MONEY}, paid_by_payer {MONEY}, paid_by_patient decimal(19,2)"""),
    "drug_era": parse_columns("""
        patient string, ingredient_concept_id bigint, drug_era_start_date date, drug_era_end_date date,
        drug_exposure_count bigint"""),
    "dose_era": parse_columns(
        f"""
        patient string, ingredient_concept_id bigint, dose_value {STRENGTH}, unit_concept_id bigint,
        dose_era_start_date date, dose_era_end_date date, drug_exposure_count bigint"""
    ),
    "condition_era": parse_columns("""
        patient string, condition_concept_id bigint, condition_era_start_date date,
        condition_era_end_date date, condition_occurrence_count bigint"""),
}
