"""Build eras: periods of a patient's condition or drug exposure with no gap longer than a given threshold."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from cohortloom.functions.dates import to_calendar_date, event_end_date
from cohortloom.operators.frames import conform_to_schema
from cohortloom.operators.gathering import apply_partitioned_by_key
from cohortloom.operators.intervals import merge_spans
from cohortloom.operators.joins import skew_safe_join
from cohortloom.schemas import MODEL
from cohortloom.sources.vocabulary_files import conform_vocabulary_table
from cohortloom.staging import EVENT_SOURCES, Staging, filter_known_patients
from cohortloom.vocabulary.concepts import RXNORM, SNOMED, Vocabulary

ERA_GAP_DAYS = 30

# Maps merged span columns to their names in the drug_era table.
DRUG_ERA_NAMES = {
    "start_date": "drug_era_start_date",
    "end_date": "drug_era_end_date",
    "n_spans": "drug_exposure_count",
}


def _build_eras(
    staging: Staging,
    table: str,
    code_lookup: DataFrame,
    keys: Sequence[str],
    gap_days: int,
) -> DataFrame:
    """Merge a staging table's dated rows into eras by patient and ``keys``. ``code_lookup`` maps codes to ``keys``."""
    source = EVENT_SOURCES[table]
    spans = (
        staging[table]
        .filter(f"{source.start} IS NOT NULL AND patient IS NOT NULL")
        .select(
            "patient",
            "code",
            to_calendar_date(source.start).alias("start_date"),
            event_end_date(source.start, source.stop).alias("end_date"),
        )
    )
    merge_fn = partial(merge_spans, keys=["patient", *keys], gap_days=gap_days)
    eras = apply_partitioned_by_key(
        skew_safe_join(spans, code_lookup, "code"), "patient", merge_fn, skew_like=spans
    )
    return filter_known_patients(eras, staging["patients"], skew_like=spans)


def condition_era(
    staging: Staging, vocabulary: Vocabulary, gap_days: int = ERA_GAP_DAYS
) -> DataFrame:
    """Build continuous episodes per patient and condition concept, excluding unmapped diagnoses."""
    return conform_to_schema(
        _build_eras(
            staging, "conditions", vocabulary.codes(SNOMED), ["concept_id"], gap_days
        ),
        MODEL["condition_era"],
        condition_concept_id="concept_id",
        condition_era_start_date="start_date",
        condition_era_end_date="end_date",
        condition_occurrence_count="n_spans",
    )


def drug_era(
    staging: Staging, vocabulary: Vocabulary, gap_days: int = ERA_GAP_DAYS
) -> DataFrame:
    """Build continuous exposure periods per patient and ingredient. Combination drugs count toward each ingredient."""
    ingredients = vocabulary.roots_of_codes(RXNORM, vocabulary.ingredients()).toDF(
        "code", "ingredient_concept_id"
    )
    eras = _build_eras(
        staging, "medications", ingredients, ["ingredient_concept_id"], gap_days
    )
    return conform_to_schema(eras.withColumnsRenamed(DRUG_ERA_NAMES), MODEL["drug_era"])


def merge_drug_eras(eras: DataFrame, gap_days: int = ERA_GAP_DAYS) -> DataFrame:
    """Merge drug eras built from separate sets of records, as if they had been built from all records at once."""
    spans = eras.withColumnsRenamed(
        {era_col: span_col for span_col, era_col in DRUG_ERA_NAMES.items()}
    )
    return merge_spans(
        spans, ["patient", "ingredient_concept_id"], gap_days
    ).withColumnsRenamed(DRUG_ERA_NAMES)


def dose_era(
    staging: Staging, vocabulary: Vocabulary, gap_days: int = ERA_GAP_DAYS
) -> DataFrame:
    """Build exposure periods per patient, ingredient and strength. Eras of different strengths may overlap."""
    dose_cols = ["ingredient_concept_id", "dose_value", "unit_concept_id"]
    strengths = (
        conform_vocabulary_table(vocabulary.tables["drug_strength"], "drug_strength")
        .filter("invalid_reason IS NULL")
        .select(
            "drug_concept_id",
            "ingredient_concept_id",
            "amount_value",
            "amount_unit_concept_id",
        )
        .toDF("concept_id", *dose_cols)
        .dropna()
    )
    doses = (
        vocabulary.codes(RXNORM)
        .join(strengths, "concept_id")
        .select("code", *dose_cols)
        .distinct()
    )
    return conform_to_schema(
        _build_eras(staging, "medications", doses, dose_cols, gap_days),
        MODEL["dose_era"],
        dose_era_start_date="start_date",
        dose_era_end_date="end_date",
        drug_exposure_count="n_spans",
    )
