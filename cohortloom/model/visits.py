"""Tables derived from each patient's encounter timeline: merged visits and payer coverage periods."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.functions.dates import to_calendar_date, event_end_date
from cohortloom.model.core import EHR_RECORD
from cohortloom.model.keys import PERSONS, VISITS
from cohortloom.operators.frames import conform_to_schema
from cohortloom.operators.gathering import KeySplit
from cohortloom.operators.intervals import label_periods, label_start_days, merge_spans
from cohortloom.operators.joins import SkewProfile, skew_safe_join
from cohortloom.operators.membership import KeySet
from cohortloom.operators.ranking import number_rows
from cohortloom.operators.runs import run_pieces, whole_runs
from cohortloom.runtime.scratch import materialize, materialize_unless_tiny
from cohortloom.runtime.sizes import is_tiny
from cohortloom.schemas import MODEL
from cohortloom.sources.buckets import materialize_in_buckets
from cohortloom.staging import (
    Staging,
    deduplicate_encounters,
    filter_known_patients,
    distinct_patient_ids,
)

VISIT_GAP_DAYS = 1
_VISIT_KEY = ("patient", "encounterclass")
_SPAN_COLUMNS = ("id", "patient", "encounterclass", "payer", "start_time", "stop_time")


def _to_spans(encounters: DataFrame) -> DataFrame:
    date_columns = {
        "start_date": to_calendar_date("start_time"),
        "end_date": event_end_date("start_time", "stop_time"),
    }
    return (
        encounters.filter("start_time IS NOT NULL")
        .withColumns(date_columns)
        .drop("stop_time")
    )


def get_encounter_spans(staging: Staging) -> DataFrame:
    """Return the deduplicated, dated encounters of known patients with their ``start_date`` and ``end_date``."""
    staged = staging["encounters"].select(*_SPAN_COLUMNS)
    return filter_known_patients(
        _to_spans(deduplicate_encounters(staged)), staging["patients"], skew_like=staged
    )


def build_keyed_encounters(
    staging: Staging, key_maps: Mapping[str, DataFrame]
) -> KeySplit:
    """Materialize the deduplicated encounters of known patients with their charges, person ID and visit ID.

    Large inputs are bucketed by patient so that downstream tables do not shuffle them again.
    """
    staged = staging["encounters"].select(
        *_SPAN_COLUMNS, "code", "total_claim_cost", "payer_coverage"
    )
    persons = distinct_patient_ids(staging["patients"]).join(
        key_maps[PERSONS.table], "patient"
    )

    def dedupe_with_visit_ids(df: DataFrame) -> DataFrame:
        return deduplicate_encounters(df).join(
            key_maps[VISITS.table], "encounter", "left"
        )

    if is_tiny(staged):
        return KeySplit(
            materialize(dedupe_with_visit_ids(staged).join(persons, "patient"))
        )
    if not (hot_hashes := SkewProfile(staged, "patient").hot("patient")):
        return KeySplit(
            materialize_in_buckets(
                dedupe_with_visit_ids(staged).join(persons, "patient"), "patient"
            )
        )
    is_hot = F.xxhash64("patient").isin(*hot_hashes)
    # Duplicates of an encounter may disagree on the patient, so merge all of them before splitting by patient.
    hot_candidates = KeySet(
        materialize(staged.filter(is_hot).select("id").distinct())
    ).restrict(staged)
    return KeySplit(
        materialize_in_buckets(
            dedupe_with_visit_ids(staged).filter(~is_hot).join(persons, "patient"),
            "patient",
        ),
        materialize(
            dedupe_with_visit_ids(hot_candidates).join(
                F.broadcast(persons.filter(is_hot)), "patient"
            )
        ),
    )


def _with_first_encounter_key(spans: DataFrame, *carried: str) -> DataFrame:
    """Add the ``lead`` sort key. Its minimum identifies a visit's earliest encounter, with ties broken by lowest ID."""
    return spans.withColumn("lead", F.struct("start_time", "encounter", *carried))


def merge_visits(
    spans: DataFrame, gap_days: int = VISIT_GAP_DAYS, carried: Sequence[str] = ()
) -> DataFrame:
    """Merge overlapping or adjacent spans from `get_encounter_spans` into visits, per patient and encounter class.

    ``carried`` lists additional columns to keep, which must have a single value per patient.
    """
    return merge_spans(
        _with_first_encounter_key(spans),
        [*_VISIT_KEY, *carried],
        gap_days,
        least=["lead"],
    ).selectExpr(
        "lead.encounter AS lead_encounter",
        *_VISIT_KEY,
        "start_date AS visit_start_date",
        "end_date AS visit_end_date",
        "n_spans AS n_encounters",
        *carried,
    )


def build_keyed_visits(encounters: KeySplit) -> DataFrame:
    """Apply `merge_visits` to the output of `build_keyed_encounters`, keeping the person ID."""
    return encounters.transform(
        lambda df: merge_visits(_to_spans(df), carried=[PERSONS.key])
    )


def _first_encounter_of_visit() -> Column:
    return F.min("lead").over(Window.partitionBy(*_VISIT_KEY, "period_no"))


def _link_visits_by_day(
    spans: DataFrame, key_maps: Mapping[str, DataFrame], gap_days: int
) -> DataFrame:
    """Add person and visit IDs to spans. Aggregates by day first to avoid sending all of a patient's spans to one task."""
    spans = spans.drop("payer")
    # A struct join key also matches when the encounter class is null.
    day_key = F.struct(*_VISIT_KEY, "start_date")
    days = label_start_days(
        _with_first_encounter_key(spans), _VISIT_KEY, gap_days, least=["lead"]
    )
    keyed_days = materialize_unless_tiny(
        days.select(
            day_key.alias("day"),
            "patient",
            _first_encounter_of_visit()["encounter"].alias("encounter"),
        )
        .join(key_maps[PERSONS.table], "patient")
        .join(key_maps[VISITS.table], "encounter")
        .selectExpr(
            "day", "person_id", "visit_occurrence_id", "encounter AS lead_encounter"
        )
    )
    return skew_safe_join(spans.withColumn("day", day_key), keyed_days, "day").drop(
        "day", "encounterclass", "start_time"
    )


def visit_detail(
    spans: DataFrame, key_maps: Mapping[str, DataFrame], gap_days: int = VISIT_GAP_DAYS
) -> DataFrame:
    """Return one row per span from `get_encounter_spans`, linked to its merged visit.

    The spans are read twice, so they should be materialized.
    """
    return _to_visit_detail_table(_link_visits_by_day(spans, key_maps, gap_days))


def build_visit_detail(
    encounters: KeySplit, key_maps: Mapping[str, DataFrame]
) -> DataFrame:
    """Build `visit_detail` from the output of `build_keyed_encounters`, reusing the bucketing for non-hot patients."""
    detail_columns = ("encounter", "patient", "start_date", "end_date")

    def link_visits(df: DataFrame) -> DataFrame:
        periods = label_periods(
            _with_first_encounter_key(_to_spans(df), VISITS.key),
            _VISIT_KEY,
            VISIT_GAP_DAYS,
        )
        ids = (PERSONS.key, f"lead.{VISITS.key}", "lead.encounter AS lead_encounter")
        return (
            periods.withColumn("lead", _first_encounter_of_visit())
            .selectExpr(*detail_columns, *ids)
            .dropna(subset=VISITS.key)
        )

    def link_hot_visits(df: DataFrame) -> DataFrame:
        return _link_visits_by_day(
            _to_spans(df).select(*detail_columns, "encounterclass", "start_time"),
            key_maps,
            VISIT_GAP_DAYS,
        )

    return _to_visit_detail_table(encounters.transform(link_visits, link_hot_visits))


def _to_visit_detail_table(details: DataFrame) -> DataFrame:
    return conform_to_schema(
        number_rows(details, "visit_detail_id"),
        MODEL["visit_detail"],
        visit_detail_start_date="start_date",
        visit_detail_end_date="end_date",
        visit_detail_type_concept_id=F.lit(EHR_RECORD),
    )


def _build_coverage_periods(
    spans: DataFrame, find_runs: Callable[..., DataFrame], **carried: str
) -> DataFrame:
    aggregates = F.max("end_date").alias("end_date"), *(
        F.min(name).alias(name) for name in ("start_date", *carried)
    )
    spans_with_payer = spans.filter("payer IS NOT NULL")
    encounter_count = F.count("*").alias("n_encounters")
    partial_runs = find_runs(
        spans_with_payer,
        "patient",
        ["start_time", "encounter"],
        "payer",
        *aggregates,
        encounter_count,
    )
    return conform_to_schema(
        partial_runs.groupBy("patient", "run_no", "payer").agg(
            *aggregates, F.sum("n_encounters").alias("n_encounters")
        ),
        MODEL["payer_plan_period"] | carried,
        period_no="run_no",
        payer_plan_period_start_date="start_date",
        payer_plan_period_end_date="end_date",
    )


def payer_plan_period(spans: DataFrame) -> DataFrame:
    """Infer coverage periods from a patient's consecutive spans with the same payer (see `get_encounter_spans`).

    Encounters without a payer do not end a period. Returning to an earlier payer starts a new one.
    """
    return _build_coverage_periods(spans, run_pieces)


def build_payer_plan_periods(encounters: KeySplit) -> DataFrame:
    """Build `payer_plan_period` from the output of `build_keyed_encounters`, keeping the person ID."""
    return encounters.transform(
        lambda df: _build_coverage_periods(
            _to_spans(df), whole_runs, person_id="bigint"
        ),
        lambda df: _build_coverage_periods(
            _to_spans(df), run_pieces, person_id="bigint"
        ),
    )
