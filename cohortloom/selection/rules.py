"""Inclusion rules that filter the patients table.

Rules run on the export as delivered: codes match exactly, without hierarchy expansion, each row is evaluated
independently, and no rule ever duplicates a row.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import accumulate
from operator import and_
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.functions.dates import age_in_years, record_end
from cohortloom.operators.frames import union_all
from cohortloom.operators.joins import skew_safe_join
from cohortloom.runtime.scratch import materialize_unless_tiny
from cohortloom.staging import deduplicate_patients
from cohortloom.study import Demographics


def filter_diagnoses(conditions: DataFrame, *codes: str) -> DataFrame:
    return conditions.filter(F.col("code").isin(*codes)).filter("patient IS NOT NULL")


def get_qualifying_patients(conditions: DataFrame, *codes: str) -> DataFrame:
    """Return each distinct ``patient`` diagnosed with any of the codes, even if missing from the patients table."""
    return filter_diagnoses(conditions, *codes).select("patient").distinct()


def ever_diagnosed(
    patients: DataFrame, conditions: DataFrame, *codes: str
) -> DataFrame:
    """Return the patients ever diagnosed with any of the codes, including those in remission."""
    return skew_safe_join(
        patients,
        get_qualifying_patients(conditions, *codes).toDF("id"),
        "id",
        "left_semi",
    )


def with_diagnosis_flag(
    patients: DataFrame, flag_col: str, conditions: DataFrame, *codes: str
) -> DataFrame:
    """Add a boolean column ``flag_col`` indicating whether the patient was ever diagnosed with any of the codes."""
    diagnosed = get_qualifying_patients(conditions, *codes).selectExpr(
        "patient AS id", f"true AS {flag_col}"
    )
    return skew_safe_join(patients, diagnosed, "id", "left").fillna({flag_col: False})


def _build_episodes(conditions: DataFrame, *codes: str) -> DataFrame:
    """Return one row per patient and start date, with the latest stop date, to bound the rows per patient."""
    latest_stop = F.expr(
        "if(bool_or(stop_date IS NULL), NULL, max(stop_date)) AS stop_date"
    )
    return (
        filter_diagnoses(conditions, *codes)
        .groupBy("patient", "start_date")
        .agg(latest_stop)
    )


def still_active(
    patients: DataFrame, conditions: DataFrame, *codes: str, as_of: date
) -> DataFrame:
    """Add ``record_end`` and keep the patients for whom any of the codes has started and not stopped by that date."""
    with_record_end = patients.withColumn("record_end", record_end("deathdate", as_of))
    record_ends = with_record_end.selectExpr(
        "id AS patient", "record_end", "record_end AS day"
    ).distinct()
    episode_starts = (
        _build_episodes(conditions, *codes)
        .selectExpr("patient", "start_date AS day", "stop_date")
        .dropna(subset="day")
    )
    # A cumulative window in date order avoids joining each of a patient's record ends to each episode.
    window = Window.partitionBy("patient").orderBy("day")
    has_open_episode = F.bool_or(F.isnull("stop_date") & F.isnull("record_end")).over(
        window
    )
    active = materialize_unless_tiny(
        union_all([episode_starts, record_ends])
        .withColumn(
            "is_active",
            has_open_episode | (F.max("stop_date").over(window) > F.col("day")),
        )
        .filter("is_active AND record_end IS NOT NULL")
        .selectExpr("patient AS id", "record_end")
    )
    return skew_safe_join(
        with_record_end, active, ["id", "record_end"], "left_semi"
    ).select(*with_record_end.columns)


def _in_state(criteria: Demographics) -> Column:
    return (
        F.lit(True) if criteria.state is None else F.col("state_name") == criteria.state
    )


def _in_age_range(criteria: Demographics, age: Column) -> Column:
    meets_min_age = F.lit(True) if criteria.min_age is None else age >= criteria.min_age
    return (
        meets_min_age
        if criteria.max_age is None
        else meets_min_age & (age <= criteria.max_age)
    )


def filter_by_demographics(
    patients: DataFrame, criteria: Demographics, as_of: date
) -> DataFrame:
    """Add ``age`` on the run date and keep the patients who meet the criteria, living or deceased."""
    with_age = patients.withColumn("age", age_in_years("birthdate", as_of))
    return with_age.filter(_in_state(criteria) & _in_age_range(criteria, F.col("age")))


@dataclass(frozen=True)
class KeepRule:
    """A named predicate on one patient attribute: it is ``present`` (not null), or it ``equals`` a value."""

    name: str
    attribute: str
    operator: Literal["present", "equals"]
    value: str | bool | None = None

    def __post_init__(self):
        if self.operator != "present" and (
            self.operator != "equals" or self.value is None
        ):
            raise ValueError(
                f"Rule {self.name!r} needs the operator 'present', or 'equals' and a value."
            )

    def passes(self) -> Column:
        return (
            F.isnotnull(self.attribute)
            if self.operator == "present"
            else F.col(self.attribute) == self.value
        )


def evaluate_rules(patients: DataFrame, rules: Sequence[KeepRule]) -> DataFrame:
    """Return the distinct (``rule_name``, ``patient``) pairs with a passing row, evaluating all rules in one scan."""
    passed_rules = F.array(*(F.when(rule.passes(), rule.name) for rule in rules)).cast(
        "array<string>"
    )
    results = patients.select(
        F.explode(passed_rules).alias("rule_name"), F.col("id").alias("patient")
    )
    return results.dropna().distinct()


def compute_attrition(
    patients: DataFrame,
    conditions: DataFrame,
    code: str,
    criteria: Demographics,
    as_of: date,
) -> DataFrame:
    """Count the patients remaining and removed at each successive selection step."""
    unique_patients = deduplicate_patients(patients).select(
        "patient",
        _in_state(criteria).alias("state"),
        _in_age_range(criteria, age_in_years("birthdate", as_of)).alias("age"),
        record_end("deathdate", as_of).alias("record_end"),
    )
    is_active = F.expr(
        "start_date <= record_end AND (stop_date IS NULL OR stop_date > record_end)"
    )
    patient_flags = (
        unique_patients.join(
            _build_episodes(conditions, code).withColumn("diagnosed", F.lit(True)),
            "patient",
            "left",
        )
        .groupBy("patient", "state", "age")
        .agg(
            F.bool_or("diagnosed").alias("ever_diagnosed"),
            F.bool_or(is_active).alias("still_active"),
        )
        .withColumn("all", F.lit(True))
    )
    steps = ("all", "state", "age", "ever_diagnosed", "still_active")
    remaining = [F.count_if(passed) for passed in accumulate(map(F.col, steps), and_)]
    step_structs = (
        F.struct(
            F.lit(step_no).alias("step_no"),
            F.lit(step).alias("step_name"),
            n_after.alias("n_remaining"),
            (n_before - n_after).alias("n_removed"),
        )
        for step_no, (step, n_before, n_after) in enumerate(
            zip(steps, remaining[:1] + remaining, remaining), 1
        )
    )
    return patient_flags.agg(F.array(*step_structs).alias("steps")).select(
        F.inline("steps")
    )
