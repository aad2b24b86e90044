"""Comparison of patients who start on a biologic with those who start on a DMARD.

The design is a new-user cohort study. Sicker patients are more likely to receive a biologic, so the arms are
balanced using a propensity score over the full prior history (Tian, Schuemie and Suchard, 2018) and overlap
weights (Li, Morgan and Zaslavsky, 2018), which are bounded and need no trimming. Patients are analysed by their
initial drug class regardless of later treatment (intention-to-treat). Unmeasured confounding cannot be adjusted for.
"""

from collections.abc import Mapping
from functools import cached_property

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.analytics.comorbidity import comorbidity_status
from cohortloom.analytics.workup import StudyTables
from cohortloom.functions.dates import DAYS_PER_YEAR, record_end
from cohortloom.functions.numbers import logistic
from cohortloom.functions.parsing import parse_number
from cohortloom.learning.features import (
    get_level_columns,
    with_sparse_features,
    with_demographics,
    with_marker_levels,
)
from cohortloom.learning.prescribing import get_class_start_dates
from cohortloom.operators.frames import create_small_df, union_all
from cohortloom.operators.joins import skew_safe_join
from cohortloom.operators.ranking import hash_rank
from cohortloom.operators.survival import kaplan_meier
from cohortloom.runtime.scratch import materialize
from cohortloom.staging import Staging, union_coded_events, filter_measurements

# A covariate is unbalanced if its absolute standardized mean difference between the arms exceeds this threshold.
BALANCE_LIMIT = 0.1
# The ridge penalty is a normal prior with this standard deviation on each code's log odds ratio. Numeric covariates
# such as age and marker levels are scaled up so that they are effectively unpenalized.
_PRIOR_STDDEV = 0.1
_MEASURE_SCALE = 30.0
_Z_95 = 1.959964


def _get_arm_value(column: str, is_biologic: bool) -> Column:
    """Select one arm's value of ``column`` when aggregating both arms into a single row."""
    return F.max(F.when(F.col("biologic_first") == int(is_biologic), F.col(column)))


class TreatmentComparison:
    """Propensity-weighted comparison of new users of biologics and DMARDs."""

    def __init__(self, study_tables: StudyTables, staging: Staging):
        self.workup = study_tables
        self.staging = staging

    @cached_property
    def new_users(self) -> DataFrame:
        """Cohort members who started treatment on exactly one drug class, between diagnosis and their record's end."""
        treatment_starts = get_class_start_dates(self.workup).withColumn(
            "start_date", F.least("biologic_date", "dmard_date")
        )
        return materialize(
            with_demographics(treatment_starts, "start_date", self.staging["patients"])
            .withColumn("record_end", record_end("deathdate", self.workup.study.as_of))
            .filter(
                "biologic_date IS DISTINCT FROM dmard_date AND start_date BETWEEN index_date AND record_end"
            )
            .selectExpr(
                "patient",
                "start_date",
                "record_end",
                "int(biologic_date <=> start_date) AS biologic_first",
                "age_decades",
                "female",
                "year(start_date) AS start_year",
                "log1p(datediff(start_date, index_date)) AS log_days_untreated",
            )
        )

    def _earlier_record(self) -> DataFrame:
        """Return each ``patient``'s distinct pre-treatment codes as ``covariate``, with the mean ``level`` for tests.

        Levels are asinh-transformed, which is logarithmic for large values but also handles zero and negative ones.
        """
        event_exprs = (
            "patient",
            "event_date",
            "event_kind || ' ' || code AS covariate",
        )
        events = union_coded_events(self.staging).selectExpr(*event_exprs)
        visits = self.staging["encounters"].selectExpr(
            "patient",
            "date(start_time) AS event_date",
            "explode(array('visit ' || encounterclass, 'encounter ' || code)) AS covariate",
        )
        measurements = filter_measurements(self.staging["observations"]).select(
            "patient",
            F.expr("date(obs_time) AS event_date"),
            F.expr("'value of ' || code AS covariate"),
            F.asinh(parse_number(F.col("obs_value"))).alias("level"),
        )
        history = union_all(
            [events, visits, measurements.dropna(subset="level")]
        ).dropna(subset="covariate")
        user_history = skew_safe_join(
            history, self.new_users.select("patient", "start_date"), "patient"
        )
        baseline_groups = user_history.filter("event_date < start_date").groupBy(
            "patient", "covariate"
        )
        return materialize(baseline_groups.agg(F.avg("level").alias("level")))

    @property
    def measures(self) -> Mapping[str, str]:
        """The study's predefined numeric covariates, as a mapping from column name to label."""
        base_columns = (
            "age_decades",
            "female",
            "start_year",
            "log_days_untreated",
            "log_record_length",
        )
        marker_labels = {
            name: f"log {marker}"
            for marker, name in get_level_columns(self.workup.study.markers).items()
        }
        return {name: name for name in base_columns} | marker_labels

    @cached_property
    def covariates(self) -> DataFrame:
        """Sparse covariates as (``patient``, ``covariate``, ``value``) rows, with no minimum frequency.

        Absent entries are 0, and codes have the value 1. Levels and `measures` are standardized, so missing values are
        effectively mean-imputed. Any that is missing for some patients gets a ``has ...`` indicator where present.
        """
        history = self._earlier_record()
        code_counts = (
            history.filter("level IS NULL")
            .groupBy("patient")
            .agg(F.count("*").alias("length"))
        )
        users = with_marker_levels(
            self.new_users,
            "start_date",
            self.workup.marker_results,
            self.workup.study.markers,
        )
        users = users.join(code_counts, "patient", "left").withColumn(
            "log_record_length", F.log1p(F.zeroifnull("length"))
        )
        measure_cols = (
            F.col(name).cast("double").alias(label)
            for name, label in self.measures.items()
        )
        levels = (
            users.unpivot("patient", list(measure_cols), "covariate", "level")
            .unionByName(history)
            .dropna(subset="level")
        )
        levels = materialize(levels)
        stats = levels.groupBy("covariate").agg(
            F.avg("level").alias("mean"),
            F.stddev_pop("level").alias("deviation"),
            (F.count("*") < self.new_users.count()).alias("some_lack_it"),
        )
        levels_with_stats = skew_safe_join(levels, materialize(stats), "covariate")
        covariate_dfs = (
            history.filter("level IS NULL").selectExpr(
                "patient", "covariate", "1D AS value"
            ),
            levels_with_stats.filter("some_lack_it").selectExpr(
                "patient", "'has ' || covariate AS covariate", "1D AS value"
            ),
            levels_with_stats.selectExpr(
                "patient",
                "covariate",
                "if(deviation > 1e-9, (level - mean) / deviation, 0) AS value",
            ),
        )
        return materialize(union_all(covariate_dfs))

    def _propensities(self, n_users: int) -> DataFrame:
        covariate_ids = materialize(
            hash_rank(
                self.covariates.select("covariate").distinct(), "covariate", "number"
            )
        )
        scale = F.when(
            F.col("covariate").isin(*self.measures.values()), _MEASURE_SCALE
        ).otherwise(1.0)
        entries = materialize(
            skew_safe_join(self.covariates, covariate_ids, "covariate").select(
                "patient",
                F.expr("int(number - 1) AS position"),
                (F.col("value") * scale).alias("value"),
            )
        )
        training_df = with_sparse_features(
            entries,
            self.new_users.select("patient", "biologic_first"),
            covariate_ids.count(),
        )
        reg_param = 1 / (n_users * _PRIOR_STDDEV**2)
        model = LogisticRegression(
            labelCol="biologic_first", regParam=reg_param, standardization=False
        ).fit(training_df)

        # Score directly from the coefficients: Spark 4.1 cannot serialize the fitted model once the session has
        # observed a metric, which every table store does.
        coefficients = enumerate(model.coefficients.toArray().tolist())
        terms = skew_safe_join(
            entries,
            create_small_df(
                entries.sparkSession, coefficients, "position int, slope double"
            ),
            "position",
        )
        log_odds = F.sum(F.col("value") * F.col("slope")) + model.intercept
        return terms.groupBy("patient").agg(logistic(log_odds).alias("propensity"))

    @cached_property
    def weighted(self) -> DataFrame:
        """New users with their ``propensity`` to start on a biologic and their overlap ``weight``."""
        n_users, n_biologic = self.new_users.selectExpr(
            "count(*)", "count_if(biologic_first = 1)"
        ).first()
        if 0 < n_biologic < n_users:
            scored_users = self.new_users.join(self._propensities(n_users), "patient")
        else:
            scored_users = self.new_users.withColumn(
                "propensity", F.col("biologic_first").cast("double")
            )
        return materialize(
            scored_users.withColumn(
                "weight", F.expr("if(biologic_first = 1, 1 - propensity, propensity)")
            )
        )

    def effects(self, horizon_days: int = 1095) -> DataFrame:
        """Estimate both arms' outcomes for each resolved comorbidity, among patients free of it at treatment start.

        ``risk_biologic`` and ``risk_dmard`` are weighted Kaplan-Meier risks within ``horizon_days``. The crude and
        weighted rate ratios compare incident cases per person-year over all follow-up; below 1 favours the
        biologic. The 95% confidence interval uses a sandwich variance that treats the weights as fixed.
        ``n_unbalanced`` counts how many of the ``n_covariates`` remain unbalanced after weighting; see `balance`.
        """
        unbalanced_count = F.count_if(F.abs("difference_after") > BALANCE_LIMIT)
        n_covariates, n_unbalanced = (
            self.balance().agg(F.count("*"), unbalanced_count).first()
        )
        group_keys = ["comorbidity", "biologic_first"]
        users = self.weighted.select(
            "patient", "biologic_first", "weight", "start_date", "record_end"
        )
        follow_up = materialize(
            comorbidity_status(
                self.workup.records, users, self.workup.study.comorbidities
            )
            .filter(
                "concept_id IS NOT NULL AND (NOT has_it OR onset_date > start_date)"
            )
            .selectExpr(
                *group_keys,
                "weight",
                "coalesce(onset_date <= record_end, false) AS is_case",
                "datediff(least(onset_date, record_end), start_date) AS days",
            )
        )
        curves = kaplan_meier(
            follow_up, "days", "is_case", group=group_keys, weight="weight"
        )
        risks = curves.groupBy(*group_keys).agg(
            F.expr(f"1 - min(if(days <= {horizon_days:d}, survival, 1)) AS risk")
        )
        weight = F.col("weight")
        is_case = F.col("is_case").cast("int")
        years = F.col("days") / DAYS_PER_YEAR
        rate = F.try_divide(F.sum(weight * is_case), F.sum(weight * years))
        squared_residuals = (
            F.sum(weight**2 * is_case)
            - 2 * rate * F.sum(weight**2 * is_case * years)
            + rate**2 * F.sum((weight * years) ** 2)
        )
        arm_stats = follow_up.groupBy(*group_keys).agg(
            F.count("*").alias("n"),
            F.sum(is_case).alias("cases"),
            F.try_divide(F.sum(is_case), F.sum(years)).alias("crude_rate"),
            rate.alias("rate"),
            F.try_divide(squared_residuals, F.sum(weight * is_case) ** 2).alias(
                "log_rate_variance"
            ),
        )
        rate_ratio = F.try_divide(
            _get_arm_value("rate", True), _get_arm_value("rate", False)
        )
        error_factor = F.exp(
            _Z_95
            * F.sqrt(
                F.abs(
                    _get_arm_value("log_rate_variance", True)
                    + _get_arm_value("log_rate_variance", False)
                )
            )
        )
        return (
            arm_stats.join(risks, group_keys)
            .groupBy("comorbidity")
            .agg(
                F.zeroifnull(_get_arm_value("n", True)).alias("n_biologic"),
                F.zeroifnull(_get_arm_value("n", False)).alias("n_dmard"),
                F.zeroifnull(_get_arm_value("cases", True)).alias("cases_biologic"),
                F.zeroifnull(_get_arm_value("cases", False)).alias("cases_dmard"),
                _get_arm_value("risk", True).alias("risk_biologic"),
                _get_arm_value("risk", False).alias("risk_dmard"),
                (_get_arm_value("risk", True) - _get_arm_value("risk", False)).alias(
                    "risk_difference"
                ),
                F.try_divide(
                    _get_arm_value("crude_rate", True),
                    _get_arm_value("crude_rate", False),
                ).alias("crude_rate_ratio"),
                rate_ratio.alias("rate_ratio"),
                (rate_ratio / error_factor).alias("rate_ratio_low"),
                (rate_ratio * error_factor).alias("rate_ratio_high"),
                F.lit(n_covariates).cast("bigint").alias("n_covariates"),
                F.lit(n_unbalanced).cast("bigint").alias("n_unbalanced"),
            )
        )

    def balance(self) -> DataFrame:
        """Compute each covariate's standardized mean difference between the arms, before and after weighting.

        ``n_members`` is the number of patients with the covariate. Differences beyond `BALANCE_LIMIT` after weighting
        suggest residual confounding in `effects`.
        """
        arm_totals = (
            self.weighted.groupBy("biologic_first")
            .agg(F.count("*"), F.sum("weight"))
            .collect()
        )
        arm_sizes = {("before", arm): n for arm, n, _ in arm_totals} | {
            ("after", arm): weight_sum for arm, _, weight_sum in arm_totals
        }
        users = self.weighted.select("patient", "biologic_first", "weight")
        user_covariates = skew_safe_join(self.covariates, users, "patient", even=True)

        def arm_mean(stage: str, arm: int, power: int = 1) -> Column:
            weight = F.col("weight") if stage == "after" else F.lit(1.0)
            total = F.sum(
                F.when(
                    F.col("biologic_first") == arm, weight * F.col("value") ** power
                ).otherwise(0.0)
            )
            return F.try_divide(total, F.lit(arm_sizes.get((stage, arm), 0)))

        pooled_stddev = F.sqrt(
            F.abs(
                sum(
                    arm_mean("before", arm, 2) - arm_mean("before", arm) ** 2
                    for arm in (0, 1)
                )
                / 2
            )
        )
        return user_covariates.groupBy("covariate").agg(
            F.count("*").alias("n_members"),
            *(
                F.try_divide(
                    arm_mean(stage, 1) - arm_mean(stage, 0), pooled_stddev
                ).alias(f"difference_{stage}")
                for stage in ("before", "after")
            ),
        )
