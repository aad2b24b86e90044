"""Monitor monthly marker counts and values on a stream with late and duplicate results."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cohortloom.functions.dates import to_calendar_date
from cohortloom.functions.parsing import parse_number
from cohortloom.operators.joins import skew_safe_join
from cohortloom.runtime.scratch import materialize
from cohortloom.runtime.threads import run_concurrently
from cohortloom.schemas import parse_columns
from cohortloom.sources.store import Snapshot, TableStore, Transaction
from cohortloom.staging import filter_measurements, filter_known_patients
from cohortloom.streaming.sink import create_store_writer

SEEN_RESULTS = "seen_marker_results"
MONTHLY_TOTALS = "monthly_marker_totals"
_RESULT_KEY = ("patient", "obs_time", "code", "obs_value")
_TOTALS_COLUMNS = parse_columns(
    """
    code string, month_start date, n_results bigint, n_values bigint, sum_value double, max_value double"""
)


def _filter_unseen_results(results: DataFrame, snapshot: Snapshot) -> DataFrame:
    if SEEN_RESULTS not in snapshot:
        return results
    months = [
        row.month_start for row in results.select("month_start").distinct().collect()
    ]
    seen_results = snapshot.partitions(SEEN_RESULTS, months)
    # Join on a struct for null-safe equality.
    join_key = F.struct(*_RESULT_KEY).alias("result")
    new_results = skew_safe_join(
        results.select("*", join_key),
        seen_results.select(join_key),
        "result",
        "left_anti",
    )
    return materialize(new_results.drop("result"))


def _update_monthly_totals(totals: DataFrame, results: DataFrame) -> DataFrame:
    increments = results.withColumn(
        "value", parse_number(F.col("obs_value"))
    ).selectExpr(
        "code",
        "month_start",
        "1L AS n_results",
        "bigint(value IS NOT NULL) AS n_values",
        "value AS sum_value",
        "value AS max_value",
    )
    sums = (F.sum(name).alias(name) for name in ("n_results", "n_values", "sum_value"))
    by_month = totals.unionByName(increments).groupBy("code", "month_start")
    return by_month.agg(*sums, F.max("max_value").alias("max_value"))


def maintain_monthly_totals(
    observations: DataFrame,
    patients: DataFrame,
    codes: Iterable[str],
    store: TableStore,
) -> DataStreamWriter:
    """Maintain running totals of deduplicated results per test code and month.

    Results can arrive arbitrarily late, so deduplication state never expires. It is therefore kept in a table
    rather than in executor state. The table is partitioned by month, so a batch reads only the months it contains.
    """
    measurements = (
        filter_measurements(observations)
        .filter(F.col("code").isin(list(codes)))
        .filter("obs_time IS NOT NULL")
    )

    def aggregate_batch(batch: DataFrame, txn: Transaction) -> None:
        results = filter_known_patients(batch, patients).distinct()
        results_with_month = results.withColumn(
            "month_start", F.trunc(to_calendar_date("obs_time"), "month")
        )
        new_results = _filter_unseen_results(materialize(results_with_month), txn)
        totals = _update_monthly_totals(
            txn.get_or_empty(MONTHLY_TOTALS, _TOTALS_COLUMNS), new_results
        )
        run_concurrently(
            txn.spark,
            lambda: txn.append(
                SEEN_RESULTS,
                new_results.hint("rebalance", "month_start"),
                partition_by="month_start",
            ),
            lambda: txn.replace(MONTHLY_TOTALS, totals),
        )

    return create_store_writer(
        measurements.select(*_RESULT_KEY), store, MONTHLY_TOTALS, aggregate_batch
    )


def get_monthly_marker_stats(snapshot: Snapshot) -> DataFrame:
    """Return the distinct result count, numeric value count, mean and maximum per code and month."""
    return snapshot.get_or_empty(MONTHLY_TOTALS, _TOTALS_COLUMNS).selectExpr(
        "code",
        "month_start",
        "n_results",
        "n_values",
        "try_divide(sum_value, n_values) AS mean_value",
        "max_value",
    )
