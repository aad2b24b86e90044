"""Per-member features that the models share."""

from collections.abc import Iterable, Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cohortloom.operators.joins import skew_safe_join
from cohortloom.runtime.scratch import new_scratch_path
from cohortloom.staging import deduplicate_patients

LOOKBACK_DAYS = 180


def mean_log_value(chosen: Column) -> Column:
    """The mean logarithm of the chosen positive results. Marker values are skewed, and some are far too large."""
    return F.avg(
        F.when(chosen & (F.col("value_as_number") > 0), F.log("value_as_number"))
    )


def get_level_columns(markers: Iterable[str]) -> dict[str, str]:
    """For each marker, the name of its column in `with_marker_levels`."""
    return {marker: f"log_marker_{number}" for number, marker in enumerate(markers, 1)}


def with_marker_levels(
    members: DataFrame, day: str, results: DataFrame, markers: Iterable[str]
) -> DataFrame:
    """Add each marker's mean log level in the half year up to the member's ``day``; null without a result."""
    recent = skew_safe_join(results, members.select("patient", day), "patient").filter(
        F.datediff(day, "measurement_date").between(0, LOOKBACK_DAYS)
    )
    levels = [
        mean_log_value(F.col("marker") == marker).alias(name)
        for marker, name in get_level_columns(markers).items()
    ]
    return (
        members.join(recent.groupBy("patient").agg(*levels), "patient", "left")
        if levels
        else members
    )


def with_demographics(members: DataFrame, day: str, patients: DataFrame) -> DataFrame:
    """Add ``age_decades`` in the year of the member's ``day``, ``female`` as 1 or 0, and the ``deathdate``."""
    return members.join(deduplicate_patients(patients), "patient").selectExpr(
        *members.columns,
        f"(year({day}) - year(birthdate)) / 10 AS age_decades",
        "int(gender <=> 'F') AS female",
        "deathdate",
    )


def standardize_features(
    rows: DataFrame, features: Sequence[str], like: DataFrame
) -> DataFrame:
    """Give each feature the mean 0 and deviation 1 of the rows ``like``. A missing value becomes that mean."""
    moments = like.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in features)
    ).first()
    return rows.withColumns(
        {
            name: (
                F.zeroifnull((F.col(name) - mean) / deviation)
                if deviation
                else F.lit(0.0)
            )
            for name, (mean, deviation) in zip(features, moments)
        }
    )


def with_sparse_features(
    entries: DataFrame, members: DataFrame, size: int
) -> DataFrame:
    """Add to ``members`` their ``entries``, each a ``patient``, ``position`` and ``value``, as a ``features`` vector.

    SQL cannot make a sparse vector. But it can write the struct that one is stored as, which is then read as a vector.
    """
    cells = F.sort_array(F.collect_list(F.struct("position", "value")))
    parts = (F.lit(0).cast("tinyint"), F.lit(size), cells.position, cells.value)
    stored = F.struct(
        *(part.alias(name) for part, name in zip(parts, VectorUDT.sqlType().names))
    )
    path = new_scratch_path(members.sparkSession)
    members.join(
        entries.groupBy("patient").agg(stored.alias("features")), "patient"
    ).write.parquet(path)
    schema = StructType([*members.schema, StructField("features", VectorUDT())])
    return members.sparkSession.read.schema(schema).parquet(path)
