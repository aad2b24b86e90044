"""Exact quantiles of groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.operators.ranking import running_total

# Values are ranked in log-scale blocks, each with a relative width of about 1.6%.
_BLOCKS_PER_LOG_UNIT = 64
# Makes the logarithm of even the smallest double positive, so that the sign alone orders values around 0.
_LOG_SHIFT = 750


def _interpolate_quantile(value_col: str, probability: float) -> Column:
    position = (F.col("group_total") - 1) * probability
    lower = F.min(F.when(F.col("running_total") > F.floor(position), F.col(value_col)))
    upper = F.min(F.when(F.col("running_total") > F.ceil(position), F.col(value_col)))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def exact_quantiles(
    df: DataFrame,
    group: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute the named quantiles of ``value_col`` per group, using linear interpolation and ignoring nulls.

    Spark's ``percentile`` buffers a group's distinct values in memory; this ranks them across tasks instead.
    """
    histogram = df.dropna(subset=value_col).groupBy(*group, value_col).count()
    magnitude = F.floor((F.log(F.abs(value_col)) + _LOG_SHIFT) * _BLOCKS_PER_LOG_UNIT)
    block = F.zeroifnull(F.signum(value_col) * magnitude)
    ranked = running_total(histogram, group, block, [value_col], F.col("count"))
    return ranked.groupBy(*group).agg(
        *(
            _interpolate_quantile(value_col, probability).alias(name)
            for name, probability in probabilities.items()
        )
    )
