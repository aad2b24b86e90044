"""Numeric helpers for reported metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_ratio(numerator: Column, denominator: Column, decimals: int = 4) -> Column:
    """Return the ratio of two counts, rounded half to even, or null if ``denominator`` is 0.

    Uses integer arithmetic because a double cannot distinguish an exact tie from a near tie.
    """
    scale_factor = 10**decimals
    dividend = numerator.cast("bigint") * scale_factor
    divisor = F.nullifzero(denominator)
    quotient = F.call_function("div", dividend, divisor)
    twice_remainder = dividend % divisor * 2
    should_round_up = (twice_remainder > divisor) | (
        (twice_remainder == divisor) & (quotient % 2 == 1)
    )
    return (quotient + should_round_up.cast("int")) / scale_factor


def logistic(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + F.exp(-log_odds))
