"""Array expressions with near-linear cost in the array length, for processing a long text without a shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once no matter how often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def array_indices(values: Column) -> Column:
    """Return the zero-based indices of an array."""
    return F.transform(values, lambda _, i: i)


def prefix_scan(
    values: Column,
    combine: Callable[[Column, Column], Column] = lambda left, right: left + right,
) -> Column:
    """Compute an inclusive prefix scan, by default a cumulative sum. Each pass doubles the stride (Hillis-Steele)."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda value, i: F.when(
                i >= stride, combine(F.get(acc, i - stride), value)
            ).otherwise(value),
        )

    def scan(initial: Column) -> Column:
        return F.aggregate(
            F.sequence(
                F.lit(0), F.log2(F.greatest(F.size(initial), F.lit(1))).cast("int")
            ),
            initial,
            scan_step,
        )

    return let(values, scan)
