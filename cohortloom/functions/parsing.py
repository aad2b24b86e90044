"""Strict parsing of numbers and dates from strings.

Spark's casts are too lenient for clinical data: they accept ``5d`` as 5 and ``2020`` as a date. Each
``parse_*`` function validates the format first and returns null for invalid input.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortloom.schemas import MONEY

_PLAIN_NUMBER_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)"
_NUMBER_PATTERN = rf" *+{_PLAIN_NUMBER_PATTERN}(?:[eE][+-]?+\d++)?+ *+"
_YEAR_PATTERN = r"(?!0000)\d{4}"
_DATE_PATTERN = rf"{_YEAR_PATTERN}-\d\d-\d\d"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _cast_if_matches(text: Column, pattern: str, sql_type: str) -> Column:
    return F.when(_matches_pattern(text, pattern), text.try_cast(sql_type))


def parse_integer(text: Column, sql_type: str = "bigint") -> Column:
    """Parse an integer, returning null if it overflows ``sql_type``."""
    return _cast_if_matches(text, r"[+-]?+\d++", sql_type)


def parse_number(text: Column) -> Column:
    """Parse a finite double. Signs, exponents and surrounding spaces are allowed; ``<5`` and ``NaN`` are not."""
    value = _cast_if_matches(text, _NUMBER_PATTERN, "double")
    return F.when(F.abs(value) < math.inf, value)


def parse_decimal(text: Column, precision: int, scale: int) -> Column:
    """Parse a decimal in the `parse_number` format, rounding half away from zero. Return null on overflow."""
    sql_type = f"decimal({precision},{scale})"
    # Check the magnitude as a double first: rescaling a decimal like 1e-999999999 would hang.
    magnitude = F.abs(parse_number(text))
    return F.when(magnitude < 10.0 ** -(scale + 1), F.lit(0).cast(sql_type)).when(
        magnitude < 10.0 ** (precision - scale + 1), text.try_cast(sql_type)
    )


def parse_money(text: Column) -> Column:
    """Parse a monetary amount, rounded to the cent. Exponents and spaces are not allowed."""
    return _cast_if_matches(text, _PLAIN_NUMBER_PATTERN, MONEY)


def parse_date(text: Column) -> Column:
    """Parse a date like ``2020-01-31``."""
    return _cast_if_matches(text, _DATE_PATTERN, "date")


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp like ``2020-01-31T23:30:00Z``, preserving the wall-clock time in any session time zone."""
    return _cast_if_matches(text, rf"{_DATE_PATTERN}T\d\d:\d\d:\d\dZ", "timestamp_ntz")


def require_compact_date(value: Column) -> Column:
    """Parse a ``yyyyMMdd`` date from a string or integer. Nulls pass through; invalid values fail the job."""
    text = value.cast("string")
    parts = (F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2))
    parsed_date = F.when(
        _matches_pattern(text, rf"{_YEAR_PATTERN}\d{{4}}"),
        F.concat_ws("-", *parts).try_cast("date"),
    )
    parse_error = F.raise_error(F.concat(F.lit("Not a valid yyyyMMdd date: "), text))
    return F.when(text.isNotNull(), F.coalesce(parsed_date, parse_error))
