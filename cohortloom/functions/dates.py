"""Date arithmetic on patient records."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365.25


def to_calendar_date(column: str) -> Column:
    """Cast a date or ``timestamp_ntz`` column to a date, without time zone conversion."""
    return F.col(column).cast("date")


def age_in_years(birthdate_col: str, as_of: date) -> Column:
    """Return the age in completed years on ``as_of``."""
    is_before_birthday = (
        F.month(birthdate_col) * 100 + F.dayofmonth(birthdate_col)
        > as_of.month * 100 + as_of.day
    )
    return F.lit(as_of.year) - F.year(birthdate_col) - is_before_birthday.cast("int")


def record_end(deathdate_col: str, as_of: date) -> Column:
    """Return the end date of a patient's record: the earlier of the death date and ``as_of``."""
    return F.least(deathdate_col, F.lit(as_of))


def event_end_date(start_col: str, stop_col: str) -> Column:
    """Return an event's end date, falling back to its start date if the stop is null or precedes the start."""
    return F.greatest(start_col, stop_col).cast("date")
