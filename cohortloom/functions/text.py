"""Splitting lines of delimited text into fields."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Match one RFC 4180 field. Possessive quantifiers keep matching linear and avoid stack overflows on long input.
QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
FIELD_PATTERN = rf'(?:"{QUOTED_CONTENT_PATTERN}"|[^",]*+)'


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a CSV field and unescape its doubled quotes."""
    content = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def is_well_quoted(line: Column) -> Column:
    """Check whether every quote in a CSV record either encloses a whole field or is doubled inside a quoted field."""
    return line.rlike(rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z")


def split_csv(line: Column) -> Column:
    """Split a CSV line into unquoted fields, returning null if its quoting is malformed.

    Spark's CSV reader is unsuitable here: it silently repairs malformed quotes and does not expose the field count.
    """
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({FIELD_PATTERN}),"), 1
    )
    fast_path = F.when(~line.contains('"'), F.split(line, ","))
    return fast_path.when(is_well_quoted(line), F.transform(raw_fields, unquote))


def split_plain(line: Column, delimiter: str = "\t") -> Column:
    """Split a line on ``delimiter``, treating quotes as literal characters."""
    return F.split(line, re.escape(delimiter))
