"""Permissive parsing of delimited lines, each validated against the header of its own file."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.labels import translate
from cohortloom.operators.frames import with_column_evaluated_once
from cohortloom.operators.joins import skew_safe_join
from cohortloom.runtime.scratch import materialize_unless_tiny
from cohortloom.runtime.sizes import repartition_small_input

HEADER = "header"
ACCEPTED = "accepted"
REJECTION_REASONS = ("bad_quoting", "too_many_fields", "bad_value")

# Maps each file type to the header names of the columns to extract, in output order.
Layouts = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class Dialect:
    """Parsing rules for a delimited file format."""

    file_key: Sequence[str]
    """The columns that uniquely identify a file."""
    split: Callable[[Column], Column]
    """Splits a line into fields; returns null if its quoting is malformed."""
    checked_type: Callable[[Column], Column]
    """Maps a header name to the type its values must have; returns null if any string is valid."""
    parsers: Mapping[str, Callable[[Column], Column]]
    """The parser for each checked type, which returns null for invalid input."""
    kind: Callable[[], Column] = lambda: F.col("file_name")
    """Returns the key used to look up a file's layout."""


def parse_file_headers(lines: DataFrame, dialect: Dialect) -> DataFrame:
    """Return the ``header`` names of each file whose first line is a valid record."""
    first_lines = lines.filter("line_no = 1 AND line_text != ''")
    headers = with_column_evaluated_once(
        first_lines, "header", dialect.split(F.col("line_text"))
    )
    return headers.filter("header IS NOT NULL").select(*dialect.file_key, "header")


def _resolve_column_positions(
    lines: DataFrame, dialect: Dialect, layouts: Layouts
) -> DataFrame:
    """Resolve column positions per file to avoid per-line name lookups. Duplicate names use the first occurrence."""
    columns = F.transform(
        F.array_distinct("header"),
        lambda name: F.struct(
            name.alias("name"),
            (F.array_position("header", name).cast("int") - 1).alias("index"),
            dialect.checked_type(name).alias("type"),
        ),
    )
    layout = translate(dialect.kind(), layouts, "array<string>")
    return (
        parse_file_headers(lines, dialect)
        .withColumns({"columns": columns, "layout": layout})
        .selectExpr(
            *dialect.file_key,
            "size(header) AS width",
            "array_except(sequence(0, size(header) - 1), columns.index) AS repeats",
            "filter(columns, column -> column.type IS NOT NULL) AS checks",
            "transform(layout, name -> int(array_position(header, name)) - 1) AS wanted",
        )
    )


def _first_invalid_column(dialect: Dialect) -> Column:
    def is_invalid(check: Column) -> Column:
        raw_value = F.get("fields", check["index"])
        parse_failures = (
            F.when(check["type"] == name, parse(raw_value).isNull())
            for name, parse in dialect.parsers.items()
        )
        return (raw_value != "") & F.coalesce(*parse_failures)

    return F.get(F.filter("checks", is_invalid), 0)["name"]


def validate_lines(lines: DataFrame, dialect: Dialect, layouts: Layouts) -> DataFrame:
    """Assign each non-empty line a ``verdict`` and extract its fields into the `value_column`s of its file's layout.

    The verdict is `HEADER` for line 1, otherwise the first of `REJECTION_REASONS` that applies, or `ACCEPTED`.
    Having too few fields (``is_short``) does not reject a line. Values that are empty or missing from the line or
    file are null, and ``n_values`` counts the rest. ``bad_column`` names the first column with an invalid value.
    Only rejected lines keep their ``line_text``. A file without a valid header produces no rows.
    """
    non_empty_lines = repartition_small_input(
        lines.filter("line_text != ''"), *dialect.file_key, F.expr("line_no div 2048")
    )
    df = skew_safe_join(
        non_empty_lines,
        materialize_unless_tiny(_resolve_column_positions(lines, dialect, layouts)),
        dialect.file_key,
        skew_like=lines,
    )
    df = with_column_evaluated_once(df, "fields", dialect.split(F.col("line_text")))
    df = with_column_evaluated_once(df, "bad_column", _first_invalid_column(dialect))
    verdict_sql = f"""CASE WHEN line_no = 1 THEN '{HEADER}'
                       WHEN fields IS NULL THEN 'bad_quoting'
                       WHEN size(fields) > width THEN 'too_many_fields'
                       WHEN bad_column IS NOT NULL THEN 'bad_value'
                       ELSE '{ACCEPTED}' END"""
    positions = range(max(map(len, layouts.values()), default=0))
    return df.withColumn("verdict", F.expr(verdict_sql)).selectExpr(
        *dialect.file_key,
        *(name for name in ("line_no", "n_lines") if name in lines.columns),
        "verdict",
        "size(fields) < width AS is_short",
        "size(array_remove(fields, '')) - size(filter(repeats, index -> get(fields, index) != '')) AS n_values",
        "if(verdict = 'bad_value', bad_column, NULL) AS bad_column",
        f"if(verdict IN {REJECTION_REASONS}, line_text, NULL) AS line_text",
        *(
            f"nullif(get(fields, get(wanted, {position})), '') AS {value_column(position)}"
            for position in positions
        ),
    )


def value_column(position: int) -> str:
    """Return the name of the `validate_lines` output column that holds the raw value for a layout position."""
    return f"value_{position}"


def is_header() -> Column:
    return F.col("verdict") == HEADER


def is_accepted() -> Column:
    return F.col("verdict") == ACCEPTED


def is_rejected() -> Column:
    return F.col("verdict").isin(*REJECTION_REASONS)
