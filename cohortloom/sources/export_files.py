"""Read the CSV files of a clinical export into typed staging tables.

Columns are matched by header name, so column order, quoting and extra columns may vary between batches. Short lines
are padded with nulls. Invalid lines are quarantined with a reason, never dropped silently.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.errors import PreconditionError
from cohortloom.functions.labels import translate
from cohortloom.functions.parsing import parse_date, parse_money, parse_timestamp
from cohortloom.functions.text import split_csv
from cohortloom.operators.frames import create_empty_df
from cohortloom.runtime.scratch import materialize
from cohortloom.schemas import (
    SOURCE_POSITION_COLUMNS,
    EXPORT_HEADERS,
    EXPORT_TYPE_OVERRIDES,
    EXPORT_TYPES,
    MONEY,
    STAGING,
    export_column,
)
from cohortloom.sources.delimited import (
    Dialect,
    parse_file_headers,
    is_accepted,
    is_rejected,
    validate_lines,
    value_column,
)
from cohortloom.sources.inventory import COMPRESSION_SUFFIX_PATTERN

FILE_KEY = ("batch_id", "file_name")

# Each header name becomes a column in the query plan. A real export has a few hundred across all its file names.
MAX_COLUMNS = 5000


def table_of_file() -> Column:
    """Derive the staging table name from the ``file_name`` of a plain, compressed or part file."""
    return F.regexp_replace(
        "file_name", rf"(?s)\.csv(?:{COMPRESSION_SUFFIX_PATTERN}|/.*)?\z", ""
    )


def _validation_type(header_name: Column) -> Column:
    overrides = {
        f"{table}/{name}": sql_type
        for (table, name), sql_type in EXPORT_TYPE_OVERRIDES.items()
    }
    override_key = F.concat_ws("/", table_of_file(), header_name)
    return F.coalesce(
        translate(override_key, overrides), translate(header_name, EXPORT_TYPES)
    )


EXPORT_DIALECT = Dialect(
    file_key=FILE_KEY,
    split=split_csv,
    checked_type=_validation_type,
    parsers={"timestamp_ntz": parse_timestamp, "date": parse_date, MONEY: parse_money},
    kind=table_of_file,
)


def _lineage_columns(validated_df: DataFrame) -> dict[str, str]:
    """Return the lineage columns and their types, including the source file if the input has ``n_lines``."""
    types = dict(validated_df.dtypes)
    return {
        name: types[name]
        for name in (
            SOURCE_POSITION_COLUMNS if "n_lines" in types else ("batch_id", "line_no")
        )
    }


def _parse_accepted_rows(
    validated_df: DataFrame, table: str, headers: Iterable[str]
) -> DataFrame:
    columns = (export_column(table, header) for header in headers)
    cast_exprs = (
        f"try_cast({value_column(position)} AS {column.sql_type}) AS `{column.name}`"
        for position, column in enumerate(columns)
    )
    return validated_df.filter(is_accepted()).selectExpr(
        *_lineage_columns(validated_df), *cast_exprs
    )


def read_export_table(lines: DataFrame, table: str) -> DataFrame:
    """Return a table's accepted rows from all batches, with ``batch_id``, ``line_no`` and the declared columns."""
    table_lines = lines.filter(
        F.col("file_name").startswith(f"{table}.csv") & (table_of_file() == table)
    )
    return _parse_accepted_rows(
        validate_lines(table_lines, EXPORT_DIALECT, {table: EXPORT_HEADERS[table]}),
        table,
        EXPORT_HEADERS[table],
    )


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return each rejected line unchanged, with its ``reason`` and, for an invalid value, its ``bad_column``."""
    return validated_df.filter(is_rejected()).selectExpr(
        *FILE_KEY, "line_no", "line_text", "verdict AS reason", "bad_column"
    )


def _collect_header_names(lines: DataFrame, max_columns: int) -> list[tuple[str, str]]:
    """Collect the distinct (table, header name) pairs. Above ``max_columns``, fail and report the widest tables."""
    headers = parse_file_headers(lines, EXPORT_DIALECT)
    names = headers.select(
        table_of_file().alias("table_name"), F.explode("header").alias("name")
    ).distinct()
    header_rows = names.orderBy("table_name", "name").take(max_columns + 1)
    if len(header_rows) > max_columns:
        widest_tables = (
            names.groupBy("table_name")
            .count()
            .orderBy(F.desc("count"), "table_name")
            .take(3)
        )
        details = ", ".join(f"{count} in {table}.csv" for table, count in widest_tables)
        raise PreconditionError(
            f"The export has over {max_columns} column names ({details}). Are headers missing?"
        )
    return header_rows


class ExportFiles:
    """Split and validate the lines of any number of export batches once, then expose them per table.

    Fails before loading anything if the files have more than ``max_columns`` columns in total, which happens when many
    files start with a data row instead of a header.
    """

    def __init__(self, lines: DataFrame, max_columns: int = MAX_COLUMNS):
        self.lines = lines
        self.headers: dict[str, list[str]] = {}
        """Header names for each table that has a file: declared names first, then any extras found in its files."""
        for table, header in _collect_header_names(lines, max_columns):
            headers = self.headers.setdefault(
                table, list(EXPORT_HEADERS.get(table, ()))
            )
            if header not in headers:
                headers.append(header)
        validated_df = validate_lines(lines, EXPORT_DIALECT, self.headers)
        self.judged = materialize(
            validated_df.withColumn("table_name", table_of_file()), "table_name"
        )

    def table(self, name: str) -> DataFrame:
        """Return a table's accepted rows from all batches, with their lineage columns."""
        if name not in self.headers:
            return create_empty_df(
                self.judged.sparkSession, _lineage_columns(self.judged) | STAGING[name]
            )
        return _parse_accepted_rows(
            self.judged.filter(F.col("table_name") == name), name, self.headers[name]
        )

    def tables(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Return the named tables. A table without a file is empty but has its declared schema."""
        return {name: self.table(name) for name in names}

    def report(self) -> DataFrame:
        """Count the loaded, padded and rejected lines and the non-null values loaded per file."""
        return self.judged.groupBy(*FILE_KEY).agg(
            F.count_if(is_accepted()).alias("n_loaded"),
            F.count_if(is_accepted() & F.col("is_short")).alias("n_padded"),
            F.count_if(is_rejected()).alias("n_rejected"),
            F.sum(F.when(is_accepted(), F.col("n_values")).otherwise(0)).alias(
                "n_values"
            ),
        )

    def rows_per_table(self) -> DataFrame:
        """Count the loaded lines as ``n_loaded`` for each ``table_name`` that has a file."""
        return self.judged.groupBy("table_name").agg(
            F.count_if(is_accepted()).alias("n_loaded")
        )
