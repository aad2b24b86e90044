"""Load a vocabulary release. The files are tab-separated and unquoted, despite their ``.csv`` extension."""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.errors import PreconditionError
from cohortloom.functions.labels import translate
from cohortloom.functions.parsing import (
    parse_decimal,
    parse_integer,
    require_compact_date,
)
from cohortloom.functions.text import split_plain
from cohortloom.operators.frames import conform_to_schema, summarize_each
from cohortloom.runtime.scratch import materialize
from cohortloom.schemas import STRENGTH, VOCABULARY
from cohortloom.sources.delimited import (
    Dialect,
    is_accepted,
    is_header,
    is_rejected,
    validate_lines,
    value_column,
)
from cohortloom.sources.store import Snapshot, TableStore

CONCEPT_FILE = "CONCEPT.csv"
# Procedure codes ship in a separate file, where concept names are empty unless the user is licensed for them.
PROCEDURE_CODE_FILE = "CONCEPT_CPT4.csv"
LOCAL_MAP_FILE = "SOURCE_TO_CONCEPT_MAP.csv"
FILE_TO_TABLE = {f"{table.upper()}.csv": table for table in VOCABULARY} | {
    PROCEDURE_CODE_FILE: "concept"
}
_COLUMNS_BY_FILE = {
    file_name: list(VOCABULARY[table]) for file_name, table in FILE_TO_TABLE.items()
}


def _validation_type(header_name: Column) -> Column:
    return F.when(header_name.contains("concept_id"), "bigint").when(
        header_name.contains("levels"), "int"
    )


VOCABULARY_DIALECT = Dialect(
    file_key=("file_name",),
    split=split_plain,
    checked_type=_validation_type,
    parsers={
        sql_type: partial(parse_integer, sql_type=sql_type)
        for sql_type in ("bigint", "int")
    },
)


def _dialect_with_delimiter(delimiter: str) -> Dialect:
    return replace(VOCABULARY_DIALECT, split=partial(split_plain, delimiter=delimiter))


def _cast_value(value: Column, sql_type: str) -> Column:
    if sql_type == "date":
        return require_compact_date(value)
    if sql_type == STRENGTH:
        return parse_decimal(value, 38, 10)
    return value.try_cast(sql_type)


def conform_vocabulary_table(df: DataFrame, table: str) -> DataFrame:
    """Conform a vocabulary table to the model schema, casting columns whose types differ.

    No rows are dropped. Malformed or overflowing amounts become null; an invalid date fails the job.
    """
    schema = VOCABULARY[table]
    dtypes = dict(df.dtypes)
    casts = {
        name: _cast_value(F.col(name), dtype)
        for name, dtype in schema.items()
        if dtypes[name] != dtype
    }
    return conform_to_schema(df, schema, **casts)


def _is_unnamed_procedure() -> Column:
    name_column = value_column(
        _COLUMNS_BY_FILE[PROCEDURE_CODE_FILE].index("concept_name")
    )
    return is_accepted() & F.expr(
        f"file_name = '{PROCEDURE_CODE_FILE}' AND {name_column} IS NULL"
    )


def _filter_by_table(lines: DataFrame, table: str) -> DataFrame:
    return lines.filter(
        F.col("file_name").isin(
            [name for name, target in FILE_TO_TABLE.items() if target == table]
        )
    )


def _parse_accepted_rows(
    validated_lines: DataFrame, table: str, *leading_columns: str
) -> DataFrame:
    columns = enumerate(VOCABULARY[table].items())
    values = (
        _cast_value(F.col(value_column(position)), dtype).alias(name)
        for position, (name, dtype) in columns
    )
    return validated_lines.filter(is_accepted() & ~_is_unnamed_procedure()).select(
        *leading_columns, *values
    )


def read_vocabulary_table(lines: DataFrame, table: str) -> DataFrame:
    """Parse one typed table from a release, keeping each row's ``file_name`` and ``line_no``."""
    validated_lines = validate_lines(
        _filter_by_table(lines, table), VOCABULARY_DIALECT, _COLUMNS_BY_FILE
    )
    return _parse_accepted_rows(validated_lines, table, "file_name", "line_no")


def read_local_mappings(lines: DataFrame, delimiter: str = "\t") -> DataFrame:
    """Read site-specific code mappings as strings. ``too_long`` flags lines with more fields than the header."""
    columns = (
        "source_vocabulary_id",
        "source_code",
        "target_concept_id",
        "invalid_reason",
    )
    mapping_lines = lines.filter(F.col("file_name") == LOCAL_MAP_FILE)
    validated_lines = validate_lines(
        mapping_lines, _dialect_with_delimiter(delimiter), {LOCAL_MAP_FILE: columns}
    )
    values = (
        f"{value_column(position)} AS {name}" for position, name in enumerate(columns)
    )
    return validated_lines.filter(~is_header()).selectExpr(
        "line_no", *values, "verdict = 'too_many_fields' AS too_long"
    )


class VocabularyFiles:
    """The lines of a vocabulary release, split and validated once. Only the concept file is required."""

    def __init__(self, lines: DataFrame, delimiter: str = "\t"):
        vocabulary_lines = lines.filter(F.col("file_name").isin(*FILE_TO_TABLE))
        self.judged = materialize(
            validate_lines(
                vocabulary_lines, _dialect_with_delimiter(delimiter), _COLUMNS_BY_FILE
            ),
            "file_name",
        )
        if self.judged.filter(F.col("file_name") == CONCEPT_FILE).isEmpty():
            raise PreconditionError(f"The vocabulary release has no {CONCEPT_FILE}.")

    def tables(self) -> dict[str, DataFrame]:
        """Return all nine tables. A missing file yields an empty table with the declared schema."""
        return {
            table: _parse_accepted_rows(_filter_by_table(self.judged, table), table)
            for table in VOCABULARY
        }

    def report(self, snapshot: Snapshot) -> DataFrame:
        """Return per-table counts of input files, dropped lines, and rows and non-null values in ``snapshot``."""
        non_null_counts = {
            table: snapshot[table].selectExpr(
                " + ".join(f"int({name} IS NOT NULL)" for name in columns) + " AS n"
            )
            for table, columns in VOCABULARY.items()
        }
        output_stats = summarize_each(
            non_null_counts, "table_name", F.sum("n").alias("n_values")
        )
        input_stats = self.judged.groupBy(
            translate(F.col("file_name"), FILE_TO_TABLE).alias("table_name")
        ).agg(
            F.count_if(is_header()).alias("n_files"),
            F.count_if(is_rejected()).alias("n_rejected"),
            F.count_if(_is_unnamed_procedure()).alias("n_nameless"),
        )
        columns = (
            "table_name",
            "n_files",
            "n_rows",
            "n_rejected",
            "n_nameless",
            "n_values",
        )
        return (
            output_stats.join(input_stats, "table_name", "left")
            .select(*columns)
            .fillna(0)
        )


def load_vocabulary(lines: DataFrame, store: TableStore) -> DataFrame:
    """Replace the store's nine vocabulary tables with a release, and return the per-table report."""
    files = VocabularyFiles(lines)
    store.save_all(files.tables())
    return files.report(store)
