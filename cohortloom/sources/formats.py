"""Readers and writers for the table storage formats."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from cohortloom.runtime.filesystem import literal_pattern
from cohortloom.runtime.scratch import COMPACT_CODEC

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable, so capping the file size bounds the work per read task.
_CSV_ROWS_PER_FILE = 1_000_000
# Readers skip pages of a sorted file using min/max statistics, so the page size sets the cost of a key lookup.
_PARQUET_OPTIONS = {"parquet.page.row.count.limit": 1000}


def create_writer(df: DataFrame, file_format: str) -> DataFrameWriter:
    """Create a writer for ``df``. CSV uses a header, RFC 4180 quoting and timestamps like ``2020-01-31T23:30:00Z``."""
    if file_format == "parquet":
        return df.write.format(file_format).options(
            **_PARQUET_OPTIONS, compression=COMPACT_CODEC
        )
    if file_format != "csv":
        return df.write.format(file_format)
    timestamp_exprs = {
        name: F.expr(f"replace(CAST({name} AS string), ' ', 'T') || 'Z'")
        for name, sql_type in df.dtypes
        if sql_type == "timestamp_ntz"
    }
    formatted_df = df.withColumns(timestamp_exprs) if timestamp_exprs else df
    return formatted_df.write.format("csv").options(
        **_CSV_OPTIONS, maxRecordsPerFile=_CSV_ROWS_PER_FILE
    )


def read_files(
    spark: SparkSession, paths: Sequence[str], file_format: str, schema: str
) -> DataFrame:
    """Read `create_writer` output losslessly, preserving whitespace, line breaks and empty strings."""
    reader = spark.read.format(file_format).schema(schema)
    if file_format == "csv":
        reader = reader.options(
            **_CSV_OPTIONS,
            multiLine=True,
            mode="FAILFAST",
            timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]'Z'",
            # An unquoted empty field is always null. A sentinel that never occurs preserves "" as an empty string.
            nullValue=uuid.uuid4().hex,
        )
    return reader.load(list(map(literal_pattern, paths)))
