"""Publish staging tables as an export that any export loader, including this library's, can read."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.errors import PreconditionError
from cohortloom.schemas import PROVENANCE, export_header
from cohortloom.sources.store import TableStore

_PUBLISHED_MARKER = "published_export"


def is_published(spark: SparkSession, folder: str) -> bool:
    """Return whether `publish_export` wrote the folder. Also completes a publish interrupted in its final step."""
    return _PUBLISHED_MARKER in TableStore(spark, folder).marks


def to_export_table(table: str, df: DataFrame) -> DataFrame:
    """Format staged rows for export: use header names, truncate timestamps to seconds and drop lineage columns."""
    types = {name: sql_type for name, sql_type in df.dtypes if name not in PROVENANCE}

    def format_column(name: str) -> Column:
        text = F.col(f"`{name}`").cast("string")
        if types[name] == "timestamp_ntz":
            text = F.concat(
                F.substring(text, 1, 10),
                F.lit("T"),
                F.substring(text, 12, 8),
                F.lit("Z"),
            )
        # A null in a single-column table would produce a blank line, which is not read as a record.
        return text if len(types) > 1 else F.coalesce(text, F.lit(""))

    return df.select(
        *(format_column(name).alias(export_header(table, name)) for name in types)
    )


def publish_export(staging: Mapping[str, DataFrame], store: TableStore) -> None:
    """Replace all files in the folder of ``export`` with the tables, each in parts under a name like ``patients.csv/``.

    Every part has the header, and an empty table has one part. Loading the folder gives the same rows again, except
    that empty text becomes null and times lose their fractions of a second.
    """
    if store and _PUBLISHED_MARKER not in store.marks:
        raise PreconditionError(
            f"{store.folder} holds other tables; an export needs a folder of its own."
        )
    with store.transaction() as txn:
        txn.drop(*store)
        txn.marks[_PUBLISHED_MARKER] = True
        txn.append_all(
            {
                f"{table}.csv": to_export_table(table, df)
                for table, df in staging.items()
            },
            "csv",
        )
