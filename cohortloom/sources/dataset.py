"""A directory of Parquet tables containing staged records, a vocabulary and raw lines not yet loaded."""

from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from cohortloom.schemas import (
    EXPORT_LINES,
    STAGING,
    STRENGTH,
    VOCABULARY,
    VOCABULARY_LINES,
    Columns,
    to_ddl,
)

STAGED_TABLES = (
    "patients",
    "encounters",
    "conditions",
    "medications",
    "procedures",
    "observations",
)
VOCABULARY_TABLES = (
    "concept",
    "concept_relationship",
    "concept_ancestor",
    "drug_strength",
)


def _to_raw_vocabulary_schema(columns: Columns) -> Columns:
    """Return a vocabulary table's schema before it is conformed: dates as yyyyMMdd integers, amounts as strings."""
    raw_types = {"date": "int", STRENGTH: "string"}
    return {
        name: raw_types.get(sql_type, sql_type) for name, sql_type in columns.items()
    }


DATASET_COLUMNS = {
    "patients": STAGING["patients"],
    **{
        name: STAGING[name] | {"exported_on": "date"}
        for name in STAGED_TABLES
        if name != "patients"
    },
    **{name: _to_raw_vocabulary_schema(VOCABULARY[name]) for name in VOCABULARY_TABLES},
    "export_lines": EXPORT_LINES,
    "vocab_lines": VOCABULARY_LINES,
}


def stored_name(table: str) -> str:
    """Return the table's on-disk name, which is also used in reports about the dataset."""
    return "patient_procedures" if table == "procedures" else table


class Dataset(Mapping[str, DataFrame]):
    """A mapping from table name to the DataFrame for ``<folder>/<name>.parquet``, which is a file or a directory.

    Tables are opened lazily with their declared schema, so opening one triggers no Spark job.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tables: Iterable[str] = tuple(DATASET_COLUMNS),
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._columns = {name: DATASET_COLUMNS[name] for name in tables}
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            reader = self.spark.read.schema(to_ddl(self._columns[table]))
            self._opened[table] = reader.parquet(
                f"{self.folder}/{stored_name(table)}.parquet"
            )
        return self._opened[table]

    def __iter__(self) -> Iterator[str]:
        return iter(self._columns)

    def __len__(self) -> int:
        return len(self._columns)

    @property
    def staging(self) -> "Dataset":
        """The dataset restricted to the staged patient record tables."""
        return Dataset(self.spark, self.folder, STAGED_TABLES)

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream that picks up new files in its directory."""
        reader = self.spark.readStream.schema(to_ddl(self._columns[table]))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The streaming file source accepts a single file only when the path is a glob pattern.
        return reader.parquet(f"{self.folder}/{{{stored_name(table)}.parquet}}")
