"""Test helpers for building small input datasets and comparing results."""

import io
import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cohortloom.sources.dataset import DATASET_COLUMNS, stored_name
from cohortloom.sources.store import TableStore
from cohortloom.specifications import build_specification_query

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}
_DEFAULTS = {
    "exported_on": "2020-12-01",
    "valid_start_date": 19700101,
    "valid_end_date": 20991231,
}


def make_arrow_table(table_name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with a dataset table's schema from partial rows, with dates and amounts as strings."""
    columns = DATASET_COLUMNS[table_name]
    assert all(
        row.keys() <= columns.keys() for row in rows
    ), f"unknown column in {table_name}"
    return pa.table(
        {
            name: pa.array([row.get(name, _DEFAULTS.get(name)) for row in rows]).cast(
                _ARROW_TYPES[sql_type]
            )
            for name, sql_type in columns.items()
        }
    )


def append_table_file(
    data_dir: Path, table_name: str, rows: Sequence[Mapping] | pa.Table
) -> None:
    """Append a Parquet part file to a dataset table."""
    table_dir = data_dir / f"{stored_name(table_name)}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = (
        rows if isinstance(rows, pa.Table) else make_arrow_table(table_name, rows)
    )
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def write_dataset(data_dir: Path, **tables: Sequence[Mapping] | pa.Table) -> str:
    """Write a dataset directory and return its path. Omitted tables are written empty."""
    for table_name in DATASET_COLUMNS:
        append_table_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def run_reference_sql(data_dir: str | Path, query_name: str) -> pa.Table:
    """Run the named reference SQL query on a dataset with DuckDB."""
    with duckdb.connect() as connection:
        for table_name in map(stored_name, DATASET_COLUMNS):
            path = Path(data_dir) / f"{table_name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        return connection.sql(build_specification_query(query_name)).to_arrow_table()


def _row_sort_key(row: Sequence) -> list:
    """Return a sort key that compares non-float values first, so rounding errors do not misalign rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return [exact_values, [value for value in row if isinstance(value, float)]]


def to_sorted_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as tuples in a deterministic order."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return sorted(
        zip(
            *(
                arrow_table[name].to_pylist()
                for name in columns or arrow_table.column_names
            )
        ),
        key=_row_sort_key,
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows = to_sorted_rows(actual)
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    for row, expected_row in zip(actual_rows, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected
    ), f"{len(actual_rows)} rows instead of {len(expected)}"


def assert_consecutive(numbers: Iterable[int]) -> None:
    numbers = sorted(numbers)
    assert numbers == list(range(1, len(numbers) + 1))


def assert_matches_sql(
    df: DataFrame, data_dir: str | Path, query_name: str, id_column: str | None = None
) -> None:
    """Assert that ``df`` matches the reference query, excluding ``id_column``, which must run from 1 to N."""
    actual = df.toArrow()
    expected = run_reference_sql(data_dir, query_name)
    if id_column:
        assert_consecutive(actual[id_column].to_pylist())
        actual = actual.drop_columns(id_column)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(actual, to_sorted_rows(expected))


@contextmanager
def spark_settings(spark: SparkSession, settings: Mapping[str, str]):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def collect_row_metrics(df: DataFrame) -> Counter:
    """Execute ``df`` and return the number of rows scanned (``read``) and written to shuffles (``shuffled``)."""
    df.collect()
    metrics = Counter()
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            metrics["shuffled"] += node.longMetric("shuffleRecordsWritten").value()
        elif node.nodeName().startswith("Scan"):
            metrics["read"] += node.longMetric("numOutputRows").value()
        elif node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += map(node.children().apply, range(node.children().size()))
    return metrics


def read_csv_texts(store: TableStore, table_name: str) -> list[str]:
    """Return the contents of each file in a stored CSV table."""
    return [
        path.read_text()
        for table_dir in store.paths(table_name)
        for path in Path(table_dir).glob("*.csv")
    ]


def write_files(
    output_dir: Path, lines: Iterable[Mapping], line_terminator: str = "\n"
) -> str:
    """Write export or vocabulary lines to files, with one subdirectory per batch."""
    lines_by_path = defaultdict(list)
    for line in sorted(lines, key=lambda line: line["line_no"]):
        batch_dir = f"batch_{line['batch_id']}" if "batch_id" in line else ""
        lines_by_path[output_dir / batch_dir / line["file_name"]].append(
            line["line_text"] + line_terminator
        )
    for path, file_lines in lines_by_path.items():
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(file_lines).encode())
    return str(output_dir)


def read_table(data_dir: str | Path, table_name: str) -> pa.Table:
    return pq.read_table(Path(data_dir) / f"{stored_name(table_name)}.parquet")
