"""Scratch space for intermediate results, kept on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cohortloom.errors import PreconditionError
from cohortloom.runtime.filesystem import create_temp_folder, temporary_folder
from cohortloom.runtime.sizes import is_tiny

# String ids make up most of a model's size. Snappy only compresses repeated sequences, so it cannot shrink random ids.
COMPACT_CODEC = "zstd"

_application_folders: dict[tuple[str, str], str] = {}
_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise PreconditionError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return tempfile.gettempdir()


def get_application_folder(spark: SparkSession) -> str:
    """Return this application's dedicated folder on shared storage, which is deleted when the application exits."""
    app_id = spark.sparkContext.applicationId
    parent = get_checkpoint_folder(spark)
    if (app_id, parent) not in _application_folders:
        _application_folders[app_id, parent] = create_temp_folder(
            spark, parent, f"cohortloom-{app_id}"
        )
    return _application_folders[app_id, parent]


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path on shared storage, scoped to the current `scratch_step` or else to the application."""
    return f"{_step_folder.get() or get_application_folder(spark)}/{uuid.uuid4().hex}"


@contextmanager
def scratch_step(spark: SparkSession) -> Iterator[None]:
    """Delete the ``with`` block's scratch data on exit. Results must be written elsewhere before the block ends."""
    with temporary_folder(spark, get_application_folder(spark)) as folder:
        token = _step_folder.set(folder)
        try:
            yield
        finally:
            _step_folder.reset(token)


def materialize(
    rows: DataFrame, *partition_by: str, rows_per_file: int = 0, compact: bool = False
) -> DataFrame:
    """Write ``rows`` to scratch space as Parquet and read them back, with at most ``rows_per_file`` per file if set.

    This truncates the lineage and gives later joins the actual size instead of an estimate. ``compact`` trades
    slightly slower writes for smaller files.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    writer = rows.write.option("maxRecordsPerFile", rows_per_file)
    writer.parquet(
        path,
        partitionBy=list(partition_by) or None,
        compression=COMPACT_CODEC if compact else None,
    )
    return spark.read.schema(rows.schema).parquet(path)


def materialize_unless_tiny(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for reuse unless the inputs are small enough to recompute. They must be deterministic."""
    return rows if is_tiny(rows) else materialize(rows)
