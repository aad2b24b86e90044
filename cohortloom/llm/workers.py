"""Run vectorized Python functions over a text column in chunks of bounded byte size."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cohortloom.runtime.filesystem import publish_bytes, qualify_path
from cohortloom.runtime.scratch import get_application_folder

CHUNK_BYTES = 256 * 1024
CHUNK_ROWS = 4096

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Slightly under 4 MB, because a batch includes the row that exceeds the limit, and buffers grow by doubling.
_BATCH_BYTES = "4000k"
_LIBRARY_DIR = Path(__file__).resolve().parents[1]
_shipped_to: set[str] = set()


def _ship_library(spark: SparkSession) -> None:
    """Make this library importable on executors, whether or not it is installed there.

    If the library was loaded from an archive, it has already been distributed with ``--py-files``.
    """
    sc = spark.sparkContext
    if sc.applicationId in _shipped_to or not _LIBRARY_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in _LIBRARY_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_LIBRARY_DIR.parent).as_posix(), module.read_bytes()
            )
    path = f"{get_application_folder(spark)}/{_LIBRARY_DIR.name}-{uuid.uuid4().hex}.zip"
    publish_bytes(spark, path, zip_buffer.getvalue())
    sc.addPyFile(qualify_path(spark, path))
    _shipped_to.add(sc.applicationId)


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to executors and set a small Arrow batch size, unless one is already configured.

    Each batch is held off-heap in the JVM and again in the Python worker. Spark's 64 MB default suits short rows.
    """
    _ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def _iter_text_chunks(
    column: pa.Array, max_bytes: int
) -> Iterator[tuple[slice, pa.LargeStringArray]]:
    """Yield chunks of whole texts up to ``max_bytes``, with nulls as empty strings. A longer text is its own chunk."""
    end_offsets = np.cumsum(
        pc.binary_length(column).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(column):
        stop = int(
            np.searchsorted(
                end_offsets,
                (end_offsets[start - 1] if start else 0) + max_bytes,
                side="right",
            )
        )
        row_slice = slice(start, min(max(stop, start + 1), start + CHUNK_ROWS))
        # Copy the slice, because some Arrow string functions misread arrays with a non-zero buffer offset.
        yield row_slice, pa.concat_arrays([column[row_slice]]).fill_null("").cast(
            pa.large_string()
        )
        start = row_slice.stop
    # Workers are reused across tasks, and Arrow would otherwise retain its peak memory allocation.
    pa.default_memory_pool().release_unused()


def iter_document_chunks(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = CHUNK_BYTES,
    beside: str = "doc_id",
) -> Iterator[tuple[pa.Array, pa.LargeStringArray]]:
    """Yield the column named by ``beside`` and the ``text`` column, in order and in chunks of bounded size."""
    for batch in batches:
        for row_slice, texts in _iter_text_chunks(batch["text"], max_bytes):
            yield batch[beside][row_slice], texts


def make_batched_text_udf(
    spark: SparkSession,
    function: Callable[[pa.LargeStringArray], pa.Array],
    return_type: str,
    max_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``function`` to chunks of whole texts. It must return one value per text."""
    prepare_workers(spark)

    def apply_in_chunks(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts) for _, texts in _iter_text_chunks(column, max_bytes)]
        )

    return F.arrow_udf(apply_in_chunks, return_type)
