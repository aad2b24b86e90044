"""Distinguish new export files from redelivered ones.

File names and batch ids are not enough, since every export has a ``patients.csv`` and every flat directory is batch 0.
Jobs therefore keep a manifest with each file's line count and checksum.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.operators.joins import skew_safe_join
from cohortloom.runtime.scratch import materialize
from cohortloom.sources.export_files import FILE_KEY

FILE_FINGERPRINT = ("file_name", "n_lines", "checksum")
_DELIVERY_KEY = ["delivered_batch", *FILE_FINGERPRINT]


def build_manifest(lines: DataFrame) -> DataFrame:
    """Return one row per file with its `FILE_FINGERPRINT`, assigned ``batch_id`` and original ``delivered_batch``."""
    delivered_batch = F.col(
        "delivered_batch" if "delivered_batch" in lines.columns else "batch_id"
    )
    return lines.groupBy(*FILE_KEY, delivered_batch.alias("delivered_batch")).agg(
        F.count("*").alias("n_lines"),
        F.bit_xor(F.xxhash64("line_no", "line_text")).alias("checksum"),
    )


def _merge_manifest_parts(manifest: DataFrame) -> DataFrame:
    """Merge partial manifest entries into one per file, since a stream may ingest a file in parts."""
    grouped = manifest.groupBy(*FILE_KEY, "delivered_batch")
    return grouped.agg(
        F.sum("n_lines").alias("n_lines"), F.bit_xor("checksum").alias("checksum")
    )


def _find_unprocessed_files(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    return materialize(
        build_manifest(lines)
        .join(_merge_manifest_parts(manifest), _DELIVERY_KEY, "left_anti")
        .select(*FILE_KEY)
    )


def drop_processed_files(lines: DataFrame, manifest: DataFrame | None) -> DataFrame:
    """Drop the lines of files already processed in the same batch and with the same content."""
    return (
        lines
        if manifest is None
        else skew_safe_join(
            lines, _find_unprocessed_files(lines, manifest), FILE_KEY, "left_semi"
        )
    )


def get_new_deliveries(lines: DataFrame, manifest: DataFrame | None) -> DataFrame:
    """Like `drop_processed_files`, but for complete files.

    If a new file has the batch id and name of a processed one, all new files are renumbered as later batches.
    """
    if manifest is None:
        return lines
    new_files = _find_unprocessed_files(lines, manifest)
    lines = skew_safe_join(lines, new_files, FILE_KEY, "left_semi")
    if new_files.join(manifest, list(FILE_KEY), "left_semi").isEmpty():
        return lines
    batch_offset = (
        manifest.agg(F.max("batch_id")).first()[0]
        + 1
        - new_files.agg(F.min("batch_id")).first()[0]
    )
    return lines.withColumns(
        {
            "delivered_batch": F.col("batch_id"),
            "batch_id": F.col("batch_id") + batch_offset,
        }
    )


def flag_new_files(lines: DataFrame, manifest: DataFrame | None) -> DataFrame:
    """Build a manifest for ``lines``, with ``is_new`` flagging files whose fingerprint was not seen before in any batch."""
    is_first = F.col("batch_id") == F.min("batch_id").over(
        Window.partitionBy(*FILE_FINGERPRINT)
    )
    incoming_files = build_manifest(lines).withColumn("is_new", is_first)
    if manifest is not None:
        known_files = (
            _merge_manifest_parts(manifest)
            .selectExpr(*FILE_FINGERPRINT, "true AS known")
            .distinct()
        )
        incoming_files = incoming_files.join(
            known_files, list(FILE_FINGERPRINT), "left"
        ).withColumn("is_new", F.expr("is_new AND known IS NULL"))
    return materialize(incoming_files.drop("known"))
