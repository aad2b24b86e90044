"""Read folders of text files as numbered lines, the input format of the loaders."""

from collections.abc import Mapping, Sequence
from os import PathLike

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortloom.operators.frames import conform_to_schema, create_empty_df
from cohortloom.operators.joins import skew_safe_join
from cohortloom.operators.ranking import cumulative_window
from cohortloom.runtime.filesystem import literal_pattern
from cohortloom.runtime.scratch import materialize
from cohortloom.schemas import EXPORT_LINES, VOCABULARY_LINES
from cohortloom.sources import inventory
from cohortloom.sources.export_files import FILE_KEY
from cohortloom.sources.inventory import ExportFolders, DiscoveredFile
from cohortloom.sources.publishing import is_published
from cohortloom.sources.quoting import join_quoted_lines

_LINES_PER_SCRATCH_FILE = 200_000


def read_numbered_lines(
    spark: SparkSession, files: Sequence[DiscoveredFile], line_sep: str | None = None
) -> DataFrame:
    """Read the non-skipped ``files`` as rows of ``batch_id``, ``file_name``, ``line_no`` and ``line_text``.

    Large files are read in parallel splits, with line numbers offset by the line counts of preceding splits. A gzip
    file is not splittable, so its task only decompresses it into many scratch files to parallelize downstream work.
    """
    if not (paths := [literal_pattern(file.path) for file in files if not file.reason]):
        return create_empty_df(spark, EXPORT_LINES)
    lines = materialize(
        spark.read.text(list(dict.fromkeys(paths)), lineSep=line_sep).selectExpr(
            "_metadata.file_path",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS position",
            "value AS line_text",
        ),
        rows_per_file=_LINES_PER_SCRATCH_FILE,
    )
    split_stats = lines.groupBy("file_path", "split").agg(
        F.count("*").alias("n"), F.max("position").alias("last")
    )
    cumulative_count = F.sum("n").over(
        cumulative_window(Window.partitionBy("file_path").orderBy("split"))
    )
    path = F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B")))
    offsets = split_stats.select(
        "file_path",
        "split",
        (cumulative_count - F.col("last")).alias("shift"),
        path.alias("path"),
    )
    file_name = F.coalesce(
        "file_name", F.raise_error(F.concat(F.lit("Read but never listed: "), "path"))
    )
    split_metadata = offsets.join(
        inventory.files_to_dataframe(spark, files), "path", "left"
    ).withColumn("file_name", file_name)
    joined_df = skew_safe_join(
        lines,
        materialize(split_metadata.select("file_path", "split", "shift", *FILE_KEY)),
        ["file_path", "split"],
    )
    return conform_to_schema(
        joined_df, EXPORT_LINES, line_no=F.expr("position + shift")
    )


class Export:
    """The ``files`` and ``records`` of one or more export folders. A single folder path keeps its own batch IDs.

    With ``multiline``, quoted fields may contain line breaks. It is on by default only for exports this library wrote.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str | PathLike | ExportFolders,
        multiline: bool | None = None,
    ):
        is_single_folder = isinstance(source, str | PathLike)
        folders = (
            [source]
            if is_single_folder
            else source.values() if isinstance(source, Mapping) else source
        )
        published_flags = [is_published(spark, folder) for folder in folders]
        self.files = (
            inventory.list_export(spark, str(source))
            if is_single_folder
            else inventory.list_exports(spark, source)
        )
        if any(published_flags) if multiline is None else multiline:
            self.records = materialize(
                join_quoted_lines(
                    read_numbered_lines(spark, self.files, "\n"), FILE_KEY
                )
            )
        else:
            self.records = read_numbered_lines(spark, self.files).withColumn(
                "n_lines", F.lit(1)
            )


def read_export_folder(
    spark: SparkSession, folder: str, multiline: bool | None = None
) -> DataFrame:
    """Read the files found by `inventory.list_export` as lines, or as whole records with ``multiline``."""
    return Export(spark, folder, multiline).records.select(*EXPORT_LINES)


def read_exports(
    spark: SparkSession, folders: ExportFolders, multiline: bool | None = None
) -> DataFrame:
    """Read several folders of any name like `read_export_folder`, numbering their batches in order from 1."""
    return Export(spark, folders, multiline).records.select(*EXPORT_LINES)


def read_vocabulary_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of the plain and compressed files of one vocabulary release."""
    return read_numbered_lines(spark, inventory.list_release(spark, folder)).select(
        *VOCABULARY_LINES
    )
