"""Store a corpus as a single stream of token ids, compressed in patched frame-of-reference blocks.

A token folder contains two tables. Both are written by Spark, so a lost executor leaves no partial files.

    segments    A few megabytes of whole documents per row: document ids, lengths, and tokens encoded with
                `block_codec`. Parquet is only a container and adds no compression. Each row also stores its min and
                max document id, so readers can use column statistics to skip files and row groups.
    shards      The stream offset of each document range. Written last, it marks the folder as complete.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortloom.llm import block_codec
from cohortloom.llm.documents import salt_duplicate_ids
from cohortloom.llm.ragged import Ragged, lengths_to_offsets
from cohortloom.llm.tokenizing import ENCODING_CHUNK_BYTES, load_encoder
from cohortloom.llm.workers import iter_document_chunks, prepare_workers
from cohortloom.operators.joins import skew_safe_join
from cohortloom.operators.ranking import earlier

_SEGMENTS_SCHEMA = (
    "shard int, shard_offset bigint, n_ids bigint, least_doc_id bigint, greatest_doc_id bigint, "
    "doc_ids array<bigint>, lengths array<bigint>, blocks binary"
)
_SHARDS_SCHEMA = "shard int, shard_start bigint, n_ids bigint"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"

# Keep row groups small: Spark reads thousands of rows per batch, but never more than one row group.
_SEGMENT_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 1024**2),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    percentile: float = 0.9,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids to a new ``folder`` in ``doc_id`` order.

    Each block's bit width fits the fraction ``percentile`` of its ids. Texts are shuffled once, into one shard per
    shuffle partition, and tokenized in a streaming pass.

    A null or empty text produces only the end id. A very long text is stored unsplit in its own segment. All rows are
    kept, and a heavily duplicated row spans several shards. Null document ids sort first, and ties are broken by a
    hash of the text. Empty input produces a folder with no documents. Other columns are ignored.
    """
    if not 0 < percentile <= 1:
        raise ValueError("percentile must be above 0 and at most 1")
    spark = documents.sparkSession
    prepare_workers(spark)
    definition = Path(tokenizer_path).read_bytes()

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard_offset = load_encoder(definition), 0
        for doc_ids, texts in iter_document_chunks(batches, ENCODING_CHUNK_BYTES):
            token_ids = encode(texts, end_id)
            yield pa.record_batch(
                {
                    "shard": pa.array([TaskContext.get().partitionId()], pa.int32()),
                    "shard_offset": [shard_offset],
                    "n_ids": [len(token_ids.values)],
                    "least_doc_id": pa.repeat(pc.min(doc_ids), 1),
                    "greatest_doc_id": pa.repeat(pc.max(doc_ids), 1),
                    "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
                    "lengths": [token_ids.lengths],
                    "blocks": [block_codec.encode(token_ids.values, percentile)],
                }
            )
            shard_offset += len(token_ids.values)

    sort_keys = ("doc_id", F.xxhash64("text"), "copy")
    sorted_df = (
        salt_duplicate_ids(documents)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    sorted_df.mapInArrow(encode_shard, _SEGMENTS_SCHEMA).write.options(
        **_SEGMENT_OPTIONS
    ).parquet(f"{folder}/segments")

    shard_sizes = (
        _read_segments(spark, folder)
        .groupBy("shard")
        .agg(F.sum("n_ids").alias("n_ids"))
    )
    shard_start = F.zeroifnull(F.sum("n_ids").over(earlier(Window.orderBy("shard"))))
    shard_sizes.select(
        "shard", shard_start.alias("shard_start"), "n_ids"
    ).write.parquet(f"{folder}/shards")


def _read_segments(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_SEGMENTS_SCHEMA).parquet(f"{folder}/segments")


def _read_shards(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_SHARDS_SCHEMA).parquet(f"{folder}/shards")


def _decode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode each segment's documents from index ``first`` (inclusive) to ``last`` (exclusive)."""
    for batch in batches:
        for segment in batch.to_struct_array():
            first = segment["first"].as_py()
            last = segment["last"].as_py()
            offsets = lengths_to_offsets(segment["lengths"].values.to_numpy())[
                first : last + 1
            ]
            token_ids = block_codec.decode(
                memoryview(segment["blocks"].as_buffer()), offsets[0], offsets[-1]
            )
            yield pa.record_batch(
                {
                    "doc_id": segment["doc_ids"].values[first:last],
                    "start": segment["start"].as_py() + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": Ragged(token_ids, offsets - offsets[0]).to_binary(),
                }
            )


def read_token_files(
    spark: SparkSession, folder: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``ids`` (32-bit little-endian).

    ``between`` is an inclusive ``doc_id`` range. Only the row groups containing those documents are read, and only
    their blocks are decoded. Segments without min/max bounds are always scanned.
    """
    prepare_workers(spark)
    segments = _read_segments(spark, folder)
    first = F.lit(0)
    last = F.size("doc_ids")
    if between:
        overlaps = (F.col("greatest_doc_id") >= between[0]) & (
            F.col("least_doc_id") <= between[1]
        )
        segments = segments.filter(overlaps | F.col("least_doc_id").isNull())
        first = F.size(
            F.filter("doc_ids", lambda doc_id: doc_id.isNull() | (doc_id < between[0]))
        )
        last -= F.size(F.filter("doc_ids", lambda doc_id: doc_id > between[1]))
    matching_segments = segments.withColumns({"first": first, "last": last}).filter(
        "first < last"
    )
    with_offsets = skew_safe_join(
        matching_segments, _read_shards(spark, folder).drop("n_ids"), "shard"
    )
    with_offsets = with_offsets.withColumn(
        "start", F.col("shard_start") + F.col("shard_offset")
    )
    return with_offsets.mapInArrow(_decode_segments, _DOCUMENTS_SCHEMA)
