"""Pack documents into training sequences with sum-of-squares online bin packing (Csirik et al., JACM 2006).

The packer makes a single pass. It counts its open context windows by fill level and places each document so as to
minimize the sum of squared counts. This keeps gaps of many sizes available, so most documents fill one exactly.
"""

import math
from collections import deque
from collections.abc import Iterator
from itertools import count, groupby
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.llm.documents import select_id_and_text, salt_duplicate_ids
from cohortloom.llm.tokenizing import ENCODING_CHUNK_BYTES, ID_BYTES, load_encoder
from cohortloom.llm.workers import iter_document_chunks, prepare_workers
from cohortloom.runtime.sizes import shuffle_partitions

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCES_SCHEMA = f"sequence_id bigint, ids binary, pieces array<struct<{' bigint, '.join(_PIECE_FIELDS)} bigint>>"
_PIECES_TYPE = pa.list_(pa.struct(dict.fromkeys(_PIECE_FIELDS, pa.int64())))


class Piece(NamedTuple):
    """A slice of token ``ids`` at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


Window = list[Piece]


class SumOfSquaresPacker:
    """Online bin packer that yields windows as they fill and keeps only partially filled ones in memory."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.levels = np.zeros(capacity + 1, np.int64)
        """Number of open windows at each fill level. Empty and full windows are not counted."""
        self._open: list[list[Window]] = [[] for _ in range(capacity)]
        self._n_windows = 0

    def best_level(self, size: int) -> int:
        """Return the fill level where adding ``size`` tokens minimizes the sum of squares. Ties go to the fullest."""
        source_counts = self.levels[: self.capacity - size + 1]
        target_counts = self.levels[size:]
        # Decrementing a count n changes the sum by 1 - 2n, and incrementing it changes the sum by 2n + 1.
        source_delta = np.where(source_counts > 0, 1 - 2 * source_counts, np.inf)
        target_delta = 2 * target_counts + 1
        source_delta[0] = target_delta[-1] = 0
        return self.capacity - size - int((source_delta + target_delta)[::-1].argmin())

    def add(self, document: Piece) -> Iterator[Window]:
        """Pack a document and yield completed windows. An oversized one fills whole windows before its remainder."""
        while len(document.ids):
            piece, document = document.cut(self.capacity)
            level = self.best_level(len(piece.ids))
            if level:
                self.levels[level] -= 1
            else:
                self._n_windows += 1
            # Copy the ids so that a buffered piece does not keep its whole chunk of documents in memory.
            window = [
                *(self._open[level].pop() if level else ()),
                piece._replace(ids=piece.ids.copy()),
            ]
            level += len(piece.ids)
            if level == self.capacity:
                yield window
            else:
                self.levels[level] += 1
                self._open[level].append(window)

    def finish(self, max_padding: float) -> Iterator[Window]:
        """Flush open windows, splitting the emptiest across the largest gaps while the padding ratio is too high."""
        pending = deque(
            (self.capacity - level, open_window)
            for level, windows in enumerate(self._open)
            for open_window in windows
        )
        padding = sum(gap for gap, _ in pending)
        while (
            padding >= self.capacity
            and padding > max_padding * self.capacity * self._n_windows
        ):
            for remainder in pending.popleft()[1]:
                while len(remainder.ids):
                    gap, window = pending.popleft()
                    piece, remainder = remainder.cut(gap)
                    if len(piece.ids) == gap:
                        yield [*window, piece]
                    else:
                        pending.appendleft((gap - len(piece.ids), [*window, piece]))
            padding -= self.capacity
            self._n_windows -= 1
        yield from (window for _, window in pending)


def _to_record_batch(
    windows: list[Window], sequence_ids: Iterator[int]
) -> pa.RecordBatch:
    def iter_piece_metadata(window: Window) -> Iterator[tuple]:
        offset = 0
        for piece in window:
            yield piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset
            offset += len(piece.ids)

    return pa.record_batch(
        {
            "sequence_id": pa.array([next(sequence_ids) for _ in windows], pa.int64()),
            "ids": pa.array(
                [b"".join(piece.ids for piece in window) for window in windows],
                pa.binary(),
            ),
            "pieces": pa.array(
                [list(iter_piece_metadata(window)) for window in windows], _PIECES_TYPE
            ),
        }
    )


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    max_padding: float = 0.01,
    shard_bytes: int = 32 * 1024**2,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and pack the result into sequences of at most ``capacity`` tokens.

    Returns a row per sequence with a unique ``sequence_id``, unpadded ``ids`` (32-bit little-endian) and ``pieces``.

    Documents are hash-partitioned into shards of about ``shard_bytes`` of text, and each shard streams through its own
    packer in hash order. This takes one shuffle, and the result is independent of row order and cluster size. A document
    that fits in a window is split only to reduce a shard's padding ratio to ``max_padding``; pass 1 to disable this.

    A null or empty text produces only ``end_id``. A very long text spans as many windows as needed. Every row is packed,
    including duplicates and rows with a null id, which are salted across shards if there are many. Empty input returns
    no sequences. Other columns are ignored.
    """
    prepare_workers(documents.sparkSession)
    tokenizer_bytes = Path(tokenizer_path).read_bytes()
    total_bytes = (
        select_id_and_text(documents)
        .agg(F.sum(F.octet_length("text") + ID_BYTES))
        .first()[0]
    )
    n_shards = math.ceil((total_bytes or 1) / shard_bytes)

    def pack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(tokenizer_bytes)
        for shard, shard_batches in groupby(
            _split_by_shard(batches), key=lambda batch: batch["shard"][0].as_py()
        ):
            packer, sequence_ids = SumOfSquaresPacker(capacity), count(shard, n_shards)
            for doc_ids, texts in iter_document_chunks(
                shard_batches, ENCODING_CHUNK_BYTES
            ):
                encoded = zip(doc_ids.to_pylist(), encode(texts, end_id).rows())
                full_windows = [
                    window
                    for doc_id, ids in encoded
                    for window in packer.add(Piece(doc_id, len(ids), 0, ids))
                ]
                yield _to_record_batch(full_windows, sequence_ids)
            yield _to_record_batch(list(packer.finish(max_padding)), sequence_ids)

    salted = salt_duplicate_ids(documents)
    row_hash = F.xxhash64("doc_id", "text", "copy")
    n_partitions = min(n_shards, shuffle_partitions(documents.sparkSession))
    sharded = salted.withColumn(
        "shard", F.pmod(row_hash, F.lit(n_shards)).cast("int")
    ).repartitionById(n_partitions, "shard")
    return sharded.sortWithinPartitions("shard", row_hash, "doc_id").mapInArrow(
        pack_shards, _SEQUENCES_SCHEMA
    )


def _split_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, offsets, lengths = np.unique(
            batch["shard"].to_numpy(), return_index=True, return_counts=True
        )
        yield from map(batch.slice, offsets, lengths)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its slice of the sequence's ``ids`` and their CRC-32 checksum."""
    ids = F.substring("ids", F.col("offset") * ID_BYTES + 1, F.col("length") * ID_BYTES)
    pieces = sequences.select("sequence_id", "ids", F.inline("pieces")).withColumn(
        "ids", ids
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )
