"""SentencePiece BPE encoding and decoding, using a backtracking encoder instead of applying the merges.

A sequence of pieces is the BPE encoding of its text if and only if each adjacent pair is the BPE encoding of its own
text (Berglund and van der Merwe, 2023). This sequence is unique, so the encoder takes the longest matching piece that
is compatible with the previous one, and backtracks if there is none. A position that has failed once can never be a
piece boundary, and tracking these positions in a bitfield keeps the search linear.
"""

import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from cohortloom.errors import PreconditionError
from cohortloom.llm.documents import select_id_and_text
from cohortloom.llm.ragged import Ragged
from cohortloom.llm.tokenizing import ENCODING_CHUNK_BYTES, ID_TYPE, ChunkEncoder
from cohortloom.llm.workers import iter_document_chunks, prepare_workers

_SPACE_MARKER = "\u2581"
_PIECE_TYPE = ModelProto.SentencePiece
_PAIR_CACHE_SIZE = 200_000


def _parse_and_validate_model(content: bytes) -> ModelProto:
    """Parse a serialized model, raising `PreconditionError` if this encoder cannot reproduce its output exactly."""
    model = ModelProto.FromString(content)
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    pieces = {entry.piece for entry in model.pieces if entry.type == _PIECE_TYPE.NORMAL}
    checks = {
        "is not of the merge type": trainer.model_type != TrainerSpec.BPE,
        "has no byte fallback": not trainer.byte_fallback,
        "normalizes text": normalizer.precompiled_charsmap
        or normalizer.remove_extra_whitespaces,
        "does not mark spaces before words": trainer.treat_whitespace_as_suffix
        or not normalizer.escape_whitespaces,
        "has user-defined or unused pieces": {entry.type for entry in model.pieces}
        & {_PIECE_TYPE.USER_DEFINED, _PIECE_TYPE.UNUSED},
        "merges characters that are no pieces": not pieces.issuperset("".join(pieces)),
    }
    if errors := [message for message, failed in checks.items() if failed]:
        raise PreconditionError(f"The SentencePiece model {' and '.join(errors)}.")
    return model


class BacktrackingEncoder:
    """BPE encoder that matches the SentencePiece library's output, without sampling or BOS/EOS tokens."""

    def __init__(self, content: bytes):
        model = _parse_and_validate_model(content)
        self._ids = {
            entry.piece: token_id
            for token_id, entry in enumerate(model.pieces)
            if entry.type == _PIECE_TYPE.NORMAL
        }
        self._scores = {
            entry.piece: entry.score
            for entry in model.pieces
            if entry.type == _PIECE_TYPE.NORMAL
        }
        self._byte_ids = {
            int(entry.piece[1:-1], 16): token_id
            for token_id, entry in enumerate(model.pieces)
            if entry.type == _PIECE_TYPE.BYTE
        }
        self._next_shorter = {
            piece: next(
                (
                    piece[:end]
                    for end in range(len(piece) - 1, 0, -1)
                    if piece[:end] in self._ids
                ),
                "",
            )
            for piece in self._ids
        }
        self._automaton = ahocorasick.Automaton()
        for piece in self._ids:
            self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

        self._first_space = " " if model.normalizer_spec.add_dummy_prefix else ""
        crosses_word_boundary = re.compile(
            f"[^{_SPACE_MARKER}][{_SPACE_MARKER}\n]"
        ).search
        self._encode_chunk = ChunkEncoder(
            lambda words: Ragged.from_lists(list(map(self._encode, words)), ID_TYPE),
            by_word=not any(map(crosses_word_boundary, self._ids)),
        )

    def __call__(self, texts: pa.LargeStringArray) -> Ragged:
        dummy_prefix, empty_string = pa.array([self._first_space, ""], texts.type)
        prefixed = pc.binary_join_element_wise(dummy_prefix, texts, empty_string)
        return self._encode_chunk(
            pc.if_else(pc.equal(texts, empty_string), texts, prefixed)
        )

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check whether BPE on two pieces' combined text (highest score first, leftmost on ties) reproduces them."""
        symbols, scores = list(left + right), self._scores
        no_merge = float("-inf")
        pair_scores = [
            scores.get(first + second, no_merge)
            for first, second in zip(symbols, symbols[1:])
        ]
        while pair_scores and (best_score := max(pair_scores)) != no_merge:
            index = pair_scores.index(best_score)
            symbols[index] += symbols.pop(index + 1)
            del pair_scores[index]
            if index:
                pair_scores[index - 1] = scores.get(
                    symbols[index - 1] + symbols[index], no_merge
                )
            if index < len(pair_scores):
                pair_scores[index] = scores.get(
                    symbols[index] + symbols[index + 1], no_merge
                )
        return symbols == ([left, right] if left else [right])

    def _segment(self, text: str) -> list[str]:
        # Out-of-vocabulary characters default to themselves. Matches are ordered by end, so the longest is written last.
        longest_matches = list(text)
        for last_index, piece in self._automaton.iter(text):
            longest_matches[last_index + 1 - len(piece)] = piece
        failed_positions = bytearray(len(text) // 8 + 1)
        stack = [""]
        position = 0
        piece = longest_matches[0]
        while True:
            end = position + len(piece)
            if not piece:
                failed_positions[position >> 3] |= 1 << (position & 7)
                piece = stack.pop()
                position -= len(piece)
            elif failed_positions[end >> 3] >> (end & 7) & 1 or not self._compatible(
                stack[-1], piece
            ):
                piece = self._next_shorter.get(piece, "")
            elif end == len(text):
                return [*stack[1:], piece]
            else:
                stack.append(piece)
                position, piece = end, longest_matches[end]

    def _encode(self, text: str) -> list[int]:
        ids = []
        for piece in self._segment(text.replace(" ", _SPACE_MARKER)) if text else ():
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids.extend(self._byte_ids[byte] for byte in piece.encode())
        return ids


@lru_cache(maxsize=1)
def _load_encoder(content: bytes) -> BacktrackingEncoder:
    return BacktrackingEncoder(content)


@lru_cache(maxsize=1)
def _load_decoder(content: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=content)


def _decode(content: bytes, ids: pa.ListArray) -> pa.StringArray:
    decode = _load_decoder(content).decode
    texts = [
        decode(row.values.drop_null().to_numpy().tolist()) if row.is_valid else None
        for row in ids
    ]
    return pa.array(texts, pa.string())


def encode_pieces(
    documents: DataFrame, model_path: str, round_trip: bool = False
) -> DataFrame:
    """Tokenize each row's full text, returning ``doc_id``, ``ids`` and, if ``round_trip`` is set, the ``decoded`` text.

    Runs without a shuffle. A null or empty text has no tokens. Encoding takes linear time, even for very long texts
    without spaces. Merges with equal scores apply leftmost first. Null document ids and duplicate rows pass through,
    empty input returns no rows, and other columns are ignored.
    """
    prepare_workers(documents.sparkSession)
    content = Path(model_path).read_bytes()
    _parse_and_validate_model(content)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in iter_document_chunks(batches, ENCODING_CHUNK_BYTES):
            values, offsets = _load_encoder(content)(texts)
            ids = pa.ListArray.from_arrays(offsets, values.view("i4"))
            decoded = {"decoded": _decode(content, ids)} if round_trip else {}
            yield pa.record_batch({"doc_id": doc_ids, "ids": ids, **decoded})

    schema = "doc_id bigint, ids array<int>" + (
        ", decoded string" if round_trip else ""
    )
    return select_id_and_text(documents).mapInArrow(encode, schema)


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode ``ids``, returning ``doc_id`` and ``text``. Null token ids are skipped, and a null array decodes to null."""
    prepare_workers(encoded.sparkSession)
    content = Path(model_path).read_bytes()

    def decode(ids: pa.Array) -> pa.Array:
        return _decode(content, ids)

    return encoded.select("doc_id", F.arrow_udf(decode, "string")("ids").alias("text"))
