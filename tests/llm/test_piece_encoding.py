"""Test the backtracking encoder against the SentencePiece library."""

import random
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from cohortloom import PreconditionError
from cohortloom.llm import queries
from cohortloom.llm.piece_encoding import (
    BacktrackingEncoder,
    decode_pieces,
    encode_pieces,
)
from cohortloom.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import documents, odd_rows
from tests.support import assert_rows_equal, get_physical_plan, to_sorted_rows


@pytest.fixture(scope="module")
def model_path():
    return resolve_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


def test_matches_sentencepiece_on_vocabulary_random_sequences_and_tied_merges(
    model_path, library
):
    rng = random.Random(1)
    pieces = [
        library.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(len(library))
    ]
    texts = [
        *pieces,
        *("".join(rng.choices(pieces, k=6)) for _ in range(4000)),
        *(
            "".join(rng.choices("  \n\r▁aeinst=-.😀\U00010348", k=rng.randrange(30)))
            for _ in range(4000)
        ),
        *(
            character * length + suffix
            for character in " a="
            for length in range(70)
            for suffix in ("", "x")
        ),
        "ab" * 50_000,
    ]
    encoded = BacktrackingEncoder(Path(model_path).read_bytes())(
        pa.array(texts, pa.large_string())
    )
    assert [row.tolist() for row in encoded.rows()] == library.encode(texts)


def test_round_trips_edge_case_rows(spark, model_path, library):
    encoded_df = encode_pieces(
        documents(spark, odd_rows()), model_path, round_trip=True
    )
    expected = [(doc_id, library.encode(text or "")) for doc_id, text in odd_rows()]
    assert_rows_equal(
        encoded_df, [(doc_id, ids, library.decode(ids)) for doc_id, ids in expected]
    )
    assert "Exchange" not in get_physical_plan(encoded_df)
    assert encode_pieces(documents(spark, []), model_path).isEmpty()


def test_decodes_externally_generated_ids(spark, model_path, library):
    rows = [(1, [1, 415, 0, 200, 2]), (2, []), (3, None), (4, [None, 415])]
    decoded_df = decode_pieces(
        spark.createDataFrame(rows, "doc_id bigint, ids array<int>"), model_path
    )
    assert_rows_equal(
        decoded_df,
        [
            (1, library.decode(rows[0][1])),
            (2, ""),
            (3, None),
            (4, library.decode([415])),
        ],
    )


def test_sample_data_digests_match_sentencepiece(spark, data_root, library):
    def compute_digests(text):
        ids = library.encode(text)
        return len(ids), *(
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), library.decode(ids))
        )

    rows = to_sorted_rows(
        pq.read_table(data_root / "sf0.01" / "documents.parquet"), "doc_id", "text"
    )
    expected = [(doc_id, *compute_digests(text)) for doc_id, text in rows]
    assert_rows_equal(
        queries.piece_round_trips(spark, str(data_root / "sf0.01")), expected
    )


def test_rejects_non_bpe_model(model_path):
    model = ModelProto.FromString(Path(model_path).read_bytes())
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    with pytest.raises(PreconditionError, match="not of the merge type"):
        BacktrackingEncoder(model.SerializeToString())
