"""Test encoding, token files, length histograms and packing against the tokenizers library run on full texts."""

import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, normalizers, pre_tokenizers

from cohortloom.llm import block_codec, queries
from cohortloom.llm.length_histogram import (
    evaluate_context_limits,
    compute_length_histogram,
    compute_length_quantiles,
)
from cohortloom.llm.packing import (
    Piece,
    SumOfSquaresPacker,
    pack_documents,
    explode_pieces,
)
from cohortloom.llm.ragged import Ragged
from cohortloom.llm.token_files import read_token_files, write_token_files
from cohortloom.llm.tokenizing import ChunkEncoder, load_encoder, resolve_tokenizer_path
from cohortloom.llm.word_memory import WordCache
from tests.llm.corpus import documents, odd_rows, prose
from tests.support import (
    assert_rows_equal,
    to_sorted_rows,
    spark_settings,
    collect_row_metrics,
)

BYTES = queries.BYTE_TOKENIZER
WORDS = queries.WORD_TOKENIZER
hypothesis_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@cache
def ids_of(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


def ids_to_bytes(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def load_sample_rows(data_root) -> list[tuple]:
    return sorted(
        to_sorted_rows(
            pq.read_table(data_root / "sf0.01" / "documents.parquet"), "doc_id", "text"
        )
    )


@pytest.mark.parametrize("name", [BYTES, WORDS])
@hypothesis_settings
@given(
    texts=st.lists(
        st.text(" \n\t\r\x1c\x85\xa0\u2003\u3000\u0301\uffffaZs'7.,é語", max_size=14),
        min_size=1,
    )
)
def test_per_word_encoding_matches_reference(name, texts):
    encoded = load_encoder(Path(resolve_tokenizer_path(name)).read_bytes())(
        pa.array(texts, pa.large_string())
    )
    assert [row.tolist() for row in encoded.rows()] == [
        ids_of(name, text) for text in texts
    ]


def test_falls_back_to_full_text_encoding_when_tokenizer_requires_it():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTES))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoded = load_encoder(tokenizer.to_str().encode())(
        pa.array([prose(1)], pa.large_string())
    )
    assert encoded.values.tolist() == tokenizer.encode(prose(1)).ids


def test_word_is_encoded_once_regardless_of_trailing_punctuation():
    requested_words = []

    def encode(words):
        requested_words.extend(words)
        return Ragged.from_lists([ids_of(BYTES, word) for word in words], "<u4")

    text = "The end, the end. The end 3.5"
    encoded = ChunkEncoder(encode, by_word=True, stops=".,")(
        pa.array([text], pa.large_string())
    )
    assert encoded.values.tolist() == ids_of(BYTES, text)
    assert requested_words == ["The", " end", ",", " the", ".", " The", " 3.5"]


@pytest.mark.parametrize("joined_by", ["added token", "pattern"])
def test_punctuation_is_not_split_from_word_when_a_token_can_span_both(joined_by):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORDS))
    if joined_by == "added token":
        tokenizer.add_tokens(["e.g."])
    else:
        tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    text = "Some words, e.g. these, end here."
    encoded = load_encoder(tokenizer.to_str().encode())(
        pa.array([text], pa.large_string())
    )
    assert encoded.values.tolist() == tokenizer.encode(text).ids != ids_of(WORDS, text)


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_mixed_script_encoding_matches_reference(name):
    rng = random.Random(0)
    characters = [*map(chr, range(0x600)), *" " * 400, *"etaoinETAOIN" * 50]
    texts = ["".join(rng.choices(characters, k=500)) for _ in range(200)]
    encoded = load_encoder(Path(resolve_tokenizer_path(name)).read_bytes())(
        pa.array(texts, pa.large_string())
    )
    assert [row.tolist() for row in encoded.rows()] == [
        ids_of(name, text) for text in texts
    ]


@pytest.mark.parametrize("rule", ["added word", "replaced word", "split at capitals"])
def test_tokenizer_rules_apply_within_words(rule):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTES))
    if rule == "added word":
        tokenizer.add_special_tokens(["olou"])
    elif rule == "replaced word":
        tokenizer.normalizer = normalizers.Replace("colour", "color")
    else:
        camel_case_splitter = pre_tokenizers.Split(
            Regex(r"(?<=\p{Ll})\p{Lu}"), "merged_with_next"
        )
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [camel_case_splitter, tokenizer.pre_tokenizer]
        )
    text = "The colour of an iPhone"
    encoded = load_encoder(tokenizer.to_str().encode())(
        pa.array([text], pa.large_string())
    )
    assert encoded.values.tolist() == tokenizer.encode(text).ids != ids_of(BYTES, text)


@pytest.mark.parametrize(("max_bytes", "least_recalled"), [(2000, 20), (10**6, 990)])
def test_word_cache_never_returns_ids_of_another_word(max_bytes, least_recalled):
    word_cache = WordCache(max_bytes)
    words = [f"w{i}" for i in range(1000)] + ["x" * 100]
    for start in range(0, len(words), 10):
        batch = words[start : start + 10]
        word_cache.learn(
            pa.array(batch), pa.array([word.upper().encode() for word in batch])
        )
    hits = {
        word: ids
        for word, ids in zip(words, word_cache.recall(pa.array(words)).to_pylist())
        if ids is not None
    }
    assert hits == {word: word.upper().encode() for word in hits}
    assert (
        least_recalled <= len(hits) <= max_bytes / 10
        and "w1" in hits
        and "x" * 100 not in hits
    )


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr("cohortloom.llm.tokenizing._REMEMBERED_BYTES", 3000)
    encode = load_encoder.__wrapped__(Path(resolve_tokenizer_path(BYTES)).read_bytes())
    for text in map(prose, [1, 2, 3, 1, 2]):
        assert encode(pa.array([text], pa.large_string())).values.tolist() == ids_of(
            BYTES, text
        )


@hypothesis_settings
@given(
    st.integers(1, 1500),
    st.integers(0, 32),
    st.sampled_from([0.01, 0.5, 0.9, 1.0]),
    st.data(),
)
def test_block_codec_round_trips_any_range(size, bits, percentile, data):
    rng = np.random.default_rng(size)
    values = np.where(
        rng.random(size) < 0.07,
        rng.integers(2**32, size=size),
        rng.integers(2**bits, size=size),
    )
    encoded = block_codec.encode(values, percentile)
    start, stop = sorted(
        data.draw(st.tuples(st.integers(0, size), st.integers(0, size)))
    )
    assert block_codec.decode(encoded).tolist() == values.tolist()
    assert (
        block_codec.decode(encoded, start, stop).tolist() == values[start:stop].tolist()
    )


def test_large_minimum_and_rare_outliers_do_not_increase_block_bit_width():
    values = 4_000_000_000 + np.arange(25_600) % 8
    values[5::256] += 100_000_000
    assert (
        len(block_codec.encode(values, 0.9)) * 8
        < 4 * len(values)
        < len(block_codec.encode(values, 1.0)) * 8 / 6
    )


def test_token_files_round_trip_all_rows_in_order(spark, tmp_path, without_broadcasts):
    rows = sorted(odd_rows(), key=lambda row: (row[0] is not None, row[0]))
    write_token_files(
        documents(spark, odd_rows()),
        str(tmp_path),
        resolve_tokenizer_path(BYTES),
        end_id=2,
    )
    token_ids = [[*ids_of(BYTES, text), 2] for _, text in rows]
    starts = accumulate(map(len, token_ids), initial=0)
    expected = [
        (doc_id, start, len(ids), ids_to_bytes(ids))
        for (doc_id, _), start, ids in zip(rows, starts, token_ids)
    ]
    assert_rows_equal(read_token_files(spark, str(tmp_path)), expected)
    assert_rows_equal(
        read_token_files(spark, str(tmp_path), (4, 9)),
        [row for row in expected if row[0] in range(4, 10)],
    )


def test_doc_id_range_read_prunes_other_segments(spark, tmp_path):
    rows = [(None, "nameless"), *((doc_id, prose(doc_id, 20)) for doc_id in range(800))]
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            documents(spark, rows),
            f"{tmp_path}/tokens",
            resolve_tokenizer_path(BYTES),
            end_id=2,
        )
    segments_df, shards_df = (
        spark.read.parquet(f"{tmp_path}/tokens/{table}")
        for table in ("segments", "shards")
    )
    expected = [
        (doc_id, ids_to_bytes([*ids_of(BYTES, text), 2])) for doc_id, text in rows[1:4]
    ]
    first_three_df = read_token_files(spark, f"{tmp_path}/tokens", (0, 2))
    assert (
        collect_row_metrics(first_three_df)["read"] - shards_df.count()
        <= 1
        < segments_df.count()
    )
    assert_rows_equal(first_three_df.select("doc_id", "ids"), expected)
    assert read_token_files(spark, f"{tmp_path}/tokens", (50, 799)).count() == 750

    segments_df.drop("least_doc_id", "greatest_doc_id").write.parquet(
        f"{tmp_path}/without_bounds/segments"
    )
    shards_df.write.parquet(f"{tmp_path}/without_bounds/shards")
    assert_rows_equal(
        read_token_files(spark, f"{tmp_path}/without_bounds", (0, 2)).select(
            "doc_id", "ids"
        ),
        expected,
    )


def make_skewed_rows(doc_id: int | None) -> list[tuple]:
    return [(doc_id, prose("resent", 20))] * 2000 + [
        (i, prose(i, 20)) for i in range(1, 1001)
    ]


@pytest.mark.parametrize("doc_id", [0, None])
def test_skewed_doc_id_is_spread_across_shards(spark, tmp_path, doc_id):
    rows = make_skewed_rows(doc_id)
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            documents(spark, rows),
            str(tmp_path),
            resolve_tokenizer_path(BYTES),
            end_id=2,
        )
    token_ids = [[*ids_of(BYTES, text), 2] for _, text in rows]
    starts = accumulate(map(len, token_ids), initial=0)
    expected = [
        (row[0], start, len(ids), ids_to_bytes(ids))
        for row, start, ids in zip(rows, starts, token_ids)
    ]
    assert_rows_equal(read_token_files(spark, str(tmp_path)), expected)
    shard_sizes = pq.read_table(tmp_path / "shards")["n_ids"].to_numpy()
    assert shard_sizes.max() < shard_sizes.sum() / 4


def test_stored_checksums_match_reference_on_sample_dataset(spark, data_root):
    rows = load_sample_rows(data_root)
    token_ids = [[*ids_of(BYTES, text), 2] for _, text in rows]
    starts = accumulate(map(len, token_ids), initial=0)
    expected = [
        (row[0], start, len(ids), zlib.crc32(ids_to_bytes(ids)))
        for row, start, ids in zip(rows, starts, token_ids)
    ]
    assert_rows_equal(
        queries.stored_token_checksums(spark, str(data_root / "sf0.01")), expected
    )


def assert_length_quantiles(limits_df, lengths: np.ndarray) -> None:
    limits_pdf = limits_df.toPandas().sort_values("context_limit", ignore_index=True)
    assert limits_pdf.context_limit.tolist() == list(range(lengths.max() + 1))
    assert limits_pdf.n_docs.tolist() == np.bincount(lengths).tolist()
    assert (set(limits_pdf.total_docs), set(limits_pdf.total_tokens)) == (
        {len(lengths)},
        {lengths.sum()},
    )
    assert (limits_pdf.kept_tokens + limits_pdf.lost_tokens == lengths.sum()).all()
    for limit in {*range(0, lengths.max(), 97), *lengths}:
        assert limits_pdf.kept_tokens[limit] == np.minimum(lengths, limit).sum()
        assert limits_pdf.truncated_docs[limit] == (lengths > limit).sum()
    limit_by_quantile = {
        q: limit
        for limit, quantiles in enumerate(limits_pdf.quantiles)
        for q in quantiles
    }
    assert len(limit_by_quantile) == 6
    assert limit_by_quantile == {
        q: np.quantile(lengths, q, method="inverted_cdf") for q in limit_by_quantile
    }


def test_length_histogram_gives_statistics_for_every_context_limit(spark):
    lengths = np.array([len(ids_of(BYTES, text)) for _, text in odd_rows()])
    histogram_df = compute_length_histogram(
        documents(spark, odd_rows()), resolve_tokenizer_path(BYTES)
    )
    assert_rows_equal(histogram_df, Counter(lengths.tolist()).items())
    assert_length_quantiles(evaluate_context_limits(histogram_df), lengths)
    assert_rows_equal(
        compute_length_quantiles(histogram_df, [0, 1]), [(0.0, 0), (1.0, lengths.max())]
    )


def test_context_limits_match_reference_on_sample_dataset(spark, data_root):
    lengths = np.array(
        [len(ids_of(BYTES, text)) for _, text in load_sample_rows(data_root)]
    )
    assert_length_quantiles(
        queries.tokens_by_context_limit(spark, str(data_root / "sf0.01")), lengths
    )


def test_each_placement_minimizes_sum_of_squares():
    rng, packer, fill_levels = random.Random(1), SumOfSquaresPacker(20), []

    def score_placement(level, size):
        level_counts = (
            Counter(fill_levels)
            - Counter([level])
            + Counter([level + size] if level + size < 20 else [])
        )
        return (
            sum(count**2 for count in level_counts.values()),
            -level,
            list(level_counts.elements()),
        )

    for size in (rng.randint(1, 20) for _ in range(500)):
        *_, fill_levels = min(
            score_placement(level, size)
            for level in {0, *fill_levels}
            if level + size <= 20
        )
        list(packer.add(Piece(1, size, 0, np.arange(size))))
        assert packer.levels.tolist() == np.bincount(fill_levels, minlength=21).tolist()


@pytest.mark.parametrize(("max_padding", "n_windows"), [(1, 100), (0.1, 66), (0, 60)])
def test_documents_are_split_only_as_needed_to_meet_padding_limit(
    max_padding, n_windows
):
    packer = SumOfSquaresPacker(10)
    assert not [
        window
        for doc_id in range(100)
        for window in packer.add(Piece(doc_id, 6, 0, np.arange(6)))
    ]
    windows = list(packer.finish(max_padding))
    assert len(windows) == n_windows and all(
        sum(len(piece.ids) for piece in window) <= 10 for window in windows
    )
    packed = [
        (piece.doc_id, token_id)
        for window in windows
        for piece in window
        for token_id in piece.ids.tolist()
    ]
    assert sorted(packed) == [
        (doc_id, token_id) for doc_id in range(100) for token_id in range(6)
    ]


def check_packing_and_get_padding(pieces_df, rows, capacity: int) -> float:
    """Assert that every token is packed exactly once and sequences have no gaps, then return the padding ratio."""
    token_ids = {doc_id: [*ids_of(WORDS, text), 1] for doc_id, text in rows}
    coverage = {doc_id: np.zeros(len(ids), int) for doc_id, ids in token_ids.items()}
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces_df.collect(), key=lambda piece: piece.offset):
        span = slice(piece.start, piece.start + piece.length)
        assert piece.ids_crc32 == zlib.crc32(
            ids_to_bytes(token_ids[piece.doc_id][span])
        )
        assert (piece.doc_tokens, piece.offset) == (
            len(token_ids[piece.doc_id]),
            sequence_lengths[piece.sequence_id],
        )
        coverage[piece.doc_id][span] += 1
        sequence_lengths[piece.sequence_id] += piece.length
    assert all(
        (coverage[doc_id] == n_copies).all()
        for doc_id, n_copies in Counter(row[0] for row in rows).items()
    )
    assert max(sequence_lengths.values()) <= capacity
    return 1 - sum(sequence_lengths.values()) / (capacity * len(sequence_lengths))


def test_packing_edge_cases_is_independent_of_row_order_and_partition_count(spark):
    def pack_rows(rows):
        df = documents(spark, rows)
        return explode_pieces(
            pack_documents(
                df,
                resolve_tokenizer_path(WORDS),
                end_id=1,
                capacity=300,
                shard_bytes=250_000,
            )
        )

    pieces_df = pack_rows(odd_rows())
    check_packing_and_get_padding(pieces_df, odd_rows(), 300)
    with spark_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        assert to_sorted_rows(pack_rows(odd_rows()[::-1])) == to_sorted_rows(pieces_df)


@pytest.mark.parametrize("doc_id", [0, None])
def test_packing_spreads_skewed_doc_id_across_partitions(
    spark, without_broadcasts, doc_id
):
    rows = make_skewed_rows(doc_id)
    packed_df = pack_documents(
        documents(spark, rows),
        resolve_tokenizer_path(WORDS),
        end_id=1,
        capacity=300,
        shard_bytes=50_000,
    )
    pieces_df = explode_pieces(packed_df)
    check_packing_and_get_padding(pieces_df, rows, 300)
    partition_sizes = Counter(to_sorted_rows(pieces_df.select(F.spark_partition_id())))
    assert max(partition_sizes.values()) < partition_sizes.total() / 3


def test_sample_dataset_packs_with_at_most_one_percent_padding(spark, data_root):
    assert (
        check_packing_and_get_padding(
            queries.packed_pieces(spark, str(data_root / "sf0.01")),
            load_sample_rows(data_root),
            2048,
        )
        <= 0.01
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    empty_df = documents(spark, [])
    tokenizer_path = resolve_tokenizer_path(BYTES)
    write_token_files(empty_df, str(tmp_path), tokenizer_path, end_id=2)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    assert evaluate_context_limits(
        compute_length_histogram(empty_df, tokenizer_path)
    ).isEmpty()
    assert pack_documents(empty_df, tokenizer_path, end_id=1).isEmpty()
