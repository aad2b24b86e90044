"""Predefined queries that run the corpus operators on a data directory's ``documents`` and ``conversations`` tables.

Tokenizer files are loaded from ``tokenizer_dir``, falling back to the directory set by ``TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.llm import (
    credentials,
    host_quality,
    language,
    length_histogram,
    packing,
    perspectives,
    token_files,
)
from cohortloom.llm.documents import read_table
from cohortloom.llm.near_duplicates import (
    SimilaritySettings,
    find_near_duplicate_groups,
)
from cohortloom.llm.piece_encoding import encode_pieces
from cohortloom.llm.repeated_passages import remove_repeated_passages
from cohortloom.llm.tokenizing import resolve_tokenizer_path
from cohortloom.runtime.scratch import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def stored_token_checksums(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all token ids to ``output`` or scratch space, and read back each document's offset, length and checksum."""
    output_dir = output or new_scratch_path(spark)
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    token_files.write_token_files(
        read_table(spark, data_dir), output_dir, tokenizer_path, end_id=2
    )
    stored_tokens = token_files.read_token_files(spark, output_dir)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens, and return the location of each document piece."""
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    return packing.explode_pieces(
        packing.pack_documents(read_table(spark, data_dir), tokenizer_path, end_id=1)
    ).drop("ids")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, with a quarter of the documents ``held_out`` from model training."""
    documents = read_table(spark, data_dir)
    is_held_out = F.expr("crc32(CAST(doc_id AS string)) % 4 <=> 2")
    predictions = language.identify_languages(
        documents, language.fit_language_model(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share 85% of their five-word shingles, and keep the smallest id in each group."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir), SimilaritySettings(min_percent=85)
    )


def piece_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with SentencePiece, and return digests of the ids and the decoded text."""
    model_path = resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    return encode_pieces(
        read_table(spark, data_dir), model_path, round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def rotated_dialogues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation once per participant, with a loss mask on that participant's turns."""
    return perspectives.rotate_perspectives(
        read_table(spark, data_dir, "conversations")
    )


def tokens_by_context_limit(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """For each context limit, count the documents of that length and the tokens that fit, and list its quantiles."""
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    return length_histogram.evaluate_context_limits(
        length_histogram.compute_length_histogram(
            read_table(spark, data_dir), tokenizer_path
        )
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals, whether it passes the base rules, and whether its source is trusted."""
    return host_quality.evaluate_documents(read_table(spark, data_dir))


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def credential_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans as ``kind:start:end``, with counts and a digest for the base kinds."""
    spans = F.col("spans")

    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span.kind.isin(*kinds))

    return credentials.find_credentials(read_table(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in credentials.BASE_KINDS
        ),
        F.sha2(_format_spans(filter_spans(*credentials.BASE_KINDS)), 256).alias(
            "base_sha256"
        ),
        _format_spans(spans).alias("spans"),
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word passages, and return total and removed word counts and a digest of each cleaned text."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir), min_words=35)
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )
