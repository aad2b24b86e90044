"""Pipeline that turns raw documents into packed training sequences.

Every stage takes a SparkSession, the previous stage's output and the data directory. All stages except the last
preserve the input columns, whatever their names and types. Empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.llm import credentials, host_quality, language, near_duplicates, packing
from cohortloom.llm.documents import read_table
from cohortloom.llm.queries import WORD_TOKENIZER
from cohortloom.llm.tokenizing import resolve_tokenizer_path
from cohortloom.runtime.scratch import materialize
from cohortloom.runtime.session import build_session


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a rejected source.

    Null and empty texts are dropped as too short, and long texts are evaluated without truncation. Documents exactly
    at a threshold pass. A null source is never rejected, and null ids are allowed. Duplicate rows each count towards
    their source's statistics and are kept or dropped together.
    """
    return host_quality.filter_by_quality(docs)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop documents that match no known language.

    Texts that are null or contain no letters are dropped, and long texts are scored without truncation. A tie between
    languages does not drop a document. Rows with a null ``lang`` are scored but excluded from training. Null ids are
    allowed, and duplicate rows are kept or dropped together.
    """
    return language.filter_by_language(docs, language.fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest id in each cluster.

    Rows with a null id, null text or no words are not clustered and are kept. Long texts are shingled without
    truncation. Among rows with the same id, only the one whose text sorts first is considered.
    """
    return near_duplicates.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and recompute non-null ``n_chars`` values, without dropping any documents.

    Null and empty texts are unchanged, and long texts are scanned without truncation. Overlapping secrets are merged
    into one mask. Rows with null or duplicate ids are masked independently.
    """
    masked = credentials.redact_credentials(docs)
    if "n_chars" not in docs.columns:
        return masked
    n_chars = F.when(F.isnotnull("n_chars"), F.coalesce(F.length("text"), "n_chars"))
    return masked.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning one row per piece with its position and token ``ids``.

    A null or empty text yields only the EOS token, and a long text spans several sequences. Every row is packed, even
    with a null or duplicate id, in an order that depends only on its content. Other input columns are dropped.
    """
    return packing.explode_pieces(
        packing.pack_documents(docs, resolve_tokenizer_path(WORD_TOKENIZER), end_id=1)
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("language_id", keep_known_languages),
    ("near_dedup", remove_near_duplicates),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all `STAGES` on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, de-duplicate, redact and pack a folder's documents."
    )
    parser.add_argument("data_dir")
    parser.add_argument("output")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)
