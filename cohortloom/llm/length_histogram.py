"""Token counts from an exact histogram of document lengths.

Texts are tokenized once and only their lengths are shuffled. A corpus of ``n`` tokens has at most about ``sqrt(2n)``
distinct lengths, so the histogram is small enough to materialize. All other statistics derive from its suffix sums.
"""

from collections.abc import Sequence
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.llm.tokenizing import ENCODING_CHUNK_BYTES, load_encoder
from cohortloom.llm.workers import make_batched_text_udf
from cohortloom.operators.ranking import running_total
from cohortloom.runtime.scratch import materialize

_LENGTHS_PER_BLOCK = 1024


def compute_length_histogram(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Count the documents (``n_docs``) at each ``length`` in tokens, excluding special tokens.

    Null or empty texts have length 0, and long texts are not truncated. Every row is counted, including duplicates.
    Empty input returns an empty histogram. Only the ``text`` column is read.
    """
    tokenizer_bytes = Path(tokenizer_path).read_bytes()

    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(load_encoder(tokenizer_bytes)(texts).lengths)

    length_udf = make_batched_text_udf(
        documents.sparkSession, count_tokens, "bigint", ENCODING_CHUNK_BYTES
    )
    lengths = documents.select(length_udf("text").alias("length"))
    return materialize(lengths.groupBy("length").agg(F.count("*").alias("n_docs")))


def with_suffix_sums(histogram: DataFrame) -> DataFrame:
    """Add ``longer_docs`` and ``longer_tokens`` (sums over greater lengths), ``total_docs`` and ``total_tokens``."""
    length_desc = -F.col("length")
    for name, weight in {
        "docs": F.col("n_docs"),
        "tokens": F.col("n_docs") * F.col("length"),
    }.items():
        cumulative = running_total(
            histogram,
            [],
            F.floor(length_desc / _LENGTHS_PER_BLOCK),
            [length_desc],
            weight,
        )
        sum_columns = {
            f"longer_{name}": F.col("running_total") - weight,
            f"total_{name}": F.col("group_total"),
        }
        histogram = cumulative.withColumns(sum_columns).drop(
            "running_total", "group_total"
        )
    return histogram


def _quantiles_at_length(probabilities: Sequence[float]) -> Column:
    """Return the ``probabilities`` whose quantile is this row's length. Decimal arithmetic keeps the ranks exact."""
    max_rank = F.col("total_docs") - F.col("longer_docs")

    def is_in_bin(p: Column) -> Column:
        return F.greatest(F.ceil(p * F.col("total_docs")), F.lit(1)).between(
            max_rank - F.col("n_docs") + 1, max_rank
        )

    return F.filter(
        F.array(*(F.lit(Decimal(str(p))) for p in probabilities)), is_in_bin
    ).cast("array<double>")


def compute_length_quantiles(
    histogram: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """For each probability (``share``), return the smallest ``length`` covering at least that fraction of documents."""
    return with_suffix_sums(histogram).select(
        F.explode(_quantiles_at_length(probabilities)).alias("share"), "length"
    )


def evaluate_context_limits(
    histogram: DataFrame,
    probabilities: Sequence[float] = (0.25, 0.5, 0.75, 0.9, 0.95, 0.99),
) -> DataFrame:
    """Compute truncation statistics for every ``context_limit`` from 0 to the maximum document length.

    ``n_docs`` counts documents of exactly that length and ``truncated_docs`` counts longer ones. Truncation splits
    ``total_tokens`` into ``kept_tokens`` and ``lost_tokens``. ``quantiles`` lists the ``probabilities`` whose quantile
    equals that length.
    """
    max_length = histogram.agg(F.max("length")).first()[0]
    limits = histogram.sparkSession.range(
        0 if max_length is None else max_length + 1
    ).toDF("length")
    dense_bins = (
        limits.withColumn("n_docs", F.lit(0)).unionByName(histogram).groupBy("length")
    )
    lost_tokens = F.col("longer_tokens") - F.col("length") * F.col("longer_docs")
    return with_suffix_sums(dense_bins.agg(F.sum("n_docs").alias("n_docs"))).select(
        F.col("length").alias("context_limit"),
        "n_docs",
        F.col("longer_docs").alias("truncated_docs"),
        (F.col("total_tokens") - lost_tokens).alias("kept_tokens"),
        lost_tokens.alias("lost_tokens"),
        "total_docs",
        "total_tokens",
        _quantiles_at_length(probabilities).alias("quantiles"),
    )
