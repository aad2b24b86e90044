"""Document-level quality rules and host-level filtering.

If most of a host's documents fail the rules, its remaining documents are rejected too. Failure rates are noisy for
small hosts, so every rate is shrunk towards a beta prior fitted to all hosts (empirical Bayes).
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.llm.documents import wrap_rows_in_struct
from cohortloom.llm.ragged import (
    Ragged,
    dictionary_encode_parts,
    dictionary_encode_words,
    lengths_to_offsets,
)
from cohortloom.llm.workers import make_batched_text_udf
from cohortloom.operators.joins import skew_safe_join
from cohortloom.runtime.scratch import materialize

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
# Minimum and maximum prior weight, in documents. The maximum applies when hosts differ only by sampling noise.
_PRIOR_WEIGHT_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Per-document quality thresholds, and the maximum fraction of a host's documents that may fail any of them."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_100_words: int = 25
    max_dup_line_percent: int = 50
    max_host_failure_rate: float = 0.5

    def failures(self, signals: Column) -> dict[str, Column]:
        """Map each rule name to a boolean column that is true when the document fails that rule."""
        return {
            "too_short": signals.n_words < self.min_words,
            "repetitive": 100 * signals.n_repeat_words
            > self.max_repeat_percent * signals.n_words,
            "symbol_heavy": 100 * signals.n_symbols
            > self.max_symbols_per_100_words * signals.n_words,
            "duplicate_lines": 100 * signals.n_dup_lines
            > self.max_dup_line_percent * signals.n_lines,
        }

    def fails_any(self, signals: Column) -> Column:
        return reduce(or_, self.failures(signals).values())


def _factorize(keys: np.ndarray) -> np.ndarray:
    """Encode keys as 0-based integer codes in order of first appearance."""
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)


def _count_repeated_words(words: Ragged, vocab_size: int) -> np.ndarray:
    """Count the words in each text that belong to a trigram occurring more than once in that text."""
    row_ids = words.owners()
    word_ids = words.values.astype(np.int64)
    bigrams = _factorize(
        (row_ids[:-2] * vocab_size + word_ids[:-2]) * vocab_size + word_ids[1:-1]
    )
    starts = np.flatnonzero(
        (row_ids[:-2] == row_ids[2:]) & (np.bincount(bigrams)[bigrams] > 1)
    )
    trigrams = _factorize(bigrams[starts] * vocab_size + word_ids[starts + 2])
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[starts[np.bincount(trigrams)[trigrams] > 1, None] + np.arange(3)] = True
    return words.count(is_repeated)


def _compute_signals(texts: pa.Array) -> pa.StructArray:
    words, vocabulary = dictionary_encode_words(texts)
    lines, distinct_lines = dictionary_encode_parts(pc.split_pattern(texts, "\n"))
    is_duplicate = np.ones(len(lines.values), bool)
    is_duplicate[
        np.unique(
            lines.owners() * len(distinct_lines) + lines.values, return_index=True
        )[1]
    ] = False
    text_bytes = Ragged.from_binary(texts)
    signals = (
        words.lengths,
        np.diff(
            lengths_to_offsets(pc.utf8_length(vocabulary).to_numpy()[words.values])[
                words.offsets
            ]
        ),
        text_bytes.count(_IS_SYMBOL[text_bytes.values]),
        lines.count(is_duplicate),
        _count_repeated_words(words, len(vocabulary)),
        lines.lengths,
    )
    return pa.StructArray.from_arrays(signals, SIGNALS)


def text_signals(spark: SparkSession, text: Column | str) -> Column:
    """Return a struct of the `SIGNALS` counts used by the quality rules. Lines without words are not counted."""
    return make_batched_text_udf(
        spark, _compute_signals, ", ".join(f"{name} bigint" for name in SIGNALS)
    )(text)


def extract_domain(host: Column | str) -> Column:
    """Extract the lowercase domain from a URL or host name, without ``www.`` or the port. Null if there is none."""
    authority = F.regexp_replace(
        F.lower(F.trim(host)),
        r"(?s)^[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?([^/?#]*).*",
        "$1",
    )
    return F.nullif(F.regexp_replace(authority, r"^www\.|:\d+\z", ""), F.lit(""))


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to host failure rates by the method of moments and return its mean and weight (in documents).

    Hosts are weighted equally so that a very large host cannot dominate the prior.
    """
    rate = F.col("n_failed") / F.col("n_docs")
    mean, variance, mean_inverse_n = hosts.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("n_docs"))
    ).first()
    min_weight, max_weight = _PRIOR_WEIGHT_BOUNDS
    if not variance or mean_inverse_n == 1:
        return mean or 0.0, max_weight
    # The variance of a rate over n documents is mean * (1 - mean) * (1/n + (1 - 1/n) / (weight + 1)).
    overdispersion = (variance / (mean * (1 - mean)) - mean_inverse_n) / (
        1 - mean_inverse_n
    )
    return mean, (
        min(max(1 / overdispersion - 1, min_weight), max_weight)
        if overdispersion > 0
        else max_weight
    )


def _compute_document_signals(documents: DataFrame, host: Column | str) -> DataFrame:
    signals = text_signals(documents.sparkSession, "text")
    return documents.select(
        "doc_id", extract_domain(host).alias("host"), signals.alias("signals")
    )


def _compute_host_verdicts(doc_signals: DataFrame, rules: QualityRules) -> DataFrame:
    failures = {
        "failed": rules.fails_any(F.col("signals")),
        **rules.failures(F.col("signals")),
    }
    counts = (
        F.count_if(failure).alias(f"n_{name}") for name, failure in failures.items()
    )
    hosts = materialize(
        doc_signals.dropna(subset="host")
        .groupBy("host")
        .agg(F.count("*").alias("n_docs"), *counts)
    )
    prior_mean, prior_weight = fit_beta_prior(hosts)
    posterior_mean = (F.col("n_failed") + prior_mean * prior_weight) / (
        F.col("n_docs") + prior_weight
    )
    posterior_std = F.sqrt(
        posterior_mean * (1 - posterior_mean) / (F.col("n_docs") + prior_weight + 1)
    )
    is_rejected = (posterior_mean > rules.max_host_failure_rate) & (
        posterior_mean - 2 * posterior_std > prior_mean
    )
    return hosts.withColumns(
        {"host_failure_rate": posterior_mean, "host_rejected": is_rejected}
    )


def evaluate_hosts(
    documents: DataFrame,
    host: Column | str = "source",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return each host's document count, failure counts by rule, smoothed ``host_failure_rate`` and ``host_rejected``.

    A host is rejected if its rate exceeds the threshold and is more than two posterior standard deviations above the
    prior mean. As a result, no host is rejected when all hosts have equally high failure rates.
    """
    return _compute_host_verdicts(_compute_document_signals(documents, host), rules)


def evaluate_documents(
    documents: DataFrame,
    host: Column | str = "source",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return each document's signals, ``base_failed`` (too short or repetitive), ``kept`` and failure reasons.

    A document is kept unless it is ``base_failed`` or `evaluate_hosts` rejects its host. The other rules count towards
    the host's failure rate and are listed in ``failed_rules``. Texts are read once and never shuffled. Host counts are
    partially aggregated before the shuffle, and hot hosts are spread across partitions when joined back.

    Null or empty texts have no words and fail as too short; long texts are not truncated. A null or blank host has no
    rate and is never rejected. Null ids are passed through. Duplicate rows are each counted and returned. Empty input
    returns no rows. Other columns are ignored.
    """
    doc_signals = materialize(_compute_document_signals(documents, host))
    host_verdicts = _compute_host_verdicts(doc_signals, rules).select(
        "host", "host_failure_rate", "host_rejected"
    )
    failures = rules.failures(F.col("signals"))
    base_failed = failures["too_short"] | failures["repetitive"]
    joined = skew_safe_join(doc_signals, host_verdicts, "host", "left").fillna(
        {"host_rejected": False}
    )
    return joined.select(
        "doc_id",
        *(f"signals.{name}" for name in SIGNALS if name != "n_lines"),
        base_failed.alias("base_failed"),
        (~base_failed & ~F.col("host_rejected")).alias("kept"),
        F.concat_ws(
            ",", *(F.when(failure, name) for name, failure in failures.items())
        ).alias("failed_rules"),
        "host",
        "host_failure_rate",
        "host_rejected",
    )


def filter_by_quality(
    documents: DataFrame,
    host: Column | str = "source",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that `evaluate_documents` keeps and that pass every rule, with all columns unchanged.

    Signals are computed twice, which is cheaper than shuffling the texts to join them with the evaluation results.
    """
    rejected_hosts = materialize(
        evaluate_hosts(documents, host, rules).filter("host_rejected").select("host")
    )
    passing = documents.filter(
        ~rules.fails_any(text_signals(documents.sparkSession, "text"))
    )
    keyed_passing, keyed_docs = (
        wrap_rows_in_struct(df, host=extract_domain(host))
        for df in (passing, documents)
    )
    return skew_safe_join(
        keyed_passing, rejected_hosts, "host", "left_anti", skew_like=keyed_docs
    ).select("document.*")
