"""Test quality signals against a Python reference, and host filtering on hosts of known quality."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from cohortloom.llm import queries
from cohortloom.llm.host_quality import (
    fit_beta_prior,
    extract_domain,
    evaluate_hosts,
    evaluate_documents,
    filter_by_quality,
)
from cohortloom.operators.frames import create_small_df
from tests.llm.corpus import documents, odd_rows, prose
from tests.support import assert_rows_equal, to_sorted_rows

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_signals(text: str | None) -> tuple:
    word_regex = re.compile(r"[^ \t-\r]+")
    words = word_regex.findall(text or "")
    lines = list(filter(word_regex.search, (text or "").split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_signals_match_reference_for_edge_cases_and_thresholds(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(50)]
    boundary_texts = [
        " ".join(tokens)
        for tokens in (
            words,
            words[1:],
            words[:45] + words[:15],
            words[:44] + words[:15],
        )
    ]
    random_texts = [
        "".join(
            rng.choices(["a", "b", " ", " ", "\n", "\r", "#é"], k=rng.randrange(40))
        )
        for _ in range(300)
    ]
    rows = odd_rows() + list(enumerate(boundary_texts + random_texts, 100))
    evaluated_df = evaluate_documents(documents(spark, rows))
    assert_rows_equal(
        evaluated_df.select(*BASE_COLUMNS),
        [(doc_id, *reference_signals(text)) for doc_id, text in rows],
    )
    assert [reference_signals(text)[-1] for text in boundary_texts] == [
        False,
        True,
        False,
        True,
    ]
    assert evaluated_df.filter("kept AND base_failed OR host_rejected").isEmpty()


def test_rules_match_sample_labels_for_documents_passing_base_checks(spark, data_root):
    evaluated_df = queries.quality_verdicts(spark, str(data_root / "sf0.01"))
    rows = to_sorted_rows(
        pq.read_table(data_root / "sf0.01" / "documents.parquet"), "doc_id", "text"
    )
    assert_rows_equal(
        evaluated_df.select(*BASE_COLUMNS),
        [(doc_id, *reference_signals(text)) for doc_id, text in rows],
    )
    labelled_df = evaluated_df.join(
        spark.read.parquet(str(data_root / "sf0.01" / "labels.parquet")), "doc_id"
    )
    assert labelled_df.filter(
        "NOT base_failed AND (failed_rules = '') != (quality = 1)"
    ).isEmpty()
    assert evaluated_df.filter("kept = (base_failed OR host_rejected)").isEmpty()


def make_host_documents(
    failures_by_host: dict[str | None, tuple[int, int]],
) -> list[tuple]:
    rows = [
        ("too short" if i < n_failed else prose(f"{host} {i}"), None, host)
        for host, (n_failed, n_docs) in failures_by_host.items()
        for i in range(n_docs)
    ]
    return [(doc_id, *row) for doc_id, row in enumerate(rows)]


def test_rejects_entire_low_quality_host_but_not_host_with_few_documents(
    spark, without_broadcasts
):
    typical_hosts = {f"site{i}.example": (i % 4, 20) for i in range(30)}
    outlier_hosts = {
        "hot.example": (30, 400),
        "https://WWW.Spam.example:8080/a": (54, 60),
        "unlucky.example": (2, 3),
    }
    rows = make_host_documents(
        typical_hosts | outlier_hosts | {None: (9, 10), " ": (9, 10)}
    )
    docs = documents(spark, rows)
    host_stats = {row.host: row for row in evaluate_hosts(docs).collect()}
    assert [host for host, row in host_stats.items() if row.host_rejected] == [
        "spam.example"
    ]
    assert (
        0.1
        < host_stats["unlucky.example"].host_failure_rate
        < 0.5
        < host_stats["spam.example"].host_failure_rate
        < 0.9
    )

    expected = [
        row for row in rows if row[1] != "too short" and "Spam" not in (row[3] or "")
    ]
    assert_rows_equal(
        evaluate_documents(docs).filter("kept").select("doc_id"),
        [row[:1] for row in expected],
    )
    assert to_sorted_rows(filter_by_quality(docs)) == to_sorted_rows(
        documents(spark, expected)
    )


def test_failure_rates_and_verdicts_match_empirical_bayes_reference(spark, tmp_path):
    rng, texts = random.Random(4), {
        "good": prose(0),
        "short": "too short",
        "symbols": prose(1) + " #$%" * 20,
    }
    failure_probs = {f"site{i}": rng.betavariate(1, 2) for i in range(40)}
    doc_specs = [
        (
            host,
            rng.choice(["short", "symbols"]) if rng.random() < failure_prob else "good",
        )
        for host, failure_prob in failure_probs.items()
        for _ in range(rng.choice([1, 3, 10, 60]))
    ]
    rows = [
        (doc_id, texts[kind], None, host)
        for doc_id, (host, kind) in enumerate(doc_specs)
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    n_docs = np.array(
        [sum(doc_host == host for doc_host, _ in doc_specs) for host in failure_probs]
    )
    n_failed = np.array(
        [
            sum(doc_host == host and kind != "good" for doc_host, kind in doc_specs)
            for host in failure_probs
        ]
    )
    mean = np.mean(n_failed / n_docs)
    rate_variance = np.var(n_failed / n_docs, ddof=1)
    mean_inverse_size = np.mean(1 / n_docs)
    prior_strength = (1 - mean_inverse_size) / (
        rate_variance / (mean - mean**2) - mean_inverse_size
    ) - 1
    alpha = mean * prior_strength + n_failed
    beta = (1 - mean) * prior_strength + n_docs - n_failed
    rates = alpha / (alpha + beta)
    variances = alpha * beta / (alpha + beta) ** 2 / (alpha + beta + 1)
    rate_by_host = dict(zip(failure_probs, rates.tolist()))
    rejected_hosts = {
        host
        for host, lower_bound in zip(failure_probs, rates - 2 * variances**0.5)
        if rate_by_host[host] > 0.5 and lower_bound > mean
    }
    assert 0 < len(rejected_hosts) < np.count_nonzero(n_failed / n_docs > 0.5)

    expected = [
        (n, rate_by_host[host], kind != "short" and host not in rejected_hosts)
        for n, (host, kind) in enumerate(doc_specs)
    ]
    assert_rows_equal(
        queries.quality_verdicts(spark, str(tmp_path)).select(
            "doc_id", "host_failure_rate", "kept"
        ),
        expected,
    )


def test_no_host_is_rejected_when_failure_rates_are_uniformly_high(spark):
    assert (
        filter_by_quality(
            documents(spark, make_host_documents({"a": (16, 20), "b": (15, 20)}))
        ).count()
        == 9
    )


def test_fit_beta_prior_recovers_parameters(spark):
    rng = np.random.default_rng(1)
    n_docs = rng.integers(1, 60, 20_000)
    counts = zip(
        n_docs.tolist(), rng.binomial(n_docs, rng.beta(2, 8, len(n_docs))).tolist()
    )
    assert fit_beta_prior(
        create_small_df(spark, counts, "n_docs bigint, n_failed bigint")
    ) == pytest.approx((0.2, 10), rel=0.1)


def test_extract_domain(spark):
    domain_by_url = {
        "HTTP://me@www.A.example:80/x?y#z": "a.example",
        "b.example": "b.example",
        "src 1": "src 1",
        "": None,
    }
    assert_rows_equal(
        create_small_df(spark, zip(domain_by_url), "url string").select(
            "url", extract_domain("url")
        ),
        domain_by_url.items(),
    )


def test_empty_input(spark):
    assert evaluate_documents(documents(spark, [])).isEmpty()
