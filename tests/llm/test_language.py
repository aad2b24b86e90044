"""Test the string kernel against exact n-gram sets, and the classifier on held-out texts."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cohortloom.llm import queries
from cohortloom.llm.language import (
    NgramIndex,
    KernelSettings,
    fit_language_model,
    identify_languages,
    filter_by_language,
    hash_ngrams,
)
from tests.llm.corpus import documents, odd_rows, prose
from tests.support import assert_rows_equal, to_sorted_rows

LANGUAGES = ("de", "en", "fr", "ru")
TRAINING_ROWS = [(i, prose(i, 60, lang), lang) for lang in LANGUAGES for i in range(10)]


def reference_kernel(left_texts, right_texts) -> np.ndarray:
    def extract_ngrams(text):
        padded = f" {text.lower().replace('.', ' ').replace(chr(10), ' ')} ".encode()
        return {
            padded[start : start + size]
            for size in range(1, 5)
            for start in range(len(padded) - size + 1)
        }

    left_ngrams = list(map(extract_ngrams, left_texts))
    right_ngrams = list(map(extract_ngrams, right_texts))
    return np.array(
        [
            [
                len(left & right) / (len(left) * len(right)) ** 0.5
                for right in right_ngrams
            ]
            for left in left_ngrams
        ]
    )


@pytest.fixture(scope="module")
def model(spark):
    ignored_rows = [
        (90, None, "xx"),
        (91, "12 34", "xx"),
        (92, prose(92), None),
        *TRAINING_ROWS[:1] * 30,
    ]
    return fit_language_model(documents(spark, TRAINING_ROWS + ignored_rows))


def test_kernel_counts_shared_ngrams():
    texts = ["a", "Ab. Ab", *(text for _, text, _ in TRAINING_ROWS[::4])]
    ngrams, landmarks = (
        hash_ngrams(pa.array(batch, pa.large_string()), 4)
        for batch in (texts, texts[1:5])
    )
    assert NgramIndex(landmarks).kernel(ngrams, landmarks) == pytest.approx(
        reference_kernel(texts, texts[1:5]), abs=0.005
    )


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(model):
    train_texts = [text for _, text, _ in TRAINING_ROWS]
    test_texts = [prose("new", 30, lang) for lang in LANGUAGES]
    targets = np.array(
        [[lang == label for label in LANGUAGES] for _, _, lang in TRAINING_ROWS], float
    )
    dual_coef = np.linalg.solve(
        reference_kernel(train_texts, train_texts)
        + KernelSettings().ridge * np.eye(len(train_texts)),
        targets,
    )
    assert model.languages == LANGUAGES
    assert model.decision_values(pa.array(test_texts)) == pytest.approx(
        reference_kernel(test_texts, train_texts) @ dual_coef, abs=0.01
    )


def test_matches_low_rank_kernel_ridge_regression_with_few_landmarks(spark):
    docs = documents(spark, TRAINING_ROWS)
    settings = KernelSettings(n_landmarks=12)
    hash_ordered_rows = (
        docs.select("text", "lang").orderBy(F.xxhash64("text")).collect()
    )
    landmarks = [
        text
        for label in LANGUAGES
        for text in [text for text, lang in hash_ordered_rows if lang == label][:3]
    ]
    train_texts = [text for _, text, _ in TRAINING_ROWS]
    test_texts = [prose("new", 30, lang) for lang in LANGUAGES]
    projection = np.linalg.solve(
        reference_kernel(landmarks, landmarks), reference_kernel(landmarks, train_texts)
    )
    targets = np.array(
        [[lang == label for label in LANGUAGES] for _, _, lang in TRAINING_ROWS], float
    )
    dual_coef = np.linalg.solve(
        reference_kernel(train_texts, landmarks) @ projection
        + settings.ridge * np.eye(len(train_texts)),
        targets,
    )
    expected = reference_kernel(test_texts, landmarks) @ projection @ dual_coef
    assert fit_language_model(docs, settings).decision_values(
        pa.array(test_texts)
    ) == pytest.approx(expected, abs=0.01)


def test_handles_edge_case_rows(spark, model):
    predictions = identify_languages(documents(spark, odd_rows()), model).collect()
    texts = dict(odd_rows())
    assert len(predictions) == len(odd_rows())
    for doc_id, language, score in predictions:
        if any(map(str.isalpha, texts[doc_id] or "")):
            assert language in LANGUAGES and 0 <= score <= 1
            assert language == "en" or not texts[doc_id].endswith(".")
        else:
            assert (language, score) == ("und", 0)
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_prediction_uses_full_text(spark, model):
    text_with_german_suffix = "the " * 50_000 + prose(1, 300, "de")
    assert (
        identify_languages(
            documents(spark, [(1, text_with_german_suffix, "en")]), model
        )
        .first()
        .lang_pred
        == "de"
    )


def test_filter_drops_texts_outside_target_languages(spark, model):
    rows = [
        (1, prose("a")),
        (2, prose("b", lang="fr")),
        (3, "語言識別的測試" * 9),
        (4, None),
        (5, "1 2 3"),
    ]
    docs = documents(spark, rows)
    assert to_sorted_rows(filter_by_language(docs, model)) == to_sorted_rows(
        docs.filter("doc_id <= 2")
    )
    assert_rows_equal(
        filter_by_language(docs, model, languages=["fr"]).select("doc_id"), [(2,)]
    )


def test_small_training_sample_keeps_rare_languages(spark):
    rows = [
        *((i, prose(i, 40), "en") for i in range(300)),
        (300, prose(0, 40, "ru"), "ru"),
    ]
    small_model = fit_language_model(
        documents(spark, rows), KernelSettings(n_landmarks=4, max_training_rows=8)
    )
    assert small_model.predict(pa.array([prose("x"), prose("x", lang="ru")])).field(
        0
    ).to_pylist() == ["en", "ru"]


@pytest.mark.parametrize("rows", [[], [(1, "unlabelled words"), (2, None)]])
def test_language_is_undetermined_without_training_labels(spark, rows):
    docs = documents(spark, rows)
    empty_model = fit_language_model(docs)
    assert_rows_equal(
        identify_languages(docs, empty_model),
        [(doc_id, "und", 0.0) for doc_id, _ in rows],
    )
    assert filter_by_language(docs, empty_model).count() == len(rows[:1])


def test_predicts_held_out_rows_without_label_leakage(spark, data_root, tmp_path):
    sample = pq.read_table(data_root / "sf0.01" / "documents.parquet")
    true_labels = dict(to_sorted_rows(sample, "doc_id", "lang"))
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    masked_labels = [
        "xx" if doc_id in held_out_ids else true_labels[doc_id]
        for doc_id in sample["doc_id"].to_pylist()
    ]
    pq.write_table(
        sample.drop_columns("lang").append_column("lang", [masked_labels]),
        tmp_path / "documents.parquet",
    )
    predictions = [
        row
        for row in queries.predicted_languages(spark, str(tmp_path)).collect()
        if row.held_out
    ]
    assert {row.doc_id for row in predictions} == held_out_ids
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in predictions])
        >= 0.99
    )
