"""Language identification with a string kernel (based on Ionescu, Popescu and Cahill, EMNLP 2014).

The blended-spectrum presence kernel counts the distinct n-grams, up to a maximum length, that two texts share. It is
normalized so that a text's kernel with itself is 1. A one-vs-rest kernel ridge regression is fitted per language in
the span of a small set of landmark texts (the Nystroem method; Williams and Seeger, NIPS 2000).
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.errors import PreconditionError
from cohortloom.llm.ragged import Ragged
from cohortloom.llm.workers import (
    CHUNK_ROWS,
    iter_document_chunks,
    prepare_workers,
    make_batched_text_udf,
)
from cohortloom.runtime.scratch import materialize

UNDETERMINED = "und"

# An n-gram's hash and its row index within the chunk are packed into one 32-bit integer.
_NGRAM_HASH_BITS = 32 - (CHUNK_ROWS - 1).bit_length()
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CELLS_PER_PRODUCT = 2**21
_TRAINING_TASKS = 16
_TRAINING_CHUNK_BYTES = 1024**2


@dataclass(frozen=True)
class KernelSettings:
    """Training settings for the language classifier.

    ``max_training_rows`` caps the sample size and ``n_landmarks`` the model size. Both are split evenly by language.
    """

    longest_gram: int = 4
    n_landmarks: int = 512
    max_training_rows: int = 8000
    ridge: float = 0.05


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)


def hash_ngrams(texts: pa.Array, max_ngram_length: int) -> Ragged:
    """Return the sorted, distinct byte n-gram hashes of each lowercased text in a chunk."""
    padded = pc.binary_join_element_wise(
        *pa.array([" ", " "], texts.type), pc.utf8_lower(texts)
    )
    encoded = Ragged.from_binary(padded)
    # Replace digits, punctuation and line breaks with spaces, since they carry little language signal.
    letters = np.where(
        (encoded.values - np.uint8(ord("a")) < 26) | (encoded.values > 127),
        encoded.values,
        ord(" "),
    )
    row_prefixes = encoded.owners(np.uint32) << _NGRAM_HASH_BITS
    keys = []
    hashes = np.zeros(len(letters) + 1, np.uint32)
    for offset in range(max_ngram_length):
        hashes = (
            (hashes[:-1] ^ (hashes[:-1] >> 15)) + letters[offset:]
        ) * _HASH_MULTIPLIER
        start_prefixes = row_prefixes[: len(hashes)]
        keys.append(
            (start_prefixes | hashes >> (32 - _NGRAM_HASH_BITS))[
                start_prefixes == row_prefixes[offset:]
            ]
        )
    keys = np.sort(np.concatenate(keys))
    keys = keys[np.append(True, keys[1:] != keys[:-1])]
    row_starts = np.searchsorted(
        keys, np.arange(len(texts), dtype=np.uint32) << _NGRAM_HASH_BITS
    )
    return Ragged(keys & (2**_NGRAM_HASH_BITS - 1), np.append(row_starts, len(keys)))


class NgramIndex:
    """Maps landmark n-grams to feature columns. Other n-grams contribute nothing to a kernel with a landmark."""

    def __init__(self, landmarks: Ragged):
        vocabulary = np.flatnonzero(np.bincount(landmarks.values))
        self.size = len(vocabulary) + 1
        self._columns = np.zeros(2**_NGRAM_HASH_BITS, np.int32)
        self._columns[vocabulary] = np.arange(1, self.size)

    def columns(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the column index of each n-gram. Out-of-vocabulary n-grams map to column 0."""
        return self._columns[ngrams]

    def presence(self, ngrams: Ragged) -> Iterator[np.ndarray]:
        """Yield batches of normalized presence vectors, whose dot products with landmark vectors give the kernel."""
        batch_size = max(1, _CELLS_PER_PRODUCT // self.size)
        for start in range(0, ngrams.n_rows, batch_size):
            batch = np.zeros(
                (min(batch_size, ngrams.n_rows - start), self.size), np.float32
            )
            for row_idx, vector in enumerate(batch, start):
                row_ngrams = ngrams.row(row_idx)
                vector[self.columns(row_ngrams)] = len(row_ngrams) ** -0.5
            yield batch

    def kernel(self, ngrams: Ragged, landmarks: Ragged) -> np.ndarray:
        return np.block(
            [
                [left @ right.T for right in self.presence(landmarks)]
                for left in self.presence(ngrams)
            ]
        )


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one weight per n-gram and language, precomputed from the landmark coefficients.

    N-gram hashes have 20 bits, which bounds the model size regardless of the corpus.
    """

    languages: tuple[str, ...]
    longest_gram: int
    index: NgramIndex
    weights: np.ndarray

    def decision_values(self, texts: pa.Array) -> np.ndarray:
        """Return a chunk's regression scores per text and language (target 1 for that language, 0 for any other)."""
        return np.vstack(
            [
                batch @ self.weights
                for batch in self.index.presence(hash_ngrams(texts, self.longest_gram))
            ]
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letter = _has_letter(texts)
        if self.languages and has_letter.any():
            raw_scores = self.decision_values(texts.filter(has_letter)).astype(float)
            labels[has_letter] = np.array(self.languages, object)[
                raw_scores.argmax(axis=1)
            ]
            clipped_scores = raw_scores.clip(0)
            scores[has_letter] = clipped_scores.max(axis=1) / clipped_scores.sum(
                axis=1
            ).clip(1)
        # Round the scores because the last digits of float32 sums vary with the batch shape.
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores.round(4)], ["lang_pred", "score"]
        )


def _sample_training_rows(
    labelled_docs: DataFrame, settings: KernelSettings
) -> DataFrame:
    """Sample the distinct texts with the lowest hashes per language, with their 1-based rank in ``draw``.

    Most unsampled rows are filtered out before the shuffle.
    """
    text_hash = F.xxhash64("text")
    valid_docs = labelled_docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    ).select("lang", "text")
    counts = (
        valid_docs.groupBy("lang")
        .agg(F.approx_count_distinct(text_hash))
        .take(settings.n_landmarks + 1)
    )
    if len(counts) > min(settings.n_landmarks, settings.max_training_rows):
        raise PreconditionError(
            "There are more languages than landmarks or training rows."
        )
    quota = settings.max_training_rows // max(len(counts), 1)
    # Pre-filter by hash with a safety margin, so the window ranks only slightly more rows than each language's quota.
    fractions = F.create_map(
        *(
            F.lit(x)
            for lang, count in counts
            for x in (lang, (1.25 * quota + 20) / count)
        )
    )
    fraction = F.try_element_at(fractions.cast("map<string, double>"), F.col("lang"))
    candidates = valid_docs.filter(text_hash / 2.0**64 + 0.5 <= fraction).distinct()
    ranked = candidates.withColumn(
        "draw",
        F.row_number().over(Window.partitionBy("lang").orderBy(text_hash, "text")),
    )
    return materialize(
        ranked.filter(F.col("draw") <= quota).repartition(_TRAINING_TASKS)
    )


def fit_language_model(
    labelled_docs: DataFrame, settings: KernelSettings = KernelSettings()
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang`` from a deterministic sample of at most ``settings.max_training_rows`` rows.

    Rows without a label or a letter are dropped, and the rest are deduplicated. If no rows remain, the model has no
    languages. Tasks accumulate the normal equations (one row per landmark), and the driver solves only that system.
    """
    spark = labelled_docs.sparkSession
    prepare_workers(spark)
    sample = _sample_training_rows(labelled_docs, settings)
    languages = tuple(
        sorted(row.lang for row in sample.filter("draw = 1").select("lang").collect())
    )
    if not languages:
        return LanguageModel(
            (),
            settings.longest_gram,
            NgramIndex(Ragged.from_lists([], "u4")),
            np.zeros((1, 0)),
        )

    ngram_udf = make_batched_text_udf(
        spark,
        lambda texts: hash_ngrams(texts, settings.longest_gram).to_binary(),
        "binary",
    )
    landmark_docs = sample.filter(
        F.col("draw") <= settings.n_landmarks // len(languages)
    )
    landmarks = Ragged.from_binary(
        landmark_docs.select(ngram_udf("text")).toArrow()[0].combine_chunks().sort(),
        "u4",
    )
    index = NgramIndex(landmarks)

    def accumulate_normal_equations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((landmarks.n_rows, landmarks.n_rows + len(languages)))
        for labels, texts in iter_document_chunks(
            batches, _TRAINING_CHUNK_BYTES, beside="lang"
        ):
            kernel = index.kernel(
                hash_ngrams(texts, settings.longest_gram), landmarks
            ).astype(float)
            targets = np.eye(len(languages))[
                pc.index_in(labels, pa.array(languages)).to_numpy()
            ]
            sums += kernel.T @ np.hstack([kernel, targets])
        yield pa.record_batch({"sums": [sums.tobytes()]})

    partial_sums = (
        sample.coalesce(_TRAINING_TASKS)
        .mapInArrow(accumulate_normal_equations, "sums binary")
        .collect()
    )
    sums = sum(np.frombuffer(partial.sums) for partial in partial_sums).reshape(
        landmarks.n_rows, -1
    )
    gram_matrix, moments = np.hsplit(sums, [landmarks.n_rows])
    # Diagonal jitter keeps the system non-singular when landmarks have identical n-grams.
    penalty = settings.ridge * (
        index.kernel(landmarks, landmarks) + 1e-4 * np.eye(landmarks.n_rows)
    )
    weights = np.zeros((index.size, len(languages)))
    for ngrams, coefficients in zip(
        landmarks.rows(), np.linalg.solve(gram_matrix + penalty, moments)
    ):
        weights[index.columns(ngrams)] += coefficients / np.sqrt(len(ngrams))
    return LanguageModel(
        languages, settings.longest_gram, index, weights.astype(np.float32)
    )


def _prediction_column(documents: DataFrame, model: LanguageModel) -> Column:
    return make_batched_text_udf(
        documents.sparkSession, model.predict, "lang_pred string, score double"
    )("text")


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, predicted language ``lang_pred`` and ``score`` in [0, 1], without a shuffle.

    Predictions depend only on the text, which is never truncated. The result is ``und`` with score 0 if the text is
    null or has no letters, or if the model has no languages. Ties go to the language that sorts first. Null ids and
    duplicate rows are passed through, empty input returns no rows, and other columns are ignored.
    """
    return documents.select(
        "doc_id", _prediction_column(documents, model).alias("guess")
    ).select("doc_id", "guess.*")


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.3,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Return the rows classified as one of ``languages`` with at least ``min_score``, with all columns unchanged.

    ``languages`` defaults to all of the model's languages. A model with no languages drops only texts without letters.
    """
    if not model.languages:
        return documents.filter(F.col("text").rlike(r"\p{L}"))
    prediction = _prediction_column(documents, model)
    allowed_languages = set(model.languages if languages is None else languages) - {
        UNDETERMINED
    }
    return documents.filter(
        prediction.lang_pred.isin(sorted(allowed_languages))
        & (prediction.score >= min_score)
    )
