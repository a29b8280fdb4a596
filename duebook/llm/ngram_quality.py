"""Quality filtering: fixed length and repetition thresholds, then a calibrated n-gram classifier.

The classifier is a logistic regression on the relative frequencies of hashed word and character
n-grams. Platt scaling on out-of-fold margins turns its output into a probability, so that the
thresholds remain valid when the model is retrained.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from duebook.llm.columns import expand_struct
from duebook.llm.examples import bounded_sample
from duebook.llm.text_statistics import (
    count_characters,
    count_lines,
    count_repeated_words,
)
from duebook.llm.texts import (
    HASH_MULTIPLIER,
    TokenizedTexts,
    to_code_points,
    apply_text_udf,
    to_struct_array,
)

MAX_EXAMPLES = 4_000

_BUCKET_BITS = 18
# N-grams that cross a text boundary go to an extra sentinel bucket, whose weight stays 0.
_NUM_BUCKETS = 2**_BUCKET_BITS
_WORD_NGRAM_SIZES = (1, 2)
_CHAR_NGRAM_SIZES = (2, 3)
_CALIBRATION_FOLDS = 3
_EPOCHS = 4
_LEARNING_RATE = 0.5

# The hash buckets of a text's n-grams, and their relative frequencies.
_SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class NgramModel:
    """Linear model for the calibrated log-odds of good quality, with one weight per hash bucket."""

    weights: np.ndarray
    intercept: float


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds that a text must meet to pass the quality filter."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5


def fit_ngram_model(
    examples: DataFrame, max_examples: int = MAX_EXAMPLES
) -> NgramModel:
    """Train on at most ``max_examples`` rows with a ``text`` and a ``label`` of 0 or 1.

    Texts are hashed on the executors; only the sample's sparse vectors are collected to the driver.
    Rows with any other label are ignored. With no examples, the model predicts 0.5 for every text.
    """
    features = apply_text_udf(
        _vectorize_texts, "buckets array<int>, shares array<float>", col("text")
    )
    vectorized = expand_struct(
        examples.filter("label IN (0, 1)").select("text", "label"), features
    )
    sample = bounded_sample(vectorized.drop("text"), max_examples).toArrow()
    labels = sample["label"].to_numpy().astype(np.float64)
    vectors = [
        (buckets.values.to_numpy(), frequencies.values.to_numpy())
        for buckets, frequencies in zip(
            sample["buckets"], sample["shares"], strict=True
        )
    ]

    folds = np.arange(len(labels)) % _CALIBRATION_FOLDS
    models = [
        _fit_adagrad(vectors, labels, np.flatnonzero(folds != fold))
        for fold in range(_CALIBRATION_FOLDS)
    ]
    margins = [
        models[fold].weights[buckets] @ frequencies + models[fold].intercept
        for fold, (buckets, frequencies) in zip(folds, vectors, strict=True)
    ]
    slope, offset = _fit_platt_scaling(np.array(margins), labels)
    return NgramModel(
        (slope * np.mean([model.weights for model in models], axis=0)).astype(
            np.float32
        ),
        float(slope * np.mean([model.intercept for model in models]) + offset),
    )


def apply_quality_rules(
    docs: DataFrame,
    model: NgramModel,
    thresholds: QualityThresholds = QualityThresholds(),
    text_col: str = "text",
) -> DataFrame:
    """Add quality metrics and pass/fail flags for each full text, in one scan without a shuffle.

    Adds the following columns, replacing any with the same names:

    - ``n_words`` and ``n_symbols``: the word and symbol counts.
    - ``word_chars``: the number of code points in words.
    - ``n_dup_lines``: the number of lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: the number of words in word trigrams that occur more than once.
    - ``probability``: the model's predicted probability of good quality.
    - ``base_failed``: whether the text is too short or too repetitive.
    - ``kept``: whether the text meets all thresholds.

    A null or empty text gets zero counts and is too short. All rows are preserved, including
    duplicates, and empty input gives empty output. A task needs memory of a few tens of times the
    size of its longest text.
    """

    def compute_metrics(texts: pa.Array) -> pa.StructArray:
        words, (code_points, lengths) = TokenizedTexts.of(texts), to_code_points(texts)
        margins = np.full(len(texts), model.intercept)
        for buckets, text_idx, ngram_counts in _hash_ngrams(
            words, code_points, lengths
        ):
            margins += (
                np.bincount(text_idx, model.weights[buckets], len(texts)) / ngram_counts
            )
        char_counts = count_characters(code_points, lengths)
        return to_struct_array(
            n_words=words.counts,
            word_chars=lengths - char_counts["blank"],
            n_symbols=char_counts["symbol"],
            n_dup_lines=count_lines(texts)[1],
            n_repeat_words=count_repeated_words(words),
            probability=_sigmoid(margins),
        )

    counts_ddl = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    too_short = col("n_words") < thresholds.min_words
    too_repetitive = 100 * col("n_repeat_words") > thresholds.max_repeat_percent * col(
        "n_words"
    )
    passes_classifier = col("probability") >= thresholds.min_probability
    return (
        expand_struct(
            docs,
            apply_text_udf(
                compute_metrics, f"{counts_ddl}, probability double", col(text_col)
            ),
        )
        .withColumn("base_failed", too_short | too_repetitive)
        .withColumn("kept", ~col("base_failed") & passes_classifier)
    )


def _hash_ngrams(
    words: TokenizedTexts, code_points: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the hash buckets, text indices and per-text counts for each n-gram type and size."""
    ngram_types = (
        (words.hashes(), words.counts, _WORD_NGRAM_SIZES),
        (code_points.astype(np.uint64), lengths, _CHAR_NGRAM_SIZES),
    )
    for type_idx, (tokens, counts, sizes) in enumerate(ngram_types):
        text_idx = np.repeat(np.arange(len(counts)), counts)
        ends = np.cumsum(counts)
        hashes = tokens * HASH_MULTIPLIER
        for size in range(1, max(sizes) + 1):
            if size > 1:
                hashes[: 1 - size] += tokens[size - 1 :]
                hashes *= HASH_MULTIPLIER
            if size not in sizes:
                continue
            buckets = (hashes >> np.uint64(64 - _BUCKET_BITS)).view(np.int64)
            if size == 2:
                # Bigrams of a repeated token share one feature: most are too rare to learn alone.
                buckets[:-1][tokens[:-1] == tokens[1:]] = type_idx
            for from_end in range(1, size):
                buckets[ends[counts >= from_end] - from_end] = _NUM_BUCKETS
            yield buckets, text_idx, np.maximum(counts - size + 1, 1)


def _vectorize_texts(texts: pa.Array) -> pa.StructArray:
    keys, frequencies = [], []
    for buckets, text_idx, ngram_counts in _hash_ngrams(
        TokenizedTexts.of(texts), *to_code_points(texts)
    ):
        ngram_keys = (text_idx * _NUM_BUCKETS + buckets)[buckets != _NUM_BUCKETS]
        unique_keys, counts = np.unique(ngram_keys, return_counts=True)
        keys.append(unique_keys)
        frequencies.append(counts / ngram_counts[unique_keys // _NUM_BUCKETS])
    unique_keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(inverse, np.concatenate(frequencies)).astype(np.float32)
    offsets = np.searchsorted(
        unique_keys, np.arange(len(texts) + 1) * _NUM_BUCKETS
    ).astype(np.int32)
    return to_struct_array(
        buckets=pa.ListArray.from_arrays(
            offsets, (unique_keys % _NUM_BUCKETS).astype(np.int32)
        ),
        shares=pa.ListArray.from_arrays(offsets, totals),
    )


def _fit_adagrad(
    vectors: Sequence[_SparseVector], labels: np.ndarray, train_idx: np.ndarray
) -> NgramModel:
    """Minimise the logistic loss on the examples in ``train_idx`` using AdaGrad."""
    weights = np.zeros(_NUM_BUCKETS + 1)
    grad_sq_sums = np.full(_NUM_BUCKETS + 1, 1e-4)
    intercept, intercept_grad_sq_sum = 0.0, 1.0
    for index in np.tile(train_idx, _EPOCHS):
        buckets, frequencies = vectors[index]
        error = _sigmoid(weights[buckets] @ frequencies + intercept) - labels[index]
        gradient = error * frequencies
        grad_sq_sums[buckets] += gradient**2
        weights[buckets] -= _LEARNING_RATE * gradient / np.sqrt(grad_sq_sums[buckets])
        intercept_grad_sq_sum += error**2
        intercept -= _LEARNING_RATE * error / np.sqrt(intercept_grad_sq_sum)
    return NgramModel(weights, intercept)


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the slope and offset that map margins to log-odds. Smoothed targets keep both finite."""
    n_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(50):
        predictions = _sigmoid(inputs @ coefficients)
        hessian = (inputs.T * predictions * (1 - predictions)) @ inputs + 1e-3 * np.eye(
            2
        )
        coefficients -= np.linalg.solve(hessian, inputs.T @ (predictions - targets))
    return coefficients


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)
