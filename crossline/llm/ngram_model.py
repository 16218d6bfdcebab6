"""Logistic regression on hashed word and character n-grams, calibrated by Platt scaling."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from crossline.llm import arrays
from crossline.llm.training import TextScorer, sigmoid
from crossline.llm.words import to_code_points, tokenize_on_whitespace

WORD_NGRAMS = (1, 2)
CHARACTER_NGRAMS = (2, 3)
BUCKET_BITS = 18

_BUCKETS = 1 << BUCKET_BITS
_CHARACTER_BASE = np.uint32(0x9E3779B1)
_CALIBRATION_FOLDS = 4
_EPOCHS = 4
_LEARNING_RATE = 1.0
_NEWTON_STEPS = 50

Example = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class NgramModel(TextScorer):
    """Linear model with one weight per hash bucket and a bias, both with calibration already applied."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, texts: pa.Array, labels: np.ndarray, seed: int = 0) -> NgramModel:
        """Train one model per fold, average the models and calibrate on the out-of-fold margins."""
        examples: list[Example] = []
        for offsets, buckets, values in map(
            ngram_features, arrays.iter_text_slices(texts)
        ):
            examples += zip(
                np.split(buckets, offsets[1:-1]), np.split(values, offsets[1:-1])
            )
        rng = np.random.default_rng(seed)
        rows_by_label = np.argsort(labels, kind="stable")
        weights = np.zeros(_BUCKETS)
        bias = 0.0
        margins = np.zeros(len(labels))
        for fold in range(_CALIBRATION_FOLDS):
            held_out = rows_by_label[fold::_CALIBRATION_FOLDS]
            fold_weights, fold_bias = _fit_sgd(
                examples, labels, np.setdiff1d(rows_by_label, held_out), rng
            )
            margins[held_out] = [
                fold_weights[examples[row][0]] @ examples[row][1] + fold_bias
                for row in held_out
            ]
            weights += fold_weights / _CALIBRATION_FOLDS
            bias += fold_bias / _CALIBRATION_FOLDS
        slope, intercept = fit_platt_scaling(margins, labels)
        return cls((slope * weights).astype(np.float32), slope * bias + intercept)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        offsets, buckets, values = ngram_features(texts)
        return sigmoid(
            arrays.row_sums(self.weights.take(buckets) * values, offsets, np.float64)
            + self.bias
        )


def ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed n-gram features in CSR format: row offsets, bucket indices and values.

    Values are the square roots of the buckets' relative frequencies, giving vectors of unit L2 norm.
    """
    key_dtype = np.min_scalar_type((len(texts) + 1) * _BUCKETS)
    text_keys = np.arange(len(texts) + 1, dtype=key_dtype) << BUCKET_BITS
    words, keys = tokenize_on_whitespace(texts), []
    for ngram_size in WORD_NGRAMS:
        text_indices, _, hashes = words.ngrams(ngram_size)
        keys.append(text_keys[text_indices] | (hashes % _BUCKETS).astype(key_dtype))
    code_points, text_offsets = to_code_points(texts)
    char_text_keys = np.repeat(text_keys[:-1], np.diff(text_offsets))
    for ngram_size in CHARACTER_NGRAMS:
        hashes = np.full(
            max(len(code_points) - ngram_size + 1, 0), ngram_size, np.uint32
        )
        for position in range(ngram_size):
            hashes = (
                hashes + code_points[position : position + len(hashes)]
            ) * _CHARACTER_BASE
        ngram_text_keys = char_text_keys[: len(hashes)]
        keys.append(
            (ngram_text_keys | hashes >> 32 - BUCKET_BITS)[
                ngram_text_keys == char_text_keys[ngram_size - 1 :]
            ]
        )

    keys = np.sort(np.concatenate(keys))
    run_starts = np.flatnonzero(arrays.run_start_mask(keys))
    offsets = np.searchsorted(keys[run_starts], text_keys)
    totals = np.repeat(np.diff(np.searchsorted(keys, text_keys)), np.diff(offsets))
    frequencies = np.divide(
        np.diff(run_starts, append=len(keys)), totals, dtype=np.float32
    )
    return (
        offsets,
        (keys[run_starts] & _BUCKETS - 1).astype(np.int32),
        np.sqrt(frequencies),
    )


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to log-odds, using Platt's smoothed targets."""
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        predictions = sigmoid(inputs @ coefficients)
        hessian = (inputs.T * predictions * (1 - predictions)) @ inputs + 1e-3 * np.eye(
            2
        )
        coefficients -= np.linalg.solve(hessian, (predictions - targets) @ inputs) / 2
    return float(coefficients[0]), float(coefficients[1])


def _fit_sgd(
    examples: list[Example],
    labels: np.ndarray,
    train_rows: np.ndarray,
    rng: np.random.Generator,
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias on ``train_rows`` by stochastic gradient descent.

    Using few epochs and a decaying learning rate keeps the weights small.
    """
    weights = np.zeros(_BUCKETS, np.float32)
    bias = 0.0
    order = np.concatenate([rng.permutation(train_rows) for _ in range(_EPOCHS)])
    for row, learning_rate in zip(
        order, np.linspace(_LEARNING_RATE, 0, len(order), endpoint=False)
    ):
        buckets, values = examples[row]
        active_weights = weights.take(buckets)
        step = float(
            learning_rate * (labels[row] - sigmoid(active_weights @ values + bias))
        )
        weights.put(buckets, active_weights + step * values)
        bias += step / 10
    return weights, bias
