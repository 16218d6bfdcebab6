"""Quality classifier using attention-based multiple-instance learning (Ilse et al., 2018).

Each document is a bag of passages with a single label. The network encodes the passages, pools them
with gated attention, and scores the pooled vector with a logistic layer. All three layers are trained
jointly on the document labels.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossline.llm import arrays
from crossline.llm.corpus import deduplicate_by_id
from crossline.llm.passages import passage_features
from crossline.llm.training import (
    ConstantScorer,
    SampleLimits,
    TextScorer,
    sample_labelled_texts,
    sigmoid,
)

ACCEPTANCE_THRESHOLD = 0.7

_ENCODING_SIZE = 24
_ATTENTION_SIZE = 12
_STEPS = 800
_BAGS_PER_STEP = 64
_PASSAGES_PER_STEP = 2048
_LEARNING_RATE = 0.02
_PRIOR_PRECISION = 1.0
_MOMENT_DECAYS = (0.9, 0.99)


class Weights(NamedTuple):
    """The network's trainable parameters, or their gradients."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class ForwardPass:
    """A forward pass over a batch in which bag ``i`` spans ``bag_sizes[i]`` consecutive rows of ``features``."""

    def __init__(
        self, weights: Weights, features: np.ndarray, bag_sizes: np.ndarray
    ) -> None:
        self._weights = weights
        self._features = features
        self._sizes = bag_sizes
        bag_starts = arrays.sizes_to_offsets(bag_sizes)[:-1]
        self._encoded = np.tanh(features @ weights.encoder + weights.encoder_bias)
        self._content = np.tanh(self._encoded @ weights.content)
        self._gate = sigmoid(self._encoded @ weights.gate)
        scores = (self._content * self._gate) @ weights.attention
        exp_scores = np.exp(
            scores - np.repeat(np.maximum.reduceat(scores, bag_starts), bag_sizes)
        )
        self.attention = exp_scores / np.repeat(
            np.add.reduceat(exp_scores, bag_starts), bag_sizes
        )
        self._pooled = np.add.reduceat(
            self.attention[:, None] * self._encoded, bag_starts
        )
        self.probabilities = sigmoid(
            self._pooled @ weights.output + weights.output_bias
        )

    def gradient(self, labels: np.ndarray) -> Weights:
        """Return the gradient of the mean cross-entropy loss with respect to the weights."""
        weights = self._weights
        encoded = self._encoded
        content = self._content
        gate = self._gate
        d_logit = (self.probabilities - labels) / len(labels)
        d_passage = np.repeat(d_logit, self._sizes) * self.attention
        d_scores = d_passage * (
            (encoded - np.repeat(self._pooled, self._sizes, axis=0)) @ weights.output
        )
        d_gated = np.outer(d_scores, weights.attention)
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_encoded = (
            np.outer(d_passage, weights.output)
            + d_content @ weights.content.T
            + d_gate @ weights.gate.T
        )
        d_preactivation = d_encoded * (1 - encoded**2)
        return Weights(
            encoder=self._features.T @ d_preactivation,
            encoder_bias=d_preactivation.sum(axis=0),
            content=encoded.T @ d_content,
            gate=encoded.T @ d_gate,
            attention=d_scores @ (content * gate),
            output=d_logit @ self._pooled,
            output_bias=d_logit.sum(keepdims=True),
        )


@dataclass(frozen=True)
class AttentionModel(TextScorer):
    """A trained attention network and the mean feature vector used to centre its inputs."""

    weights: Weights
    centre: np.ndarray

    @classmethod
    def fit(cls, texts: pa.Array, labels: np.ndarray, seed: int = 0) -> AttentionModel:
        """Train with Adam, minimising cross-entropy with a Gaussian prior on the weights (L2 regularisation)."""
        features, bag_sizes = map(
            np.concatenate, zip(*map(passage_features, arrays.iter_text_slices(texts)))
        )
        feature_mean = features.mean(axis=0, dtype=np.float64)
        bag_offsets = arrays.sizes_to_offsets(bag_sizes)
        rng = np.random.default_rng(seed)
        weights = initialise_weights(features.shape[1], rng)
        adam_state = [np.zeros((2, *param.shape)) for param in weights]
        for step in range(1, _STEPS + 1):
            bag_ids = rng.integers(len(labels), size=_BAGS_PER_STEP)
            bag_ids = bag_ids[
                : max(
                    np.searchsorted(np.cumsum(bag_sizes[bag_ids]), _PASSAGES_PER_STEP),
                    1,
                )
            ]
            batch_features = (
                features[arrays.concat_ranges(bag_offsets[bag_ids], bag_sizes[bag_ids])]
                - feature_mean
            )
            grads = ForwardPass(weights, batch_features, bag_sizes[bag_ids]).gradient(
                labels[bag_ids]
            )
            for param, grad, moments in zip(weights, grads, adam_state):
                param -= _adam_step(
                    grad + _PRIOR_PRECISION / len(labels) * param, moments, step
                )
        return cls(weights, feature_mean)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return self._run(texts).probabilities

    def attention(self, text: str) -> np.ndarray:
        """Return the attention weight of each passage in ``text``."""
        return self._run(pa.array([text])).attention

    def _run(self, texts: pa.Array) -> ForwardPass:
        features, bag_sizes = passage_features(texts)
        return ForwardPass(self.weights, features - self.centre, bag_sizes)


def fit_quality_classifier(
    docs: DataFrame, labels: DataFrame, bound: SampleLimits = SampleLimits()
) -> TextScorer:
    """Fit the classifier on a sample of the documents labelled in ``labels.quality``, capped by ``bound``.

    Labels in the held-out fold are never read. If there is only one class, the model scores every text
    with that label. If there are no labels, it scores every text as 1.
    """
    texts, targets = sample_labelled_texts(docs, labels, bound)
    return ConstantScorer.if_nothing_to_learn(targets) or AttentionModel.fit(
        texts, targets
    )


def score_quality(
    docs: DataFrame, model: TextScorer, *passthrough_cols: str
) -> DataFrame:
    """Return ``doc_id, text``, the ``passthrough_cols`` and a ``score`` from 0 to 1 for each document.

    Null or empty text is scored as a single empty passage. Long texts are not truncated. Identical texts
    get identical scores. Empty input returns no rows. See :mod:`crossline.llm.corpus` for the handling of
    null or duplicate ids and extra columns. A passthrough column named ``score`` is overwritten.
    """
    return deduplicate_by_id(docs, *passthrough_cols).withColumn(
        "score", model.score(F.col("text"))
    )


def initialise_weights(n_features: int, rng: np.random.Generator) -> Weights:
    """Return small random initial weights for a network with ``n_features`` inputs."""

    def random_normal(*shape: int) -> np.ndarray:
        return rng.normal(scale=shape[0] ** -0.5, size=shape)

    return Weights(
        encoder=random_normal(n_features, _ENCODING_SIZE),
        encoder_bias=random_normal(_ENCODING_SIZE),
        content=random_normal(_ENCODING_SIZE, _ATTENTION_SIZE),
        gate=random_normal(_ENCODING_SIZE, _ATTENTION_SIZE),
        attention=random_normal(_ATTENTION_SIZE),
        output=random_normal(_ENCODING_SIZE),
        output_bias=np.zeros(1),
    )


def _adam_step(grad: np.ndarray, moments: np.ndarray, step: int) -> np.ndarray:
    """Update both moment estimates in place and return the Adam update. The learning rate decays linearly to 0."""
    bias_corrected = []
    for i, decay in enumerate(_MOMENT_DECAYS):
        moments[i] += (1 - decay) * (grad ** (i + 1) - moments[i])
        bias_corrected.append(moments[i] / (1 - decay**step))
    return (
        _LEARNING_RATE
        * (1 - step / _STEPS)
        * bias_corrected[0]
        / (np.sqrt(bias_corrected[1]) + 1e-8)
    )
