"""Quality filtering with word count and repetition rules, followed by a calibrated n-gram model."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossline.llm.arrays import iter_batch_slices, row_sums
from crossline.llm.corpus import get_document_texts
from crossline.llm.ngram_model import NgramModel
from crossline.llm.training import (
    ConstantScorer,
    SampleLimits,
    TextScorer,
    sample_labelled_texts,
)
from crossline.llm.words import is_whitespace, tokenize_on_whitespace

# Characters that are rare in prose and common in markup and spam.
SYMBOLS = "#*$%&|<>"

_IS_SYMBOL = np.array([chr(byte) in SYMBOLS for byte in range(256)])
_METRICS_SCHEMA = (
    "doc_id BIGINT, n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, "
    "n_repeat_words BIGINT, probability DOUBLE"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5


def fit_ngram_model(
    docs: DataFrame, labels: DataFrame, bound: SampleLimits = SampleLimits()
) -> TextScorer:
    """Fit the n-gram model on a sample of the documents labelled in ``labels.quality``, capped by ``bound``.

    Labels in the held-out fold are never read. If there is only one class, the model returns that label
    as the probability of every text. If there are no labels, it always returns 1.
    """
    texts, targets = sample_labelled_texts(docs, labels, bound)
    return ConstantScorer.if_nothing_to_learn(targets) or NgramModel.fit(texts, targets)


def apply_quality_rules(
    docs: DataFrame,
    model: TextScorer,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute quality metrics and filter flags for each document in a single pass.

    - ``n_words``, ``word_chars``: number of words, split on ASCII whitespace, and their total code points.
    - ``n_symbols``: number of characters from :data:`SYMBOLS`.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words in trigrams that occur more than once in the text.
    - ``probability``: the model's calibrated probability of good quality.
    - ``base_failed``: too short or too repetitive. ``kept``: passes both rules and the probability threshold.

    Null or empty text has no words and fails. Long texts are not truncated. A value equal to a threshold
    passes. Identical texts get identical results. Empty input returns no rows. See
    :mod:`crossline.llm.corpus` for the handling of null or duplicate ids and extra columns.
    """

    def compute_batch_metrics(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_slices(batches):
            texts = batch["text"]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    **_compute_metrics(texts),
                    "probability": model.probabilities(texts),
                }
            )

    too_short = F.col("n_words") < thresholds.min_words
    too_repetitive = 100 * F.col(
        "n_repeat_words"
    ) > thresholds.max_repeat_percent * F.col("n_words")
    return (
        get_document_texts(docs)
        .mapInArrow(compute_batch_metrics, _METRICS_SCHEMA)
        .withColumn("base_failed", too_short | too_repetitive)
        .withColumn(
            "kept",
            ~F.col("base_failed")
            & (F.col("probability") >= thresholds.min_probability),
        )
    )


def _compute_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = tokenize_on_whitespace(texts)
    is_char_start = (words.data & 0xC0) != 0x80
    return {
        "n_words": words.counts,
        "word_chars": row_sums(
            is_char_start & ~is_whitespace(words.data), words.text_offsets
        ),
        "n_symbols": row_sums(_IS_SYMBOL.take(words.data), words.text_offsets),
        "n_dup_lines": np.fromiter(
            map(_count_duplicate_lines, texts.cast(pa.large_binary()).to_pylist()),
            np.int64,
        ),
        "n_repeat_words": row_sums(words.in_repeated_ngram(3), words.offsets),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
