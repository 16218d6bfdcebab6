"""Shared training utilities for the quality models: the holdout split and bounded sampling of labelled texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossline.llm.arrays import iter_text_slices
from crossline.llm.corpus import get_document_texts, materialise

_FOLDS = 4
_HELD_OUT_FOLD = 2


@dataclass(frozen=True)
class SampleLimits:
    """Upper bounds on the document count and total text bytes of a training sample."""

    documents: int = 6000
    text_bytes: int = 12 << 20


class TextScorer:
    """Base class for fitted models that predict a probability from the text alone."""

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text in a small batch of non-null texts."""
        raise NotImplementedError

    def score(self, text: Column) -> Column:
        """Return the probability as a column, computed in Arrow batches. Null texts are treated as empty."""

        @F.arrow_udf("double")
        def probability(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [self.probabilities(chunk) for chunk in iter_text_slices(texts)]
                ),
                pa.float64(),
            )

        # Mark the UDF nondeterministic so the optimiser cannot copy it into filters and score each text twice.
        return probability.asNondeterministic()(F.coalesce(text, F.lit("")))


@dataclass(frozen=True)
class ConstantScorer(TextScorer):
    """Fallback scorer used when the training data does not contain both classes."""

    probability: float

    @classmethod
    def if_nothing_to_learn(cls, labels: np.ndarray) -> ConstantScorer | None:
        """Return a scorer that predicts the only class (1 if ``labels`` is empty), or None if both classes occur."""
        classes = np.unique(labels)
        return cls(float(classes.min(initial=1))) if len(classes) < 2 else None

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return np.full(len(texts), self.probability)


def is_held_out(doc_id: Column) -> Column:
    """Return true for the quarter of the documents held out for evaluation."""
    return F.crc32(doc_id.cast("string").cast("binary")) % _FOLDS == _HELD_OUT_FOLD


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> tuple[pa.Array, np.ndarray]:
    """Sample untruncated texts and their ``quality`` labels by id hash, excluding the held-out fold.

    Labels that are null, not 0 or 1, conflicting or without a matching document are ignored.
    """
    texts = get_document_texts(docs)
    id_hash = F.xxhash64("doc_id")
    sampled_labels = (
        labels.where(F.col("quality").isin(0, 1) & ~is_held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .where(F.col("label").isin(0, 1))
        .join(texts, "doc_id", "left_semi")
        .orderBy(id_hash)
        .limit(limits.documents)
    )
    examples = materialise(
        texts.join(F.broadcast(sampled_labels), "doc_id"), "examples"
    )
    selected_ids = []
    remaining_bytes = limits.text_bytes
    for _, doc_id, size in sorted(
        examples.select(id_hash, "doc_id", F.octet_length("text")).collect()
    ):
        if size <= remaining_bytes:
            selected_ids.append(doc_id)
            remaining_bytes -= size
    selected_ids_df = docs.sparkSession.createDataFrame(
        pa.table({"doc_id": pa.array(selected_ids, pa.int64())})
    )
    sample = (
        examples.join(F.broadcast(selected_ids_df), "doc_id")
        .toArrow()
        .sort_by("doc_id")
    )
    return sample["text"].combine_chunks(), sample["label"].to_numpy()


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using ``tanh`` to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
