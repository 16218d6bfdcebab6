"""Token statistics computed from an exact histogram of document lengths.

Each text is tokenized once. The histogram has at most ``sqrt(2 * tokens) + 1`` rows, and its suffix
sums give totals, quantiles and the effect of any context limit without rescanning the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossline.llm.arrays import iter_batch_slices
from crossline.llm.corpus import get_document_texts, materialise
from crossline.llm.tokens import ENCODING_BYTES, Vocabulary
from crossline.llm.totals import with_exclusive_prefix_sums

_LENGTHS_PER_BAND = 128


@dataclass(frozen=True)
class CorpusTotals:
    """Total document and token counts of a corpus."""

    documents: int
    tokens: int


def compute_token_lengths(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id, length``, the untruncated token count of each document."""

    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_slices(batches, max_bytes=ENCODING_BYTES):
            _, offsets = vocabulary.encode(batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "length": np.diff(offsets)}
            )

    return get_document_texts(docs).mapInArrow(
        count_tokens, "doc_id BIGINT, length BIGINT"
    )


def compute_length_histogram(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return a histogram with one row per distinct document ``length``, in tokens.

    - ``n_docs``, ``n_tokens``: counts for the documents of exactly this length.
    - ``docs_at_least``, ``tokens_at_least``: suffix sums over this length and all greater ones.
    - ``share_at_most``: the cumulative fraction of documents up to and including this length.
    - ``truncated_tokens``: the tokens left if every document is truncated to this length. For a limit
      between this length and the previous one, subtract ``(length - limit) * docs_at_least``.

    A null or empty text has length 0, plus the end-of-document token if configured. There is no
    maximum text length. Duplicate texts count once per id. Empty input returns no rows. See
    :mod:`crossline.llm.corpus` for the handling of null ids, duplicate ids and extra columns.
    """
    counts = (
        compute_token_lengths(docs, vocabulary)
        .groupBy("length")
        .agg(F.count("*").alias("n_docs"))
    )
    counts = materialise(
        counts.withColumn("n_tokens", F.col("length") * F.col("n_docs")), "lengths"
    )
    total_docs, total_tokens = counts.agg(F.sum("n_docs"), F.sum("n_tokens")).first()
    suffix_sums = with_exclusive_prefix_sums(
        counts,
        order=-F.col("length"),
        band=-F.floor(F.col("length") / _LENGTHS_PER_BAND),
        sums={"longer_docs": "n_docs", "longer_tokens": "n_tokens"},
    )
    dropped_tokens = F.col("longer_tokens") - F.col("length") * F.col("longer_docs")
    return suffix_sums.select(
        "length",
        "n_docs",
        "n_tokens",
        (F.col("n_docs") + F.col("longer_docs")).alias("docs_at_least"),
        (F.col("n_tokens") + F.col("longer_tokens")).alias("tokens_at_least"),
        (1 - F.col("longer_docs") / F.lit(total_docs)).alias("share_at_most"),
        (F.lit(total_tokens) - dropped_tokens).alias("truncated_tokens"),
    )


def compute_corpus_totals(histogram: DataFrame) -> CorpusTotals:
    """Return the total document and token counts, read from the suffix sums of the shortest length."""
    total_docs, total_tokens = histogram.agg(
        F.max("docs_at_least"), F.max("tokens_at_least")
    ).first()
    return CorpusTotals(total_docs or 0, total_tokens or 0)


def compute_length_quantiles(
    histogram: DataFrame, quantiles: Iterable[float]
) -> dict[float, int | None]:
    """Map each quantile to the smallest length that covers at least that fraction of the documents."""
    total_docs = compute_corpus_totals(histogram).documents
    cumulative_docs = total_docs - F.col("docs_at_least") + F.col("n_docs")
    ranks = {
        quantile: math.ceil(Fraction(str(quantile)) * total_docs)
        for quantile in quantiles
    }
    lengths = [
        F.min(F.when(cumulative_docs >= rank, F.col("length")))
        for rank in ranks.values()
    ]
    return dict(zip(ranks, histogram.agg(*lengths).first())) if ranks else {}


def compute_truncated_totals(
    histogram: DataFrame, limits: Iterable[int]
) -> dict[int, int]:
    """Map each context limit to the total token count after truncating every document to it."""
    limits = list(limits)
    excess_exprs = [
        F.max(
            F.when(
                F.col("length") > limit,
                F.col("tokens_at_least") - limit * F.col("docs_at_least"),
            )
        )
        for limit in limits
    ]
    total_tokens, *excess_counts = histogram.agg(
        F.max("tokens_at_least"), *excess_exprs
    ).first()
    return {
        limit: (total_tokens or 0) - (excess or 0)
        for limit, excess in zip(limits, excess_counts)
    }
