"""Deduplicate lines, paragraphs and passages by hashing normalised text units.

Each unit is normalised to its lowercase words and hashed to 128 bits. Units are grouped by digest across
the corpus; the first occurrence is kept and the rest are removed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from crossline.llm.arrays import iter_batch_slices, concat_ranges
from crossline.llm.corpus import get_document_texts, materialise
from crossline.llm.spans import remove_spans
from crossline.llm.words import TokenizedTexts, is_whitespace, tokenize_alphanumeric
from crossline.operators.skew import find_hot_keys

_DIGEST_COLUMNS = ["high", "low"]
_UNITS_SCHEMA = (
    "high BIGINT, low BIGINT, rank DOUBLE, doc_id BIGINT, start BIGINT, end BIGINT"
)
_NEWLINE = ord("\n")

# Shorter lines (e.g. verse) are also winnowed, so duplicates with different line wrapping are still detected.
_FULL_LINE_WORDS = 5

# ASCII terminators end a sentence only before whitespace. CJK is written without spaces, so needs none.
_ASCII_TERMINATORS = [ord(char) for char in ".!?"]
_CJK_TERMINATORS = [ord(char) for char in "。！？"]


@dataclass(frozen=True)
class UnitSettings:
    """Settings for splitting text into deduplication units.

    Units are lines, or blocks separated by blank lines if ``paragraphs`` is set. Only those with at least
    ``min_words`` words (one by default) are hashed. Passages are often pasted mid-line, so each sentence
    also starts a unit made of the fewest whole sentences totalling at least ``passage_words`` words.

    If a window of ``stretch_words`` words contains no units other than short lines, as in unpunctuated
    text or verse, an n-gram of about half the window becomes a unit. A duplicate as long as the window is
    therefore always at least partly removed, unless it overlaps its first occurrence.

    Set ``passage_words=None`` to hash only lines or paragraphs.
    """

    paragraphs: bool = False
    min_words: int = 1
    passage_words: int | None = 15
    stretch_words: int = 50


def find_duplicate_units(
    docs: DataFrame, units: UnitSettings = UnitSettings(), rank: Column | None = None
) -> DataFrame:
    """Return ``doc_id, start, end, first_doc_id, first_start`` for each occurrence of a unit after its first.

    Occurrences are ordered by ``rank``, a numeric expression over the document's row, then by ``doc_id``
    and position. Null ranks sort last. Offsets are in code points of the original text.
    """
    rank = F.coalesce(F.lit(rank).cast("double"), F.lit(float("inf")))
    ranked_docs = get_document_texts(
        docs.select("doc_id", "text", rank.alias("rank")), "rank"
    )
    hashed_units = materialise(
        ranked_docs.mapInArrow(partial(_hash_units, units), _UNITS_SCHEMA),
        "units",
        bulky=True,
    )
    first_occurrences = materialise(
        hashed_units.groupBy(*_DIGEST_COLUMNS)
        .agg(
            F.count("*").alias("copies"),
            F.min(F.struct("rank", "doc_id", "start")).alias("first"),
        )
        .where("copies > 1")
        .selectExpr(
            *_DIGEST_COLUMNS,
            "copies",
            "first.doc_id AS first_doc_id",
            "first.start AS first_start",
        ),
        "first-units",
    )
    return (
        find_hot_keys(first_occurrences, _DIGEST_COLUMNS, weight="copies")
        .join(hashed_units, first_occurrences, spread_by=["doc_id", "start"])
        .where("doc_id != first_doc_id OR start != first_start")
        .select("doc_id", "start", "end", "first_doc_id", "first_start")
    )


def remove_duplicate_units(
    docs: DataFrame, units: UnitSettings = UnitSettings(), rank: Column | None = None
) -> DataFrame:
    """Remove the spans found by :func:`find_duplicate_units` and return ``doc_id, size, n_removed, removed, text``.

    ``removed`` holds the original offsets of the removed spans; lines are removed with their line break.
    Null and empty texts are returned as empty strings. Long texts are not truncated. Duplicates within a
    single document are also removed. Among identical texts, the first by rank is kept and the others have
    all their units removed. Empty input returns no rows. See :mod:`crossline.llm.corpus` for the handling
    of null ids, duplicate ids and extra columns.
    """
    return remove_spans(
        get_document_texts(docs),
        materialise(find_duplicate_units(docs, units, rank), "repeats"),
    )


def _hash_units(
    units: UnitSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_batch_slices(batches):
        words = tokenize_alphanumeric(batch["text"])
        starts, ends = _unit_bounds(words, units)
        hash_bytes = words.hashes.tobytes()
        byte_starts, byte_ends = (
            (8 * np.searchsorted(words.starts, offsets)).tolist()
            for offsets in (starts, ends)
        )
        digests = b"".join(
            xxh3_128_digest(hash_bytes[start:end])
            for start, end in zip(byte_starts, byte_ends)
        )
        high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
        text_indices = np.searchsorted(words.text_offsets, starts, "right") - 1
        yield pa.record_batch(
            {
                "high": high,
                "low": low,
                "rank": batch["rank"].take(text_indices),
                "doc_id": batch["doc_id"].take(text_indices),
                "start": starts - words.text_offsets[text_indices],
                "end": ends - words.text_offsets[text_indices],
            }
        )


def _unit_bounds(words: TokenizedTexts, units: UnitSettings) -> np.ndarray:
    """Return the start and end offsets of all units in a batch as an array of shape ``(2, n_units)``."""
    breaks = np.flatnonzero(words.data == _NEWLINE)
    if units.paragraphs:
        non_whitespace_counts = np.cumsum(~is_whitespace(words.data))[breaks]
        text_indices = np.searchsorted(words.text_offsets, breaks, "right")
        breaks = breaks[1:][
            (np.diff(non_whitespace_counts) == 0) & (np.diff(text_indices) == 0)
        ]
    boundaries = np.union1d(words.text_offsets, breaks + 1)
    lines = np.stack([boundaries[:-1], boundaries[1:]])
    word_counts = np.diff(np.searchsorted(words.starts, boundaries))
    has_min_words = word_counts >= max(units.min_words, 1)
    if not units.passage_words:
        return lines[:, has_min_words]
    passages = _passage_bounds(words, boundaries, units.passage_words)
    covered_bounds = np.hstack(
        [lines[:, has_min_words & (word_counts >= _FULL_LINE_WORDS)], passages]
    )
    return np.hstack(
        [
            lines[:, has_min_words],
            passages,
            _winnowed_bounds(words, covered_bounds, units.stretch_words),
        ]
    )


def _passage_bounds(
    words: TokenizedTexts, unit_boundaries: np.ndarray, min_words: int
) -> np.ndarray:
    """Return the bounds of sentence runs with at least ``min_words`` words that span only part of one line or paragraph."""
    code_points = words.data
    ascii_ends = (
        np.flatnonzero(
            np.isin(code_points[:-1], _ASCII_TERMINATORS, kind="sort")
            & is_whitespace(code_points[1:])
        )
        + 2
    )
    ascii_ends = ascii_ends[~np.isin(ascii_ends - 1, words.text_offsets)]
    cjk_ends = np.flatnonzero(np.isin(code_points, _CJK_TERMINATORS, kind="sort")) + 1
    boundaries = np.unique(np.concatenate([unit_boundaries, ascii_ends, cjk_ends]))
    word_offsets = np.searchsorted(words.starts, boundaries)
    first = np.flatnonzero(np.diff(word_offsets))
    last = np.minimum(
        np.searchsorted(word_offsets, word_offsets[first] + min_words),
        len(boundaries) - 1,
    )
    unit_indices = np.searchsorted(unit_boundaries, boundaries[first], "right") - 1
    word_counts = word_offsets[last] - word_offsets[first]
    unit_word_counts = np.diff(np.searchsorted(words.starts, unit_boundaries))[
        unit_indices
    ]
    is_valid = (
        (word_counts >= min_words)
        & (word_counts < unit_word_counts)
        & (boundaries[last] <= unit_boundaries[unit_indices + 1])
    )
    starts = boundaries[first[is_valid]]
    ends = boundaries[last[is_valid]]
    return np.stack([starts, ends - (code_points[ends - 1] == _NEWLINE)])


def _winnowed_bounds(
    words: TokenizedTexts, bounds: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the bounds of the minimum-hash n-gram in each window that contains none of ``bounds``.

    Implements winnowing (Schleimer, Wilkerson and Aiken, 2003) with n-grams of just over half the window.
    The selection depends only on the window, so duplicate windows select the same n-gram, and the n-grams
    selected by adjacent windows overlap.
    """
    ngram_size = window_size // 2 + 1
    n_candidates = window_size - ngram_size + 1
    text_indices, ngram_starts, hashes = words.ngrams(ngram_size)
    # Break ties between identical n-grams by position; otherwise periodic text would yield one unit per word.
    tiebreakers = (ngram_starts - words.offsets[text_indices]) % n_candidates
    sort_keys = np.zeros(len(words.hashes), np.uint64)
    sort_keys[ngram_starts] = (
        hashes // n_candidates * n_candidates + tiebreakers.astype(np.uint64)
    )
    selected = window_starts = _find_uncovered_windows(words, bounds, window_size)
    for offset in range(1, n_candidates):
        selected = np.where(
            sort_keys[window_starts + offset] < sort_keys[selected],
            window_starts + offset,
            selected,
        )
    selected = np.unique(selected)
    return np.stack([words.starts[selected], words.ends[selected + ngram_size - 1]])


def _find_uncovered_windows(
    words: TokenizedTexts, bounds: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the start index of each window of ``window_size`` words with no unit strictly inside it."""
    starts, ends = np.searchsorted(words.starts, bounds)
    nearest_end = np.full(len(words.hashes) + 1, len(words.hashes))
    np.minimum.at(nearest_end, starts, ends)
    nearest_end = np.minimum.accumulate(nearest_end[::-1])[::-1]
    window_starts = concat_ranges(
        words.offsets[:-1], np.maximum(words.counts - window_size + 1, 0)
    )
    return window_starts[nearest_end[window_starts + 1] >= window_starts + window_size]
