"""Split texts into passages and extract a fixed-length feature vector for each passage."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from crossline.llm import arrays
from crossline.llm.words import TokenizedTexts, tokenize_on_whitespace

PASSAGE_WORDS = 64
WORD_BUCKETS = 64

# The relative frequency of each character class in a passage is a separate feature.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.punctuation,
    ".,",
    "\n",
)
_CLASS_MEMBERS = np.array(
    [[chr(byte) in chars for chars in _CHARACTER_CLASSES] for byte in range(256)],
    np.float32,
)


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the passage count of each text.

    Each text is split evenly into passages of up to :data:`PASSAGE_WORDS` words, which together cover
    all its bytes; an empty text yields one empty passage. Each row holds summary statistics (character
    classes, repetition, length) and the square roots of the byte and hashed-word relative frequencies.
    """
    words = tokenize_on_whitespace(texts)
    passage_counts = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    text_indices = arrays.row_indices(passage_counts)
    passage_indices = arrays.concat_ranges(0, passage_counts)
    first_words = (
        words.offsets[text_indices]
        + passage_indices * words.counts[text_indices] // passage_counts[text_indices]
    )
    word_bounds = np.append(first_words, len(words.hashes))
    first_bytes = np.where(
        passage_indices > 0,
        np.append(words.starts, 0)[first_words],
        words.text_offsets[text_indices],
    )

    n_words = np.diff(word_bounds)
    n_bytes = np.diff(first_bytes, append=len(words.data))
    byte_frequencies = _relative_frequencies(words.data, n_bytes, 256)
    word_frequencies = _relative_frequencies(
        (words.hashes % WORD_BUCKETS).view(np.int64), n_words, WORD_BUCKETS
    )
    repetition_rates = [
        arrays.row_sums(flags, word_bounds) / np.maximum(n_words, 1)
        for flags in _repetition_flags(words, n_words)
    ]
    length_features = [
        n_words / PASSAGE_WORDS,
        np.tanh(n_bytes / np.maximum(n_words, 1) / 16),
    ]
    stats = 4 * np.column_stack(
        [byte_frequencies @ _CLASS_MEMBERS, *repetition_rates, *length_features]
    )
    return (
        np.hstack(
            [stats, np.sqrt(byte_frequencies), np.sqrt(word_frequencies) / 4],
            dtype=np.float32,
        ),
        passage_counts,
    )


def _relative_frequencies(
    values: np.ndarray, sizes: np.ndarray, n_bins: int
) -> np.ndarray:
    flat_indices = np.repeat(np.arange(len(sizes)) * n_bins, sizes) + values
    counts = np.bincount(flat_indices, minlength=len(sizes) * n_bins).reshape(
        -1, n_bins
    )
    return np.divide(counts, np.maximum(sizes, 1)[:, None], dtype=np.float32)


def _repetition_flags(
    words: TokenizedTexts, words_per_passage: np.ndarray
) -> list[np.ndarray]:
    """Return three per-word masks: repeated in its passage, equal to the previous word, and in a repeated trigram."""
    passage_word_keys = words.hashes + arrays.row_indices(words_per_passage).view(
        np.uint64
    )
    return [
        arrays.is_repeated(passage_word_keys),
        ~arrays.run_start_mask(passage_word_keys),
        words.in_repeated_ngram(3),
    ]
