"""Tokenize batches of texts into words, and compute 64-bit hashes of words and word n-grams."""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crossline.llm import arrays

_NGRAM_BASE = np.uint64(0xD6E8FEB86659FD93)
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split into words. Text i has the words from ``offsets[i]`` to ``offsets[i + 1]``.

    ``data`` holds the concatenated texts, as bytes or code points. ``text_offsets``, ``starts`` and
    ``ends`` are indices into it.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    def ngrams(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first word index and hash of every n-gram of ``size`` words within a text."""
        counts = np.maximum(self.counts - size + 1, 0)
        rolling_hashes = np.zeros(max(len(self.hashes) - size + 1, 0), np.uint64)
        for offset in range(size):
            rolling_hashes *= _NGRAM_BASE
            rolling_hashes += self.hashes[offset : offset + len(rolling_hashes)]
        ngram_starts = arrays.concat_ranges(self.offsets[:-1], counts)
        return (
            arrays.row_indices(counts),
            ngram_starts,
            arrays.mix64(rolling_hashes[ngram_starts]),
        )

    def in_repeated_ngram(self, size: int) -> np.ndarray:
        """Return a mask of the words in any n-gram of ``size`` words that occurs more than once in its text."""
        text_indices, ngram_starts, hashes = self.ngrams(size)
        repeated_starts = ngram_starts[
            arrays.is_repeated(hashes + text_indices.astype(np.uint64))
        ]
        mask = np.zeros(len(self.hashes), bool)
        for offset in range(size):
            mask[repeated_starts + offset] = True
        return mask


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the offsets of the text boundaries."""
    joined = str(arrays.flatten_bytes(texts)[0], "utf-8")
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    return code_points, arrays.sizes_to_offsets(pc.utf8_length(texts).to_numpy())


def tokenize_on_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace, without normalization. Positions are byte offsets."""
    data, text_offsets = arrays.flatten_bytes(texts)
    return _tokenize(data, text_offsets, ~is_whitespace(data), data)


def tokenize_alphanumeric(texts: pa.Array) -> TokenizedTexts:
    """Split texts into case-insensitive runs of Unicode letters, marks and digits. Positions are code point offsets."""
    code_points, text_offsets = to_code_points(texts)
    case_folded = _build_case_fold_table(
        int(code_points.max(initial=0)).bit_length()
    ).take(code_points)
    return _tokenize(code_points, text_offsets, case_folded != 0, case_folded)


def _tokenize(
    data: np.ndarray,
    text_offsets: np.ndarray,
    word_mask: np.ndarray,
    hash_input: np.ndarray,
) -> TokenizedTexts:
    starts, ends = arrays.find_true_runs(word_mask, text_offsets)
    hashes = _hash_spans(
        hash_input.view(np.uint8),
        starts * hash_input.itemsize,
        ends * hash_input.itemsize,
    )
    return TokenizedTexts(
        data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets), hashes
    )


@cache
def _build_case_fold_table(bits: int) -> np.ndarray:
    """Map each code point of up to ``bits`` bits to its lowercase form, or to 0 for non-word characters."""
    characters = map(chr, range(min(1 << bits, sys.maxunicode + 1)))
    case_folded = (
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LMN" else 0
        for char in characters
    )
    return np.fromiter(case_folded, "<u4")


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span by mixing its 8-byte chunks with their positions and summing the results."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    chunk_counts = (ends - starts + 7) // 8
    positions = np.repeat(starts, chunk_counts) + 8 * arrays.concat_ranges(
        0, chunk_counts
    )
    remaining_bytes = np.repeat(ends, chunk_counts) - positions
    chunks = uint64_view[positions] & _LOW_BYTES[np.minimum(remaining_bytes, 8)]
    chunk_hashes = arrays.mix64(arrays.mix64(chunks) + remaining_bytes.view(np.uint64))
    return arrays.row_sums(
        chunk_hashes, arrays.sizes_to_offsets(chunk_counts), np.uint64
    )
