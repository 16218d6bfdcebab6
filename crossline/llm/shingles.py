"""Word shingling and exact Jaccard similarity."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from crossline.llm import arrays
from crossline.llm.words import tokenize_on_whitespace

_MAX_SPARSE_PARTNERS = 8
_COLUMNS_PER_PRODUCT = 1024
_POSTINGS_PER_STEP = 1 << 16


@dataclass(frozen=True)
class JaccardSimilarity:
    """Matches texts whose sets of ``words``-word shingles have a Jaccard similarity of at least ``percent``%."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percentage must be from 1 to 100"
            )

    @property
    def radius(self) -> float:
        """The maximum Jaccard distance between matching texts."""
        return 1 - self.percent / 100

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of each text's sorted, distinct 64-bit shingle hashes, and the count per text.

        Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than the shingle size
        produces a single shingle, and a text with no words produces none.
        """
        slice_results = [
            self._sets_of_slice(text_slice)
            for text_slice in arrays.iter_text_slices(texts)
        ]
        return tuple(map(np.concatenate, zip(*slice_results)))

    def links(
        self, texts: pa.Array, left_mask: np.ndarray, right_mask: np.ndarray
    ) -> np.ndarray:
        """Return a boolean match matrix between the texts selected by ``left_mask`` and by ``right_mask``."""
        shingles, sizes = self.shingle_sets(texts)
        overlaps = _intersection_sizes(
            *[
                (shingles[np.repeat(mask, sizes)], sizes[mask])
                for mask in (left_mask, right_mask)
            ]
        )
        return (100 + self.percent) * overlaps >= np.add.outer(
            self.percent * sizes[left_mask], self.percent * sizes[right_mask]
        )

    def _sets_of_slice(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = tokenize_on_whitespace(pc.ascii_lower(texts))
        rows, _, shingles = words.ngrams(self.words)
        short_rows = np.flatnonzero((words.counts > 0) & (words.counts < self.words))
        short_hashes = [
            xxh3_64_intdigest(words.hashes[words.offsets[row] : words.offsets[row + 1]])
            for row in short_rows
        ]
        insert_at = np.searchsorted(rows, short_rows)
        rows = np.insert(rows, insert_at, short_rows)
        shingles = np.insert(shingles, insert_at, np.array(short_hashes, np.uint64))
        for start, end in pairwise(
            np.searchsorted(rows, np.arange(len(texts) + 1)).tolist()
        ):
            shingles[start:end].sort()
        distinct_mask = arrays.run_start_mask(rows, shingles)
        return shingles[distinct_mask], np.bincount(
            rows[distinct_mask], minlength=len(texts)
        )


def _intersection_sizes(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Return the pairwise intersection sizes of the left and right sets.

    Rare shingles are counted by enumerating pairs, and frequent ones by matrix multiplication.
    """
    (left_shingles, left_set_ids), (right_shingles, right_set_ids) = _build_postings(
        *left
    ), _build_postings(*right)
    overlaps = np.zeros((len(left[1]), len(right[1])), np.int64)
    match_starts = np.searchsorted(right_shingles, left_shingles)
    match_counts = (
        np.searchsorted(right_shingles, left_shingles, "right") - match_starts
    )

    sparse_indices = np.flatnonzero(
        (match_counts > 0) & (match_counts <= _MAX_SPARSE_PARTNERS)
    )
    for batch in np.split(
        sparse_indices,
        range(_POSTINGS_PER_STEP, len(sparse_indices), _POSTINGS_PER_STEP),
    ):
        rows = np.repeat(left_set_ids[batch], match_counts[batch])
        columns = right_set_ids[
            arrays.concat_ranges(match_starts[batch], match_counts[batch])
        ]
        np.add.at(overlaps.reshape(-1), rows * overlaps.shape[1] + columns, 1)

    frequent_shingles = np.unique(left_shingles[match_counts > _MAX_SPARSE_PARTNERS])
    for start in range(0, len(frequent_shingles), _COLUMNS_PER_PRODUCT):
        columns = frequent_shingles[start : start + _COLUMNS_PER_PRODUCT]
        left_matrix = _build_indicator_matrix(
            left_shingles, left_set_ids, columns, overlaps.shape[0]
        )
        right_matrix = _build_indicator_matrix(
            right_shingles, right_set_ids, columns, overlaps.shape[1]
        )
        overlaps += (left_matrix @ right_matrix.T).astype(np.int16)
    return overlaps


def _build_postings(
    shingles: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(shingles)
    return shingles[order], arrays.row_indices(sizes)[order]


def _build_indicator_matrix(
    shingles: np.ndarray, set_ids: np.ndarray, columns: np.ndarray, n_sets: int
) -> np.ndarray:
    """Build a 0/1 matrix marking which sets contain each shingle in the sorted array ``columns``."""
    span = slice(
        np.searchsorted(shingles, columns[0]),
        np.searchsorted(shingles, columns[-1], "right"),
    )
    column_indices = np.searchsorted(columns, shingles[span])
    is_match = columns[column_indices] == shingles[span]
    matrix = np.zeros((n_sets, len(columns)), np.float32)
    matrix[set_ids[span][is_match], column_indices[is_match]] = 1
    return matrix
