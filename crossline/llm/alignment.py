"""Local alignment of two word sequences (Smith and Waterman, 1981)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

MATCH_SCORE = 2
MISMATCH_SCORE = -1
GAP_SCORE = -1

_START_BITS = 32


class Alignment(NamedTuple):
    """An alignment score and the aligned word range ``[start, end)`` in the passage."""

    score: int
    start: int
    end: int


def score_upper_bound(item: np.ndarray, passage: np.ndarray) -> int:
    """Return an upper bound on the local alignment score without computing the scoring matrix.

    The bound is the passage's maximum subarray score when any word found in the item counts as a match.
    """
    sorted_words = np.sort(item)
    in_item = sorted_words.searchsorted(passage, "right") > sorted_words.searchsorted(
        passage
    )
    prefix_sums = np.concatenate(
        [[0], np.where(in_item, MATCH_SCORE, max(MISMATCH_SCORE, GAP_SCORE)).cumsum()]
    )
    return int((prefix_sums - np.minimum.accumulate(prefix_sums)).max())


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> Alignment:
    """Return the best local alignment, with a score of 0 if the sequences share no word.

    The scoring matrix is computed row by row. Each cell packs its alignment's start into the bits below
    its score, so no traceback is needed, and gaps along a row reduce to a cumulative maximum.
    """
    initial_row = np.arange(len(passage) + 1, dtype=np.int64)
    gap_penalties = initial_row * (GAP_SCORE << _START_BITS)
    row, best = initial_row, Alignment(0, 0, 0)
    for word in item:
        diagonal = row[:-1] + np.where(
            passage == word, MATCH_SCORE << _START_BITS, MISMATCH_SCORE << _START_BITS
        )
        row = np.maximum(row + (GAP_SCORE << _START_BITS), initial_row)
        np.maximum(row[1:], diagonal, out=row[1:])
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        end = int((row >> _START_BITS).argmax())
        score, start = divmod(int(row[end]), 1 << _START_BITS)
        if score > best.score:
            best = Alignment(score, start, end)
    return best
