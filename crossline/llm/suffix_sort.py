"""Suffix sorting by merge sort with logarithmic-time comparisons.

Each suffix is a row of a byte matrix, truncated to the comparison depth. A binary search over polynomial
prefix hashes finds the longest common prefix (LCP) of two suffixes, and the next byte determines their order.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np

from crossline.llm import arrays

HASH_BASE = 0x9FB21C651E98DF25

CommonPrefixFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class SuffixArray:
    """Suffix ranks and the LCP array: each rank's common prefix length with its predecessor (-1 at a group start)."""

    ranks: np.ndarray
    common: np.ndarray

    def classes(self, depth: int, suffixes: np.ndarray) -> np.ndarray:
        """Return equivalence class ids for ``suffixes``, based on their group and first ``depth`` bytes."""
        return np.cumsum(self.common < depth)[self.ranks[suffixes]]


def sort_suffixes(
    suffixes: np.ndarray, group_sizes: np.ndarray, base: int = HASH_BASE
) -> SuffixArray:
    """Sort the suffixes within each group of consecutive rows.

    The order is verified by comparing the bytes of all adjacent suffixes. If a hash collision produced
    the wrong order, the sort falls back to bytewise comparisons, so the result is always exact.
    """
    exact_lcp = partial(_exact_common_prefix, suffixes)
    non_first_ranks = np.flatnonzero(arrays.concat_ranges(0, group_sizes))
    for lcp_fn in (
        partial(_hashed_common_prefix, _prefix_hashes(suffixes, base)),
        exact_lcp,
    ):
        order = _merge_sort(suffixes, group_sizes, lcp_fn)
        if _precedes(
            suffixes, order[non_first_ranks - 1], order[non_first_ranks], exact_lcp
        ).all():
            break
    lcp = np.full(len(order), -1)
    lcp[non_first_ranks] = exact_lcp(order[non_first_ranks - 1], order[non_first_ranks])
    return SuffixArray(np.argsort(order), lcp)


def powers(base: int, count: int) -> np.ndarray:
    """Return ``base**1`` through ``base**count``, modulo ``2**64``."""
    return np.cumprod(np.full(count, base, np.uint64))


def _prefix_hashes(suffixes: np.ndarray, base: int) -> np.ndarray:
    terms = suffixes * powers(base, suffixes.shape[1])
    return np.cumsum(terms, axis=1, out=terms)


def _hashed_common_prefix(
    hashes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair using binary search on the prefix hashes."""
    depth = hashes.shape[1]
    lengths = np.full(len(left), depth)
    unequal_pairs = np.flatnonzero(hashes[left, -1] != hashes[right, -1])
    left = left[unequal_pairs] * depth - 1
    right = right[unequal_pairs] * depth - 1
    lcp = np.zeros(len(unequal_pairs), np.int64)
    for bit in reversed(range(depth.bit_length())):
        candidate = np.minimum(lcp + (1 << bit), depth)
        lcp = np.where(
            hashes.take(left + candidate) == hashes.take(right + candidate),
            candidate,
            lcp,
        )
    lengths[unequal_pairs] = lcp
    return lengths


def _exact_common_prefix(
    suffixes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    mismatches = suffixes[left] != suffixes[right]
    return np.where(
        mismatches.any(axis=1), mismatches.argmax(axis=1), suffixes.shape[1]
    )


def _precedes(
    suffixes: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    lcp_fn: CommonPrefixFunction,
) -> np.ndarray:
    """Check whether each left suffix sorts strictly before the right one, breaking ties by row index."""
    position = np.minimum(lcp_fn(left, right), suffixes.shape[1] - 1)
    left_bytes = suffixes[left, position]
    right_bytes = suffixes[right, position]
    return np.where(left_bytes == right_bytes, left < right, left_bytes < right_bytes)


def _merge_sort(
    suffixes: np.ndarray, group_sizes: np.ndarray, lcp_fn: CommonPrefixFunction
) -> np.ndarray:
    """Run a vectorised bottom-up merge sort, finding each suffix's position in the paired run by binary search.

    The first probe is at the boundary between the runs, so runs already in order need no further probes.
    """
    order = np.arange(len(suffixes))
    positions = arrays.concat_ranges(0, group_sizes)
    sizes = np.repeat(group_sizes, group_sizes)
    group_starts = order - positions
    width = 1
    while width < group_sizes.max(initial=0):
        run = positions // width
        other_start = group_starts + np.minimum((run ^ 1) * width, sizes)
        low = other_start.copy()
        high = np.minimum(other_start + width, group_starts + sizes)
        probes = np.where(run % 2, high - 1, low)
        while len(active := np.flatnonzero(low < high)):
            mid = probes[active]
            is_after = _precedes(suffixes, order[mid], order[active], lcp_fn)
            low[active[is_after]] = mid[is_after] + 1
            high[active[~is_after]] = mid[~is_after]
            probes = (low + high) // 2
        merged = order.copy()
        merged[group_starts + positions - run % 2 * width + low - other_start] = order
        order, width = merged, 2 * width
    return order
