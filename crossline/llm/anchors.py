"""Select content-defined anchors (minimizers) for byte windows and use them to find duplicate windows.

A window's anchor is the leftmost of its short substrings with the lowest hash. Equal windows therefore
have equal anchors at equal offsets, while neighbouring windows mostly share one. Two windows are equal
if and only if they match from their anchors back to their starts, and from their anchors forward to
their ends. One suffix array in each direction checks this for all windows at once.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from crossline.llm import arrays
from crossline.llm.suffix_sort import HASH_BASE, powers, sort_suffixes

_HASHES_PER_STEP = 1 << 15


@dataclass(frozen=True)
class AnchorSelector:
    """Selects an anchor from ``choices`` candidate positions in each window of ``window`` bytes."""

    window: int
    choices: int

    def segments(self, texts: pa.Array) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Group all windows into segments of up to ``choices`` consecutive windows with equal anchors.

        Returns each segment's text index, its ``offset`` and ``size`` in bytes, the hash of its
        anchor as ``key``, and its number of ``anchors``, which exceeds one in periodic text.
        """
        data, offsets = arrays.flatten_bytes(texts)
        hashes = self._anchor_hashes(data)
        min_hashes = _sliding_minimum(hashes, self.choices)
        window_ends = offsets[1:] - self.window + 1
        run_starts = np.flatnonzero(arrays.run_start_mask(min_hashes))
        boundaries = np.unique(np.concatenate([run_starts, offsets[:-1], window_ends]))
        rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        segment_counts = np.where(
            boundaries[:-1] < window_ends[rows],
            -(-np.diff(boundaries) // self.choices),
            0,
        )
        starts = np.repeat(
            boundaries[:-1], segment_counts
        ) + self.choices * arrays.concat_ranges(0, segment_counts)
        last_windows = (
            np.minimum(starts + self.choices, np.repeat(boundaries[1:], segment_counts))
            - 1
        )
        rows = np.repeat(rows, segment_counts)
        anchor_transitions = np.flatnonzero(hashes[: len(min_hashes)] == min_hashes)
        return rows, {
            "offset": starts - offsets[rows],
            "size": last_windows - starts + self.window,
            "key": min_hashes[starts],
            "anchors": 1
            + np.searchsorted(anchor_transitions, last_windows)
            - np.searchsorted(anchor_transitions, starts),
        }

    def repeated_spans(
        self, segments: pa.Array, keys: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the segment index, start and end of the byte spans covered by duplicate windows.

        ``segments`` must contain every segment for the given ``keys``, grouped contiguously by key.
        """
        data, offsets = arrays.flatten_bytes(segments)
        anchors, rows = self._find_anchors(data, offsets, keys)
        first_windows = np.maximum(
            offsets[rows], np.concatenate([[0], anchors[:-1] + 1])
        )
        last_windows = np.minimum(anchors, offsets[rows + 1] - self.window)

        group_sizes = np.diff(
            np.flatnonzero(arrays.run_start_mask(keys[rows])), append=len(anchors)
        )
        padded_windows = sliding_window_view(np.pad(data, self.window), self.window)
        forward = sort_suffixes(padded_windows[anchors + self.window], group_sizes)
        backward = sort_suffixes(
            padded_windows[anchors, : -self.choices - 1 : -1], group_sizes
        )

        is_duplicate = np.zeros(len(data), bool)
        for anchor_offset in range(self.choices):
            starts = anchors - anchor_offset
            valid_indices = np.flatnonzero(
                (first_windows <= starts) & (starts <= last_windows)
            )
            content_ids = backward.classes(anchor_offset, valid_indices) * len(
                anchors
            ) + forward.classes(self.window - anchor_offset, valid_indices)
            is_duplicate[starts[valid_indices]] = arrays.is_repeated(content_ids)
        starts, ends = arrays.find_true_runs(is_duplicate, offsets)
        rows = np.searchsorted(offsets, starts, "right") - 1
        return rows, starts - offsets[rows], ends - offsets[rows] + self.window - 1

    def _find_anchors(
        self, data: np.ndarray, offsets: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        hashes = self._anchor_hashes(data)
        anchors = np.flatnonzero(
            hashes == np.repeat(keys, np.diff(offsets))[: len(hashes)]
        )
        rows = np.searchsorted(offsets, anchors, "right") - 1
        in_bounds = anchors < offsets[rows + 1] - self.window + self.choices
        return anchors[in_bounds], rows[in_bounds]

    def _anchor_hashes(self, data: np.ndarray) -> np.ndarray:
        """Compute the rolling hash of the anchor-sized substring at each position."""
        anchor_size = self.window - self.choices + 1
        base_powers, inverse_powers = _power_tables(_HASHES_PER_STEP + anchor_size)
        hashes = np.empty(len(data) - anchor_size + 1, np.uint64)
        for start in range(0, len(hashes), _HASHES_PER_STEP):
            chunk = data[start : start + _HASHES_PER_STEP + anchor_size - 1]
            prefix_hashes = np.zeros(len(chunk) + 1, np.uint64)
            np.cumsum(chunk * base_powers[: len(chunk)], out=prefix_hashes[1:])
            shifted_hashes = prefix_hashes[anchor_size:] - prefix_hashes[:-anchor_size]
            hashes[start : start + len(shifted_hashes)] = arrays.mix64(
                shifted_hashes * inverse_powers[: len(shifted_hashes)]
            )
        return hashes.view(np.int64)


@lru_cache(maxsize=4)
def _power_tables(count: int) -> tuple[np.ndarray, np.ndarray]:
    return powers(HASH_BASE, count), powers(pow(HASH_BASE, -1, 1 << 64), count)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
