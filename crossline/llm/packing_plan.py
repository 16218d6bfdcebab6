"""Build a bin-packing plan from a histogram of piece lengths.

Sequences with the same layout are run-length encoded as a range of consecutive ids, so plan size and
planning time depend only on the capacity, not on the number of pieces.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple


class SlotRange(NamedTuple):
    """Slot assignment for pieces of a given ``length`` with ranks in ``[first_rank, end_rank)``.

    Pieces are assigned in rank order, ``per_sequence`` at a time, to consecutive sequences starting at
    ``first_sequence``. Within each sequence, the first of these pieces starts at ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    per_sequence: int
    first_sequence: int
    first_offset: int


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Assign slots to all pieces in ``histogram``, a mapping from piece length to count.

    At most two pieces longer than a third of the capacity fit in a sequence, so packing them is a matching
    problem. Pairing the largest piece with the largest that still fits gives a maximum matching. The
    remaining pieces are packed using best-fit decreasing.
    """
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must have 1 to {capacity} tokens")
    packer = _Packer(histogram, capacity)
    packer.match_large(
        [length for length in sorted(histogram) if 3 * length > capacity]
    )
    for length in sorted(histogram, reverse=True):
        packer.best_fit(length)
    return packer.slots


class _Packer:
    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self.slots: list[SlotRange] = []
        self._capacity = capacity
        self._unplaced = dict(histogram)
        self._sequences = 0
        self._gaps: list[int] = []
        self._runs_by_gap: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def match_large(self, lengths: list[int]) -> None:
        """Pack all pieces with the given ``lengths`` (sorted ascending), at most two per sequence."""
        while lengths:
            length = lengths[-1]
            n_remaining = self._unplaced[length]
            n_candidates = len(lengths) - (n_remaining == 1)
            n_fitting = bisect_right(lengths, self._capacity - length, hi=n_candidates)
            layout = [length, lengths[n_fitting - 1]] if n_fitting else [length]
            n_sequences = min(
                self._unplaced[piece_length] // layout.count(piece_length)
                for piece_length in layout
            )
            first_sequence = self._open(n_sequences)
            gap = self._capacity
            for piece_length in layout:
                gap = self._place(piece_length, 1, first_sequence, n_sequences, gap)
            self._offer(first_sequence, n_sequences, gap)
            for piece_length in set(layout):
                if not self._unplaced[piece_length]:
                    del lengths[bisect_left(lengths, piece_length)]

    def best_fit(self, length: int) -> None:
        """Pack all remaining pieces of ``length`` into the smallest gaps that fit.

        A gap remains the best fit until it cannot hold another piece, so pieces are assigned in bulk.
        """
        while n_remaining := self._unplaced[length]:
            gap_index = bisect_left(self._gaps, length)
            gap = (
                self._gaps[gap_index] if gap_index < len(self._gaps) else self._capacity
            )
            per_sequence = min(gap // length, n_remaining)
            n_sequences = n_remaining // per_sequence
            if gap == self._capacity:
                first_sequence = self._open(n_sequences)
            else:
                first_sequence, n_sequences = self._take(gap, n_sequences)
            self._offer(
                first_sequence,
                n_sequences,
                self._place(length, per_sequence, first_sequence, n_sequences, gap),
            )

    def _open(self, n_sequences: int) -> int:
        self._sequences += n_sequences
        return self._sequences - n_sequences

    def _take(self, gap: int, n_requested: int) -> tuple[int, int]:
        runs = self._runs_by_gap[gap]
        first_sequence, n_sequences = heapq.heappop(runs)
        if n_sequences > n_requested:
            heapq.heappush(
                runs, (first_sequence + n_requested, n_sequences - n_requested)
            )
        if not runs:
            del self._gaps[bisect_left(self._gaps, gap)]
        return first_sequence, min(n_sequences, n_requested)

    def _offer(self, first_sequence: int, n_sequences: int, gap: int) -> None:
        if not self._runs_by_gap[gap]:
            insort(self._gaps, gap)
        heapq.heappush(self._runs_by_gap[gap], (first_sequence, n_sequences))

    def _place(
        self,
        length: int,
        per_sequence: int,
        first_sequence: int,
        n_sequences: int,
        gap: int,
    ) -> int:
        """Assign ``per_sequence`` pieces to each sequence in a run with ``gap`` free tokens; return the new gap."""
        end_rank = self._unplaced[length]
        self._unplaced[length] -= per_sequence * n_sequences
        self.slots.append(
            SlotRange(
                length,
                self._unplaced[length],
                end_rank,
                per_sequence,
                first_sequence,
                self._capacity - gap,
            )
        )
        return gap - per_sequence * length
