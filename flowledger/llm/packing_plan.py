"""Plan sequence packing from a histogram of piece lengths.

The plan consists of patterns, each repeated as often as the counts allow. Its size and cost therefore depend on
the sequence capacity and not on the size of the corpus.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from math import comb
from typing import NamedTuple

import numpy as np


class Pattern(NamedTuple):
    """A packing layout repeated `sequences` times: piece counts by length (`lengths`) and `gap` unused tokens."""

    gap: int
    lengths: Counter[int]
    sequences: int


def plan_patterns(counts: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Return patterns that use every piece once: exact fits first, then best-fit decreasing for the remainder."""
    if any(not 0 < length <= capacity for length in counts):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    inventory = _PieceInventory(counts, capacity)
    patterns, residual = [], Counter()
    while longest := inventory.longest(capacity):
        exact_fit = inventory.filling(longest)
        # Without an exact fit, reserve the best-fitting pieces too, or none would be left to fill this piece's gap.
        lengths = exact_fit or inventory.closest_filling()
        n_sequences = min(
            int(inventory.counts[length]) // copies
            for length, copies in lengths.items()
        )
        used_counts = {
            length: copies * n_sequences for length, copies in lengths.items()
        }
        for length, n_pieces in used_counts.items():
            inventory.change(length, -n_pieces)
        if exact_fit:
            patterns.append(Pattern(0, lengths, n_sequences))
        else:
            residual.update(used_counts)
    return patterns + best_fit_decreasing(residual, capacity)


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Assign each piece, longest first, to the sequence with the smallest gap that fits it."""
    patterns: list[Pattern] = []
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            index = bisect_left(patterns, length, key=_gap)
            gap, lengths, n_sequences = (
                patterns.pop(index)
                if index < len(patterns)
                else (capacity, Counter(), remaining)
            )
            copies = min(gap // length, remaining)
            n_filled = min(n_sequences, remaining // copies)
            insort(
                patterns,
                Pattern(
                    gap - copies * length, lengths + Counter({length: copies}), n_filled
                ),
                key=_gap,
            )
            if lengths and n_filled < n_sequences:
                insort(
                    patterns, Pattern(gap, lengths, n_sequences - n_filled), key=_gap
                )
            remaining -= n_filled * copies
    return patterns


def _gap(pattern: Pattern) -> int:
    return pattern.gap


class _PieceInventory:
    """Unassigned piece counts by length. `sums[n][total]` counts the n-tuples of available lengths with that total."""

    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.sums = np.zeros((4, capacity + 1), np.int64)
        self.sums[0, 0] = 1
        for length, count in counts.items():
            self.change(length, count)

    def change(self, length: int, delta: int) -> None:
        """Add or remove pieces. The `sums` index changes only when a length becomes available or is exhausted."""
        was_available = self.counts[length] > 0
        self.counts[length] += delta
        if sign := int(self.counts[length] > 0) - int(was_available):
            for size in (3, 2, 1):
                for copies in range(1, min(size, self.capacity // length) + 1):
                    shift = copies * length
                    self.sums[size, shift:] += (
                        comb(size, copies)
                        * sign**copies
                        * self.sums[size - copies, :-shift]
                    )

    def longest(
        self, max_length: int, reserved: Mapping[int, int] | None = None
    ) -> int:
        """Return the largest length up to `max_length` still available after excluding `reserved`, or zero."""
        available = map(
            int, np.flatnonzero(self.counts[: max(max_length, 0) + 1])[::-1]
        )
        return next(
            (
                length
                for length in available
                if not reserved or self.counts[length] > reserved[length]
            ),
            0,
        )

    def filling(self, piece_length: int) -> Counter[int] | None:
        """Return lengths that include `piece_length` and fill a sequence exactly, or None if the index finds none.

        Greedily adds the longest piece that fits in half the gap until at most three pieces can fill the rest.
        """
        lengths, gap = Counter(), self.capacity
        while piece_length:
            lengths[piece_length] += 1
            gap -= piece_length
            for size in range(4):
                for complement in self._complements(gap, size):
                    candidate = lengths + Counter(complement)
                    if all(
                        self.counts[length] >= candidate[length]
                        for length in complement
                    ):
                        return candidate
            piece_length = self.longest(gap // 2, lengths)
        return None

    def closest_filling(self) -> Counter[int]:
        """Fill a sequence greedily by repeatedly adding the longest piece that still fits."""
        lengths, gap = Counter(), self.capacity
        while length := self.longest(gap, lengths):
            lengths[length] += 1
            gap -= length
        return lengths

    def _complements(
        self, gap: int, size: int, min_length: int = 1
    ) -> Iterator[tuple[int, ...]]:
        """Yield ascending tuples of lengths that sum to `gap`, most balanced first to conserve short pieces."""
        if not self.sums[size, gap]:
            return
        if size <= 1:
            yield (gap,) * size
            return
        candidates = np.arange(gap // size, min_length - 1, -1)
        for length in candidates[
            (self.counts[candidates] > 0) & (self.sums[size - 1, gap - candidates] > 0)
        ].tolist():
            for rest in self._complements(gap - length, size - 1, length):
                yield length, *rest
