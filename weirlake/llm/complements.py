"""Sequence packing plans computed from a histogram of item lengths.

Each pattern is repeated as often as the counts allow, which all but exhausts one of its lengths.
Runtime and the number of patterns therefore depend on the capacity, not on the number of items.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

_MAX_COMPLEMENT_SIZE = 3


class PackingPattern(NamedTuple):
    """Item counts by length (``copies``), repeated in each of ``sequences`` sequences."""

    copies: Counter[int]
    sequences: int


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that exactly cover ``histogram``, a map of lengths to item counts.

    Single items and pairs that fill a sequence exactly are packed first, since separating them
    never improves a plan. Each further sequence starts with the longest remaining item and is
    completed by a pair or triple that fills the gap exactly. Short starting items are repeated as
    often as that requires. The remainder is packed with best-fit decreasing.
    """
    index = _SubsetSumIndex(histogram, capacity)
    patterns = []
    for max_complement_size in (1, _MAX_COMPLEMENT_SIZE):
        for length in sorted(histogram, reverse=True):
            while copies := index.exact_fill(length, max_complement_size):
                patterns.append(index.consume(copies))
    return patterns + best_fit_decreasing(index.remaining(), capacity)


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack items longest first into the fullest sequence with room, batching equal lengths."""
    bins = [(capacity, PackingPattern(Counter(), sum(histogram.values())))]
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            free_space, pattern = bins.pop(
                bisect_left(bins, length, key=_remaining_capacity)
            )
            per_sequence = min(free_space // length, remaining)
            num_sequences = min(pattern.sequences, remaining // per_sequence)
            remaining -= num_sequences * per_sequence
            if num_sequences < pattern.sequences:
                unchanged = PackingPattern(
                    pattern.copies, pattern.sequences - num_sequences
                )
                insort(bins, (free_space, unchanged), key=_remaining_capacity)
            extended = PackingPattern(
                pattern.copies + Counter({length: per_sequence}), num_sequences
            )
            insort(
                bins,
                (free_space - per_sequence * length, extended),
                key=_remaining_capacity,
            )
    return [pattern for _, pattern in bins if pattern.copies]


def _remaining_capacity(space: tuple[int, PackingPattern]) -> int:
    return space[0]


class _SubsetSumIndex:
    """A subset-sum index over combinations of up to three unpacked items.

    ``_ways[k, total]`` counts the combinations of ``k`` available lengths that sum to ``total``.
    The table is updated in place when a length is nearly exhausted.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self._capacity = capacity
        self._counts = np.zeros(capacity + 1, dtype=np.int64)
        self._ways = np.zeros((_MAX_COMPLEMENT_SIZE + 1, capacity + 1), dtype=np.int64)
        self._ways[0, 0] = 1
        for length, count in histogram.items():
            self._add(length, count)

    def remaining(self) -> dict[int, int]:
        return {
            int(length): int(self._counts[length])
            for length in np.flatnonzero(self._counts)
        }

    def exact_fill(self, length: int, max_complement_size: int) -> Counter[int] | None:
        """Find an exact fill using items of ``length`` and up to ``max_complement_size`` others."""
        initial_copies = 1
        if max_complement_size > 1:
            initial_copies = max(1, -(-self._capacity // length) - max_complement_size)
        if self._counts[length] < initial_copies:
            return None
        selected = Counter({length: initial_copies})
        gap = self._capacity - initial_copies * length
        solutions = (
            self._complete(selected, gap, size)
            for size in range(max_complement_size + 1)
        )
        return next(filter(None, solutions), None)

    def consume(self, copies: Counter[int]) -> PackingPattern:
        num_sequences = min(
            int(self._counts[length]) // count for length, count in copies.items()
        )
        for length, count in copies.items():
            self._add(length, -count * num_sequences)
        return PackingPattern(copies, num_sequences)

    def _complete(
        self, selected: Counter[int], gap: int, size: int
    ) -> Counter[int] | None:
        """Add ``size`` items summing to ``gap``, conserving short ones as they are easy to pack."""
        if not self._ways[size, gap]:
            return None
        if size == 0:
            return selected
        min_lengths = np.arange(gap // size, 0, -1)
        is_feasible = (self._counts[min_lengths] > 0) & (
            self._ways[size - 1, gap - min_lengths] > 0
        )
        for length in min_lengths[is_feasible].tolist():
            if self._counts[length] > selected[length]:
                if solution := self._complete(
                    selected + Counter([length]), gap - length, size - 1
                ):
                    return solution
        return None

    def _add(self, length: int, count: int) -> None:
        before = min(self._counts[length], _MAX_COMPLEMENT_SIZE)
        self._counts[length] += count
        after = min(self._counts[length], _MAX_COMPLEMENT_SIZE)
        if before != after:
            sizes = range(1, _MAX_COMPLEMENT_SIZE + 1)
            self._count_combinations(length, before, sizes, sign=-1)
            self._count_combinations(length, after, sizes[::-1], sign=1)

    def _count_combinations(
        self, length: int, available: int, sizes: range, sign: int
    ) -> None:
        """Add or subtract combinations with ``length``, derived from smaller ones without it."""
        for size in sizes:
            for copies in range(1, min(available, size, self._capacity // length) + 1):
                shift = copies * length
                self._ways[size, shift:] += sign * self._ways[size - copies, :-shift]
