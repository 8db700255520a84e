"""Compute a bin-packing plan for training sequences from a histogram of piece lengths.

The number of distinct lengths is bounded by the sequence capacity. Each pattern exhausts or nearly exhausts a length,
so the plan size stays within a small multiple of the capacity, regardless of the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Mapping
from typing import NamedTuple

import numpy as np

_MAX_PARTS = 3


class Pattern(NamedTuple):
    """A layout shared by ``copies`` sequences, each containing ``lengths[n]`` pieces of length ``n``."""

    lengths: Counter[int]
    copies: int


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Return packing patterns that cover exactly ``counts[n]`` pieces of each length ``n`` from 1 to ``capacity``.

    Start each sequence with the longest remaining piece, then look for up to three pieces that fill it exactly.
    Until an exact fit exists, greedily add the longest piece that fits. Repeat the pattern as often as the counts
    allow. Pieces from patterns with no exact fit are packed last, using best-fit decreasing.
    """
    inventory = _PieceInventory(counts, capacity)
    full_patterns: list[Pattern] = []
    leftover_counts: Counter[int] = Counter()
    while inventory.longest(capacity):
        lengths, free_space = Counter(), capacity
        while pieces := inventory.take_complement(
            free_space if lengths else 0
        ) or inventory.take_longest(free_space):
            lengths.update(pieces)
            free_space -= sum(pieces)
        copies = 1 + inventory.take_repeats(lengths)
        if free_space:
            leftover_counts.update(
                {
                    length: per_sequence * copies
                    for length, per_sequence in lengths.items()
                }
            )
        else:
            full_patterns.append(Pattern(lengths, copies))
    return full_patterns + _best_fit_decreasing(leftover_counts, capacity)


class _PieceInventory:
    """Tracks the available pieces, with a subset-sum table for combinations of up to three.

    ``_ways[k][s]`` is the number of ``k``-piece subsets with sum ``s``, counting at most three pieces per length.
    The table stores counts rather than booleans so it can be updated incrementally when a length is exhausted.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self._counts = np.zeros(capacity + 1, np.int64)
        self._ways = np.zeros((_MAX_PARTS + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in counts.items():
            self._change(length, count)

    def longest(self, max_length: int) -> int:
        """Return the longest available length up to ``max_length``, or 0 if there is none."""
        return int(np.flatnonzero(self._counts[: max_length + 1] > 0).max(initial=0))

    def take_longest(self, max_length: int) -> list[int]:
        """Remove and return the longest piece up to ``max_length``, if any."""
        length = self.longest(max_length)
        if length:
            self._change(length, -1)
        return [length] if length else []

    def take_complement(self, free_space: int) -> list[int]:
        """Remove and return the fewest pieces (at most three) whose lengths sum to ``free_space``, if any."""
        num_pieces = next(
            (size for size in range(1, _MAX_PARTS + 1) if self._ways[size, free_space]),
            0,
        )
        selected = []
        for num_remaining in reversed(range(num_pieces)):
            selected.append(self._take_part(free_space - sum(selected), num_remaining))
        return selected

    def take_repeats(self, lengths: Counter[int]) -> int:
        """Remove as many copies of this combination as are available and return the number removed."""
        repeats = min(
            int(self._counts[length]) // per_sequence
            for length, per_sequence in lengths.items()
        )
        for length, per_sequence in lengths.items():
            self._change(length, -per_sequence * repeats)
        return repeats

    def _take_part(self, target: int, num_remaining: int) -> int:
        """Remove a piece that sums to ``target`` with ``num_remaining`` others. Prefer even splits to save short pieces."""
        candidates = np.flatnonzero(
            (self._counts[: target + 1] > 0)
            & (self._ways[num_remaining, target::-1] > 0)
        )
        for length in map(
            int,
            candidates[
                np.argsort(
                    np.abs(candidates * (num_remaining + 1) - target), kind="stable"
                )
            ],
        ):
            self._change(length, -1)
            if self._ways[num_remaining, target - length]:
                return length
            self._change(length, 1)
        raise AssertionError(
            "The index of sums promised a combination that is not in stock."
        )

    def _change(self, length: int, delta: int) -> None:
        indexed_count = min(self._counts[length], _MAX_PARTS)
        self._counts[length] += delta
        indexed_delta = min(self._counts[length], _MAX_PARTS) - indexed_count
        sizes: Iterable[int] = (
            range(_MAX_PARTS, 0, -1) if indexed_delta > 0 else range(1, _MAX_PARTS + 1)
        )
        for _ in range(abs(indexed_delta)):
            for size in sizes:
                self._ways[size, length:] += (
                    np.sign(indexed_delta) * self._ways[size - 1, :-length]
                )


def _best_fit_decreasing(counts: Counter[int], capacity: int) -> list[Pattern]:
    """Pack pieces using best-fit decreasing, updating sequences that share a pattern in bulk."""

    def get_free_space(entry: tuple[int, Pattern]) -> int:
        return entry[0]

    bins = [(capacity, Pattern(Counter(), counts.total()))]
    for length, count in sorted(counts.items(), reverse=True):
        while count:
            free_space, best_fit = bins.pop(
                bisect_left(bins, length, key=get_free_space)
            )
            per_sequence = min(count, free_space // length)
            copies = min(best_fit.copies, count // per_sequence)
            count -= per_sequence * copies
            updated = Pattern(
                best_fit.lengths + Counter({length: per_sequence}), copies
            )
            insort(
                bins, (free_space - per_sequence * length, updated), key=get_free_space
            )
            if copies < best_fit.copies:
                insort(
                    bins,
                    (free_space, best_fit._replace(copies=best_fit.copies - copies)),
                    key=get_free_space,
                )
    return [pattern for _, pattern in bins if pattern.lengths]
