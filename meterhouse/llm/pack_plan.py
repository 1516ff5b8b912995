"""Compute a sequence packing plan using only the histogram of piece lengths.

Lengths are bucketed into classes, and a pattern is a combination of a few classes that fills a sequence.
Non-negative least squares finds the repeat count for each pattern that best reproduces the histogram.
The counts are rounded, the patterns are filled with actual lengths, and the remaining pieces are packed
greedily, longest first. The cost depends on the capacity, not on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Layout:
    """A layout shared by ``repeats`` sequences. ``pieces`` maps each length to its count, in placement order."""

    pieces: Mapping[int, int]
    repeats: int


def plan_packing(
    histogram: Mapping[int, int], capacity: int, classes: int = 64, max_pieces: int = 5
) -> list[Layout]:
    """Return layouts that use exactly the pieces in ``histogram``, a mapping of length to piece count."""
    classes = min(classes, capacity)
    class_width = capacity / classes
    class_counts = np.zeros(classes + 1)
    for length, count in histogram.items():
        class_counts[round(length / class_width)] += count

    # Class 0 pieces are excluded from patterns and fill the remaining gaps instead.
    patterns = list(
        enumerate_patterns(
            classes, [n for n in range(classes, 0, -1) if class_counts[n]], max_pieces
        )
    )
    pattern_matrix = np.zeros((classes + 1, len(patterns)))
    for pattern_index, pattern in enumerate(patterns):
        np.add.at(pattern_matrix[:, pattern_index], list(pattern), 1)
    repeats = np.rint(nonnegative_least_squares(pattern_matrix, class_counts)).astype(
        np.int64
    )

    def build_layouts(max_gap: int) -> list[Layout]:
        inventory = _PieceInventory(histogram)
        layouts = []
        for pattern_index in np.flatnonzero(repeats):
            length_limits = [
                int((length_class + 0.5) * class_width)
                for length_class in patterns[pattern_index][:-1]
            ]
            layouts += inventory.fill(
                capacity, length_limits, int(repeats[pattern_index]), max_gap
            )
        return layouts + inventory.fill(
            capacity, [], sum(histogram.values()), max_gap=capacity
        )

    # Try several gap tolerances: patterns can be filled exactly with many distinct lengths, but need slack with few.
    candidate_plans = (
        build_layouts(int(gap)) for gap in (0, class_width / 8, 2 * class_width)
    )
    return min(
        candidate_plans, key=lambda layouts: sum(layout.repeats for layout in layouts)
    )


def enumerate_patterns(
    total: int, parts: Sequence[int], max_pieces: int
) -> Iterator[tuple[int, ...]]:
    """Yield each integer partition of ``total`` into at most ``max_pieces`` values from ``parts``, largest first.

    ``parts`` must be sorted in descending order.
    """
    for index, part in enumerate(parts):
        if part * max_pieces < total:
            return
        if part == total:
            yield (part,)
        elif part < total:
            yield from (
                (part, *rest)
                for rest in enumerate_patterns(
                    total - part, parts[index:], max_pieces - 1
                )
            )


def nonnegative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the ``x >= 0`` that minimizes ``||matrix @ x - target||``, using the Lawson-Hanson active set method."""
    solution = np.zeros(matrix.shape[1])
    is_free = np.zeros(matrix.shape[1], bool)
    tolerance = 1e-9 * max(np.abs(target).max(), 1)
    for _ in range(30 * len(target)):
        gradient = np.where(
            is_free, 0, (target - matrix[:, is_free] @ solution[is_free]) @ matrix
        )
        if gradient.max(initial=0) <= tolerance:
            break
        is_free[gradient.argmax()] = True
        while True:
            current = solution[is_free]
            trial = np.linalg.lstsq(matrix[:, is_free], target)[0]
            if (trial >= 0).all():
                solution[is_free] = trial
                break
            # Step towards the trial solution until the first variable reaches zero, then add it to the active set.
            step_size = (current[trial < 0] / (current - trial)[trial < 0]).min()
            solution[is_free] = current + step_size * (trial - current)
            is_free &= solution > tolerance
            solution[~is_free] = 0
    return solution


class _PieceInventory:
    """Tracks the pieces that have not yet been assigned to a layout."""

    def __init__(self, histogram: Mapping[int, int]) -> None:
        self._counts = {length: count for length, count in histogram.items() if count}
        self._lengths = sorted(self._counts)

    def fill(
        self,
        capacity: int,
        length_limits: Sequence[int],
        n_sequences: int,
        max_gap: int,
    ) -> list[Layout]:
        """Fill up to ``n_sequences`` sequences, stopping when one would leave more than ``max_gap`` tokens unused."""
        layouts = []
        while n_sequences and self._lengths:
            pieces = self._choose(capacity, length_limits)
            if (
                capacity - sum(length * count for length, count in pieces.items())
                > max_gap
            ):
                break
            repeats = min(
                n_sequences,
                *(self._counts[length] // count for length, count in pieces.items()),
            )
            for length, count in pieces.items():
                self._counts[length] -= count * repeats
                if not self._counts[length]:
                    self._lengths.remove(length)
            layouts.append(Layout(pieces, repeats))
            n_sequences -= repeats
        return layouts

    def _choose(
        self, remaining_capacity: int, length_limits: Sequence[int]
    ) -> Counter[int]:
        """Select the longest piece within each limit, then greedily fill the remaining capacity by best fit."""
        selected: Counter[int] = Counter()
        pending_limits = list(reversed(length_limits))
        while True:
            length = self._longest(
                (
                    min(pending_limits.pop(), remaining_capacity)
                    if pending_limits
                    else remaining_capacity
                ),
                selected,
            )
            if length is None:
                return selected
            selected[length] += 1
            remaining_capacity -= length

    def _longest(self, max_length: int, selected: Counter[int]) -> int | None:
        for index in reversed(range(bisect_right(self._lengths, max_length))):
            if self._counts[length := self._lengths[index]] > selected[length]:
                return length
        return None
