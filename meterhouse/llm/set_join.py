"""Size-aware set similarity join for one tile of sets, run within a single task.

Based on Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees" (2018). For a large
set, scanning the posting lists of its elements gives its overlap with every other set. That is
wasteful for small sets with frequent elements, so their candidates come from the two-element subsets
of their rarest elements instead: similar sets must share such a subset, and few others do. The size
threshold between small and large sets is chosen to minimize the estimated total cost.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from meterhouse.llm import arrays

SUBSET_SIZE = 2

# Approximate cost of generating and sorting one subset, in posting list entries read.
_SUBSET_COST = 4


@dataclass(frozen=True)
class Sets:
    """Sets of hashes, each sorted in the same global order with the rarest element first.

    Attributes:
        sizes: full set sizes. Elements unique to one set sort first and are omitted from ``elements``.
    """

    elements: np.ndarray
    offsets: np.ndarray
    sizes: np.ndarray

    def prefix_lengths(self, threshold_percent: int, min_shared: int) -> np.ndarray:
        """Return each set's stored prefix length needed to find ``min_shared`` elements of any similar set."""
        stored_counts = np.diff(self.offsets)
        return np.clip(
            stored_counts
            - min_required_overlap(self.sizes, threshold_percent)
            + min_shared,
            0,
            stored_counts,
        )


class InvertedIndex:
    """Maps each distinct element to a posting list of the sets that contain it."""

    def __init__(self, elements: np.ndarray, offsets: np.ndarray) -> None:
        _, self._lists, self._lengths = arrays.distinct(elements)
        self._offsets = offsets
        self._holders = arrays.parent_indices(offsets)[np.argsort(self._lists)]
        self._starts = arrays.counts_to_offsets(self._lengths)

    def list_lengths(self) -> np.ndarray:
        """Return the posting list length for each element of each set."""
        return self._lengths[self._lists]

    def scan(self, set_id: int) -> np.ndarray:
        """Count the overlap between the given set and every set in the index."""
        list_ids = self._lists_of(set_id)
        posting_indices = _concat_ranges(
            self._starts[list_ids], self._lengths[list_ids]
        )
        return np.bincount(
            self._holders[posting_indices], minlength=len(self._offsets) - 1
        )

    def overlaps(self, set_id: int, other_ids: np.ndarray) -> np.ndarray:
        """Count the overlap between the given set and each of a small number of other sets."""
        in_query_set = np.zeros(len(self._lengths), bool)
        in_query_set[self._lists_of(set_id)] = True
        sizes = self._offsets[other_ids + 1] - self._offsets[other_ids]
        return arrays.segment_sum(
            in_query_set[self._lists[_concat_ranges(self._offsets[other_ids], sizes)]],
            arrays.counts_to_offsets(sizes),
        )

    def _lists_of(self, set_id: int) -> np.ndarray:
        return self._lists[self._offsets[set_id] : self._offsets[set_id + 1]]


def min_required_overlap(sizes: np.ndarray, threshold_percent: int) -> np.ndarray:
    """Return the minimum overlap a set of each size needs to reach the similarity threshold."""
    return (sizes * threshold_percent + 99) // 100


def choose_boundary(
    sets: Sets, list_lengths: np.ndarray, threshold_percent: int
) -> int:
    """Choose the maximum set size for subset enumeration that minimizes the estimated total cost."""
    prefix_lengths = np.repeat(
        sets.prefix_lengths(threshold_percent, SUBSET_SIZE), np.diff(sets.offsets)
    )
    # Each element pairs with the later ones in its prefix. Its frequency is an upper bound on each pair's frequency.
    pair_counts = np.maximum(
        prefix_lengths - 1 - arrays.local_positions(sets.offsets), 0
    )
    extra_cost = arrays.segment_sum(
        pair_counts * (list_lengths + _SUBSET_COST) - list_lengths, sets.offsets
    )
    sizes, size_indices, _ = arrays.distinct(sets.sizes)
    return int(
        np.append(0, sizes)[
            np.append(0, np.cumsum(np.bincount(size_indices, extra_cost))).argmin()
        ]
    )


def cluster_similar_sets(
    sets: Sets, threshold_percent: int, size_boundary: int | None = None
) -> np.ndarray:
    """Label each set with the lowest set index in its connected component.

    Two sets are linked if their Jaccard similarity is at least ``threshold_percent``.
    ``size_boundary`` does not affect the result; by default it is chosen by estimated cost.
    """
    element_index = InvertedIndex(sets.elements, sets.offsets)
    roots = np.arange(len(sets.sizes))
    if size_boundary is None:
        size_boundary = choose_boundary(
            sets, element_index.list_lengths(), threshold_percent
        )
    is_small = (sets.sizes <= size_boundary) & (
        min_required_overlap(sets.sizes, threshold_percent) >= SUBSET_SIZE
    )

    def merge_similar(set_id: int, other_ids: np.ndarray, overlaps: np.ndarray) -> None:
        union_sizes = sets.sizes[set_id] + sets.sizes[other_ids] - overlaps
        roots_to_merge = np.append(
            roots[other_ids[100 * overlaps >= threshold_percent * union_sizes]],
            roots[set_id],
        )
        if roots_to_merge.min() < roots_to_merge.max():
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()

    all_ids = np.arange(len(roots))
    for set_id in np.flatnonzero(~is_small):
        if not roots.any():
            return roots
        merge_similar(set_id, all_ids, element_index.scan(set_id))

    if is_small.any():
        subset_index = InvertedIndex(
            *_hash_prefix_pairs(
                sets, sets.prefix_lengths(threshold_percent, SUBSET_SIZE) * is_small
            )
        )
        for set_id in np.flatnonzero(is_small):
            needs_check = (roots != roots[set_id]) & (all_ids > set_id)
            candidates = np.flatnonzero(needs_check & (subset_index.scan(set_id) > 0))
            merge_similar(
                set_id, candidates, element_index.overlaps(set_id, candidates)
            )
    return roots


def _hash_prefix_pairs(
    sets: Sets, prefix_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every pair of elements in each set's prefix and return the hashes with per-set offsets."""
    first_indices = _concat_ranges(sets.offsets[:-1], prefix_lengths)
    pair_counts = (
        arrays.count_remaining_items(arrays.counts_to_offsets(prefix_lengths)) - 1
    )
    hashes = (
        np.repeat(arrays.mix64(sets.elements[first_indices]), pair_counts)
        + sets.elements[_concat_ranges(first_indices + 1, pair_counts)]
    )
    return hashes, arrays.counts_to_offsets(prefix_lengths * (prefix_lengths - 1) // 2)


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = arrays.counts_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
