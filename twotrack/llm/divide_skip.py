"""T-occurrence search in inverted lists (Li, Lu and Lu, "Efficient Merging and Filtering Algorithms", 2008).

Each task of the Jaccard join runs this search on a bounded subset of the sets.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heappop, heappush
from math import log2
from typing import NamedTuple

import numpy as np

# Cost of a binary search relative to a merge step, taken from the paper.
_MU = 0.0085
# Store a list as its complement only if that saves at least this many entries.
_MIN_SAVING = 32


class InvertedList(NamedTuple):
    """Sorted ids of the sets that contain an element. ``weight`` is the number of elements sharing this list."""

    members: list[int]
    weight: int


def divide_skip(
    lists: Sequence[InvertedList], thresholds: Sequence[int], candidates: range
) -> Iterator[int]:
    """Yield each candidate c that occurs in lists with a total weight of at least ``thresholds[c]``.

    ``thresholds`` must be positive and non-decreasing over ``candidates``. The longest lists, whose combined weight is
    below every threshold, are excluded from the merge and only probed for candidates found in the short lists.
    """
    if not lists or not candidates:
        return
    short_lists = sorted(lists, key=lambda inverted_list: len(inverted_list.members))
    min_threshold = thresholds[candidates.start]
    max_long_weight = min(
        min_threshold - 1,
        min_threshold / (_MU * log2(len(short_lists[-1].members)) + 1),
    )
    long_lists, long_weight = [], 0
    while short_lists and long_weight + short_lists[-1].weight <= max_long_weight:
        long_weight += short_lists[-1].weight
        long_lists.append(short_lists.pop())
    for candidate, count in _merge_skip(
        short_lists, thresholds, long_weight, candidates
    ):
        missing_weight = thresholds[candidate] - count
        remaining_weight = long_weight
        for members, weight in reversed(long_lists):
            if not 0 < missing_weight <= remaining_weight:
                break
            pos = bisect_left(members, candidate)
            missing_weight -= weight * (
                pos < len(members) and members[pos] == candidate
            )
            remaining_weight -= weight
        if missing_weight <= 0:
            yield candidate


def _merge_skip(
    lists: Sequence[InvertedList],
    thresholds: Sequence[int],
    slack: int,
    candidates: range,
) -> Iterator[tuple[int, int]]:
    """Heap-merge the lists and yield (candidate, count) where the count is at most ``slack`` below the threshold."""
    heap: list[tuple[int, int]] = []
    popped = list(range(len(lists)))
    target = candidates.start
    while True:
        for list_id in popped:
            members = lists[list_id].members
            if (pos := bisect_left(members, target)) < len(members) and members[
                pos
            ] < candidates.stop:
                heappush(heap, (members[pos], list_id))
        if not heap:
            return
        candidate, popped, count = heap[0][0], [], 0
        min_count = thresholds[candidate] - slack
        # Lists whose combined weight is below the threshold can all skip ahead to the head of the next list.
        while heap and (
            heap[0][0] == candidate or count + lists[heap[0][1]].weight < min_count
        ):
            popped.append(heappop(heap)[1])
            count += lists[popped[-1]].weight
        if count >= min_count:
            yield candidate, count
            target = candidate + 1
        else:
            target = heap[0][0] if heap else candidates.stop


class OverlapIndex:
    """Inverted index for a fixed Jaccard threshold. Each of ``sets`` must be sorted, non-empty and deduplicated.

    Among near-duplicates, most lists would contain nearly every set. Such lists are stored as complements, so each set
    is indexed by its symmetric difference from the consensus set. This preserves pairwise distances, so the problem
    remains a minimum-overlap search, but over much shorter lists. The required overlap is the sum of one term per set
    (see ``required_overlap_term``). Set ids are assigned in ascending order of that term, so guaranteed matches come
    first and sets that need more overlap than the query can provide come last.
    """

    def __init__(self, sets: Sequence[np.ndarray], min_percent: int) -> None:
        self._min_percent = min_percent
        elements, counts = np.unique(np.concatenate(sets), return_counts=True)
        self._consensus = elements[2 * counts >= len(sets) + _MIN_SAVING]
        differences, overlap_terms = zip(*map(self._describe, sets))
        self.order = np.argsort(overlap_terms, kind="stable")
        self._demands = np.array(overlap_terms)[self.order]

        entries = np.concatenate([differences[position] for position in self.order])
        set_ids = np.repeat(
            np.arange(len(sets)),
            [len(differences[position]) for position in self.order],
        )
        element_order = np.argsort(entries, kind="stable")
        set_ids = set_ids[element_order]
        self._elements, starts, lengths = np.unique(
            entries[element_order], return_index=True, return_counts=True
        )
        # Shingles of a shared passage have identical lists. Deduplicate them by a checksum of random per-set hashes.
        set_hashes = np.random.default_rng(0).integers(
            1 << 64, size=len(sets), dtype=np.uint64
        )
        checksums = np.add.reduceat(set_hashes[set_ids], starts)
        _, unique_indices, self._list_numbers = np.unique(
            checksums, return_index=True, return_inverse=True
        )
        self._lists = [
            set_ids[start : start + length].tolist()
            for start, length in zip(starts[unique_indices], lengths[unique_indices])
        ]

    def _describe(self, elements: np.ndarray) -> tuple[np.ndarray, int]:
        difference = np.setxor1d(elements, self._consensus, assume_unique=True)
        return difference, required_overlap_term(
            len(difference), len(elements), self._min_percent
        )

    def search(self, query: np.ndarray, stop: int | None = None) -> np.ndarray:
        """Return the positions in ``sets`` of the sets similar to ``query``, searching only ``order[:stop]``."""
        difference, query_term = self._describe(query)
        thresholds = -(
            (query_term + self._demands[:stop]) // (-2 * (100 + self._min_percent))
        )
        n_guaranteed, n_possible = np.searchsorted(
            thresholds, [0, len(difference)], side="right"
        )
        positions = np.searchsorted(self._elements, difference)
        matched_positions = positions[
            np.searchsorted(self._elements, difference, side="right") > positions
        ]
        list_ids, weights = np.unique(
            self._list_numbers[matched_positions], return_counts=True
        )
        lists = [
            InvertedList(self._lists[list_id], weight)
            for list_id, weight in zip(list_ids, weights.tolist())
        ]
        matches = np.fromiter(
            divide_skip(lists, thresholds.tolist(), range(n_guaranteed, n_possible)),
            np.int64,
        )
        return np.concatenate([self.order[:n_guaranteed], self.order[matches]])


def required_overlap_term(distance, size, min_percent: int):
    """Return one set's contribution to the overlap required between a pair's differences from the consensus set.

    The set has ``size`` elements and is at ``distance`` from the consensus; both can be numbers or columns. The result
    is in units of 1 / (2 * (100 + ``min_percent``)). Sets with a non-positive term are all similar to each other.
    """
    return (100 + min_percent) * distance - (100 - min_percent) * size
