"""T-occurrence search: find the sets that appear in at least T of a query's posting lists.

Implements DivideSkip, from Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for
Approximate String Searches" (2008).
"""

from bisect import bisect_left
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise
from math import log2

import numpy as np

from shoptrail.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    find_run_offsets,
)

# Cost of a binary search probe relative to a heap operation, taken from the paper. Determines how
# many posting lists are treated as long.
PROBE_COST = 0.0085


class InvertedIndex:
    """Maps each token to a sorted posting list with the indices of the sets that contain it."""

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray):
        order = np.argsort(tokens, kind="stable")
        self._offsets = offsets
        self._bounds = find_run_offsets(tokens[order])
        self._postings = parent_indices(offsets)[order]
        list_ids = parent_indices(self._bounds)
        self._list_of_token = np.empty_like(order)
        self._list_of_token[order] = list_ids
        # Pack all posting lists into one sorted array so a single call can probe many of them.
        self._entries = list_ids << 32 | self._postings

    def search(
        self, query: int, min_overlap: int, mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the sets in `mask` that share at least `min_overlap` tokens with set `query`.

        Returns their indices and overlap counts.
        """
        list_ids = self._list_of_token[self._offsets[query] : self._offsets[query + 1]]
        lengths = self._bounds[list_ids + 1] - self._bounds[list_ids]
        n_long = min(
            min_overlap - 1, int(min_overlap / (PROBE_COST * log2(lengths.max()) + 1))
        )
        long, short = np.split(np.argsort(-lengths), [n_long])

        postings = self._postings[
            concat_ranges(self._bounds[list_ids[short]], lengths[short])
        ]
        selected = np.flatnonzero(mask[postings])
        bounds = np.searchsorted(selected, sizes_to_offsets(lengths[short]))
        merged = merge_skip(
            postings[selected].tolist(), bounds.tolist(), min_overlap - n_long
        )
        candidates, overlaps = np.array(list(merged), np.int64).reshape(-1, 2).T

        probes = list_ids[long, None] << 32 | candidates
        hits = (
            self._entries.take(np.searchsorted(self._entries, probes), mode="clip")
            == probes
        )
        overlaps = overlaps + hits.sum(axis=0)
        return candidates[overlaps >= min_overlap], overlaps[overlaps >= min_overlap]


def merge_skip(
    postings: list[int], bounds: list[int], min_count: int
) -> Iterator[tuple[int, int]]:
    """Heap-merge sorted lists, yielding (value, count) for values in at least `min_count` lists."""
    heap = [(postings[pos], pos, end) for pos, end in pairwise(bounds) if pos < end]
    heapify(heap)
    while len(heap) >= min_count:
        min_value, popped = heap[0][0], []
        while heap and heap[0][0] == min_value:
            popped.append(heappop(heap))
        if len(popped) >= min_count:
            yield min_value, len(popped)
            target = min_value + 1
        else:
            # Values below the `min_count`-th smallest list head cannot appear in enough lists.
            popped += [heappop(heap) for _ in range(min_count - 1 - len(popped))]
            target = heap[0][0]
        for _, pos, end in popped:
            pos = bisect_left(postings, target, pos, end)
            if pos < end:
                heappush(heap, (postings[pos], pos, end))
