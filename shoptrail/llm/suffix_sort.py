"""Deep-shallow suffix sorting.

Based on Manzini and Ferragina, "Engineering a Lightweight Suffix Array Construction Algorithm"
(2004). Suffixes are bucketed by their first two bytes and sorted to a shallow depth with multikey
quicksort. Groups that still share a prefix are then sorted with a blind trie, which reads the long
common prefix only once per suffix. Groups too large for a trie are first split by further quicksort
steps. Each step is vectorized across all groups.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shoptrail.llm.arrays import (
    LOW_BYTE_MASKS,
    sliding_uint64,
    sizes_to_offsets,
    concat_ranges,
    find_run_offsets,
)

SHALLOW_DEPTH = 16
TRIE_SUFFIXES = 32
COMPARED_BYTES = 2**22

_LEADING_ZEROS = np.array([8 - byte.bit_length() for byte in range(256)])


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, section_ids: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by section, then by their first `depth` bytes.

    Every suffix must be at least `depth` bytes long. Returns the sort order as indices into
    `starts`, and a mask marking each rank that ties with the previous one.
    """
    words = sliding_uint64(data)
    first_two_bytes = data[starts].astype(np.int64) << 8 | data[starts + 1]
    buckets = section_ids.astype(np.int64) << 16 | first_two_bytes
    order = np.argsort(buckets)
    bucket_offsets = find_run_offsets(buckets[order])
    offsets, sizes = bucket_offsets[:-1], np.diff(bucket_offsets)
    prefix_lens = np.full(len(sizes), 2)
    is_tied = np.zeros(len(order), bool)
    trie_groups = [np.empty((2, 0), np.int64)]
    rng = np.random.default_rng(0)

    while len(sizes):
        all_equal = (sizes > 1) & (prefix_lens >= depth)
        is_tied[concat_ranges(offsets[all_equal] + 1, sizes[all_equal] - 1)] = True
        unsorted = (sizes > 1) & ~all_equal
        use_trie = unsorted & (prefix_lens >= SHALLOW_DEPTH) & (sizes <= TRIE_SUFFIXES)
        trie_groups.append(np.stack([offsets[use_trie], sizes[use_trie]]))
        offsets, sizes, prefix_lens = (
            arr[unsorted & ~use_trie] for arr in (offsets, sizes, prefix_lens)
        )

        # Three-way partition every group on its next eight bytes.
        ranks = concat_ranges(offsets, sizes)
        group_ids = np.repeat(np.arange(len(sizes)), sizes)
        suffixes = order[ranks]
        masks = LOW_BYTE_MASKS[np.minimum(depth - prefix_lens, 8)]
        keys = (
            words[starts[suffixes] + prefix_lens[group_ids]] & masks[group_ids]
        ).byteswap()
        pivots = keys[sizes_to_offsets(sizes)[:-1] + rng.integers(sizes)][group_ids]
        partition_ids = 3 * group_ids + (keys >= pivots) + (keys > pivots)
        order[ranks] = suffixes[np.argsort(partition_ids, kind="stable")]
        partition_sizes = np.bincount(partition_ids, minlength=3 * len(sizes)).reshape(
            -1, 3
        )
        offsets = (
            offsets[:, None] + partition_sizes.cumsum(axis=1) - partition_sizes
        ).ravel()
        sizes, prefix_lens = (
            partition_sizes.ravel(),
            (prefix_lens[:, None] + [0, 8, 0]).ravel(),
        )

    groups = np.hstack(trie_groups)
    batch_size = max(1, COMPARED_BYTES // depth)
    for batch_start in range(0, groups.shape[1], batch_size):
        offsets, sizes = groups[:, batch_start : batch_start + batch_size]
        ranks = concat_ranges(offsets, sizes)
        leaves, is_tied[ranks] = _BlindTries(
            data, starts[order[ranks]], sizes, depth
        ).in_order()
        order[ranks] = order[ranks][leaves]
    return order, is_tied


class _BlindTries:
    """One binary trie per suffix group. Nodes store only the bit position at which they branch.

    Inserting suffix i creates node i, with child links `links[2 * i]` and `links[2 * i + 1]`. The
    leaf for suffix i is encoded as `~i`. The first suffix in a group creates no node; its link
    serves as the root pointer.
    """

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, depth: int
    ):
        self._data = data
        self._starts = starts
        self._end = 8 * depth
        self._prefixes = sliding_window_view(data, depth)
        self._firsts = sizes_to_offsets(sizes)[:-1]
        self._links = np.repeat(~np.arange(len(starts)), 2)
        self._bit = np.zeros(len(starts), np.int64)
        self._leaves = np.zeros(len(starts), np.int64)
        for i in range(1, sizes.max()):
            offsets = self._firsts[sizes > i]
            self._insert(offsets + i, 2 * offsets)

    def in_order(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each trie's suffixes in sorted order and a mask of ties with the previous one."""
        order = np.empty_like(self._bit)
        is_tied = np.zeros(len(self._bit), bool)
        nodes = self._links[2 * self._firsts]
        ranks = self._firsts
        while len(nodes):
            order[ranks[nodes < 0]] = ~nodes[nodes < 0]
            nodes, ranks = nodes[nodes >= 0], ranks[nodes >= 0]
            left = self._links[2 * nodes]
            right = self._links[2 * nodes + 1]
            right_ranks = ranks + self._size(left)
            is_tied[right_ranks] = self._bit[nodes] == self._end
            nodes = np.concatenate([left, right])
            ranks = np.concatenate([ranks, right_ranks])
        return order, is_tied

    def _insert(self, suffixes: np.ndarray, roots: np.ndarray) -> None:
        # Blind-search for the only leaf that needs comparing, then find the first differing bit.
        candidates = ~self._links[self._descend(suffixes, roots)]
        new_starts = self._starts[suffixes]
        leaf_starts = self._starts[candidates]
        byte_idx = (self._prefixes[new_starts] != self._prefixes[leaf_starts]).argmax(
            axis=1
        )
        diff = self._data[new_starts + byte_idx] ^ self._data[leaf_starts + byte_idx]
        self._bit[suffixes] = np.where(
            diff, 8 * byte_idx + _LEADING_ZEROS[diff], self._end
        )

        link_idx = self._descend(suffixes, roots, inserting=True)
        subtrees = self._links[link_idx]
        self._links[2 * suffixes + 1 - self._side(suffixes, suffixes)] = subtrees
        self._leaves[suffixes] = self._size(subtrees) + 1
        self._links[link_idx] = suffixes

    def _descend(
        self, suffixes: np.ndarray, roots: np.ndarray, inserting: bool = False
    ) -> np.ndarray:
        """Return the index of the link to the leaf that each suffix reaches.

        With `inserting`, stop at the insertion point and increment leaf counts along the path.
        """
        link_idx = roots.copy()
        active = np.arange(len(suffixes))
        while len(active):
            nodes = self._links[link_idx[active]]
            can_descend = nodes >= 0
            if inserting:
                can_descend &= self._bit[nodes] < self._bit[suffixes[active]]
                self._leaves[nodes[can_descend]] += 1
            active = active[can_descend]
            nodes = nodes[can_descend]
            link_idx[active] = 2 * nodes + self._side(suffixes[active], nodes)
        return link_idx

    def _side(self, suffixes: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        bit_idx = self._bit[nodes]
        byte = self._data.take(self._starts[suffixes] + (bit_idx >> 3), mode="clip")
        return byte >> (7 - (bit_idx & 7)) & 1

    def _size(self, nodes: np.ndarray) -> np.ndarray:
        return np.where(nodes < 0, 1, self._leaves[nodes])
