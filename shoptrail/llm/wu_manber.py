"""Multi-pattern phrase matching, based on Wu and Manber, "A Fast Algorithm for Multi-Pattern
Searching" (1994). This implementation operates on words instead of characters.
"""

import numpy as np

from shoptrail.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    parent_indices_at,
    chunk_by_size,
    concat_ranges,
)
from shoptrail.llm.words import Words

BLOCK_WORDS = 2

# The scan is vectorized across cursors that advance together, each covering this many words.
WORDS_PER_CURSOR = 128

_COMPARED_BYTES = 2**20


class PhraseSearch:
    """The shift table and hash buckets for a set of distinct phrases with equal word counts."""

    def __init__(self, phrases: Words):
        self.size = int(phrases.counts[0])
        self._data = phrases.data
        self._starts = phrases.starts[phrases.offsets]
        self._block = min(BLOCK_WORDS, self.size)
        self._bits = int(8 * phrases.offsets[-1]).bit_length()

        hashes = phrases.hashes()
        ends = phrases.offsets[1:]
        max_shift = self.size - self._block + 1
        self._shifts = np.full(2**self._bits, max_shift, np.min_scalar_type(max_shift))
        for shift in reversed(range(max_shift)):
            self._shifts[self._slots(hashes, ends - shift)] = shift
        keys = self._keys(hashes, ends)
        self._bucketed = np.argsort(keys)
        self._bucket_keys = keys[self._bucketed]

    def occurrences(
        self, words: Words, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and the phrase index of each match within a single text."""
        ends = self._stops(hashes)
        ends = ends[
            ends
            <= words.offsets[parent_indices_at(words.offsets, ends - self.size) + 1]
        ]
        keys = self._keys(hashes, ends)
        low, high = (
            np.searchsorted(self._bucket_keys, keys, side) for side in ("left", "right")
        )
        ends = np.repeat(ends, high - low)
        phrase_ids = self._bucketed[concat_ranges(low, high - low)]
        byte_starts = words.starts[ends - self.size]
        sizes = self._starts[phrase_ids + 1] - self._starts[phrase_ids]

        is_match = words.starts[ends] - byte_starts == sizes
        for chunk in (
            slice(*bounds) for bounds in chunk_by_size(sizes, _COMPARED_BYTES)
        ):
            actual = words.data.take(
                concat_ranges(byte_starts[chunk], sizes[chunk]), mode="clip"
            )
            expected = self._data[
                concat_ranges(self._starts[phrase_ids[chunk]], sizes[chunk])
            ]
            is_match[chunk] &= np.logical_and.reduceat(
                actual == expected, sizes_to_offsets(sizes[chunk])[:-1]
            )
        return ends[is_match] - self.size, phrase_ids[is_match]

    def _stops(self, hashes: np.ndarray) -> np.ndarray:
        """Return candidate match end positions, where the scan lands on a zero shift."""
        cursors = np.arange(self.size, len(hashes) + 1, WORDS_PER_CURSOR)
        limits = np.minimum(cursors + WORDS_PER_CURSOR, len(hashes) + 1)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._slots(hashes, cursors)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(candidates)

    def _slots(self, hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _hash_preceding_words(hashes, ends, self._block) >> (64 - self._bits)

    def _keys(self, hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Pack the last block's bucket and a full-phrase hash, used to search within a bucket."""
        phrase_hashes = _hash_preceding_words(hashes, ends, self.size)
        return (
            self._slots(hashes, ends) << (64 - self._bits) | phrase_hashes >> self._bits
        )


def _hash_preceding_words(
    hashes: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    combined = hashes[ends - size]
    for distance in range(size - 1, 0, -1):
        combined = combined * GOLDEN_RATIO_64 + hashes[ends - distance]
    return combined
