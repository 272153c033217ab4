"""Vectorized word tokenization, and hashing of words and n-grams."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shoptrail.llm.arrays import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    sliding_uint64,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    unpack_binary,
)

SPACE = ord(" ")


def _build_translation_table(separators: set[str]) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps ASCII `separators` to spaces."""
    return bytes(
        SPACE if chr(byte) in separators else byte for byte in range(256)
    ).lower()


# Three tokenization modes. All of them treat non-ASCII characters as word characters.
_ASCII = set(map(chr, range(128)))
WHITESPACE_TABLE = _build_translation_table(set(string.whitespace))
ALPHANUMERIC_TABLE = _build_translation_table(
    _ASCII - set(string.ascii_letters + string.digits)
)
ALPHABETIC_TABLE = _build_translation_table(_ASCII - set(string.ascii_letters))


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts.

    `data` holds all the words, each followed by one space. Word i starts at byte `starts[i]`, and
    text j at word `offsets[j]`. The arrays end with the total byte and word count, respectively.
    """

    data: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts[:-1], np.diff(self.starts) - 1)

    def gram_starts(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index of each `size`-gram within a text, and per-text offsets."""
        ngram_counts = np.maximum(self.counts - size + 1, 0)
        return concat_ranges(self.offsets[:-1], ngram_counts), sizes_to_offsets(
            ngram_counts
        )


def split_words(texts: pa.Array, translation_table: bytes) -> Words:
    """Tokenize binary texts using one of the translation tables above."""
    data, offsets = unpack_binary(texts)
    delimited = np.insert(data, offsets[1:], SPACE)
    normalized = np.frombuffer(
        delimited.tobytes().translate(translation_table), np.uint8
    )
    is_word_byte = normalized != SPACE
    is_terminator = np.zeros_like(is_word_byte)
    is_terminator[1:] = is_word_byte[:-1] & ~is_word_byte[1:]
    compacted = normalized[is_word_byte | is_terminator]
    return Words(
        data=compacted,
        starts=np.concatenate([[0], np.flatnonzero(compacted == SPACE) + 1]),
        offsets=np.searchsorted(
            np.flatnonzero(is_terminator), offsets + np.arange(len(offsets))
        ),
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span. Spans can be of any length."""
    view = sliding_uint64(data)
    hashes = (
        mix64(view[starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        + sizes.view(np.uint64) * GOLDEN_RATIO_64
    )
    long_spans = np.flatnonzero(sizes > 8)
    extra_chunks = (sizes[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, extra_chunks)
    offsets = 8 * concat_ranges(1, extra_chunks)
    chunks = (
        view[starts[span_ids] + offsets]
        & LOW_BYTE_MASKS[np.minimum(sizes[span_ids] - offsets, 8)]
    )
    np.add.at(hashes, span_ids, mix64(mix64(chunks) + offsets.view(np.uint64)))
    return mix64(hashes)


def rolling_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a polynomial hash of the `size`-gram at each word, truncated at the end of input."""
    ngram_hashes = hashes.copy()
    for step in range(1, size):
        ngram_hashes[:-step] *= GOLDEN_RATIO_64
        ngram_hashes[:-step] += hashes[step:]
    return ngram_hashes
