"""Encode text as token ids using a pretrained vocabulary."""

import base64
import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa

from shoptrail.llm.arrays import (
    sizes_to_offsets,
    pack_binary,
    concat_ranges,
    unpack_binary,
)
from shoptrail.llm.words import SPACE

DEFAULT_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization regex applied before byte-level BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# (batch encode function, end-of-text token id, vocabulary size)
_LoadedTokenizer = tuple[Callable[[list[str]], list[list[int]]], int, int]


class Tokenizer:
    """Tokenizer backed by a `.tiktoken`, `.json` or `.model` vocabulary file.

    Defaults to `DEFAULT_FILE` in `TOKENIZER_DIR`. The file content is serialized with each task, so
    executors do not need a local copy. Special token strings are encoded as ordinary text.
    """

    def __init__(self, path: str | None = None):
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "give a vocabulary file, or name its folder in TOKENIZER_DIR"
            )
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
        loaders = {
            ".tiktoken": _load_tiktoken,
            ".json": _load_json,
            ".model": _load_sentencepiece,
        }
        if file.suffix not in loaders:
            raise ValueError(
                f"{file} is not one of the known kinds: {', '.join(loaders)}"
            )
        self._load = loaders[file.suffix]
        self._content = file.read_bytes()
        self._encode = None
        _, self.end_of_text, vocab_size = self._load(self._content)
        self.dtype = np.dtype("<u2" if vocab_size <= 2**16 else "<u4")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets, appending `end_of_text` to each text.

        `texts` must not contain nulls.
        """
        self._encode = self._encode or self._load(self._content)[0]
        data, offsets = unpack_binary(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._load is _load_tiktoken:
            # The split pattern never joins a visible character to a following space, so it is safe
            # to split there. Most chunks are repeated words; each distinct chunk is encoded once.
            is_boundary[1:-1] = (
                (data[1:] == SPACE) & (data[:-1] > SPACE) & (data[:-1] < 127)
            )
        is_boundary[offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = pack_binary(data, chunk_offsets).dictionary_encode()
        encoded = self._encode(
            chunks.dictionary.cast(pa.string()).to_numpy(False).tolist()
        )

        sizes = np.fromiter(map(len, encoded), np.int64)
        dict_indices = chunks.indices.to_numpy()
        ids = np.fromiter(chain.from_iterable(encoded), self.dtype)
        ids = ids[
            concat_ranges(sizes_to_offsets(sizes)[dict_indices], sizes[dict_indices])
        ]
        bounds = sizes_to_offsets(sizes[dict_indices])[
            np.searchsorted(chunk_offsets, offsets)
        ]
        return np.insert(ids, bounds[1:], self.end_of_text), bounds + np.arange(
            len(bounds)
        )


# Loaders import their libraries lazily, so only the one in use has to be installed.
def _load_tiktoken(content: bytes) -> _LoadedTokenizer:
    import tiktoken

    lines = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoder = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    eos_id = max(ranks.values()) + 1
    return (lambda texts: list(map(encoder.encode_ordinary, texts))), eos_id, eos_id + 1


def _load_json(content: bytes) -> _LoadedTokenizer:
    import tokenizers

    encoder = tokenizers.Tokenizer.from_buffer(content)
    encoder.encode_special_tokens = True
    vocab_size = encoder.get_vocab_size()
    eos_id = encoder.get_vocab().get("<|endoftext|>", vocab_size)

    def encode(texts: list[str]) -> list[list[int]]:
        return [encoder.encode(text, add_special_tokens=False).ids for text in texts]

    return encode, eos_id, max(vocab_size, eos_id + 1)


def _load_sentencepiece(content: bytes) -> _LoadedTokenizer:
    import sentencepiece

    encoder = sentencepiece.SentencePieceProcessor(model_proto=content)
    return (
        (lambda texts: list(map(encoder.encode, texts))),
        encoder.eos_id(),
        encoder.vocab_size(),
    )
