"""Test bucket bounds against exhaustive search, and that packing round-trips tokens exactly."""

import os
import random
from collections import defaultdict
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm import packing
from shoptrail.llm.packing import (
    PackingConfig,
    assemble_batches,
    find_optimal_bucket_bounds,
    pack_sequences,
)
from shoptrail.llm.tokens import Tokenizer
from tests.compare import assert_same_rows
from tests.llm.corpora import documents, generate_words


def get_vocabulary_path(filename):
    return str(Path(os.environ["TOKENIZER_DIR"], filename))


def get_token_ids(tokenizer, texts):
    ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:])[:-1]]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.dictionaries(st.integers(1, 50), st.integers(1, 9), min_size=1, max_size=12),
    st.integers(1, 5),
)
def test_bucket_bounds_minimise_padding(histogram, n_buckets):
    def compute_padded_size(bounds):
        return sum(
            count * min(b for b in bounds if b >= length)
            for length, count in histogram.items()
        )

    lengths, counts = np.array(sorted(histogram.items())).T
    candidates = combinations(lengths[:-1], min(n_buckets, len(lengths)) - 1)
    bounds = find_optimal_bucket_bounds(lengths, counts, n_buckets)
    assert len(bounds) <= n_buckets and bounds == sorted(set(bounds))
    assert compute_padded_size(bounds) == min(
        compute_padded_size([*inner_bounds, lengths[-1]]) for inner_bounds in candidates
    )


def test_token_ids_match_reference_library_for_each_vocabulary_format():
    rng = random.Random(12)
    fragments = [
        " ",
        " ",
        "\n",
        "\xa0",
        "it",
        "'s",
        "é",
        "漢",
        "12",
        "!",
        "<|endoftext|>",
        "\x00",
    ]
    texts = ["".join(rng.choices(fragments, k=size)) for size in range(200)]
    hf_tokenizer = tokenizers.Tokenizer.from_file(
        get_vocabulary_path("byte_bpe_50k.json")
    )
    hf_tokenizer.encode_special_tokens = True
    expected = [
        [*hf_tokenizer.encode(text, add_special_tokens=False).ids, 50256]
        for text in texts
    ]
    assert get_token_ids(Tokenizer(), texts) == expected
    assert (
        get_token_ids(Tokenizer(get_vocabulary_path("byte_bpe_50k.json")), texts)
        == expected
    )
    model_path = get_vocabulary_path("piece_bpe_32k.model")
    expected = sentencepiece.SentencePieceProcessor(model_file=model_path).encode(
        texts, add_eos=True
    )
    assert get_token_ids(Tokenizer(model_path), texts) == expected


def test_batches_are_full_and_preserve_all_tokens(spark, monkeypatch):
    monkeypatch.setattr(packing, "SEQUENCES_PER_SLICE", 50)
    rng = random.Random(13)
    tokenizer = Tokenizer()
    config = PackingConfig(64, 4, 500)
    rows = [(i, " ".join(generate_words(rng, rng.randint(1, 30)))) for i in range(300)]
    rows += [
        (300, "word " * 30_000),
        (301, None),
        (302, ""),
        (None, "no id"),
        *[rows[0]] * 150,
    ]
    packed_df = pack_sequences(documents(spark, rows), tokenizer, config)

    encoded = zip(rows, get_token_ids(Tokenizer(), [text or "" for _, text in rows]))
    expected = [
        (doc_id, start // 64, ids[start : start + 64])
        for (doc_id, _), ids in encoded
        for start in range(0, len(ids), 64)
    ]
    sequences = packed_df.collect()
    actual = [
        (s.doc_id, s.piece, np.frombuffer(s.token_ids, "<u2").tolist())
        for s in sequences
    ]
    assert_same_rows(actual, expected)

    slots_by_bucket = defaultdict(list)
    for sequence in sequences:
        slots_by_bucket[sequence.padded_length].append((sequence.batch, sequence.slot))
    assert len(slots_by_bucket) == 4
    assert all(
        s.padded_length == min(b for b in slots_by_bucket if b >= s.n_tokens)
        for s in sequences
    )
    for length, slots in slots_by_bucket.items():
        assert sorted(slots) == [divmod(i, 500 // length) for i in range(len(slots))]

    unpadded = []
    for batch in assemble_batches(packed_df, tokenizer).collect():
        matrix = np.frombuffer(batch.token_ids, "<u2").reshape(-1, batch.padded_length)
        for doc_id, length, ids in zip(
            batch.doc_ids, batch.lengths, matrix.tolist(), strict=True
        ):
            assert set(ids[length:]) <= {tokenizer.end_of_text}
            unpadded.append((doc_id, ids[:length]))
    assert_same_rows(unpadded, [(doc_id, ids) for doc_id, _, ids in expected])
    repacked_df = pack_sequences(documents(spark, rows[::-1], 5), tokenizer, config)
    assert_same_rows(repacked_df, map(tuple, sequences))


def test_empty_input(spark):
    assert pack_sequences(documents(spark, []), Tokenizer()).count() == 0


def test_config_rejects_batch_tokens_below_max_length():
    with pytest.raises(ValueError, match="longest sequence"):
        PackingConfig(max_length=100, batch_tokens=99)
