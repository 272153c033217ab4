"""Test recurring keys against brute-force counts over many batches, with direct and relayed shuffles."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from shoptrail.llm import recurrence
from shoptrail.llm.arrays import mix64, to_struct_list_array
from shoptrail.llm.batches import row_key_columns, text_bytes
from tests.llm.corpora import documents


@pytest.mark.parametrize(
    ("direct_buckets", "once"), [(1_000, False), (10, False), (10, True)]
)
def test_counts_match_brute_force_with_one_leader_per_key(
    spark, monkeypatch, direct_buckets, once
):
    monkeypatch.setattr(recurrence, "KEYS_PER_BUCKET", 200)
    monkeypatch.setattr(recurrence, "BATCH_BYTES", 5_000)
    monkeypatch.setattr(recurrence, "MAX_DIRECT_BUCKETS", direct_buckets)
    rng = random.Random(18)
    sizes = rng.choices(range(60), k=300)
    texts = [
        " ".join(str(int(10**6 ** rng.random())) for _ in range(size)) for size in sizes
    ]

    def hash_words(text):
        return mix64(np.array([int(word) for word in text.split()], np.uint64))

    def extract_keys(column):
        keys = [hash_words(text) for text in column.to_pylist()]
        return np.concatenate(keys), np.array([len(doc_keys) for doc_keys in keys])

    def build_output_columns(_, recurring):
        fields = {
            "key": recurring.keys.view(np.int64),
            "n": recurring.counts,
            "leader": recurring.leaders,
        }
        return {
            "n_keys": recurring.n_keys,
            "found": to_struct_list_array(recurring.offsets, **fields),
        }

    docs_df = documents(spark, enumerate(texts)).select(
        *row_key_columns(), "doc_id", text_bytes()
    )
    added_schema = "n_keys long, found array<struct<key:long,n:long,leader:long>>"
    result_df = recurrence.map_recurring_keys(
        docs_df,
        extract_keys,
        build_output_columns,
        added_schema,
        bytes_per_key=4,
        once_per_text=once,
    )

    keys_per_doc = [
        (set if once else list)(hash_words(text).view(np.int64).tolist())
        for text in texts
    ]
    counts = Counter(key for doc_keys in keys_per_doc for key in doc_keys)
    leaders_by_key = defaultdict(set)
    for row, doc_keys in zip(
        result_df.orderBy("doc_id").collect(), keys_per_doc, strict=True
    ):
        expected = sorted(
            (counts[key], key % 2**64) for key in doc_keys if counts[key] > 1
        )
        assert [
            (n, key % 2**64) for key, n, _ in row.found
        ] == expected and row.n_keys == len(doc_keys)
        for key, _, leader in row.found:
            leaders_by_key[key].add(leader)
    assert all(len(leaders) == 1 for leaders in leaders_by_key.values())
