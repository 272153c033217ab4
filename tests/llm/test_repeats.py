"""Test suffix sorting against `sorted`, and repeat removal against brute-force window counts."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from shoptrail.llm.repeats import (
    RepeatConfig,
    drop_repeated_passages,
    remove_repeats,
    repeated_bytes,
)
from shoptrail.llm.suffix_sort import sort_suffixes
from tests.compare import assert_same_rows
from tests.llm.corpora import documents, generate_words, read_stored_rows


def expected_removals(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if window_counts[text[start : start + length]] > 1:
                repeat_mask[start : start + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", repeat_mask)]
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_repeat in zip(text, repeat_mask) if not is_repeat
        )


def collect_removals(result_df):
    for row in result_df.collect():
        yield row.doc_id, row.n_bytes, [tuple(span) for span in row.removed], bytes(
            row.kept
        )


@pytest.mark.parametrize("depth", [2, 9, 19, 64, 200])
@pytest.mark.parametrize("alphabet", [b"a", b"\x00\x01", b"\x00ab\x7f\x80\xff"])
def test_suffix_order_matches_builtin_sort(depth, alphabet):
    rng = random.Random(depth)
    passages = [bytes(rng.choices(alphabet, k=size)) for size in (3, 20, 45, 150, 260)]
    text = b"".join(rng.choice(passages)[: rng.randint(1, 300)] for _ in range(300))
    starts = np.arange(len(text) - depth + 1)
    order, tied = sort_suffixes(
        np.frombuffer(text, np.uint8), starts, starts % 2, depth
    )
    keys = [(start % 2, text[start : start + depth]) for start in order.tolist()]
    assert sorted(order) == starts.tolist() and keys == sorted(keys)
    assert tied.tolist() == [False] + [a == b for a, b in zip(keys, keys[1:])]


@pytest.fixture(scope="module")
def rows():
    """Build repeats near the window length, a frequent passage, periodic texts and edge cases."""
    rng = random.Random(3)

    def generate_text(size):
        return " ".join(generate_words(rng, size))[:size]

    passages = [generate_text(size) for size in (30, 120, 170, 185, 230, 600)]
    texts = [
        "".join(
            rng.choice([generate_text(rng.randint(1, 300)), *passages])
            for _ in range(4)
        )
        for _ in range(80)
    ]
    digits = "".join(rng.choices("0123456789", k=399))
    texts += [
        f"<{digits[:200]}>",
        f"[{digits[:200]}]",
        f"({digits[200:]})",
        f"/{digits[200:]}/",
    ]
    texts += [
        "q" * 200,
        "z" * 201,
        "ab" * 3000,
        "漢字" * 99 + "!",
        None,
        "",
        "short",
        "short",
    ]
    split_text = generate_text(300)
    texts += [
        split_text,
        split_text[:150],
        split_text[150:],
        generate_text(70_000) + passages[5],
        *[texts[0]] * 40,
    ]
    duplicate_text = generate_text(250)
    return [
        *enumerate(texts),
        (900, duplicate_text),
        (900, duplicate_text),
        (900, generate_text(250)),
        (None, passages[5]),
    ]


@pytest.mark.parametrize(
    "windows",
    [RepeatConfig(), RepeatConfig(200, 6), RepeatConfig(23, 500), RepeatConfig(2)],
)
def test_removals_match_brute_force(spark, rows, windows):
    result_df = remove_repeats(documents(spark, rows), windows)
    assert_same_rows(
        collect_removals(result_df), expected_removals(rows, windows.length)
    )


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    removals = expected_removals(
        read_stored_rows(sample_dir, "documents", "doc_id", "text"), 200
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, n_bytes, spans, remaining in removals
    ]
    assert_same_rows(repeated_bytes(spark, sample_dir), expected)


def test_preserves_schema_and_utf8_character_boundaries(spark):
    passage = "".join(random.Random(4).choices("abcdef", k=200))
    rows = [
        (1, f"A{passage}é!"),
        (2, f"B{passage}è?"),
        (3, passage),
        (4, None),
        (5, ""),
        (None, "x"),
    ]
    docs_df = documents(spark, rows).withColumn("n_chars", lit(-1).cast("long"))
    deduped_df = drop_repeated_passages(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = [(1, "A!", 2), (2, "B?", 2), (4, None, -1), (5, "", -1), (None, "x", -1)]
    assert_same_rows(deduped_df.select("doc_id", "text", "n_chars"), expected)


def test_empty_input(spark):
    assert remove_repeats(documents(spark, [])).count() == 0
