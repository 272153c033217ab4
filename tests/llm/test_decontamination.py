"""Test benchmark n-gram matching against a brute-force sliding-window search."""

import random
import re

import pytest

from shoptrail.llm.decontamination import (
    benchmark_overlap,
    drop_contaminated,
    find_contamination,
)
from tests.compare import assert_same_rows, assert_same_table
from tests.llm.corpora import (
    documents,
    generate_words,
    run_corpus_sql,
    table,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def tokenize_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def expected_hits(rows, items, size):
    item_ids_by_ngram = {}
    for item_id, words in ((item_id, tokenize_words(text)) for item_id, text in items):
        for start in range(max(len(words) - size + 1, bool(words))):
            item_ids_by_ngram.setdefault(words[start : start + size], set()).add(
                item_id
            )
    for doc_id, words in ((doc_id, tokenize_words(text)) for doc_id, text in rows):
        matched_positions, matched_ids = set(), set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if words[start : start + length] in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[words[start : start + length]]
        yield doc_id, len(words), sorted(matched_positions), sorted(
            map(str, matched_ids - {None})
        )


@pytest.mark.parametrize("size, part_bytes", [(10, 2**20), (10, 5_000), (3, 2**20)])
def test_hits_match_brute_force(spark, size, part_bytes):
    rng = random.Random(10)

    def generate_text(n_words):
        return " ".join(rng.choices(["a", "B", "é9"], k=n_words))

    long_text = " ".join(generate_words(rng, 40))
    items = [(i, generate_text(rng.randint(7, 25))) for i in range(60)]
    items += [(100, long_text), (9, long_text), (9, long_text), (None, "no id")]
    items += [(101, "One"), (102, "?"), (103, None)]
    rows = [(i, generate_text(rng.randint(0, 900))) for i in range(50)]
    rows += [(50, long_text.replace(" ", "_,\n"))]
    rows += [(51, "no"), (52, "id ones"), (53, "NO: id"), (54, None)]
    rows += [
        (None, "one"),
        (55, "one one"),
        (55, "one one"),
        (56, "x " * 600_000 + long_text[:150]),
    ]
    benchmark_df = with_conflicting_columns(table(spark, items, ITEMS_SCHEMA))
    result_df = find_contamination(
        documents(spark, rows), benchmark_df, size, part_bytes
    )
    assert_same_rows(result_df, expected_hits(rows, items, size))


def test_sample_corpus_matches_sql(spark, sample_dir):
    expected = run_corpus_sql("benchmark_overlap", sample_dir)
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(benchmark_overlap(spark, sample_dir), expected)


@pytest.mark.parametrize("part_bytes", [2**20, 4])
def test_drops_only_contaminated_rows(spark, part_bytes):
    docs_df = documents(spark, [(1, "a b"), (1, "b a"), (None, "A-B"), (None, None)])
    clean_df = drop_contaminated(
        docs_df, table(spark, [(1, "a b")], ITEMS_SCHEMA), part_bytes=part_bytes
    )
    assert clean_df.dtypes == docs_df.dtypes
    assert_same_rows(clean_df.select("doc_id", "text"), [(1, "b a"), (None, None)])


def test_empty_tables(spark):
    result_df = find_contamination(
        documents(spark, [(1, "a")]), table(spark, [], ITEMS_SCHEMA)
    )
    assert_same_rows(result_df, [(1, 1, [], [])])
    assert (
        find_contamination(
            documents(spark, []), table(spark, [(1, "a")], ITEMS_SCHEMA)
        ).count()
        == 0
    )
