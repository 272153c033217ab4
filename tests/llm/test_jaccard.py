"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm.arrays import sizes_to_offsets
from shoptrail.llm.divide_skip import InvertedIndex
from shoptrail.llm.jaccard import (
    SimilarityConfig,
    document_components,
    drop_near_duplicates,
    jaccard_join,
    cluster_near_duplicates,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import documents, generate_words, read_stored_rows


def shingles(text, size):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - size + 1, bool(words)))
    return frozenset(tuple(words[start : start + size]) for start in starts)


def find_similar_pairs_brute_force(shingle_sets, threshold):
    for (a, left), (b, right) in combinations(sorted(shingle_sets.items()), 2):
        if (overlap := len(left & right)) and overlap >= threshold * len(left | right):
            yield a, b, overlap, overlap / len(left | right)


def expected_clusters(rows, size=5, threshold=Fraction(4, 5)):
    shingle_sets = {doc_id: shingles(text, size) for doc_id, text in rows}
    labels = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b, _, _ in find_similar_pairs_brute_force(shingle_sets, threshold):
        low, high = sorted([labels[a], labels[b]])
        if low != high:
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return [(doc_id, len(shingle_sets[doc_id]), labels[doc_id]) for doc_id, _ in rows]


@pytest.fixture(scope="module")
def rows():
    """Build near-duplicate groups around the threshold, a transitive chain, and edge cases."""
    rng, texts = random.Random(1), []
    boilerplate = generate_words(rng, 30)
    for n_copies in (150, 30, 6, 3, 2, 2):
        base_words = generate_words(rng, rng.randint(70, 130))
        for _ in range(n_copies):
            words = list(base_words)
            for _ in range(rng.randint(1, 4)):
                start = rng.randrange(len(words))
                replacement = rng.choices("xyz", k=rng.randint(0, 2))
                words[start : start + rng.randint(0, 2)] = replacement
            texts.append(" ".join(words))
    chain_words = generate_words(rng, 400)
    texts += [" ".join(chain_words[start : start + 94]) for start in range(0, 300, 10)]
    texts += [
        " ".join(boilerplate + generate_words(rng, rng.randint(0, 12)))
        for _ in range(40)
    ]
    texts += [texts[0]] * 100
    texts += [
        None,
        "",
        " \t",
        "",
        "one",
        "ONE",
        "one two",
        "One\x0b\r\nTwo ",
        "É",
        "é",
        "a " * 9,
    ]
    texts += ["a a a a a", "a a a a", "a a", "a\x00", "a"]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize("block_shingles", [200_000, 900])
def test_clusters_match_brute_force(spark, rows, block_shingles):
    config = SimilarityConfig(block_shingles=block_shingles)
    assert_same_rows(
        cluster_near_duplicates(documents(spark, rows), config), expected_clusters(rows)
    )


def test_join_finds_all_similar_pairs_of_distinct_sets(spark, rows):
    members_df, pairs_df = jaccard_join(
        documents(spark, rows), SimilarityConfig(3, 0.7, 2_000)
    )
    min_id_by_set = {
        shingles(text, 3): doc_id
        for doc_id, text in sorted(rows, key=lambda row: -row[0])
    }
    shingle_sets = [(doc_id, shingles(text, 3)) for doc_id, text in rows]
    assert_same_rows(
        members_df, [(i, len(s), min_id_by_set[s] if s else i) for i, s in shingle_sets]
    )
    assert_same_rows(
        pairs_df,
        find_similar_pairs_brute_force(
            {i: s for s, i in min_id_by_set.items()}, Fraction(7, 10)
        ),
    )


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    assert_same_rows(document_components(spark, sample_dir), expected_clusters(rows))


def test_keeps_one_document_per_cluster_with_edge_case_rows(spark):
    long_text = " ".join(generate_words(random.Random(2), 300_000))
    rows = [
        (2, "x y"),
        (2, "x y"),
        (3, "X Y"),
        (None, "x y"),
        (4, None),
        (5, None),
        (5, "other"),
    ]
    docs_df = documents(spark, [*rows, (7, long_text), (6, f"{long_text} more")])
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert Counter(row.doc_id for row in deduped_df.collect()) == {
        2: 1,
        None: 1,
        4: 1,
        5: 2,
        6: 1,
    }


def test_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0


@settings(deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 60), min_size=1), min_size=1), st.integers(1, 30)
)
def test_divide_skip_matches_brute_force(token_sets, min_overlap):
    tokens = np.array(
        [token for token_set in token_sets for token in token_set], np.uint64
    )
    index = InvertedIndex(
        tokens, sizes_to_offsets([len(token_set) for token_set in token_sets])
    )
    candidate_mask = np.arange(len(token_sets)) % 3 != 1
    overlaps = {
        i: len(token_set & token_sets[0])
        for i, token_set in enumerate(token_sets)
        if candidate_mask[i]
    }
    actual = dict(zip(*index.search(0, min_overlap, candidate_mask)))
    assert actual == {
        i: overlap for i, overlap in overlaps.items() if overlap >= min_overlap
    }
