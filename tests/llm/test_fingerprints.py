"""Test fingerprints against a direct comparison of the documents' term sets."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import xxhash64

from shoptrail.llm import fingerprints
from shoptrail.llm.fingerprints import (
    fingerprint_texts,
    learn_lexicon,
    fingerprint_similarity,
    primary_signature,
)
from tests.compare import assert_same_rows, get_final_plan, get_row_counts
from tests.llm.corpora import documents, generate_words, table


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(17)
    vocabulary = generate_words(rng, 2_000)
    weights = [1 / rank for rank in range(1, 2_001)]
    word_lists = [rng.choices(vocabulary, weights, k=300) for _ in range(40)]
    reordered = [*reversed(word_lists[0]), *word_lists[0], "unheardof", vocabulary[0]]
    word_lists += [
        reordered,
        word_lists[1][:225] + word_lists[2][:75],
        word_lists[3] * 500,
    ]
    return [
        *(", ".join(words) for words in word_lists),
        " ".join(word_lists[4]).upper(),
        None,
        "",
        "zz",
        "yy",
    ]


@pytest.mark.parametrize("broadcast_terms", [0, 10_000])
def test_signatures_match_iff_term_sets_match(
    spark, monkeypatch, texts, broadcast_terms
):
    monkeypatch.setattr(fingerprints, "MAX_BROADCAST_TERMS", broadcast_terms)
    docs_df = documents(spark, enumerate(texts))
    lexicon = learn_lexicon(docs_df)
    term_sets = [set((text or "").lower().replace(",", "").split()) for text in texts]
    doc_freq = Counter(term for terms in term_sets for term in terms)
    n_docs = len(texts)
    words_df = table(spark, zip(doc_freq), "word string").withColumn(
        "term", xxhash64("word")
    )
    subset_by_term = {
        row.word: row.code >> 56
        for row in words_df.join(lexicon.terms, "term").collect()
    }
    idf = {term: math.log(n_docs / count, n_docs) for term, count in doc_freq.items()}
    assert set(subset_by_term) == {term for term in idf if 0.2 <= idf[term] <= 0.8}

    def get_signature_inputs(doc_id):
        selected_terms = term_sets[doc_id] & subset_by_term.keys()
        terms_by_subset = defaultdict(set)
        for term in selected_terms:
            terms_by_subset[subset_by_term[term]].add(term)
        return {
            **terms_by_subset,
            "main": selected_terms if len(selected_terms) >= 5 else texts[doc_id] or "",
        }

    def compare_term_sets(a, b):
        left = get_signature_inputs(a)
        right = get_signature_inputs(b)
        matching_keys = [key for key in left if left[key] == right.get(key)]
        return a, b, "main" in matching_keys, len(matching_keys) / len(left | right)

    fingerprint_by_id = dict(fingerprint_texts(docs_df, lexicon).collect())
    pairs = list(combinations(range(n_docs), 2))
    rows = [(a, b, fingerprint_by_id[a], fingerprint_by_id[b]) for a, b in pairs]
    pairs_df = table(spark, rows, "a long, b long, x string, y string")
    result_df = pairs_df.select(
        "a",
        "b",
        primary_signature("x") == primary_signature("y"),
        fingerprint_similarity("x", "y"),
    )
    assert_same_rows(result_df, [compare_term_sets(*pair) for pair in pairs])
    assert (
        fingerprint_by_id[0] == fingerprint_by_id[40]
        and fingerprint_by_id[3] == fingerprint_by_id[42]
        and fingerprint_by_id[4] == fingerprint_by_id[43]
    )
    assert compare_term_sets(1, 41)[3] > 0.2 > compare_term_sets(1, 5)[3]


def compare_with_first(spark, texts, lexicon):
    """Compare each remaining text to the first and return (primary signature match, similarity)."""
    fingerprint_rows = fingerprint_texts(
        documents(spark, enumerate(texts)), lexicon
    ).collect()
    first, *others = (row.fingerprint for row in sorted(fingerprint_rows))
    pairs_df = table(spark, [(first, other) for other in others], "x string, y string")
    return pairs_df.select(
        primary_signature("x") == primary_signature("y"),
        fingerprint_similarity("x", "y"),
    ).collect()


@pytest.mark.parametrize("broadcast_terms", [0, 10_000])
def test_near_duplicates_match_when_they_are_a_third_of_the_corpus(
    spark, monkeypatch, broadcast_terms
):
    monkeypatch.setattr(fingerprints, "MAX_BROADCAST_TERMS", broadcast_terms)
    # The texts and their near-duplicates are synthetic.
    rng = random.Random(4)
    vocabulary = generate_words(rng, 2_000)
    base_words, *others = (rng.sample(vocabulary, 80) for _ in range(201))
    text = " ".join(base_words)
    duplicates = [
        text,
        text.upper(),
        ", ".join(base_words),
        *(f"{text} typo{i}" for i in range(47)),
    ]
    reworded = [
        " ".join([*base_words[:i], others[i][0], *base_words[i + 1 :]])
        for i in range(25)
    ]
    new_endings = [" ".join(base_words[:60] + words[:20]) for words in others[:25]]
    texts = [*duplicates, *reworded, *new_endings, *map(" ".join, others)]
    results = compare_with_first(
        spark, texts, learn_lexicon(documents(spark, enumerate(texts)))
    )
    assert set(results[:49]) == {(True, 1.0)}
    assert all(similarity > 0.8 for _, similarity in results[49:74])
    assert all(similarity > 0.25 for _, similarity in results[74:99])
    assert all(
        not is_match and similarity < 0.1 for is_match, similarity in results[99:]
    )


def test_texts_with_mostly_rare_terms_match_on_rare_not_common_terms(spark):
    common_terms = "the of and to in"
    lexicon = learn_lexicon(documents(spark, enumerate([common_terms] * 50)))
    base_text, unrelated_text = (
        " ".join([common_terms, *(f"{stem}{i}" for i in range(60))]) for stem in "xy"
    )
    uppercased, extended, unrelated = compare_with_first(
        spark,
        [base_text, base_text.upper(), f"{base_text} more", unrelated_text],
        lexicon,
    )
    assert uppercased == (True, 1.0) and extended[1] > 0.8
    assert not unrelated[0] and unrelated[1] < 0.1


def test_null_ids_and_duplicate_rows(spark):
    docs_df = documents(
        spark, [(1, "a"), (1, "a"), (1, "b"), (None, "a"), (None, None)]
    )
    results = fingerprint_texts(docs_df, learn_lexicon(docs_df)).collect()
    assert Counter(row.doc_id for row in results) == {1: 2, None: 2}
    assert len({row.fingerprint for row in results}) == 3


@pytest.fixture(scope="module")
def regular_docs(spark):
    """Create 50 synthetic documents, each with two common, five mid-IDF and one rare term."""
    in_band_terms = [" ".join(f"{stem}{i % 10}" for stem in "abcde") for i in range(50)]
    return documents(
        spark, [(i, f"the of {terms} only{i}") for i, terms in enumerate(in_band_terms)]
    )


def test_terms_in_idf_band_are_not_aggregated_individually(regular_docs):
    row_counts = get_row_counts(
        fingerprint_texts(regular_docs, learn_lexicon(regular_docs))
    )
    deepest_agg_index = max(
        i for i, (name, _) in enumerate(row_counts) if name.endswith("Aggregate")
    )
    _, n_input_rows = row_counts[deepest_agg_index + 1]
    assert n_input_rows == 50 * 3


@pytest.mark.parametrize("broadcast_terms", [0, 10_000])
def test_fingerprints_are_backward_compatible(
    spark, monkeypatch, regular_docs, broadcast_terms
):
    monkeypatch.setattr(fingerprints, "MAX_BROADCAST_TERMS", broadcast_terms)
    in_band_fingerprint = (
        "ffd2484d35c2261113.0252411a29.098ee3be34.0ea88c0d2d.1493d256f0.17e37f8f34"
    )
    cases = [
        (1, "the of a0 b0 c0 d0 e0 only0", in_band_fingerprint),
        (1, "a0 b0 c0 d0 e0", in_band_fingerprint),
        (None, "the of", "ffad7b11e6c8c1c2aa.83f0ac0ef5.882a08cd1d"),
        (None, None, "ff98b1582b0977e704"),
        (2, "unseen a1", "ff80fe44680b200b09.0ad830ffe6.857f2335ce"),
        (3, "?!", "fffdf138ce3e51a420"),
        (4, "", "ff98b1582b0977e704"),
    ]
    docs_df = documents(spark, [(doc_id, text) for doc_id, text, _ in cases] * 2)
    result_df = fingerprint_texts(docs_df, learn_lexicon(regular_docs))
    assert_same_rows(
        result_df, [(doc_id, fingerprint) for doc_id, _, fingerprint in cases]
    )


def test_empty_input(spark):
    docs_df = documents(spark, [])
    assert fingerprint_texts(docs_df, learn_lexicon(docs_df)).count() == 0


def test_plan_has_no_python_udfs(spark):
    docs_df = spark.range(9).selectExpr("id AS doc_id", "string(id % 3) AS text")
    plan = get_final_plan(fingerprint_texts(docs_df, learn_lexicon(docs_df)))
    assert not any(name in plan for name in ("Python", "Pandas", "Arrow"))
