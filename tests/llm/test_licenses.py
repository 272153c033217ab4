"""Test license scanning: exact phrases against brute force, and edited notices at known offsets."""

import random

import pytest

from shoptrail.llm import licenses
from shoptrail.llm.licenses import document_licenses, scan_licenses
from shoptrail.llm.notices import NOTICES, Template
from tests.compare import assert_same_rows, assert_same_table
from tests.llm.corpora import documents, run_corpus_sql

# A synthetic license notice with 40 distinct words.
TERMS = [f"term{i}" for i in range(40)]


def collect_matches(scanned_df):
    return [
        (
            row.doc_id,
            row.n_words,
            [(m.first_word, m.n_words, m.label) for m in row.matches],
        )
        for row in scanned_df.collect()
    ]


@pytest.mark.parametrize("broadcast_grams", [0, 1_000])
def test_exact_templates_match_every_occurrence(spark, monkeypatch, broadcast_grams):
    monkeypatch.setattr(licenses, "MAX_BROADCAST_GRAMS", broadcast_grams)
    rng = random.Random(11)
    phrases = ["c", "a b", "a a a", "a b a b", "a b a b a b b"]
    word_lists = [rng.choices("aabbc", k=rng.randint(0, 400)) for _ in range(30)] + [
        [*"abab"]
    ]
    rows = [(i, "-".join(words).upper()) for i, words in enumerate(word_lists)]
    rows += [rows[0], (0, None), (None, "a"), (None, "b")]
    expected = []
    for doc_id, text in rows:
        words = text.lower().split("-") if text else []
        candidates = [
            (start, len(p.split()), p) for start in range(len(words)) for p in phrases
        ]
        matches = [
            (start, size, p)
            for start, size, p in candidates
            if words[start : start + size] == p.split()
        ]
        expected.append((doc_id, len(words), matches))
    templates = [Template(phrase, phrase) for phrase in [*phrases, "?"]]
    assert_same_rows(
        collect_matches(scan_licenses(documents(spark, rows), templates)), expected
    )


def test_matches_edited_notices_but_not_scrambled_notices(spark):
    with_insertions = [*TERMS[:12], "x", "y", *TERMS[12:25], "z", *TERMS[25:]]
    with_deletions = TERMS[:10] + TERMS[13:]
    scrambled = [TERMS[i ^ 4] for i in range(40)]
    word_lists = [
        ["w"] * 300_000 + with_insertions,
        with_deletions + TERMS + with_deletions,
        TERMS[:31],
        scrambled,
    ]
    docs_df = documents(spark, enumerate(map(" ".join, word_lists)))
    templates = [Template("own", " ".join(TERMS), 0.8)]
    results = scan_licenses(docs_df, templates).orderBy("doc_id").collect()
    assert [
        [(m.first_word, m.n_words, m.similarity) for m in row.matches]
        for row in results
    ] == [
        [(300_000, 43, 40 / 43)],
        [(0, 37, 37 / 40), (37, 40, 1.0), (77, 37, 37 / 40)],
        [],
        [],
    ]


def test_every_standard_notice_matches_its_template(spark):
    docs_df = documents(
        spark, [(i, f"Note: {notice.text}.") for i, notice in enumerate(NOTICES)]
    )
    for row in scan_licenses(docs_df).collect():
        matches = [
            (match.template, match.first_word, match.similarity)
            for match in row.matches
        ]
        assert (row.doc_id, 1, 1.0) in matches


def test_sample_corpus_phrases_match_sql(spark, sample_dir):
    result_df = document_licenses(spark, sample_dir)
    expected = run_corpus_sql("base_phrases", sample_dir)
    assert_same_table(result_df.select(expected.column_names), expected)
    labels = {(row.base_labels, row.labels) for row in result_df.collect()}
    assert {("", "mit"), ("cc-by", "cc-by,cc-by-nc"), ("gpl", "gpl,gpl-3.0")} <= labels


def test_empty_input_and_empty_templates(spark):
    assert scan_licenses(documents(spark, [])).count() == 0
    assert collect_matches(scan_licenses(documents(spark, [(1, "a b")]), [])) == [
        (1, 2, [])
    ]
