"""Test the maximal segment scan against brute force, and the toxicity model on held-out labels."""

import random
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm.toxicity import (
    document_toxicity,
    drop_toxic,
    train_toxicity_model,
    find_maximal_segments,
    score_toxicity,
)
from tests.llm.corpora import documents, generate_words, read_stored_rows, table

# Nonsense words used as placeholders for toxic terms.
INSULTS = ["zork", "grue", "blorp", "snarg"]
VOCABULARY = generate_words(random.Random(5), 3_000)
LABELS_SCHEMA = "doc_id long, toxic int"


def generate_text(rng, size, n_insults=0):
    words = rng.choices(VOCABULARY, k=size)
    for position in rng.sample(range(size), n_insults):
        words[position] = rng.choice(INSULTS)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on data where a third of the rows are near-duplicates of one toxic text."""
    rng = random.Random(6)
    rows = [
        (i, generate_text(rng, 120, 4 * (i % 5 == 0)), int(i % 5 == 0))
        for i in range(600)
    ]
    rows += [(i, f"{rows[0][1]} {generate_text(rng, 1)}", 1) for i in range(600, 900)]
    rows += [(900, None, 1), (901, "zork", None), (None, "grue", 0), rows[1], rows[1]]
    labels_df = table(
        spark, [(doc_id, toxic) for doc_id, _, toxic in rows], LABELS_SCHEMA
    )
    return train_toxicity_model(documents(spark, [row[:2] for row in rows]), labels_df)


def find_segments_brute_force(scores, low, high):
    """Find the shortest maximum-sum segment, then recurse on the ranges to its left and right."""
    spans = [
        (start, end) for start in range(low, high) for end in range(start + 1, high + 1)
    ]
    if not any(score > 0 for score in scores[low:high]):
        return []
    start, end = max(
        spans, key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1])
    )
    left = find_segments_brute_force(scores, low, start)
    right = find_segments_brute_force(scores, end, high)
    return [*left, (start, end - 1), *right]


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.integers(-5, 5), max_size=30))
def test_scan_finds_all_maximal_segments(scores):
    prefix_sums = [0, *accumulate(scores)]
    positive_indices = [i for i, score in enumerate(scores) if score > 0]
    segments = find_maximal_segments(
        [prefix_sums[i] for i in positive_indices],
        [prefix_sums[i + 1] for i in positive_indices],
    )
    expected = find_segments_brute_force(scores, 0, len(scores))
    assert [
        (positive_indices[first], positive_indices[last]) for first, last in segments
    ] == expected


def test_finds_all_toxic_passages_in_long_text(spark, model):
    rng = random.Random(7)
    long_text = f"{generate_text(rng, 100_000)} Zork, grue blorp! {generate_text(rng, 100_000)} snarg zork"
    rows = [(1, long_text), (2, generate_text(rng, 200_000))]
    predictions = {
        row.doc_id: row
        for row in score_toxicity(documents(spark, rows), model).collect()
    }
    assert [(p.first_word, p.n_words) for p in predictions[1].passages] == [
        (100_000, 3),
        (200_003, 2),
    ]
    assert (
        predictions[1].predicted,
        predictions[2].predicted,
        predictions[2].passages,
    ) == (1, 0, [])


def test_toxic_near_duplicates_do_not_inflate_benign_word_scores(model):
    assert (model.lexicon.scores > 4).sum() == len(INSULTS)


def test_scores_edge_cases_and_keeps_non_toxic_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (None, "fine"),
        (None, "zork grue"),
        (3, "ok"),
        (3, "ok"),
    ]
    docs_df = documents(spark, [*rows, (3, "blorp snarg")])
    predictions = score_toxicity(docs_df, model).collect()
    assert [row.predicted for row in predictions] == [0, 0, 0, 1, 0, 0, 1]
    assert all(0 <= row.score <= 1 for row in predictions)
    clean_df = drop_toxic(docs_df, model)
    assert clean_df.dtypes == docs_df.dtypes and clean_df.count() == 5
    assert score_toxicity(documents(spark, []), model).count() == 0


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_predicts_non_toxic_without_positive_labels(spark, labels):
    docs_df = documents(spark, [(1, "zork grue")])
    model = train_toxicity_model(docs_df, table(spark, labels, LABELS_SCHEMA))
    assert score_toxicity(docs_df, model).first().predicted == 0


def test_precision_and_recall_on_held_out_labels(spark, large_sample_dir):
    labels = dict(read_stored_rows(large_sample_dir, "labels", "doc_id", "toxic"))
    predictions = (
        document_toxicity(spark, large_sample_dir).filter("held_out").collect()
    )
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in predictions
        if row.doc_id in labels
    ]
    tp, fn, fp = (outcomes.count(pair) for pair in [(1, 1), (1, 0), (0, 1)])
    assert tp >= 0.93 * (tp + fn) and tp >= 0.93 * (tp + fp)
