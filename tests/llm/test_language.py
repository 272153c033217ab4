"""Test language identification on held-out documents and mixtures with known proportions."""

import random

import numpy as np
import pytest

from shoptrail.llm.language import (
    estimate_mixtures,
    document_languages,
    identify_languages,
    train_language_model,
)
from tests.llm.corpora import documents, generate_words, read_stored_rows, table

# Synthetic languages. The first two share an alphabet and differ only in vocabulary.
LETTERS = {"aa": "abcdefgh", "bb": "abcdefgh", "cc": "mnopqé", "dd": "абвгде"}
WORDS = {
    lang: generate_words(random.Random(lang), 60, alphabet)
    for lang, alphabet in LETTERS.items()
}
TRAINING_SCHEMA = "text string, lang string"


def generate_text(rng, lang, size):
    text = " ".join(rng.choices(WORDS[lang], k=size)).encode()
    return text[:size].decode(errors="ignore") + ". "


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(8)
    rows = [
        (generate_text(rng, lang, 2_000), lang)
        for lang in ["aa"] * 20 + [*LETTERS] * 10
    ]
    rows += [(None, "aa"), ("unlabelled", None), ("123", "no-letters")]
    return train_language_model(table(spark, rows, TRAINING_SCHEMA))


def test_recovers_mixture_languages_and_proportions(spark, model):
    rng = random.Random(9)
    mixtures = [
        {"bb": 1},
        {"dd": 1},
        {"aa": 0.7, "bb": 0.3},
        {"cc": 0.5, "dd": 0.3, "aa": 0.2},
    ]
    texts = [
        "".join(
            generate_text(rng, lang, int(proportion * size))
            for lang, proportion in reversed(mixture.items())
        )
        for size in (3_000, 1_500_000)
        for mixture in mixtures
    ]
    predictions = identify_languages(
        documents(spark, enumerate(map(str.upper, texts))), model
    ).collect()
    for row, mixture in zip(predictions, mixtures * 2, strict=True):
        assert [lang for lang, _ in row.mixture] == list(mixture)
        assert dict(row.mixture) == pytest.approx(mixture, abs=0.02)
        assert (row.lang_pred, row.score) == pytest.approx(tuple(row.mixture[0]))


def test_proportions_maximise_likelihood_unless_penalty_dominates():
    log_likelihoods = np.random.default_rng(1).normal(size=(400, 2)) * 2 + [0.7, 0]
    grid = np.linspace(0, 1, 1001)
    best_proportion = grid[
        np.log(np.exp(log_likelihoods) @ [grid, 1 - grid]).sum(axis=0).argmax()
    ]
    assert estimate_mixtures(log_likelihoods, np.array([400]), 1.0)[
        0, 0
    ] == pytest.approx(best_proportion, abs=0.003)
    assert estimate_mixtures(log_likelihoods, np.array([400]), 1e3).tolist() == [[1, 0]]


def test_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 €… 😀"),
        (None, "где"),
        (4, "é"),
        (4, "é"),
        (5, "漢"),
    ]
    predictions = identify_languages(documents(spark, rows), model).collect()
    assert [row.lang_pred for row in predictions[:6]] == [
        "und",
        "und",
        "und",
        "dd",
        "cc",
        "cc",
    ]
    assert [row.score for row in predictions] == [0, 0, 0, 1, 1, 1, 1]
    assert predictions[6].lang_pred in model.languages == sorted(LETTERS)
    assert identify_languages(documents(spark, []), model).count() == 0


def test_language_is_undetermined_without_training_data(spark):
    model = train_language_model(table(spark, [], TRAINING_SCHEMA))
    assert (
        identify_languages(documents(spark, [(1, "abc")]), model).first().lang_pred
        == "und"
    )


def test_accuracy_on_held_out_documents(spark, sample_dir):
    labels = dict(read_stored_rows(sample_dir, "documents", "doc_id", "lang"))
    predictions = document_languages(spark, sample_dir).filter("held_out").collect()
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in predictions]) >= 0.97
