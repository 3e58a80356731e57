"""Tests for language identification on synthetic languages and held-out sample documents."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples
from vitalframe.llm.language import (
    LanguageModel,
    identify_languages,
    filter_by_language,
)
from vitalframe.llm.mixture import fit_proportions
from vitalframe.llm.queries import language_predictions


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rng = random.Random(1)
    rows = [
        (1, generate_text(rng, 200, lang), lang)
        for lang in ["aa"] * 20 + list(SYLLABLES) * 2
    ]
    rows += [
        (2, generate_text(rng, 9_000, "bb"), None),
        (None, None, "aa"),
        (3, "123", "digits"),
    ]
    return LanguageModel.fit(documents(spark, rows))


def predict_languages(spark, model, texts: list) -> list[tuple]:
    predictions_df = identify_languages(
        documents(spark, enumerate(texts)), model
    ).orderBy("doc_id")
    return collect_tuples(predictions_df.select("lang_pred", "score", "shares"))


def test_fitted_proportions_maximize_likelihood():
    likelihoods = np.random.default_rng(0).random((2, 300)) ** [[6], [3]]
    grid = np.linspace(0, 1, 1001)
    grid_log_likelihoods = np.log(np.c_[grid, 1 - grid] @ likelihoods).sum(axis=1)
    proportions, log_likelihood = fit_proportions(likelihoods)
    assert proportions[0] == pytest.approx(
        grid[grid_log_likelihoods.argmax()], abs=0.01
    )
    assert log_likelihood == pytest.approx(grid_log_likelihoods.max(), abs=0.01)


def test_identifies_languages_and_shares_in_multilingual_documents(spark, model):
    rng = random.Random(2)
    mixes = [{"bb": 100}, {"aa": 30, "cc": 70}, {"aa": 200, "bb": 120, "cc": 80}]
    mixes.append({"aa": 100_000, "bb": 300_000})
    texts = [
        " ".join(generate_text(rng, n, lang) for lang, n in mix.items()).upper()
        for mix in mixes
    ]
    for mix, (lang, score, shares) in zip(
        mixes, predict_languages(spark, model, texts), strict=True
    ):
        expected = {
            name: num_words / sum(mix.values()) for name, num_words in mix.items()
        }
        assert dict(shares) == pytest.approx(expected, abs=0.02)
        assert (lang, score) == (
            max(mix, key=mix.get),
            pytest.approx(expected[lang], abs=0.02),
        )


def test_single_foreign_word_does_not_add_a_language(spark, model):
    ((lang, score, shares),) = predict_languages(
        spark, model, [generate_text(random.Random(3), 80) + " жиловани"]
    )
    assert (lang, shares) == ("aa", [("aa", 1.0)]) and score > 0.99


def test_only_texts_without_letters_are_undetermined(spark, model):
    assert model.languages == ["aa", "bb", "cc"]
    texts = [*EDGE_CASE_TEXTS, "́", "٣"]
    for text, (lang, score, _) in zip(
        texts, predict_languages(spark, model, texts), strict=True
    ):
        if any(map(str.isalpha, text or "")):
            assert lang in model.languages and 0 < score <= 1
        else:
            assert (lang, score) == ("und", 0)


def test_language_filter_returns_matching_rows_unchanged(spark, model):
    rng = random.Random(4)
    monolingual = generate_text(rng, 50, "cc")
    multilingual = " ".join(generate_text(rng, 50, lang) for lang in SYLLABLES)
    rows = [
        (1, monolingual, "aa"),
        (1, monolingual, "aa"),
        (None, monolingual),
        (2, multilingual),
        (3, None),
        (4, "42"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "guess", "score", "lang_pred"
    )
    assert_same_rows(
        filter_by_language(docs, model),
        [r for r in collect_tuples(docs) if r[1] == monolingual],
    )
    assert filter_by_language(docs, model, languages=["aa"]).isEmpty()
    assert identify_languages(docs, model).columns == [*docs.columns, "shares"]


def test_untrained_model_predicts_undetermined(spark):
    untrained_model = LanguageModel.fit(documents(spark, []))
    assert predict_languages(spark, untrained_model, ["some words"]) == [("und", 0, [])]
    assert predict_languages(spark, untrained_model, []) == []


def test_accuracy_on_held_out_sample_documents(spark, medium_dir):
    ground_truth = stored_rows(medium_dir)
    predictions = collect_tuples(language_predictions(spark, medium_dir))
    expected_split = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 3 == 1) for doc_id in ground_truth
    ]
    assert_same_rows([row[:2] for row in predictions], expected_split)
    assert (
        np.mean(
            [row[2] == ground_truth[row[0]]["lang"] for row in predictions if row[1]]
        )
        > 0.98
    )
