"""Tests for cross-parsing phrase counts and language identification."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cohortscope.llm.language import fit_language_model
from cohortscope.llm.suffix_automaton import build_automaton, count_phrases
from tests.llm.corpora import BLANK_TEXTS, documents, random_words

ALPHABETS = {"aa": "abcdeeefg", "bb": "abcdddfgg", "el": "αβγδεζη"}


def make_language_text(lang, seed, count):
    return " ".join(random_words(seed, count, ALPHABETS[lang]))


def predict_languages(spark, model, texts):
    rows = (
        documents(spark, enumerate(texts))
        .select("doc_id", model.identify("text"))
        .collect()
    )
    return [tuple(prediction) for _, prediction in sorted(rows)]


@given(
    st.text("abc", min_size=1).map(str.encode),
    st.text("abcd", max_size=40).map(str.encode),
)
def test_phrase_count_matches_naive_greedy_parse(reference, text):
    expected, start = 0, 0
    while start < len(text):
        ends = [
            end
            for end in range(start + 1, len(text) + 1)
            if text[start:end] in reference
        ]
        expected, start = expected + 1, max(ends, default=start + 1)
    padded_bytes = np.frombuffer(text.ljust(45, b"\0"), np.uint8)[:, None]
    assert count_phrases(build_automaton(reference), padded_bytes).tolist() == [
        expected
    ]


@pytest.fixture(scope="module")
def model(spark):
    doc_counts = {"aa": 90, "bb": 30, "el": 1}
    rows = [
        (1, make_language_text(lang, seed, 150), lang)
        for lang, n in doc_counts.items()
        for seed in range(n)
    ]
    rows += [
        *rows[:5],
        (None, make_language_text("el", 9, 500), None),
        (2, None, "aa"),
        (3, "123", "digits"),
    ]
    return fit_language_model(documents(spark, rows, ", lang string"))


def test_identifies_held_out_texts_with_imbalanced_training_data(spark, model):
    labels = [lang for lang in ALPHABETS for _ in range(20)]
    texts = [
        make_language_text(lang, 1000 + seed, 120) for seed, lang in enumerate(labels)
    ]
    predictions = predict_languages(spark, model, [*texts, texts[-1].upper()])
    assert [lang for lang, _ in predictions] == [*labels, "el"]
    assert all(1 / 3 < score <= 1 for _, score in predictions)


def test_long_text_is_not_truncated(spark, model):
    text = (
        f"{make_language_text('aa', 1, 20_000)} {make_language_text('el', 2, 100_000)}"
    )
    assert predict_languages(spark, model, [text]) == [("el", 1.0)]


def test_quotation_in_another_script_does_not_change_prediction(spark, model):
    text = f"{make_language_text('aa', 1, 900)} {make_language_text('el', 2, 330)}"
    assert predict_languages(spark, model, [text])[0][0] == "aa"


def test_only_texts_without_letters_are_undetermined(spark, model):
    *non_alphabetic, unseen_script = predict_languages(
        spark, model, [*BLANK_TEXTS, "12 + 3 € 😀", "漢字"]
    )
    assert non_alphabetic == [("und", 0.0)] * 4 and unseen_script[0] in ALPHABETS


def test_ties_are_broken_alphabetically(spark):
    tied_model = fit_language_model(
        documents(spark, [(1, "abc", "z"), (2, "abc", "y")], ", lang string")
    )
    assert predict_languages(spark, tied_model, ["abc"]) == [("y", 0.5)]


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_language_model(documents(spark, [], ", lang string"))
    assert predict_languages(spark, model, ["abc"]) == [("und", 0.0)]
    assert predict_languages(spark, model, []) == []
