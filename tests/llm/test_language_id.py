"""Tests for language ID on held-out texts in synthetic languages, two of them nearly identical."""

import random

import numpy as np
import pytest

from tests.llm.support import assert_rows, documents
from tillbook.llm.language_id import FeatureMatrix, LanguageClassifier, fit_svm

SYLLABLES = {
    "da": "sk en er det og af ikke øj",
    "nb": "sk en er det og av ikkje øy",
    "sv": "sk en är att och av inte ö",
    "ru": "ст но то на ен ов ы э",
    "uk": "ст но то на ен ов і ї",
    "zz": "茶 水 山 人 大 小",
}


def generate_text(language, seed, n_words=25):
    rng = random.Random(f"{language}{seed}")
    syllables = SYLLABLES[language].split()
    return " ".join("".join(rng.choices(syllables, k=2)) for _ in range(n_words))


@pytest.fixture(scope="module")
def training():
    rows = [
        (seed, generate_text(language, seed), language)
        for language in SYLLABLES
        for seed in range(40)
    ]
    return [
        *rows,
        *rows[:1] * 200,
        (1, None, "xx"),
        (None, "123", "yy"),
        (2, "no label", None),
    ]


@pytest.fixture(scope="module")
def classifier(spark, training):
    return LanguageClassifier.fit(documents(spark, training), examples_per_language=30)


def test_fits_pairwise_svms_between_and_within_language_families(classifier):
    families = {
        "germanic": ("da", "nb", "sv"),
        "other": ("zz",),
        "slavic": ("ru", "uk"),
    }
    assert classifier.families == families
    assert len(classifier.machines) == 3 + 3 + 1


def test_classifies_held_out_texts_regardless_of_input_label(spark, classifier):
    true_labels = [language for language in SYLLABLES for _ in range(30)]
    rows = [
        (i, generate_text(language, 100 + i), "da")
        for i, language in enumerate(true_labels)
    ]
    predictions = classifier.predict(documents(spark, rows)).collect()
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in predictions])
        >= 0.98
    )
    assert all(0 < row.score <= 1 for row in predictions)


def test_handles_edge_cases_and_does_not_truncate_long_text(spark, classifier):
    long_text = f"{generate_text('sv', 0, 2_000)} {generate_text('uk', 0, 120_000)}"
    rows = [
        (1, None),
        (1, ""),
        (None, "12 + Ⅷ ́"),
        (2, long_text),
        (3, "茶水"),
        (3, "茶水"),
    ]
    predictions_df = classifier.predict(documents(spark, rows))
    expected = [(1, "und"), (1, "und"), (None, "und"), (2, "uk"), (3, "zz"), (3, "zz")]
    assert_rows(predictions_df, expected, "doc_id", "lang_pred")
    assert_rows(
        predictions_df.filter("lang_pred = 'und'"), [(0.0, None)] * 3, "score", "family"
    )


def test_model_is_independent_of_row_order(spark, training, classifier):
    retrained = LanguageClassifier.fit(
        documents(spark, training[::-1]), examples_per_language=30
    )
    for class_pair, weights in classifier.machines.items():
        assert np.array_equal(weights, retrained.machines[class_pair])


def test_svm_reaches_unit_margin_on_separable_data():
    features = FeatureMatrix.of(
        [
            generate_text(language, seed).encode()
            for language in ("da", "ru")
            for seed in (0, 1)
        ]
    )
    labels = np.array([1, 1, -1, -1])
    assert min(labels * features.margins(fit_svm(features, labels))) == pytest.approx(
        1, abs=0.05
    )


def test_handles_single_language_and_empty_input(spark):
    docs = documents(spark, [(1, "text", "en")])
    empty_df = documents(spark, [])
    assert_rows(
        LanguageClassifier.fit(docs).predict(docs), [(1, "en", 1.0, "germanic")]
    )
    assert_rows(LanguageClassifier.fit(empty_df).predict(docs), [(1, "und", 0.0, None)])
    assert_rows(LanguageClassifier.fit(docs).predict(empty_df), [])
