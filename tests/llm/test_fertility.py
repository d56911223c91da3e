"""Tests for quality metrics against a Python reference, and for filtering low-quality text."""

import random
from collections import Counter
from math import log2

import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_ROWS, assert_rows, documents, random_text
from tillbook.llm import fertility
from tillbook.llm.plans import quality_vocabulary

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
ENGLISH = "the old river runs past our house and every morning children walk along it to school"
GREEK = "το παλιό ποτάμι περνά δίπλα από το σπίτι μας και κάθε πρωί παιδιά περπατούν προς σχολείο"


def sample_words(text, seed):
    return " ".join(random.Random(seed).sample(text.split(), 12 + seed))


def test_base_metrics_match_reference_on_thresholds_and_edge_cases(spark):
    repeated = "a b c d e a b c d e "
    texts = [
        random_text(0, 9),
        random_text(0, 10),
        repeated + random_text(1, 40),
        repeated + random_text(1, 39),
    ]
    texts += ["x\nx\n \n \n\n\nx \nx\r\nx", "#*$%&|<> @ <b>", "z " * 5, "z " * 6]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    expected = [
        (doc_id, *brute_force.compute_base_metrics(text)) for doc_id, text in rows
    ]
    assert [row[-1] for row in expected[:4]] == [True, False, False, True]
    quality_df = fertility.evaluate_quality(
        documents(spark, rows), quality_vocabulary()
    )
    assert_rows(quality_df, expected, "doc_id", *BASE_METRIC_COLUMNS)
    assert quality_df.filter("base_failed AND kept OR kept IS NULL").isEmpty()


def test_token_metrics_match_tokenizer(spark):
    texts = [ENGLISH, f"{GREEK} ᚠᚢᚦ \U0001fae0", random_text(0, 300)]
    tokenizer = SentencePieceProcessor(quality_vocabulary().path)
    quality_df = fertility.evaluate_quality(
        documents(spark, enumerate(texts)), quality_vocabulary()
    )
    for row in quality_df.collect():
        ids = tokenizer.encode(texts[row.doc_id])
        token_probs = [count / len(ids) for count in Counter(ids).values()]
        assert row.n_tokens == len(ids)
        assert row.chars_per_token == pytest.approx(row.word_chars / len(ids))
        assert row.fallback_share == pytest.approx(
            sum(map(tokenizer.is_byte, ids)) / len(ids)
        )
        assert row.token_entropy == pytest.approx(
            -sum(p * log2(p) for p in token_probs)
        )


def test_thresholds_are_per_language_and_script_and_ignore_duplicates(spark):
    # Synthetic, deliberately low-quality texts.
    hex_text = " ".join(random.Random(seed).randbytes(12).hex() for seed in range(20))
    runic_text = f"{ENGLISH} ᚠᚢᚦᚨᚱᚲᚷᚹ ᚺᚾᛁᛃᛇᛈᛉᛊ"
    rows = [(0, sample_words(ENGLISH, seed), "en") for seed in range(5)]
    rows += [(1, sample_words(GREEK, seed), "el") for seed in range(5)]
    rows += [
        (2, GREEK, None),
        (3, hex_text, None),
        (4, runic_text, "en"),
        *[(5, hex_text, "en")] * 30,
    ]
    rows += [(6, " ".join(map(str, range(30))), "en")]
    docs = documents(spark, rows)
    quality_df = fertility.evaluate_quality(docs, quality_vocabulary()).select(
        "doc_id", "reason"
    )
    reasons = [
        None,
        None,
        None,
        "short_tokens",
        "byte_fallback",
        "short_tokens",
        "no_letters",
    ]
    assert_rows(quality_df.distinct(), enumerate(reasons))
    filtered_df = fertility.drop_low_quality(docs, quality_vocabulary())
    assert filtered_df.columns == docs.columns
    assert_rows(filtered_df, rows[:11], "doc_id", "text", "lang")


def test_entropy_threshold_accounts_for_document_length(spark):
    tokenizer = SentencePieceProcessor(quality_vocabulary().path)
    vocab_words = [
        piece[1:]
        for piece in tokenizer.id_to_piece(list(range(9_000)))
        if piece[0] == "▁"
    ]
    vocab_words = [word for word in vocab_words if word.isascii() and word.isalpha()][
        :2_000
    ]

    def generate_text(seed, size, separator=" "):
        words = random.Random(seed).choices(vocab_words, k=size)
        return separator.join(" ".join(words[i : i + 3]) for i in range(0, size, 3))

    sizes = [*[60, 80, 300, 400, 1_500, 2_000] * 12, 15, 9_000]
    rows = [(0, generate_text(seed, size), "en") for seed, size in enumerate(sizes)]
    # Synthetic word lists. The last has no document of similar length to compare against.
    rows += [
        (size, generate_text(size, size, " | "), "en")
        for size in (60, 300, 1_500, 20_000)
    ]
    quality_df = fertility.evaluate_quality(
        documents(spark, rows), quality_vocabulary()
    )
    expected = [(doc_id, "low_entropy" if doc_id else None) for doc_id, *_ in rows]
    assert_rows(quality_df, expected, "doc_id", "reason")


def test_custom_thresholds_apply_by_language_with_script_fallback(spark):
    thresholds = [
        ("en", "Latin", 1.0, 9.0, 0.0, 0.5),
        ("xx", "Latin", 1.0, 2.0, 0.0, 0.5),
    ]
    thresholds += [(None, "Latin", 1.0, 9.0, 0.0, 1.5)]
    thresholds_df = spark.createDataFrame(
        thresholds, ["lang", "script", *fertility.THRESHOLD_COLUMNS]
    )
    rows = [
        (0, ENGLISH, "en"),
        (1, ENGLISH, "xx"),
        (2, ENGLISH, "yy"),
        (3, GREEK, "en"),
    ]
    quality_df = fertility.evaluate_quality(
        documents(spark, rows), quality_vocabulary(), thresholds_df
    )
    assert_rows(
        quality_df,
        enumerate([None, "long_tokens", "low_entropy", None]),
        "doc_id",
        "reason",
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(
        fertility.evaluate_quality(documents(spark, []), quality_vocabulary()), []
    )
