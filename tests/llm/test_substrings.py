"""Tests for recompression, and for repeated passage removal against a brute-force reference."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_ROWS,
    PASSAGE,
    assert_rows,
    documents,
    mutate_text,
    random_text,
)
from tests.support import sort_rows
from tillbook.llm import recompression, substrings
from tillbook.llm.arrays import mix64
from tillbook.llm.recompression import ParsedWindows

# Repeating snippets over a small vocabulary yields many runs, periodic patterns and duplicate windows.
SNIPPETS = st.lists(
    st.tuples(st.lists(st.integers(1, 3), max_size=5), st.integers(1, 12))
)


@settings(deadline=None, database=None, max_examples=300)
@given(SNIPPETS, st.integers(1, 24))
def test_signatures_match_iff_windows_are_equal(snippets, width):
    words = [word for snippet, repeats in snippets for word in snippet * repeats]
    windows = brute_force.windows(words, width)
    starts = np.arange(len(windows))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(recompression, "STRETCH_WORDS", 50)
        parsed = ParsedWindows(mix64(np.array(words, np.int64)), starts, width)
    distinct_parses = set(
        zip(windows, parsed.signature, parsed.anchor, parsed.anchor_at - starts)
    )
    assert len(distinct_parses) == len(set(windows)) == len(set(parsed.signature))


def test_anchors_span_multiple_words_and_are_shared_by_adjacent_windows():
    parsed = ParsedWindows(mix64(np.arange(1, 10_020)), np.arange(10_000), 20)
    assert parsed.anchor_words.mean() > 3
    assert len(set(parsed.anchor)) < 2_500


@pytest.mark.parametrize("width", [20, 7])
def test_removes_words_in_duplicate_windows(spark, as_if_large, width):
    texts = [
        f"{random_text(seed, seed)} {PASSAGE} {random_text(50 + seed, 9 - seed)}"
        for seed in range(10)
    ]
    texts += [mutate_text(random_text(20, 150), seed, seed) for seed in range(8)]
    texts += [random_text(seed, 400, vocabulary=2) for seed in range(8)]
    texts += [
        "z " * 19,
        "z " * 20,
        "z " * 21,
        "y z " * 40,
        random_text(21, 19),
        random_text(21, 19),
    ]
    texts += [PASSAGE.upper(), f"{random_text(22, 20)} and {random_text(22, 20)}"]
    rows = [*EDGE_CASE_ROWS, *zip(range(len(texts), 0, -1), texts)]
    results = substrings.repeated_passages(documents(spark, rows), width).collect()
    actual = [
        (row.doc_id, row.n_words, brute_force.WORD.findall(row.text or ""))
        for row in results
    ]
    assert sort_rows(actual) == sort_rows(
        brute_force.remove_repeated_windows(rows, width)
    )
    for row, (_, n_words, words) in zip(results, actual):
        assert (
            row.n_removed
            == n_words - len(words)
            == sum(end - start for start, end in row.removed)
        )


def test_removal_preserves_whitespace_and_columns_and_drops_emptied_rows(spark):
    rows = [
        (1, "a b c"),
        (2, " x\n\na b\tc y\n"),
        (3, "z\na b c "),
        (4, "a  b  c"),
        (5, None),
    ]
    docs = documents(spark, rows)
    result_df = substrings.remove_repeated_passages(docs, width=3)
    assert result_df.columns == docs.columns
    assert_rows(
        result_df,
        [(1, "a b c"), (2, " x\n\ny\n"), (3, "z"), (5, None)],
        "doc_id",
        "text",
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(substrings.repeated_passages(documents(spark, [])), [])
