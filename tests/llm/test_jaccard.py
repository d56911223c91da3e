"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random

import pytest

from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_ROWS,
    PASSAGE,
    assert_rows,
    documents,
    mutate_text,
    random_text,
)
from tillbook.llm import jaccard
from tillbook.llm.jaccard import Similarity

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id")


def test_groups_match_reference_on_thresholds_chains_and_edge_cases(spark):
    words = random_text(1, 400).split()
    # The first three texts have 100, 80 and 63 shingles; the next six form a chain of 82% overlaps.
    texts = [" ".join(random_text(0, 104).split()[:size]) for size in (104, 84, 67)]
    texts += [" ".join(words[start : start + 104]) for start in (30, 0, 50, 20, 10, 40)]
    texts += [
        mutate_text(random_text(2, 120), seed, 1 + seed % 4) for seed in range(40)
    ]
    texts += [f"{PASSAGE} {random_text(seed, seed)}" for seed in range(1, 12)]
    texts += ["a b c d", "A b c  d", "a b c", "a b c d e", "z " * 5, "z " * 50]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts)]
    expected = brute_force.near_duplicate_groups(rows)
    assert [row[2] for row in expected[len(EDGE_CASE_ROWS) :][:9]] == [
        0,
        0,
        2,
        3,
        3,
        3,
        3,
        3,
        3,
    ]
    assert_rows(
        jaccard.near_duplicate_groups(documents(spark, rows)), expected, *RESULT_COLUMNS
    )


@pytest.mark.parametrize("similarity", [Similarity(1, 62, 1), Similarity(1, 62, 5)])
def test_finds_all_matches_among_heavily_overlapping_sets(
    spark, as_if_large, similarity
):
    rows = [
        (seed, random_text(seed, 3 + seed % 20, vocabulary=24)) for seed in range(160)
    ]
    expected = brute_force.near_duplicate_groups(
        rows, similarity.width, similarity.percent
    )
    assert 20 < len({row[2] for row in expected}) < 140
    groups_df = jaccard.near_duplicate_groups(documents(spark, rows), similarity)
    assert_rows(groups_df, expected, *RESULT_COLUMNS)


def test_finds_all_matches_in_edit_chains(spark):
    rows, expected = [], []
    for root_id in range(0, 9_000, 30):
        rng = random.Random(root_id)
        variants = [(root_id, random_text(root_id, rng.randrange(60, 200)))]
        for doc_id in range(root_id + 1, root_id + 30):
            _, parent_text = rng.choice(variants[-3:])
            variants.append(
                (doc_id, mutate_text(parent_text, doc_id, rng.randint(1, 3)))
            )
        rows += variants
        expected += brute_force.near_duplicate_groups(variants)
    groups_df = jaccard.near_duplicate_groups(documents(spark, rows), Similarity())
    assert_rows(groups_df, expected, *RESULT_COLUMNS)


def test_large_group_verifies_few_candidates_per_member(spark, monkeypatch):
    original_verify = jaccard._verified
    candidate_counts = []

    def verify_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    base_text = random_text(0, 120)
    texts = [
        *(mutate_text(base_text, seed, 1) for seed in range(2_000)),
        *[random_text(1, 30)] * 3_000,
    ]
    groups_df = jaccard.near_duplicate_groups(documents(spark, enumerate(texts)))
    sizes_df = groups_df.groupBy("component_id", "n_members").count()
    assert_rows(sizes_df, [(0, 2_000, 2_000), (2_000, 3_000, 3_000)])
    assert sum(candidate_counts) < 3 * 2_000


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (3, PASSAGE),
        (2, PASSAGE),
        (2, PASSAGE),
        (None, PASSAGE),
        (4, None),
        (5, None),
    ]
    docs = documents(spark, rows)
    deduplicated_df = jaccard.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df, [(2, "extra"), (4, "extra"), (5, "extra")], "doc_id", "key"
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(jaccard.near_duplicate_groups(documents(spark, [])), [])


def test_prefix_extends_over_short_posting_lists_and_stops_at_long_list(spark):
    # Sets of 100 shingles need 89 in common. Map each node to its number of leading short lists.
    short_list_counts = {-1: 8, -2: 3, -3: 1}
    postings = [
        (
            posting_node,
            100,
            f"{node}/{position}",
            89 - position if posting_node == node else 100,
        )
        for node, n_short in short_list_counts.items()
        for position in range(8)
        for posting_node in (
            node,
            *range(1_000 if position >= n_short else 0 if position else 40),
        )
    ]
    postings_df = spark.createDataFrame(
        postings, ["node", "size", "shingle", "remaining"]
    )
    result_df = jaccard.choose_prefix_matches(postings_df, Similarity()).filter(
        "node < 0"
    )
    assert_rows(result_df, [(-1, 7), (-2, 3), (-3, 1)])
