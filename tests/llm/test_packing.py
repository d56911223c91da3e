"""Tests for bucket boundaries, checked against exhaustive search, and for batch packing."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_rows,
    documents,
    with_clashing_columns,
)
from tillbook.llm import packing
from tillbook.llm.packing import BatchConfig
from tillbook.llm.plans import training_vocabulary
from tillbook.llm.token_files import TokenFiles

BATCHING = BatchConfig(max_length=64, buckets=4, token_budget=256)


def make_lengths_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "doc_id long, n_tokens long")
    )


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 9), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimise_padding(histogram, num_buckets):
    def count_padded_tokens(boundaries):
        return sum(
            n * min(b for b in boundaries if b >= size) for size, n in histogram.items()
        )

    *shorter_lengths, max_length = sorted(histogram)
    actual = packing.optimal_boundaries(
        *np.array(sorted(histogram.items())).T, num_buckets
    )
    candidates = combinations(
        shorter_lengths, min(num_buckets - 1, len(shorter_lengths))
    )
    assert len(actual) <= num_buckets
    assert count_padded_tokens(actual) == min(
        count_padded_tokens([*boundaries, max_length]) for boundaries in candidates
    )


def test_packs_each_token_once_within_token_budget(spark, as_if_large):
    rng = random.Random(0)
    rows = [
        (doc_id, rng.choice([5, 5, rng.randrange(1, 150)])) for doc_id in range(300)
    ]
    rows += [(7, 64), (7, 64), (None, 65), (None, 10_000), (8, 0), (9, None), (9, -1)]
    packed_df = packing.pack_batches(make_lengths_df(spark, rows), BATCHING)
    pieces = [
        (doc_id, piece, start, min(size - start, 64))
        for doc_id, size in rows
        for piece, start in enumerate(range(0, size or 0, 64))
    ]
    assert_rows(packed_df, pieces, "doc_id", "piece", "start", "n_tokens")

    histogram = np.unique([piece[3] for piece in pieces], return_counts=True)
    boundaries = packing.optimal_boundaries(*histogram, 4)
    batches = defaultdict(list)
    for row in packed_df.collect():
        assert (
            row.padded_length
            == boundaries[row.bucket]
            == min(boundaries[boundaries >= row.n_tokens])
        )
        batches[row.batch_id, row.padded_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    for (batch_id, length), slots in batches.items():
        assert sorted(slots) == list(range(len(slots)))
        is_last = (batch_id + 1, length) not in batches
        assert len(slots) <= 256 // length if is_last else len(slots) == 256 // length

    reordered_df = packing.pack_batches(make_lengths_df(spark, rows[::-1]), BATCHING)
    assert_rows(reordered_df, map(tuple, packed_df.collect()))


def test_lengths_include_the_end_token(spark):
    docs = documents(spark, [(1, None), (1, ""), (None, "a " * 50_000)])
    assert_rows(
        packing.token_lengths(docs, training_vocabulary()),
        [(1, 1), (1, 1), (None, 50_001)],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(packing.pack_batches(make_lengths_df(spark, [])), [])


def test_rejects_token_budget_below_max_length():
    with pytest.raises(ValueError):
        BatchConfig(max_length=64, token_budget=63)


def test_padded_batches_contain_each_stored_token_once(spark, tmp_path):
    files = TokenFiles(spark, str(tmp_path))
    max_length = BATCHING.max_length
    files.write(documents(spark, EDGE_CASE_ROWS), training_vocabulary(), end_id=2)
    expected = Counter(
        (row.doc_id, start, tuple(row.ids[start : start + max_length]))
        for row in files.read().collect()
        for start in range(0, row.n_tokens, max_length)
    )
    batches = packing.padded_batches(
        with_clashing_columns(files.read()), -1, BATCHING
    ).collect()
    actual = Counter()
    for batch in batches:
        assert len(batch.input_ids) * batch.padded_length <= BATCHING.token_budget
        slots = zip(
            batch.doc_ids, batch.starts, batch.lengths, batch.input_ids, strict=True
        )
        for doc_id, start, length, ids in slots:
            assert ids[length:] == [-1] * (batch.padded_length - length)
            actual[doc_id, start, tuple(ids[:length])] += 1
    assert actual == expected
    assert sorted(batch.batch_id for batch in batches) == list(range(len(batches)))


def test_padded_batches_skip_rows_with_null_start_or_no_tokens(spark):
    rows = [(1, None, 1, [7]), (2, 0, 0, []), (3, 0, None, None)]
    tokens_df = spark.createDataFrame(
        rows, "doc_id long, start long, n_tokens long, ids array<int>"
    )
    assert_rows(packing.padded_batches(tokens_df, 0), [])
