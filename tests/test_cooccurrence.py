"""Tests that product pair counts are exact and task memory does not grow with basket count."""

import random
import tracemalloc
from collections import Counter
from itertools import combinations, repeat
from unittest.mock import MagicMock

import pyarrow as pa

from tests.support import collect_rows, session_settings
from tillbook.operators import cooccurrence


def test_task_memory_is_bounded_for_one_million_baskets(spark):
    mock_baskets_df = MagicMock(columns=["products"])
    cooccurrence.count_pairs(mock_baskets_df, "a", "b")
    map_func = mock_baskets_df.mapInArrow.call_args.args[0]
    batch = pa.record_batch({"products": [[1, 2, 3]] * 10_000})
    tracemalloc.start()
    try:
        total_pairs = sum(
            sum(counts["baskets"].to_pylist())
            for counts in map_func(repeat(batch, 100))
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert total_pairs == 3_000_000
    assert peak_bytes < 48 << 20


def test_pair_counts_are_independent_of_chunk_boundaries(spark, monkeypatch):
    monkeypatch.setattr(cooccurrence, "CHUNK_BYTES", 2_000)
    rng = random.Random(0)
    sizes = [0, 1, 2, 5, 2, 3, 9, 60] * 10
    baskets = [
        (n % 3, sorted(rng.sample(range(60), size))) for n, size in enumerate(sizes)
    ]
    expected = Counter(
        (group_key, *pair)
        for group_key, products in baskets
        for pair in combinations(products, 2)
    )
    baskets_df = spark.createDataFrame(baskets, "stem long, products array<long>")
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        actual = collect_rows(cooccurrence.count_pairs(baskets_df, "a", "b"))
    assert actual == sorted((*key, count) for key, count in expected.items())
