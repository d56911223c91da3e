"""Tests for indexed phrase and proximity search against a brute-force reference."""

import pytest

from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_ROWS,
    PASSAGE,
    assert_rows,
    documents,
    random_text,
    with_clashing_columns,
)
from tillbook.llm import phrase_index
from tillbook.llm.corpus import Corpus
from tillbook.llm.decontamination import (
    ContaminationRule,
    measure_contamination,
    drop_contaminated,
)
from tillbook.llm.phrase_index import PhraseIndex

QUOTE = " ".join(PASSAGE.split()[5:18])


def make_benchmark_df(spark, items):
    return with_clashing_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


def test_exact_matching_handles_short_items_and_edge_cases(spark):
    items = [
        (10, PASSAGE),
        (9, PASSAGE),
        (9, "one"),
        (None, "É é x"),
        (3, "..."),
        (4, None),
    ]
    texts = [
        f"{QUOTE} {random_text(0, 247)}",
        f"{QUOTE} {random_text(0, 248)}",
        QUOTE.upper().replace(" ", "_, "),
        QUOTE.rpartition(" ")[0],
        "p17 is where the text before would go on",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    expected = brute_force.contamination(rows, items)
    assert [row[2:] for row in expected[:4]] == [
        (13, ["10", "9"], True),
        (13, ["10", "9"], False),
        (13, ["10", "9"], True),
        (0, [], False),
    ]
    assert_rows(
        measure_contamination(documents(spark, rows), make_benchmark_df(spark, items)),
        expected,
    )


@pytest.mark.parametrize("slop", [0, 1, 3])
def test_proximity_search_with_small_vocabulary_and_multiple_item_blocks(
    spark, monkeypatch, slop
):
    monkeypatch.setattr(phrase_index, "ITEM_BLOCK_BYTES", 50)
    items = [
        (seed, random_text(100 + seed, 2 + seed, vocabulary=6)) for seed in range(8)
    ]
    rows = [(seed, random_text(seed, seed, vocabulary=6)) for seed in range(80)]
    rule = ContaminationRule(width=4, slop=slop)
    result_df = measure_contamination(
        documents(spark, rows), make_benchmark_df(spark, items), rule
    )
    assert_rows(result_df, brute_force.contamination(rows, items, 4, slop))


def test_benchmark_is_not_collected_or_broadcast(spark, monkeypatch):
    def fail_if_called(*_):
        raise AssertionError("The items must stay distributed.")

    items = [(seed, random_text(seed, 20)) for seed in range(6)]
    rows = [(seed, random_text(seed, 40)) for seed in range(8)]
    benchmark_df = make_benchmark_df(spark, items)
    monkeypatch.setattr(phrase_index, "ITEM_BLOCK_BYTES", 300)
    monkeypatch.setattr(type(benchmark_df), "toLocalIterator", fail_if_called)
    monkeypatch.setattr(spark.sparkContext, "broadcast", fail_if_called)
    result_df = measure_contamination(documents(spark, rows), benchmark_df)
    assert_rows(result_df, brute_force.contamination(rows, items))


def test_saved_index_is_searchable_without_source_documents(spark, tmp_path):
    docs = documents(spark, [(1, "to be or not to be"), (2, "to really be")])
    PhraseIndex.build(Corpus(docs), str(tmp_path / "index"))
    index = PhraseIndex(spark, str(tmp_path / "index"))
    benchmark_df = make_benchmark_df(spark, [(7, "To be!")])
    exact_matches = [(1, 0, 2), (1, 4, 6)]
    assert_rows(index.search(benchmark_df, 13), exact_matches, "key", "begin", "end")
    assert_rows(
        index.search(benchmark_df, 13, slop=1),
        [*exact_matches, (2, 0, 3)],
        "key",
        "begin",
        "end",
    )


def test_only_contaminated_rows_are_dropped(spark):
    docs = documents(spark, [(1, PASSAGE), (1, "clean"), (None, PASSAGE), (None, None)])
    clean_df = drop_contaminated(docs, make_benchmark_df(spark, [(1, PASSAGE)]))
    assert clean_df.columns == docs.columns
    assert_rows(clean_df, [(1, "clean"), (None, None)], "doc_id", "text")


def test_empty_tables(spark):
    assert_rows(
        measure_contamination(
            documents(spark, []), make_benchmark_df(spark, [(1, "a")])
        ),
        [],
    )
    result_df = measure_contamination(
        documents(spark, [(1, "a")]), make_benchmark_df(spark, [])
    )
    assert_rows(result_df, [(1, 1, 0, [], False)])
