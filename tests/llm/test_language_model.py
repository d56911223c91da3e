"""Tests for Elias-Fano sequences and tries, and for model scores against unquantised Kneser-Ney."""

from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_ROWS, assert_rows, documents, random_text
from tests.support import sort_rows, collect_rows, get_shuffle_inputs
from tillbook.llm import elias_fano, language_model
from tillbook.llm.arrays import sizes_to_offsets
from tillbook.llm.language_model import TrigramModel
from tillbook.llm.lexicon import FREQUENT_IDS, START_ID, number_words, hash_tokens
from tillbook.llm.parcels import PackedShuffle
from tillbook.llm.tasks import store_step
from tillbook.llm.trigram_trie import deduplicate_ngrams
from tillbook.storage import Folder

hypothesis_settings = settings(deadline=None, database=None)
NUMBERS = st.integers(0, 40) | st.integers(0, 2**45)


def assert_scores(model, docs, expected, error_per_token):
    for actual_row, expected_row in zip(
        collect_rows(model.score(docs)), sort_rows(expected), strict=True
    ):
        assert actual_row[:4] == (
            *expected_row[:3],
            pytest.approx(expected_row[3], rel=1e-9, abs=1e-9),
        )
        assert actual_row[4] == pytest.approx(
            expected_row[4], abs=error_per_token * expected_row[1] + 0.05
        )


@pytest.fixture
def stored_steps(monkeypatch):
    """Capture the shuffle inputs and rows of each step the model stores, keyed by step name."""
    steps = {}

    def spy_store_step(df, purpose):
        stored_df = store_step(df, purpose)
        steps[purpose] = SimpleNamespace(
            shuffles=get_shuffle_inputs(df), rows=stored_df.toArrow()
        )
        return stored_df

    monkeypatch.setattr(language_model, "store_step", spy_store_step)
    return steps


@hypothesis_settings
@given(st.lists(NUMBERS, min_size=1), st.lists(NUMBERS))
def test_sequence_access_and_successor_search_match_numpy(values, extra_targets):
    values, targets = np.sort(values), np.array([*values, *extra_targets])
    sequence = elias_fano.MonotoneSequence(
        memoryview(elias_fano.encode_monotone(values))
    )
    indices, is_equal = sequence.successor(targets)
    assert sequence[np.arange(len(values))].tolist() == values.tolist()
    assert indices.tolist() == np.searchsorted(values, targets).tolist()
    assert is_equal.tolist() == np.isin(targets, values).tolist()


def test_sequence_uses_about_log_mean_gap_plus_two_bits_per_value():
    assert len(elias_fano.encode_monotone(np.arange(80_000) * 64)) < 80_000 + 100


@hypothesis_settings
@given(st.lists(st.sets(st.integers(0, 12), min_size=1).map(sorted), max_size=8))
def test_trie_level_finds_word_only_under_its_parent(child_lists):
    nodes = [
        (parent, word) for parent, words in enumerate(child_lists) for word in words
    ]
    words = np.array([word for _, word in nodes], np.int64)
    encoded = elias_fano.encode_level(
        sizes_to_offsets([len(c) for c in child_lists]), words, 0.5**words
    )
    level = elias_fano.TrieLevel(
        **{name: memoryview(part) for name, part in encoded.items()}
    )
    queries = [
        (parent, word) for parent in range(-1, len(child_lists)) for word in range(30)
    ]
    expected = [nodes.index(pair) if pair in nodes else -1 for pair in queries]
    assert level.children(*np.array(queries).T).tolist() == expected
    assert level.log_weights(np.arange(len(nodes))) == pytest.approx(
        np.log10(0.5**words), abs=0.03
    )


def test_scores_match_kneser_ney_with_hot_word_split_across_shards(spark, tmp_path):
    texts = [
        random_text(seed, 10 + seed, vocabulary=30).replace("w1", "THE w")
        for seed in range(90)
    ]
    train_rows = [*enumerate(texts[:70]), *EDGE_CASE_ROWS[:8], *EDGE_CASE_ROWS[9:]]
    rows = [*enumerate(texts[60:]), *EDGE_CASE_ROWS]
    TrigramModel.fit(documents(spark, train_rows), str(tmp_path), discount=0.75)
    model = TrigramModel.load(spark, str(tmp_path))
    ids = model.layout.lexicon.value.frequent_ids(hash_tokens([b"the"])[0])
    assert model.layout.spread(ids)[0] > 1
    assert model.train_tokens == sum(
        len(brute_force.trigrams(text)) for _, text in train_rows
    )
    expected = brute_force.model_scores(train_rows, rows, 0.75)
    assert_scores(model, documents(spark, rows), expected, error_per_token=0.01)


def test_words_beyond_frequent_id_limit_keep_exact_counts(spark, tmp_path):
    rare_text = " ".join(f"r{i}" for i in range(FREQUENT_IDS))
    train_rows = [(0, rare_text), (1, random_text(0, 2_000, vocabulary=50))]
    rows = [(2, "r5 r6 r7 r8 r9 w1 w2"), (3, "r9 unheard r77 of w3")]
    model = TrigramModel.fit(documents(spark, train_rows), str(tmp_path), discount=0.75)
    assert len(model.layout.lexicon.value.frequent) == 51
    expected = brute_force.model_scores(train_rows, rows, 0.75)
    assert_scores(model, documents(spark, rows), expected, error_per_token=0.01)
    totals = spark.read.parquet(str(tmp_path / "shards")).groupBy().sum().first()
    assert totals["sum(bytes)"] < 8 * (
        totals["sum(bigrams)"] + 2 * totals["sum(trigrams)"]
    )


def test_rare_and_unseen_words_do_not_collide_with_other_contexts(spark, tmp_path):
    rare_text = " ".join(f"r{i} {'odd' if i % 2 else 'even'}" for i in range(300_000))
    train_rows = [(0, rare_text), *[(1, "twice told")] * 2]
    rows = [(i, f"odd r{2 * i} even") for i in range(100)]
    rows += [(100 + i, f"odd unseen{i} even twice told") for i in range(100)]
    model = TrigramModel.fit(documents(spark, train_rows), str(tmp_path), discount=0.75)
    assert model.layout.lexicon.value.distinct > FREQUENT_IDS
    expected = brute_force.model_scores(train_rows, rows, 0.75)
    assert_scores(model, documents(spark, rows), expected, error_per_token=0.01)


def test_scores_do_not_depend_on_broadcast_lexicon_size(spark, tmp_path, monkeypatch):
    texts = [random_text(seed % 25, 40, vocabulary=400) for seed in range(40)]
    train_df = documents(spark, enumerate(texts)).select("text")
    docs = documents(
        spark, [(seed, random_text(seed, 40, vocabulary=400)) for seed in range(20, 30)]
    )
    expected = collect_rows(
        TrigramModel.fit(train_df, str(tmp_path / "all")).score(docs)
    )
    monkeypatch.setattr("tillbook.llm.lexicon.FREQUENT_IDS", 0)
    model = TrigramModel.fit(train_df, str(tmp_path / "none"))
    assert model.layout.lexicon.value.frequent.empty
    assert np.array(collect_rows(model.score(docs))) == pytest.approx(
        np.array(expected), rel=1e-9
    )


def test_scores_match_full_lexicon_for_edge_cases_and_all_rare_word_positions(
    spark, tmp_path, monkeypatch
):
    # Cover every pattern of rare words in a six-word text, including leading, trailing and adjacent.
    texts = [
        " ".join(f"r{mask}-{pos}" if mask >> pos & 1 else f"w{pos}" for pos in range(6))
        for mask in range(64)
    ]
    edge_case_rows = [*EDGE_CASE_ROWS[:8], *EDGE_CASE_ROWS[9:]]
    train_rows = [*enumerate(texts[:48] + texts[:16]), *edge_case_rows]
    rows = [*enumerate(texts), *edge_case_rows]
    docs = documents(spark, rows)
    baseline = TrigramModel.fit(
        documents(spark, train_rows), str(tmp_path / "all"), discount=0.75
    )
    monkeypatch.setattr("tillbook.llm.lexicon.FREQUENT_IDS", 10)
    model = TrigramModel.fit(
        documents(spark, train_rows), str(tmp_path / "few"), discount=0.75
    )
    assert len(model.layout.lexicon.value.frequent) == 7
    assert_scores(
        model,
        docs,
        brute_force.model_scores(train_rows, rows, 0.75),
        error_per_token=0.01,
    )
    for actual, expected in zip(
        collect_rows(model.score(docs)), collect_rows(baseline.score(docs)), strict=True
    ):
        assert actual[:3] == expected[:3] and actual[3:] == pytest.approx(
            expected[3:], rel=1e-12
        )


def test_rare_word_id_lookup_stores_only_surrounding_tokens(
    spark, tmp_path, monkeypatch, stored_steps
):
    monkeypatch.setattr("tillbook.llm.lexicon.FREQUENT_IDS", 10)
    common_text = random_text(0, 100, vocabulary=5)
    docs = documents(
        spark, [(i, f"{common_text} r{i} {common_text}") for i in range(20)]
    )
    TrigramModel.fit(docs, str(tmp_path)).score(docs)
    shuffles = [columns for step in stored_steps.values() for columns in step.shuffles]
    assert shuffles and not any(" ids#" in columns for columns in shuffles)
    for purpose in ("rare-ids", "base-scores"):
        assert [len(excerpt) for excerpt in stored_steps[purpose].rows["excerpt"]] == [
            5
        ] * 20


def test_pre_aggregates_only_ngrams_of_hot_words_and_start_tokens(
    spark, tmp_path, stored_steps
):
    rows = [
        (seed, random_text(seed % 20, 30).replace(" ", " the ")) for seed in range(60)
    ]
    model = TrigramModel.fit(documents(spark, rows), str(tmp_path), discount=0.75)
    ngram_counts = PackedShuffle(4, model.layout.shards).unpack(
        stored_steps["counted-grams"].rows
    )
    hot_word_id = model.layout.lexicon.value.frequent_ids(hash_tokens([b"the"])[0])[0]
    assert set(ngram_counts[1]) == {START_ID, hot_word_id}
    expected = brute_force.model_scores(rows, rows, 0.75)
    assert_scores(model, documents(spark, rows), expected, error_per_token=0.01)


def test_word_ranking_does_not_recompute_counts(spark, tmp_path, monkeypatch):
    shuffles = []

    def spy_number_words(counts):
        shuffles.append(get_shuffle_inputs(counts))
        return number_words(counts)

    monkeypatch.setattr(language_model, "number_words", spy_number_words)
    model = TrigramModel.fit(
        documents(spark, [(1, "a b a"), (1, ""), (None, None)]), str(tmp_path)
    )
    assert shuffles == [[]] and model.train_tokens == 6


def test_fit_and_score_free_disk_space_incrementally(spark, tmp_path, monkeypatch):
    steps = {}

    def spy_store_step(df, purpose):
        steps.setdefault(purpose, []).append(store_step(df, purpose))
        return steps[purpose][-1]

    monkeypatch.setattr(language_model, "store_step", spy_store_step)
    rows = [(seed, random_text(seed, 20, vocabulary=30)) for seed in range(60)]
    model = TrigramModel.fit(documents(spark, rows), str(tmp_path), discount=0.75)
    files = [
        *steps["rare-ids"][0].inputFiles(),
        *steps["counted-grams"][0].inputFiles(),
    ]
    assert files and not any(Folder(spark, path).exists() for path in files)

    expected = brute_force.model_scores(rows, rows, 0.75)
    assert_scores(model, documents(spark, rows), expected, error_per_token=0.01)
    row_counts = [gains_df.count() for gains_df in steps["context-gains"]]
    assert sum(row_counts) == 60 and max(row_counts) < 40


@hypothesis_settings
@given(st.lists(st.tuples(*[NUMBERS | st.just(2**63 - 1)] * 3)))
def test_deduplicate_ngrams_handles_large_ids(id_tuples):
    ngrams = np.array(id_tuples, np.int64).reshape(-1, 3).T
    distinct, inverse = deduplicate_ngrams(ngrams)
    assert list(zip(*distinct)) == sorted(
        set(id_tuples), key=lambda ngram: (ngram[1], *ngram)
    )
    assert distinct[:, inverse].tolist() == ngrams.tolist()


def test_empty_tables(spark, tmp_path):
    model = TrigramModel.fit(documents(spark, []), str(tmp_path))
    assert_rows(model.score(documents(spark, [(1, "a b")])), [(1, 3, 0, 0.0, 0.0)])
    assert_rows(model.score(documents(spark, [])), [])
