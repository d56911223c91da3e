"""Tests for the shared array helpers, word splitting, packed shuffle and cached encoding."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from tests.llm.brute_force import TERM, WORD, lower
from tests.llm.support import assert_rows
from tillbook.llm import vocabulary
from tillbook.llm.arrays import merge_spans
from tillbook.llm.letters import detect_script
from tillbook.llm.parcels import PACKED_BLOCK_SCHEMA, PackedShuffle
from tillbook.llm.plans import training_vocabulary
from tillbook.llm.tasks import map_batches
from tillbook.llm.words import ASCII_NON_ALPHANUMERIC, Words

hypothesis_settings = settings(deadline=None, database=None)
TEXTS = st.lists(st.text("aB_9é茶 \n\v\0\x1c\xa0", max_size=40), max_size=6)
# Fragments whose normalization or splitting by the tokenizer could depend on adjacent text.
EDGE_CASE_FRAGMENTS = [
    " ",
    "\n",
    "\xa0",
    "'s",
    "'",
    "A",
    "Σ",
    "e",
    "́",
    "7",
    ".",
    "<|endoftext|>",
]


@hypothesis_settings
@given(TEXTS)
def test_word_splitting_matches_reference_regexes(texts):
    encoded = [text.encode() for text in texts]
    for words, expected in (
        (Words(encoded), [WORD.findall(text) for text in texts]),
        (
            Words(encoded, ASCII_NON_ALPHANUMERIC, True),
            [TERM.findall(lower(t)) for t in texts],
        ),
    ):
        flat = [word.encode() for doc_words in expected for word in doc_words]
        assert words.strings().to_pylist() == flat
        assert words.sizes.tolist() == [len(doc_words) for doc_words in expected]
        assert (
            len(set(zip(flat, words.hashes)))
            == len(set(flat))
            == len(set(words.hashes))
        )


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(-2, 2), st.integers(0, 30), st.integers(1, 6))))
def test_merge_spans_preserves_coverage_and_merges_adjacent_spans(spans):
    groups, starts, lengths = np.array(spans, np.int64).reshape(-1, 3).T
    first_indices, starts, ends = merge_spans(groups, starts, starts + lengths)
    covered = {
        (group, pos)
        for group, start, size in spans
        for pos in range(start, start + size)
    }
    merged = list(zip(groups[first_indices], starts, ends))
    assert [(group, pos) for group, *span in merged for pos in range(*span)] == sorted(
        covered
    )
    assert not any((group, end) in covered for group, _, end in merged)


@hypothesis_settings
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    cached_vocab = training_vocabulary()
    encoded = [text.encode() for text in texts]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(vocabulary, "REMEMBERED_BYTES", 2_000)
        actual = cached_vocab.encode(encoded)
    expected = vocabulary.Vocabulary(cached_vocab.path).encode(encoded)
    assert [array.tolist() for array in actual] == [
        array.tolist() for array in expected
    ]


@pytest.mark.parametrize(
    ("text", "script"),
    [
        ("abc да", "Latin"),
        ("a да", "Cyrillic"),
        ("д a", "Latin"),
        ("ᚠᚢ", "Other"),
        ("1 Ⅷ", None),
    ],
)
def test_detect_script_returns_dominant_script(text, script):
    assert detect_script(text) == script


@pytest.mark.parametrize("fan_out", [4096, 3])
def test_shuffle_delivers_records_exactly_once_with_relays_and_task_retries(
    spark, fan_out
):
    shuffle = PackedShuffle(2, 20, fan_out)

    def pack_and_fail_once(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield shuffle.pack(ids, ids, -(ids << 40))
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    def sum_bucket(bucket, records):
        return {
            "bucket": [bucket],
            "low": [records[0].sum()],
            "high": [records[1].sum()],
        }

    packed_df = map_batches(spark.range(1_000), pack_and_fail_once, PACKED_BLOCK_SCHEMA)
    sums = {bucket: sum(range(bucket, 1_000, 20)) for bucket in range(20)}
    expected = [(bucket, total, -(total << 40)) for bucket, total in sums.items()]
    assert_rows(
        shuffle.reduce(packed_df, sum_bucket, "bucket long, low long, high long"),
        expected,
    )
