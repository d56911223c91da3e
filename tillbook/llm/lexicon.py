"""Exact corpus word counts, a unigram model built from them, and word ids for n-gram encoding."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    flatten_list_array,
    chunk_slices,
    row_sums,
)
from tillbook.llm.corpus import BYTES_PER_WORD, KEY, KEY_SCHEMA
from tillbook.llm.tasks import Columns, map_batches, map_texts, store_step
from tillbook.llm.words import Words
from tillbook.operators.ranking import number_rows

# Every word has a unique id. At most this many are broadcast; the rest are looked up with a join.
FREQUENT_IDS = 1 << 18
START_ID = 0
ANY_ID = 1
UNKNOWN_ID = 2
FIRST_WORD_ID = 3
# Sentinel hash for the end-of-text token.
END_TOKEN = 0
PRIOR_COUNT = 0.5
WORD_COUNTS_SCHEMA = "word long, count long"
WORD_IDS_SCHEMA = f"{WORD_COUNTS_SCHEMA}, id long"
CHUNK_TOKENS = 1 << 19
# Number of preceding tokens in a token's n-gram.
CONTEXT_TOKENS = 2


def hash_tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return ASCII-lowercased word hashes, with ``END_TOKEN`` after each text, and text offsets."""
    words = Words(texts, lower=True)
    return np.insert(words.hashes, words.bounds[1:], END_TOKEN), sizes_to_offsets(
        words.sizes + 1
    )


def count_words(texts: DataFrame) -> DataFrame:
    """Count the occurrences of each token, keyed by its hash."""

    def count_chunk(_: pa.RecordBatch, chunk: list[bytes]) -> Columns:
        return dict(
            zip(("word", "count"), np.unique(hash_tokens(chunk)[0], return_counts=True))
        )

    partial_counts = map_texts(texts, count_chunk, WORD_COUNTS_SCHEMA)
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def number_words(word_counts: DataFrame) -> DataFrame:
    """Assign each word an ``id`` in descending order of frequency."""
    ranked = number_rows(word_counts, [-F.col("count"), "word"], "rank")
    return ranked.select(
        "word", "count", (F.col("rank") + FIRST_WORD_ID - 1).alias("id")
    )


@dataclass(frozen=True)
class Lexicon:
    """Word statistics broadcast to every task: the frequent words' ids and the count for any id.

    Counts are run-length encoded: ids from ``first_ids[i]`` up to the next entry all have the
    smoothed count ``masses[i]``.
    """

    tokens: int
    distinct: int
    frequent: pd.Index
    first_ids: np.ndarray
    masses: np.ndarray

    @classmethod
    def of(cls, word_ids: DataFrame) -> Self:
        """Build a lexicon from the output of ``number_words``."""
        # Safe to collect: a corpus of n tokens has fewer than sqrt(2n) distinct word counts.
        histogram = word_ids.groupBy("count").agg(F.count("*").alias("words")).toArrow()
        counts, n_words = [
            c.to_numpy() for c in histogram.sort_by([("count", "descending")]).columns
        ]
        over_limit = np.cumsum(n_words) > FREQUENT_IDS - FIRST_WORD_ID
        is_frequent = F.col("count") > int(counts[over_limit].max(initial=0))
        frequent = pd.Index(
            word_ids.where(is_frequent).toArrow().sort_by("id")["word"].to_numpy()
        )
        first_ids = np.append(0, FIRST_WORD_ID + sizes_to_offsets(n_words)[:-1])
        masses = np.append(0, counts) + PRIOR_COUNT
        return cls(
            int(counts @ n_words), int(n_words.sum()), frequent, first_ids, masses
        )

    @property
    def total_mass(self) -> float:
        """The sum of the smoothed counts of all known words plus one unknown word."""
        return self.tokens + PRIOR_COUNT * (self.distinct + 1)

    def frequent_ids(self, tokens: np.ndarray) -> np.ndarray:
        """Map frequent tokens to their ids and all other tokens to ``UNKNOWN_ID``."""
        ranks = self.frequent.get_indexer(tokens)
        return np.where(ranks >= 0, FIRST_WORD_ID + ranks, UNKNOWN_ID)

    def probabilities(self, ids: np.ndarray) -> np.ndarray:
        """Return the unigram probability of each id."""
        probs = self._frequent_probabilities.take(ids, mode="clip")
        rare_indices = np.flatnonzero(ids >= len(self._frequent_probabilities))
        probs[rare_indices] = self._search_probabilities(ids[rare_indices])
        return probs

    @cached_property
    def _frequent_probabilities(self) -> np.ndarray:
        return self._search_probabilities(np.arange(FIRST_WORD_ID + len(self.frequent)))

    def _search_probabilities(self, ids: np.ndarray) -> np.ndarray:
        return (
            self.masses[np.searchsorted(self.first_ids, ids, side="right") - 1]
            / self.total_mass
        )


def unigram_scores(
    texts: DataFrame, lexicon: Broadcast[Lexicon], word_ids: DataFrame
) -> DataFrame:
    """Score each text with the unigram model.

    Returns the key, ``n_tokens``, ``n_known``, ``base_score``, ``excerpt`` and ``rare_ids``.
    Frequent words are looked up in the lexicon, so the join with the full counts has no hot keys.
    """
    partial = store_step(_score_frequent_words(texts, lexicon), "frequent-word-scores")
    log_norm = F.col("n_rare") * float(np.log10(lexicon.value.total_mass))
    return partial.join(
        _lookup_rare_words(partial, word_ids).hint("shuffle_hash"), KEY, "left"
    ).select(
        *KEY,
        "n_tokens",
        (F.col("n_tokens") - F.zeroifnull("unknown")).alias("n_known"),
        (F.col("logs") + F.zeroifnull(F.col("rare_logs") - log_norm)).alias(
            "base_score"
        ),
        "excerpt",
        "rare_ids",
    )


def lookup_rare_ids(
    texts: DataFrame, lexicon: Broadcast[Lexicon], word_ids: DataFrame
) -> DataFrame:
    """Return the ``rare_ids`` of words missing from the lexicon and the ``excerpt`` around them.

    Text keys must be unique. Texts without rare words are omitted.
    """
    rare_words = _score_frequent_words(texts, lexicon).select(*KEY, "rare", "excerpt")
    rare_words = store_step(rare_words.where(F.size("rare") > 0), "rare-words")
    rare_ids = _lookup_rare_words(rare_words, word_ids).hint("shuffle_hash")
    return rare_words.join(rare_ids, KEY).select(*KEY, "excerpt", "rare_ids")


def map_token_ids(
    texts: DataFrame,
    lexicon: Broadcast[Lexicon],
    rare_ids: DataFrame,
    func: Callable[[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to bounded chunks of keys, token ids, offsets and a mask of tokens to process.

    The mask selects each token exactly once, when its id and its context ids are resolved. Most
    tokens are processed by the task that reads their text; the rest are rebuilt from the
    ``excerpt`` and ``rare_ids`` columns of ``rare_ids``, so no shuffle is needed. Only words that
    were never counted remain unknown.
    """

    def process_texts(rows: pa.RecordBatch, chunk: list[bytes]) -> Columns:
        tokens, offsets = hash_tokens(chunk)
        ids = lexicon.value.frequent_ids(tokens)
        return func(rows, ids, offsets, ~_needs_rare_id(ids, offsets))

    def process_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for chunk in chunk_slices(
                batch["excerpt"].value_lengths().to_numpy(), CHUNK_TOKENS
            ):
                rows = batch[chunk]
                ids, offsets = flatten_list_array(rows["excerpt"])
                mask = _needs_rare_id(ids, offsets)
                ids = ids.astype(np.int64)
                ids[ids == UNKNOWN_ID] = flatten_list_array(rows["rare_ids"])[0]
                yield func(rows, ids, offsets, mask)

    text_results = map_texts(
        texts, process_texts, schema, CHUNK_TOKENS * BYTES_PER_WORD
    )
    excerpts = rare_ids.where(F.isnotnull("rare_ids")).select(
        *KEY, "excerpt", "rare_ids"
    )
    return text_results.union(map_batches(excerpts, process_excerpts, schema))


def _needs_rare_id(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag each token whose n-gram contains a word missing from the lexicon."""
    mask = ids == UNKNOWN_ID
    for _ in range(CONTEXT_TOKENS):
        shifted = np.roll(mask, 1)
        shifted[offsets[:-1]] = False
        mask |= shifted
    return mask


def _score_frequent_words(texts: DataFrame, lexicon: Broadcast[Lexicon]) -> DataFrame:
    """Compute the unigram score of each text's frequent words and list its ``rare`` word hashes.

    The ``excerpt`` is the text encoded as frequent-word ids, excluding tokens too far from any rare
    word to share an n-gram with it.
    """
    shifts = range(-CONTEXT_TOKENS, CONTEXT_TOKENS + 1)

    def score_chunk(_: pa.RecordBatch, chunk: list[bytes]) -> Columns:
        tokens, offsets = hash_tokens(chunk)
        ids = lexicon.value.frequent_ids(tokens)
        is_rare = ids == UNKNOWN_ID
        in_excerpt = np.any([np.roll(is_rare, shift) for shift in shifts], axis=0)
        log_probs = np.log10(lexicon.value.probabilities(np.arange(ids.max() + 1)))
        return {
            "n_tokens": np.diff(offsets),
            "logs": row_sums(np.where(is_rare, 0, log_probs[ids]), offsets),
            "rare": to_list_array(tokens[is_rare], sizes_to_offsets(is_rare)[offsets]),
            "excerpt": to_list_array(
                ids[in_excerpt].astype(np.int32), sizes_to_offsets(in_excerpt)[offsets]
            ),
        }

    schema = f"{KEY_SCHEMA}, n_tokens long, logs double, rare array<long>, excerpt array<int>"
    return map_texts(texts, score_chunk, schema)


def _lookup_rare_words(rare_words: DataFrame, word_ids: DataFrame) -> DataFrame:
    position_and_id = F.struct("place", F.coalesce("id", F.lit(UNKNOWN_ID)).alias("id"))
    return (
        rare_words.select(*KEY, F.posexplode("rare").alias("place", "word"))
        .join(word_ids.hint("shuffle_hash"), "word", "left")
        # The join spreads a text's words across partitions, so map-side aggregation saves nothing.
        .repartition(*KEY)
        .groupBy(KEY)
        .agg(
            F.count("*").alias("n_rare"),
            F.count_if(F.isnull("count")).alias("unknown"),
            F.sum(F.log10(F.coalesce("count", F.lit(0)) + PRIOR_COUNT)).alias(
                "rare_logs"
            ),
            F.sort_array(F.collect_list(position_and_id))["id"].alias("rare_ids"),
        )
    )
