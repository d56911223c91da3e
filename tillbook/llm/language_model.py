"""A trigram language model trained on a full corpus and stored as a sharded Elias-Fano trie.

N-grams are not pruned, and the shard count grows with the corpus. The model is never broadcast:
tokens are shuffled to the shard holding their context, which the scoring task memory-maps.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.frames import union_all
from tillbook.llm.arrays import mix64, concat_ranges, sizes_to_row_indices, sum_by_key
from tillbook.llm.corpus import KEY, KEY_SCHEMA, Corpus, key_arrays, key_hash
from tillbook.llm.lexicon import (
    WORD_IDS_SCHEMA,
    START_ID,
    UNKNOWN_ID,
    Lexicon,
    count_words,
    map_token_ids,
    number_words,
    lookup_rare_ids,
    unigram_scores,
)
from tillbook.llm.parcels import PACKED_BLOCK_SCHEMA, PackedShuffle
from tillbook.llm.tasks import STEP_SPARK_CONF, Columns, store_step, to_utf8_bytes
from tillbook.llm.trigram_trie import (
    extract_bigrams,
    deduplicate_ngrams,
    compute_log_probabilities,
    extract_trigrams,
    write_trie,
)
from tillbook.runtime import (
    new_scratch_path,
    setting_defaults,
    resolve_shared_location,
    temporary_scratch,
    repartition_if_needed,
)

SHARDS = "shard long, bigrams long, trigrams long, bytes long"
SENT_GRAMS = f"{PACKED_BLOCK_SCHEMA}, is_common boolean"
DISCOUNT = 0.9
# Log probabilities are summed as fixed-point integers so the result is independent of row order.
LOG_UNITS = 1 << 14
# Shuffled tokens take more than twice the disk space of a model trained on the same texts, so
# documents are scored in batches, each of which frees its shuffle files before the next.
SCORING_SHARES = 2


@dataclass(frozen=True)
class TrigramModel:
    """A model stored in ``folder`` as a vocabulary, trie shards and a shard manifest.

    Text is split on ASCII whitespace with A-Z lowercased, and an end token is appended.
    Trigrams are built from word ids, and every training word has a unique id. An out-of-vocabulary
    word appears in no n-gram, so it has no contexts.
    """

    spark: SparkSession
    folder: str
    layout: "_Layout"

    @classmethod
    def fit(cls, docs: DataFrame, folder: str, discount: float = DISCOUNT) -> Self:
        """Train on the full ``text`` of every row and save the model to a new folder.

        Uses interpolated Kneser-Ney smoothing with a single ``discount``. Null text is treated as
        empty, and duplicate rows count each time. With empty input, all tokens map to the unknown
        word.
        """
        if not 0 < discount < 1:
            raise ValueError("The discount must lie between 0 and 1.")
        spark = docs.sparkSession
        folder = resolve_shared_location(spark, folder)
        texts = repartition_if_needed(docs.select(to_utf8_bytes("text").alias("text")))
        counts = count_words(texts)
        with setting_defaults(spark, STEP_SPARK_CONF):
            with temporary_scratch(spark):
                # Materialize the counts because ranking reads them twice, to sample and to sort.
                number_words(store_step(counts, "word-counts")).write.parquet(
                    f"{folder}/words"
                )
            lexicon = Lexicon.of(_words(spark, folder))
            n_shards = PackedShuffle.sized(spark, 4, 2 * lexicon.tokens).buckets
            layout = _Layout(folder, n_shards, spark.sparkContext.broadcast(lexicon))
            with temporary_scratch(spark):
                _build_tries(texts, layout, discount).write.parquet(f"{folder}/shards")
        return cls(spark, folder, layout)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a model saved by ``fit``."""
        folder = resolve_shared_location(spark, folder)
        n_shards = spark.read.parquet(f"{folder}/shards").count()
        lexicon = spark.sparkContext.broadcast(Lexicon.of(_words(spark, folder)))
        return cls(spark, folder, _Layout(folder, n_shards, lexicon))

    @property
    def train_tokens(self) -> int:
        """The number of tokens the model was trained on."""
        return self.layout.lexicon.value.tokens

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

        ``score`` is the log10 probability of the full text, and ``base_score`` is the same under a
        unigram model with add-0.5 smoothing. A null or empty text consists of just the end token.
        Rows with a null or duplicate id are scored on their own text. Other columns are ignored,
        and empty input produces empty output.
        """
        corpus = Corpus(docs)
        lexicon = self.layout.lexicon
        words = _words(self.spark, self.folder)
        base_scores = store_step(
            unigram_scores(corpus.texts(), lexicon, words), "base-scores"
        )
        deltas = _context_score_deltas(corpus, base_scores, self.layout)
        score = F.col("base_score") + F.col("gain") / LOG_UNITS
        return (
            corpus.select("doc_id")
            .join(base_scores.join(deltas, KEY), KEY)
            .select("doc_id", "n_tokens", "n_known", "base_score", score.alias("score"))
        )


@dataclass(frozen=True)
class _Layout:
    """Partitions contexts by middle word, salting frequent words across several shards."""

    folder: str
    shards: int
    lexicon: Broadcast[Lexicon]

    def location(self, shard: int) -> str:
        return f"{self.folder}/tries/{shard // 1000:05d}/{shard:08d}.arrow"

    def spread(self, middle_ids: np.ndarray) -> np.ndarray:
        """Return the number of consecutive shards that each middle word's contexts span."""
        return np.ceil(
            self.lexicon.value.probabilities(middle_ids) * self.shards
        ).astype(np.int64)

    def is_common(self, middle_ids: np.ndarray) -> np.ndarray:
        """Flag hot keys: middle words whose token count may exceed one shard's share of the corpus.

        The start token is always flagged because the lexicon has no count for it.
        """
        return (self.spread(middle_ids) > 1) | (middle_ids == START_ID)

    def first_shard(self, middle_ids: np.ndarray) -> np.ndarray:
        return mix64(middle_ids) % self.shards

    def shard(self, trigrams: np.ndarray) -> np.ndarray:
        first_ids, middle_ids, _ = trigrams
        return self.first_shard(middle_ids) + first_ids % self.spread(middle_ids)


def _words(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(WORD_IDS_SCHEMA).parquet(f"{folder}/words")


def _build_tries(texts: DataFrame, layout: _Layout, discount: float) -> DataFrame:
    """Shuffle trigrams to their shards, aggregate the counts and write one trie per shard.

    Duplicates would skew the shards of a frequent middle word, so its trigrams are hash-partitioned
    and pre-aggregated first. Each of them then reaches its shard only once.
    """
    spark = texts.sparkSession
    shuffle = PackedShuffle(4, layout.shards)

    def sum_counts(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ngrams, inverse = deduplicate_ngrams(records[:3])
        counts = np.zeros(ngrams.shape[1], np.int64)
        np.add.at(counts, inverse, records[3])
        return ngrams, counts

    def count_and_pack(ngrams: np.ndarray) -> Columns:
        (first_ids, middle_ids, last_ids), inverse = deduplicate_ngrams(ngrams)
        partition_keys = mix64(mix64(mix64(first_ids) + middle_ids) + last_ids)
        return shuffle.pack(
            partition_keys, first_ids, middle_ids, last_ids, np.bincount(inverse)
        )

    def partition_trigrams(
        _: pa.RecordBatch,
        token_ids: np.ndarray,
        offsets: np.ndarray,
        token_mask: np.ndarray,
    ) -> Columns:
        trigrams = extract_trigrams(token_ids, offsets)
        is_common = layout.is_common(trigrams[1])
        common_blocks = count_and_pack(
            trigrams.compress(token_mask & is_common, axis=1)
        )
        direct_trigrams, inverse = deduplicate_ngrams(
            trigrams.compress(token_mask & ~is_common, axis=1)
        )
        direct_blocks = shuffle.pack(
            layout.shard(direct_trigrams), *direct_trigrams, np.bincount(inverse)
        )
        common_flags = [True] * len(common_blocks["bucket"]) + [False] * len(
            direct_blocks["bucket"]
        )
        return {
            "is_common": common_flags,
            **{
                name: [*common_blocks[name], *direct_blocks[name]]
                for name in common_blocks
            },
        }

    def aggregate_trigrams(_: int, records: np.ndarray) -> Columns:
        trigrams, counts = sum_counts(records)
        return shuffle.pack(layout.shard(trigrams), *trigrams, counts)

    def count_salted_bigrams(_: int, records: np.ndarray) -> Columns:
        salted_records = records.compress(layout.spread(records[1]) > 1, axis=1)
        return count_and_pack(extract_bigrams(sum_counts(salted_records)[0]))

    def replicate_bigrams(_: int, records: np.ndarray) -> Columns:
        bigrams, counts = sum_counts(records)
        n_replicas = layout.spread(bigrams[1])
        shards = concat_ranges(layout.first_shard(bigrams[1]), n_replicas)
        return shuffle.pack(
            shards,
            *np.repeat(bigrams, n_replicas, axis=1),
            np.repeat(counts, n_replicas),
        )

    def write_shard(shard: int, records: np.ndarray) -> Columns:
        sizes = write_trie(
            layout.location(shard), *sum_counts(records), layout.lexicon.value, discount
        )
        return {name: [value] for name, value in {"shard": shard, **sizes}.items()}

    # Training rows need no id: the surrogate key only joins a stored excerpt to its rare words.
    surrogate_key = F.monotonically_increasing_id(), F.lit(0).cast("long")
    keyed_texts = texts.select(*surrogate_key, "text").toDF(*KEY, "text")
    words = _words(spark, layout.folder)
    staging_path = new_scratch_path(spark, "sent-grams")
    with temporary_scratch(spark):
        rare = store_step(
            lookup_rare_ids(keyed_texts, layout.lexicon, words), "rare-ids"
        )
        map_token_ids(
            keyed_texts, layout.lexicon, rare, partition_trigrams, SENT_GRAMS
        ).write.parquet(staging_path)
    staged_blocks = spark.read.schema(SENT_GRAMS).parquet(staging_path)
    common_blocks = staged_blocks.filter(F.col("is_common")).drop("is_common")
    direct_blocks = staged_blocks.filter(~F.col("is_common")).drop("is_common")
    trigrams = shuffle.reduce(common_blocks, aggregate_trigrams, PACKED_BLOCK_SCHEMA)
    bigrams = shuffle.reduce(
        shuffle.reduce(common_blocks, count_salted_bigrams, PACKED_BLOCK_SCHEMA),
        replicate_bigrams,
        PACKED_BLOCK_SCHEMA,
    )
    # Materialize the counts to free their shuffle files before the tries take up disk space.
    ngram_counts = store_step(trigrams.union(bigrams), "counted-grams")
    # Add an empty block per shard so that shards with no contexts are still written.
    empty_blocks = spark.range(layout.shards).select("id", F.lit(0), F.lit(b""))
    return shuffle.reduce(
        direct_blocks.union(ngram_counts).union(empty_blocks), write_shard, SHARDS
    )


def _context_score_deltas(
    corpus: Corpus, rare: DataFrame, layout: _Layout
) -> DataFrame:
    """Return each document's trigram score minus its unigram score, scaled by ``LOG_UNITS``."""
    request_shuffle = PackedShuffle(5, layout.shards)
    result_shuffle = PackedShuffle.sized(
        corpus.spark, 3, corpus.estimated_words // SCORING_SHARES
    )

    def pack_requests(
        rows: pa.RecordBatch,
        token_ids: np.ndarray,
        offsets: np.ndarray,
        token_mask: np.ndarray,
    ) -> Columns:
        trigrams = extract_trigrams(token_ids, offsets)
        # A token after an unknown word backs off to its unigram probability, so its delta is 0.
        has_context = token_mask & (trigrams[1] != UNKNOWN_ID)
        trigrams = trigrams.compress(has_context, axis=1)
        keys = key_arrays(rows).take(
            sizes_to_row_indices(np.diff(offsets))[has_context], axis=1
        )
        return request_shuffle.pack(layout.shard(trigrams), *keys, *trigrams)

    def lookup_deltas(shard: int, records: np.ndarray) -> Columns:
        lexicon = layout.lexicon.value
        trigrams, inverse = deduplicate_ngrams(records[2:])
        log_probs = compute_log_probabilities(layout.location(shard), trigrams, lexicon)
        deltas = log_probs - np.log10(lexicon.probabilities(trigrams[2]))
        key_hashes = key_hash(records)
        key_indices, sums = sum_by_key(
            key_hashes, np.rint(deltas * LOG_UNITS).astype(np.int64)[inverse]
        )
        return result_shuffle.pack(
            key_hashes[key_indices], *records[:2].take(key_indices, axis=1), sums
        )

    def sum_deltas(_: int, records: np.ndarray) -> Columns:
        key_indices, sums = sum_by_key(key_hash(records), records[2])
        return {**dict(zip(KEY, records.take(key_indices, axis=1))), "gain": sums}

    def score_batch(batch_index: int) -> DataFrame:
        in_batch = F.pmod(F.xxhash64(*KEY), F.lit(SCORING_SHARES)) == batch_index
        texts = corpus.texts().filter(in_batch)
        requests = map_token_ids(
            texts,
            layout.lexicon,
            rare.filter(in_batch),
            pack_requests,
            PACKED_BLOCK_SCHEMA,
        )
        partial_deltas = request_shuffle.map(
            requests, lookup_deltas, PACKED_BLOCK_SCHEMA
        )
        deltas = result_shuffle.reduce(
            partial_deltas, sum_deltas, f"{KEY_SCHEMA}, gain long"
        )
        return store_step(deltas, "context-gains")

    return union_all(map(score_batch, range(SCORING_SHARES)))
