"""Documents as sets of word shingles, ordered by ascending document frequency."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    to_list_array,
    mix64,
    row_sums,
)
from tillbook.llm.corpus import KEY_SCHEMA, Corpus, key_arrays, key_hash
from tillbook.llm.parcels import PACKED_BLOCK_SCHEMA, PackedShuffle
from tillbook.llm.tasks import Columns, map_texts, store_step
from tillbook.llm.words import Words

# Hot shingles are detected by sampling one occurrence in 256. This only affects how they are
# partitioned and ordered; any ordering produces the same links.
PROBE_STEP = 256
HOT_SHINGLE_PROBES = 8
MAX_HOT_SHINGLES = 1 << 20

SHINGLE_SET_SCHEMA = (
    f"{KEY_SCHEMA}, node long, size long, digest binary, probes array<long>"
)


def build_shingle_sets(corpus: Corpus, width: int) -> DataFrame:
    """Return each document's ``node`` id, shingle set ``size`` and 128-bit set ``digest``."""

    def summarize_batch(batch: pa.RecordBatch, texts: list[bytes]) -> Columns:
        doc_indices, shingles = _distinct_shingles(texts, width)
        offsets = sizes_to_offsets(np.bincount(doc_indices, minlength=len(texts)))
        digests = np.stack(
            [row_sums(shingles, offsets), row_sums(mix64(shingles), offsets)], axis=1
        )
        node_ids = key_hash(key_arrays(batch))
        is_sampled = mix64(shingles ^ node_ids[doc_indices]) % PROBE_STEP == 0
        return {
            "node": node_ids,
            "size": np.diff(offsets),
            "digest": [digest.tobytes() for digest in digests],
            "probes": to_list_array(
                shingles[is_sampled], sizes_to_offsets(is_sampled)[offsets]
            ),
        }

    return store_step(
        map_texts(corpus.texts(), summarize_batch, SHINGLE_SET_SCHEMA), "shingle-sets"
    )


@dataclass(frozen=True)
class SharedShingles:
    """Shuffle blocks keyed by node, with one record per shingle a document shares with another.

    Each record holds the document key and version, the shingle, its document frequency, and a flag
    indicating whether that frequency is an estimate.
    """

    parcels: PackedShuffle
    sent: DataFrame


def find_shared_shingles(
    corpus: Corpus, shingle_sets: DataFrame, width: int
) -> SharedShingles:
    """Compute shingle document frequencies and regroup the non-unique shingles by document.

    Occurrences are bucketed by shingle. To avoid skew, hot shingles are bucketed by document
    instead and take their estimated frequency from a bounded broadcast lookup.
    """
    hot_shingles = corpus.spark.sparkContext.broadcast(
        _estimate_frequent_shingles(shingle_sets)
    )
    shingle_shuffle = PackedShuffle.sized(corpus.spark, 3, corpus.estimated_words)
    doc_shuffle = PackedShuffle.sized(corpus.spark, 5, corpus.estimated_words)

    def emit_shingles(batch: pa.RecordBatch, texts: list[bytes]) -> Columns:
        doc_indices, shingles = _distinct_shingles(texts, width)
        keys = key_arrays(batch)
        is_hot = hot_shingles.value.index.get_indexer(shingles) >= 0
        shuffle_keys = np.where(is_hot, key_hash(keys)[doc_indices], shingles)
        return shingle_shuffle.pack(
            shuffle_keys, keys[0][doc_indices], keys[1][doc_indices], shingles
        )

    def count_shingles(_: int, records: np.ndarray) -> Columns:
        codes, uniques = pd.factorize(records[2])
        estimates = hot_shingles.value.reindex(uniques, fill_value=0).to_numpy()
        doc_freqs = np.where(estimates > 0, estimates, np.bincount(codes))[codes]
        shared = np.flatnonzero(doc_freqs > 1)
        matches = records.take(shared, axis=1)
        return doc_shuffle.pack(
            key_hash(matches), *matches, doc_freqs[shared], estimates[codes[shared]] > 0
        )

    counts_df = shingle_shuffle.reduce(
        map_texts(corpus.texts(), emit_shingles, PACKED_BLOCK_SCHEMA),
        count_shingles,
        PACKED_BLOCK_SCHEMA,
    )
    return SharedShingles(doc_shuffle, doc_shuffle.relayed(counts_df))


def _distinct_shingles(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    words = Words(texts, lower=True)
    doc_indices, window_starts = words.windows(width, keep_short=True)
    shingles = words.window_hashes(doc_indices, window_starts, width)
    is_first = ~pd.Index(shingles + doc_indices * GOLDEN_GAMMA).duplicated()
    return doc_indices[is_first], shingles[is_first]


def _estimate_frequent_shingles(shingle_sets: DataFrame) -> pd.Series:
    """Estimate the document frequency of up to ``MAX_HOT_SHINGLES`` hot shingles, by shingle."""
    sample_counts = (
        shingle_sets.select(F.explode("probes").alias("shingle"))
        .groupBy("shingle")
        .count()
    )
    min_count = shingle_sets.agg(F.sum(F.size("probes"))).scalar() / MAX_HOT_SHINGLES
    hot_shingles = sample_counts.where(
        F.col("count") >= F.greatest(min_count, F.lit(HOT_SHINGLE_PROBES))
    ).toArrow()
    return pd.Series(
        hot_shingles["count"].to_numpy() * PROBE_STEP,
        hot_shingles["shingle"].to_numpy(),
    )
