"""Corpus-wide substring deduplication based on recompression.

Identical word windows have the same anchor (longest symbol). The first pass groups anchors by hash;
a window whose anchor occurs only once cannot be a duplicate. The second pass groups the remaining
windows by the signature of all their symbols and keeps the first occurrence in each group.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    flatten_list_array,
    merge_spans,
    mix64,
    concat_ranges,
    sizes_to_row_indices,
    find_run_offsets,
)
from tillbook.llm.corpus import (
    KEY,
    KEY_SCHEMA,
    Corpus,
    left_join_sparse,
    key_arrays,
    key_hash,
)
from tillbook.llm.parcels import PACKED_BLOCK_SCHEMA, PackedShuffle
from tillbook.llm.recompression import ParsedWindows
from tillbook.llm.tasks import Columns, map_texts, store_step, to_utf8_bytes
from tillbook.llm.words import Words

WINDOW_WORDS = 20
SPANS_SCHEMA = f"{KEY_SCHEMA}, begins array<int>, ends array<int>"
REMOVAL_RESULT_SCHEMA = "n_words long, n_removed long, text binary"
# Sentinel hash for spans already identified as duplicates on the map side. They are bucketed by
# document to avoid skew: even a passage in most documents adds only 1-2 records per task to a bucket.
RESOLVED = 0


def repeated_passages(docs: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed``, ``removed`` and remaining ``text`` per row.

    A word is removed if it falls in a window of ``width`` words that also occurs earlier, either in
    a document with a smaller id or in the same document. ``removed`` lists the removed word spans
    (zero-based, end-exclusive). Words are split on ASCII whitespace and windows are compared by
    64-bit hash. Whitespace between retained words is preserved.

    A null text stays null and has zero words. Texts shorter than a window are unchanged, and long
    texts are searched in full. Null ids sort last. Rows with the same id and text count as one
    document and get the same result; other rows sharing an id are ordered by text hash. Other
    columns are ignored, and empty input produces empty output.
    """
    spans = F.arrays_zip(F.col("begins").alias("begin"), F.col("ends").alias("end"))
    return _remove_duplicate_spans(docs, width).select(
        "row.doc_id",
        "n_words",
        "n_removed",
        F.coalesce(spans, F.array()).alias("removed"),
        "text",
    )


def remove_repeated_passages(docs: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Return all columns with ``text`` from ``repeated_passages``, dropping emptied rows."""
    should_keep = (F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words"))
    updated_row = F.col("row").withField("text", F.col("text")).alias("row")
    return (
        _remove_duplicate_spans(docs, width)
        .where(should_keep)
        .select(updated_row)
        .select("row.*")
    )


def _remove_duplicate_spans(docs: DataFrame, width: int) -> DataFrame:
    if width < 1:
        raise ValueError("A window needs at least one word.")
    corpus = Corpus(docs)
    candidates = store_step(_find_candidate_windows(corpus, width), "suspect-windows")
    duplicates = store_step(
        _find_duplicate_windows(corpus, candidates, width), "repeated-spans"
    )
    # Marked nondeterministic so the optimizer does not evaluate it twice (filter and projection).
    result = F.arrow_udf(_remove_spans, REMOVAL_RESULT_SCHEMA).asNondeterministic()(
        to_utf8_bytes("row.text"), "begins", "ends"
    )
    return (
        left_join_sparse(corpus.rows(), duplicates)
        .select("row", "begins", "ends", result.alias("cut"))
        .select("row", "begins", "ends", "cut.*")
        .withColumn("text", F.coalesce(F.col("text").cast("string"), "row.text"))
    )


def _find_candidate_windows(corpus: Corpus, width: int) -> DataFrame:
    """Return spans covering the start positions of windows whose anchor also occurs elsewhere."""
    shuffle = PackedShuffle.sized(corpus.spark, 5, corpus.estimated_words // 2)

    def emit_anchors(batch: pa.RecordBatch, texts: list[bytes]) -> Columns:
        words = Words(texts)
        doc_indices, window_starts = words.windows(width)
        parsed = ParsedWindows(words.hashes, window_starts, width)
        codes, uniques = pd.factorize(parsed.anchor + parsed.anchor_at * GOLDEN_GAMMA)
        first = np.full(len(uniques), len(window_starts))
        last = np.zeros(len(uniques), np.int64)
        np.minimum.at(first, codes, np.arange(len(window_starts)))
        np.maximum.at(last, codes, np.arange(len(window_starts)))
        anchors = parsed.anchor[first]
        # Two occurrences are enough to show that an anchor is shared.
        duplicates = np.flatnonzero(pd.Index(anchors).duplicated())
        anchors[duplicates[pd.Index(anchors[duplicates]).duplicated()]] = RESOLVED
        keys = key_arrays(batch).take(doc_indices[first], axis=1)
        begins = window_starts[first] - words.bounds[doc_indices[first]]
        shuffle_keys = np.where(anchors == RESOLVED, key_hash(keys), anchors)
        return shuffle.pack(shuffle_keys, *keys, begins, last - first + 1, anchors)

    def find_shared_anchors(records: np.ndarray) -> np.ndarray:
        return np.flatnonzero(pd.Index(records[-1]).duplicated(keep=False))

    return _select_and_merge_spans(
        shuffle,
        _map_in_deterministic_order(corpus.texts(), emit_anchors),
        find_shared_anchors,
    )


def _find_duplicate_windows(
    corpus: Corpus, candidates: DataFrame, width: int
) -> DataFrame:
    """Return the word spans of candidate windows whose signature also occurs earlier."""
    shuffle = PackedShuffle.sized(corpus.spark, 5, corpus.estimated_words)

    def emit_signatures(batch: pa.RecordBatch, texts: list[bytes]) -> Columns:
        words = Words(texts)
        (begins, offsets), (ends, _) = flatten_list_array(
            batch["begins"]
        ), flatten_list_array(batch["ends"])
        doc_indices = np.repeat(sizes_to_row_indices(np.diff(offsets)), ends - begins)
        positions = concat_ranges(begins, ends - begins)
        parsed = ParsedWindows(
            words.hashes, words.bounds[doc_indices] + positions, width
        )
        keys = key_arrays(batch).take(doc_indices, axis=1)
        records = np.stack(
            [*keys, positions, np.full_like(positions, width), parsed.signature]
        )
        shuffle_keys = mix64(parsed.signature) ^ parsed.anchor
        duplicates = _find_duplicate_records(records)
        records[-1, duplicates], shuffle_keys[duplicates] = RESOLVED, key_hash(
            keys[:, duplicates]
        )
        return shuffle.pack(shuffle_keys, *records)

    blocks = _map_in_deterministic_order(
        corpus.texts().join(candidates, KEY), emit_signatures
    )
    return _select_and_merge_spans(shuffle, blocks, _find_duplicate_records)


def _map_in_deterministic_order(texts: DataFrame, map_fn: Callable) -> DataFrame:
    """Sort, then map, so task retries form the same batches and thus resolve the same spans."""
    return map_texts(texts.sortWithinPartitions(KEY), map_fn, PACKED_BLOCK_SCHEMA)


def _find_duplicate_records(records: np.ndarray) -> np.ndarray:
    key, version, begins, _, signatures = records
    shared = np.flatnonzero(pd.Index(signatures).duplicated(keep=False))
    sorted_indices = shared[np.lexsort((begins[shared], version[shared], key[shared]))]
    return sorted_indices[pd.Index(signatures[sorted_indices]).duplicated()]


def _select_and_merge_spans(
    shuffle: PackedShuffle,
    blocks: DataFrame,
    select_fn: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Merge, per document, the resolved spans and those selected by ``select_fn`` in each bucket.

    Each record holds the document key and version, followed by a span's start, length and hash.
    """
    doc_shuffle = PackedShuffle(4, shuffle.buckets)

    def select_spans(_: int, records: np.ndarray) -> Columns:
        is_resolved = records[-1] == RESOLVED
        unresolved = records.compress(~is_resolved, axis=1)
        selected = unresolved.take(select_fn(unresolved), axis=1)
        spans = np.hstack([records.compress(is_resolved, axis=1), selected])[:-1]
        return doc_shuffle.pack(key_hash(spans), *spans)

    def merge_by_document(_: int, spans: np.ndarray) -> Columns:
        doc_hashes = key_hash(spans)
        first_indices, begins, ends = merge_spans(
            doc_hashes, spans[2], spans[2] + spans[3]
        )
        offsets = find_run_offsets(doc_hashes[first_indices])
        return {
            **dict(zip(KEY, spans.take(first_indices[offsets[:-1]], axis=1))),
            "begins": to_list_array(begins, offsets),
            "ends": to_list_array(ends, offsets),
        }

    return doc_shuffle.reduce(
        shuffle.reduce(blocks, select_spans, PACKED_BLOCK_SCHEMA),
        merge_by_document,
        SPANS_SCHEMA,
    )


def _remove_spans(texts: pa.Array, begins: pa.Array, ends: pa.Array) -> pa.Array:
    """Count words and remove the given spans from each text. Unchanged texts are output as null."""
    results = []
    for text, span_begins, span_ends in zip(
        texts.to_pylist(), begins.to_pylist(), ends.to_pylist()
    ):
        if span_begins is None:
            results.append((len(text.split()), 0, None))
            continue
        # Removing a word also removes its trailing whitespace.
        byte_offsets = [*(Words([text]).begins - 1).tolist(), len(text)]
        keep_begins = [0, *[byte_offsets[word] for word in span_ends]]
        keep_ends = [*[byte_offsets[word] for word in span_begins], len(text)]
        remaining = b"".join(
            text[begin:end] for begin, end in zip(keep_begins, keep_ends)
        )
        if keep_begins[-1] == len(text):
            remaining = remaining.rstrip()
        results.append(
            (len(byte_offsets) - 1, sum(span_ends) - sum(span_begins), remaining)
        )
    fields = {"n_words": pa.int64(), "n_removed": pa.int64(), "text": pa.binary()}
    return pa.array(results, pa.struct(fields))
