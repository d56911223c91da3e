"""A positional inverted index over a corpus, for exact phrase and proximity search.

The index is partitioned by document: each row of its Parquet table is a segment with the terms and
postings of a few megabytes of text. Building it therefore needs no shuffle, and common words cause
no skew. A search scans the segments in parallel.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.frames import union_all
from tillbook.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    merge_spans,
    chunk_slices,
    concat_ranges,
    sizes_to_row_indices,
)
from tillbook.llm.corpus import KEY, KEY_SCHEMA, Corpus
from tillbook.llm.files import read_table
from tillbook.llm.tasks import Columns, map_batches, map_texts, to_utf8_bytes
from tillbook.llm.words import ASCII_NON_ALPHANUMERIC, Words
from tillbook.operators.ranking import with_running_totals
from tillbook.runtime import new_scratch_path

SEGMENT = (
    "key array<long>, version array<long>, n_words array<long>, "
    "terms array<binary>, frequencies array<int>, positions array<int>"
)
MATCHES = f"{KEY_SCHEMA}, item_id string, begin int, end int"
# Delta-encode the postings and limit row groups to a few segments so they fit in a reader's memory.
TABLE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}
ITEM_BLOCK_BYTES = 2 << 20
CANDIDATES_AT_ONCE = 1 << 19
POSITION_BITS = 32


@dataclass(frozen=True)
class PhraseIndex:
    """A positional inverted index stored in ``folder``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def build(cls, corpus: Corpus, folder: str) -> Self:
        """Index the term positions of every document and write the index to a new folder."""
        segments = map_texts(corpus.texts(), _build_postings, SEGMENT)
        segments.write.options(**TABLE_OPTIONS).parquet(folder)
        return cls(corpus.spark, folder)

    def documents(self) -> DataFrame:
        """Return the key and ``n_words`` of each document."""
        return self._segments().select(F.inline(F.arrays_zip(*KEY, "n_words")))

    def search(self, items: DataFrame, width: int, slop: int = 0) -> DataFrame:
        """Search for every ``width``-term window of each ``text``; a shorter text is one window.

        A window matches where its terms occur in order with at most ``slop`` other words among
        them. The result has the document key, the ``item_id`` as a string, and each maximal word
        span ``[begin, end)`` covered by the item's matches. Items are written to size-bounded
        blocks that the tasks read, and each block takes one pass over the index.
        """
        if width < 1 or slop < 0:
            raise ValueError(
                "A window needs at least one term, and slop cannot be negative."
            )
        match_dfs = [
            self._search(path, width, slop) for path in _write_item_blocks(items)
        ]
        return (
            union_all(match_dfs)
            if match_dfs
            else self.spark.createDataFrame([], MATCHES)
        )

    def _search(self, block_path: str, width: int, slop: int) -> DataFrame:
        def search_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            items = read_table(block_path)
            item_ids = items["item_id"].combine_chunks()
            windows = _Windows(items["text"].to_pylist(), width)
            for batch in batches:
                for row in range(len(batch)):
                    spans, text_indices = _Segment(batch, row).covered_spans(
                        windows, slop
                    )
                    yield {**spans, "item_id": item_ids.take(text_indices)}

        return map_batches(self._segments(), search_segments, MATCHES)

    def _segments(self) -> DataFrame:
        return self.spark.read.schema(SEGMENT).parquet(self.folder)


def _extract_terms(texts: list[bytes]) -> tuple[Words, pa.Array, np.ndarray]:
    """Tokenize texts and return the words, the distinct terms and each word's term id."""
    words = Words(texts, ASCII_NON_ALPHANUMERIC, lower=True)
    encoded = words.strings().dictionary_encode()
    return (
        words,
        encoded.dictionary.cast(pa.binary()),
        encoded.indices.to_numpy().astype(np.int64),
    )


def _build_postings(rows: pa.RecordBatch, texts: list[bytes]) -> Columns:
    words, terms, term_ids = _extract_terms(texts)
    postings = np.sort(term_ids << POSITION_BITS | np.arange(len(words)))
    segment = {
        **{name: rows[name] for name in KEY},
        "n_words": words.sizes,
        "terms": terms,
        "frequencies": np.bincount(term_ids),
        "positions": postings.astype(np.int32),
    }
    return {
        name: to_list_array(values, [0, len(values)])
        for name, values in segment.items()
    }


def _write_item_blocks(items: DataFrame) -> list[str]:
    """Write deduplicated items to shared scratch storage in blocks and return the block paths."""
    spark = items.sparkSession
    folder = new_scratch_path(items.sparkSession, "item-blocks")
    deduped = items.select(
        F.col("item_id").cast("string"), to_utf8_bytes("text").alias("text")
    ).distinct()
    item_bytes = F.octet_length("text") + F.octet_length(to_utf8_bytes("item_id"))
    with_totals = with_running_totals(
        deduped, [F.xxhash64("item_id", "text")], reach=item_bytes
    )
    block_col = F.floor((F.col("reach") - item_bytes) / ITEM_BLOCK_BYTES)
    blocks = with_totals.select("item_id", "text", block_col.alias("block"))
    blocks.write.partitionBy("block").parquet(folder)
    block_ids = (
        spark.read.schema(blocks.schema).parquet(folder).select("block").distinct()
    )
    return [f"{folder}/block={block_id}" for (block_id,) in sorted(block_ids.collect())]


class _Windows:
    """Sliding windows over the terms of a block of query texts."""

    def __init__(self, texts: list[bytes], width: int):
        words, self.terms, self.codes = _extract_terms(texts)
        self.texts, self.firsts = words.windows(width, keep_short=True)
        self.lengths = np.minimum(words.sizes[self.texts], width)


class _Segment:
    """A segment's postings as one sorted array: term id in the high bits, position in the low."""

    def __init__(self, batch: pa.RecordBatch, row: int):
        self._stored = columns = {
            name: batch[name][row].values for name in batch.column_names
        }
        self._documents = sizes_to_offsets(columns["n_words"].to_numpy())
        self._frequencies = columns["frequencies"].to_numpy()
        self._lists = sizes_to_offsets(self._frequencies)
        self._positions = columns["positions"].to_numpy()
        postings = (
            sizes_to_row_indices(self._frequencies) << POSITION_BITS | self._positions
        )
        self._postings = np.append(postings, np.iinfo(np.int64).max >> 1)

    def covered_spans(self, windows: _Windows, slop: int) -> tuple[Columns, np.ndarray]:
        """Return the merged document spans covered by matches, and each span's query text index."""
        stride = len(self._documents)
        spans = np.empty((3, 0), np.int64)
        for window_indices, begins, ends in self._matches(windows, slop):
            doc_indices = np.searchsorted(self._documents, begins, side="right") - 1
            new_spans = np.stack(
                [windows.texts[window_indices] * stride + doc_indices, begins, ends]
            )
            spans = np.hstack(
                [spans, new_spans[:, ends <= self._documents[doc_indices + 1]]]
            )
            first_indices, *merged_bounds = merge_spans(*spans)
            spans = np.stack([spans[0, first_indices], *merged_bounds])
        text_indices, doc_indices = np.divmod(spans[0], stride)
        begins, ends = spans[1:] - self._documents[doc_indices]
        keys = {name: self._stored[name].take(doc_indices) for name in KEY}
        return {**keys, "begin": begins, "end": ends}, text_indices

    def _matches(
        self, windows: _Windows, slop: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield all matches in chunks of window indices, begin positions and end positions."""
        to_query_id = (
            pc.index_in(self._stored["terms"], windows.terms).fill_null(-1).to_numpy()
        )
        to_segment_id = np.full(len(windows.terms), -1)
        to_segment_id[to_query_id[to_query_id >= 0]] = np.flatnonzero(to_query_id >= 0)
        term_ids = to_segment_id[windows.codes]
        cum_missing = sizes_to_offsets(term_ids < 0)
        n_missing = (
            cum_missing[windows.firsts + windows.lengths] - cum_missing[windows.firsts]
        )
        candidate_windows = np.flatnonzero(n_missing == 0)

        lengths = windows.lengths[candidate_windows]
        offsets = np.minimum(np.arange(lengths.max(initial=1)), lengths[:, None] - 1)
        terms = term_ids[windows.firsts[candidate_windows, None] + offsets]
        by_rarity = np.take_along_axis(
            offsets, np.argsort(self._frequencies[terms]), axis=1
        )
        rarest = terms[np.arange(len(terms)), by_rarity[:, 0]]
        counts = self._frequencies[rarest]
        for chunk in chunk_slices(counts, max(CANDIDATES_AT_ONCE // (slop + 1), 1)):
            rows = chunk.start + sizes_to_row_indices(counts[chunk])
            begins = self._positions[
                concat_ranges(self._lists[rarest[chunk]], counts[chunk])
            ]
            begins = (begins - by_rarity[rows, 0])[:, None] - np.arange(slop + 1)
            rows = np.repeat(rows, slop + 1)[begins.ravel() >= 0]
            begins = begins[begins >= 0]
            for rank in range(1, terms.shape[1]):
                offset = by_rarity[rows, rank]
                next_positions = self._next(terms[rows, offset], begins + offset)
                within_slop = next_positions <= begins + offset + slop
                rows = rows[within_slop]
                begins = begins[within_slop]
            ends = begins + lengths[rows]
            if slop:
                rows, begins, ends = self._in_order(terms, lengths, rows, begins, slop)
            yield candidate_windows[rows], begins, ends

    def _in_order(
        self,
        terms: np.ndarray,
        lengths: np.ndarray,
        rows: np.ndarray,
        begins: np.ndarray,
        slop: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keep candidates whose terms occur in order, greedily taking each term's earliest match."""
        ends = begins
        for offset in range(terms.shape[1]):
            in_window = offset < lengths[rows]
            ends = np.where(in_window, self._next(terms[rows, offset], ends) + 1, ends)
            within_slop = ends <= begins + offset + 1 + (slop if offset else 0)
            rows = rows[within_slop]
            begins = begins[within_slop]
            ends = ends[within_slop]
        return rows, begins, ends

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Find each term's first occurrence at or after the given position.

        Returns a position far past the end of the segment if there is none.
        """
        term_prefixes = terms << POSITION_BITS
        return (
            self._postings[np.searchsorted(self._postings, term_prefixes + positions)]
            - term_prefixes
        )
