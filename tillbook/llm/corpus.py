"""Document table with a composite key that handles null and duplicate document ids."""

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import mix64
from tillbook.llm.tasks import store_step, to_utf8_bytes
from tillbook.operators.joins import join_null_safe
from tillbook.runtime import repartition_if_needed

KEY = ["key", "version"]
KEY_SCHEMA = "key long, version long"
NO_ID = 2**63 - 1
BYTES_PER_WORD = 6
FILTER_BITS = 1 << 26


class Corpus:
    """Wraps rows with ``doc_id`` and ``text``. Other columns never collide with operator columns.

    ``key`` is the id, with nulls mapped to a sentinel that sorts last. ``version`` is a content
    hash, needed only if ids are not unique. Rows with the same id and text are treated as one
    document and share a result.
    """

    def __init__(self, docs: DataFrame):
        id_stats = docs.groupBy("doc_id").agg(
            F.count("*").alias("rows"),
            F.sum(F.octet_length(to_utf8_bytes("text"))).alias("bytes"),
        )
        is_ambiguous = (F.col("rows") > 1) | F.isnull("doc_id")
        n_ambiguous, text_bytes = id_stats.agg(
            F.count_if(is_ambiguous), F.sum("bytes")
        ).first()
        self.has_unique_ids = not n_ambiguous
        self.estimated_words = (text_bytes or 0) // BYTES_PER_WORD
        self.spark = docs.sparkSession
        self._docs = docs

    def select(self, *columns: Column | str) -> DataFrame:
        """Select the key columns followed by ``columns``."""
        version = (
            F.lit(0)
            if self.has_unique_ids
            else F.xxhash64("doc_id", to_utf8_bytes("text"))
        )
        return self._docs.select(
            F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("key"),
            version.cast("long").alias("version"),
            *columns,
        )

    def rows(self, *derived_cols: Column) -> DataFrame:
        """Select the key columns, all input columns as a ``row`` struct, and ``derived_cols``."""
        return self.select(F.struct("*").alias("row"), *derived_cols)

    def texts(self) -> DataFrame:
        """Return one row per document with its key and binary ``text``."""
        return self.once(
            repartition_if_needed(self.select(to_utf8_bytes("text").alias("text")))
        )

    def once(self, rows: DataFrame) -> DataFrame:
        """Deduplicate ``rows`` by document key, shuffling only potential duplicates."""
        if self.has_unique_ids:
            return rows
        candidates, unique_rows = _split_by_key_bitmap(rows, self._repeated_keys)
        return candidates.dropDuplicates(KEY).unionByName(unique_rows)

    @cached_property
    def _repeated_keys(self) -> DataFrame:
        key_counts = self.select().groupBy(KEY).count()
        return store_step(
            key_counts.filter(F.col("count") > 1).select(KEY), "repeated-keys"
        )


def left_join_sparse(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left-join wide rows on shared columns to a materialized lookup that matches few of them.

    Only rows that pass a bitmap prefilter go through the join; the rest avoid the shuffle.
    """
    candidates, unmatched = _split_by_key_bitmap(rows, lookup)
    join_keys = [name for name in lookup.columns if name in rows.columns]
    joined = join_null_safe(candidates, lookup.hint("shuffle_hash"), join_keys, "left")
    return joined.unionByName(unmatched, allowMissingColumns=True)


def anti_join_keys(rows: DataFrame, keys_to_drop: DataFrame) -> DataFrame:
    """Drop rows that match ``keys_to_drop`` and expand the ``row`` struct of the rest."""
    flagged = store_step(
        keys_to_drop.distinct().withColumn("is_dropped", F.lit(True)), "dropped"
    )
    return (
        left_join_sparse(rows, flagged).filter(F.isnull("is_dropped")).select("row.*")
    )


def key_arrays(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Return the key columns of a batch as an array of shape ``(2, n_rows)``."""
    return np.stack([rows[name].to_numpy() for name in KEY])


def key_hash(keys: Sequence[np.ndarray]) -> np.ndarray:
    """Return a well-distributed hash of each document key. Unique ids never collide."""
    return mix64(keys[0]) ^ keys[1]


def _split_by_key_bitmap(rows: DataFrame, keys: DataFrame) -> list[DataFrame]:
    """Split ``rows`` into possible matches for ``keys`` and definite non-matches.

    Broadcasts a key bitmap of at most ``FILTER_BITS`` bits to avoid shuffling ``rows``.
    """
    slot = F.pmod(F.col("key").bitwiseXOR(F.col("version")), F.lit(FILTER_BITS))
    word_index = F.shiftright(slot, 6)
    bit_index = (slot % 64).cast("int")
    bits = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit_index))
    bitmap = keys.groupBy(word_index.alias("word")).agg(bits.alias("bits"))
    joined = rows.join(F.broadcast(bitmap), word_index == F.col("word"), "left")
    may_match = F.getbit(F.zeroifnull("bits"), bit_index) == 1
    return [
        joined.filter(condition).select(rows.columns)
        for condition in (may_match, ~may_match)
    ]
