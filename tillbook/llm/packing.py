"""Length-bucketed training batches, with bucket boundaries chosen to minimize padding."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.frames import filter_not_null, make_struct
from tillbook.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    concat_ranges,
    sizes_to_row_indices,
)
from tillbook.llm.tasks import Columns, map_texts, store_step, to_utf8_bytes
from tillbook.llm.vocabulary import Vocabulary
from tillbook.operators.ranking import number_rows
from tillbook.runtime import repartition_if_needed

BATCH_COLUMNS = ["batch_id", "bucket", "padded_length"]
SEQUENCE_SCHEMA = "doc_id long, piece int, start long, n_tokens long, ids array<int>"


@dataclass(frozen=True)
class BatchConfig:
    """Settings for batching sequences of up to ``max_length`` tokens in up to ``buckets`` buckets.

    A batch holds as many padded sequences from one length bucket as fit in ``token_budget``.
    ``seed`` controls the random order of the sequences.
    """

    max_length: int = 2048
    buckets: int = 16
    token_budget: int = 65536
    seed: int = 0

    def __post_init__(self) -> None:
        if self.buckets < 1 or not 0 < self.max_length <= self.token_budget:
            raise ValueError(
                f"A batch needs a bucket and room for a longest sequence: {self}"
            )


def token_lengths(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` per text, including the end token (1 if null or empty)."""

    def count_tokens(_: pa.RecordBatch, texts: list[bytes]) -> Columns:
        return {"n_tokens": np.diff(vocabulary.encode(texts)[1]) + 1}

    texts = docs.select(
        F.col("doc_id").cast("long"), to_utf8_bytes("text").alias("text")
    )
    return map_texts(
        repartition_if_needed(texts), count_tokens, "doc_id long, n_tokens long"
    )


def pack_batches(lengths: DataFrame, config: BatchConfig = BatchConfig()) -> DataFrame:
    """Split documents, given as ``doc_id`` and ``n_tokens``, into sequences and assign batches.

    Returns one row per sequence: ``n_tokens`` tokens of a document from offset ``start``. Documents
    over the maximum length yield several sequences, numbered by ``piece``. Each sequence is padded
    to the ``padded_length`` of its ``bucket`` and is row ``slot`` of batch ``batch_id``. All
    indices are zero-based, and only the last batch of a bucket can be partially filled.

    Rows with a null or duplicate id are handled like any other. Rows with a zero or null token
    count yield no sequence. Other columns are ignored, and empty input gives empty output.
    """
    return _assign_batches(
        store_step(_split_sequences(lengths, config.max_length), "sequences"), config
    )


def pack_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    config: BatchConfig = BatchConfig(),
) -> DataFrame:
    """Tokenize each ``text`` and return its ``pack_batches`` sequences with unpadded token ``ids``.

    Batches can then be built without rereading the texts. ``end_id`` is appended to every text and
    is the only token of a null or empty one. Rows with a null or duplicate id keep their own tokens.
    """

    def encode_and_split(rows: pa.RecordBatch, texts: list[bytes]) -> Columns:
        ids, offsets = vocabulary.encode(texts)
        doc_lengths = np.diff(offsets) + 1
        n_pieces = -(-doc_lengths // config.max_length)
        row_indices = sizes_to_row_indices(n_pieces)
        pieces = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        sizes = np.minimum(
            doc_lengths[row_indices] - pieces * config.max_length, config.max_length
        )
        ids = np.insert(ids.astype(np.int32), offsets[1:], end_id)
        return {
            "doc_id": rows["doc_id"].take(row_indices),
            "piece": pieces,
            "start": pieces * config.max_length,
            "n_tokens": sizes,
            "ids": to_list_array(ids, sizes_to_offsets(sizes)),
        }

    texts = docs.select(
        F.col("doc_id").cast("long"), to_utf8_bytes("text").alias("text")
    )
    encoded = map_texts(repartition_if_needed(texts), encode_and_split, SEQUENCE_SCHEMA)
    # The digest breaks ties on duplicate ids; the materialized surrogate key separates exact copies.
    tiebreakers = {
        "digest": F.xxhash64("ids"),
        "sequence": F.monotonically_increasing_id(),
    }
    sequences = store_step(encoded.withColumns(tiebreakers), "token-sequences")
    assignments = _assign_batches(sequences.drop("ids"), config)
    joined = sequences.select("sequence", "ids").join(
        assignments.hint("shuffle_hash"), "sequence"
    )
    return joined.select(*assignments.drop(*tiebreakers).columns, "ids")


def padded_batches(
    tokens: DataFrame, pad_id: int, config: BatchConfig = BatchConfig()
) -> DataFrame:
    """Build padded batches, one per row, from the output of ``TokenFiles.read``.

    Each batch has ``batch_id``, ``bucket``, ``padded_length`` and four arrays ordered by slot:
    ``doc_ids``, ``starts`` (offsets within the documents), unpadded ``lengths`` and ``input_ids``
    padded with ``pad_id``. The token budget bounds the row size. Batch assignment uses only lengths.

    Documents are keyed by ``start``, so ids may be null or duplicated. Rows with a null start or no
    tokens yield no sequence. Other columns are ignored, and empty input gives empty output.
    """
    tokens = filter_not_null(tokens, "start")
    assignments = pack_batches(
        tokens.select(F.col("start").alias("doc_id"), "n_tokens"), config
    )
    starts = F.sequence(F.lit(1), F.size("ids"), F.lit(config.max_length))
    slices = F.transform(starts, lambda start: F.slice("ids", start, config.max_length))
    pieces = tokens.filter(F.size("ids") > 0).select(
        F.col("start").alias("document"),
        "doc_id",
        F.posexplode(slices).alias("piece", "ids"),
    )
    padding = F.array_repeat(
        F.lit(pad_id), F.col("padded_length").cast("int") - F.size("ids")
    )
    slot_fields = {
        "doc_ids": F.col("doc_id"),
        "starts": F.col("start"),
        "lengths": F.col("n_tokens"),
        "input_ids": F.concat("ids", padding),
    }
    return (
        assignments.withColumnRenamed("doc_id", "document")
        .join(pieces, ["document", "piece"])
        .groupBy(BATCH_COLUMNS)
        .agg(
            F.sort_array(
                F.collect_list(make_struct(slot=F.col("slot"), **slot_fields))
            ).alias("slots")
        )
        .select(*BATCH_COLUMNS, *[f"slots.{name}" for name in slot_fields])
    )


def optimal_boundaries(
    lengths: np.ndarray, counts: np.ndarray, max_buckets: int
) -> np.ndarray:
    """Return the upper bounds of at most ``max_buckets`` buckets that minimize padding.

    ``lengths`` must be ascending. Uses dynamic programming: the optimal cost of the first ``j``
    lengths in ``k`` buckets is the minimum, over ``i``, of the optimal cost of the first ``i`` in
    ``k - 1`` buckets plus the cost of the rest padded to the ``j``-th. Ties go to the lower boundary.
    """
    cum_counts = sizes_to_offsets(counts)
    costs = np.concatenate([[0], cum_counts[1:] * lengths])
    splits = np.zeros((min(max_buckets, len(lengths)), len(lengths) + 1), np.int64)
    for split in splits[1:]:
        prev_costs = costs.copy()
        for end, length in enumerate(lengths, 1):
            candidate_costs = (
                prev_costs[:end] + (cum_counts[end] - cum_counts[:end]) * length
            )
            split[end] = candidate_costs.argmin()
            costs[end] = candidate_costs[split[end]]
    ends = [len(lengths)]
    for split in splits[::-1]:
        ends.insert(0, split[ends[0]])
    return lengths[[end - 1 for end in ends if end]]


def _assign_batches(sequences: DataFrame, config: BatchConfig) -> DataFrame:
    # Safe to collect: at most one row per length up to max_length.
    histogram = sequences.groupBy("n_tokens").count().toArrow().sort_by("n_tokens")
    lengths = histogram["n_tokens"].to_numpy()
    counts = histogram["count"].to_numpy()
    boundaries = optimal_boundaries(lengths, counts, config.buckets)
    bucket_offsets = sizes_to_offsets(counts)[
        np.searchsorted(lengths, [0, *boundaries], side="right")
    ]
    batch_sizes = config.token_budget // boundaries
    first_batch_ids = sizes_to_offsets(-(-np.diff(bucket_offsets) // batch_sizes))

    bucket = F.size(
        F.filter(
            _long_array_literal(boundaries), lambda bound: bound < F.col("n_tokens")
        )
    )
    random_key = F.xxhash64("doc_id", "piece", "n_tokens", F.lit(config.seed))
    sort_keys = ["bucket", random_key, *sequences.columns]
    numbered = number_rows(sequences.withColumn("bucket", bucket), sort_keys, "number")
    rank_in_bucket = F.col("number") - 1 - _lookup_by_bucket(bucket_offsets)
    batch_in_bucket = F.call_function(
        "div", rank_in_bucket, _lookup_by_bucket(batch_sizes)
    )
    return numbered.select(
        *sequences.columns,
        "bucket",
        _lookup_by_bucket(boundaries).alias("padded_length"),
        (_lookup_by_bucket(first_batch_ids) + batch_in_bucket).alias("batch_id"),
        (rank_in_bucket % _lookup_by_bucket(batch_sizes)).alias("slot"),
    )


def _split_sequences(lengths: DataFrame, max_length: int) -> DataFrame:
    doc_length = F.col("n_tokens").cast("long")
    start = F.col("start")
    starts = F.posexplode(F.sequence(F.lit(0), doc_length - 1, F.lit(max_length)))
    return (
        lengths.filter(doc_length > 0)
        .select("doc_id", starts.alias("piece", "start"), "n_tokens")
        .withColumn("n_tokens", F.least(doc_length - start, F.lit(max_length)))
    )


def _long_array_literal(values: np.ndarray) -> Column:
    return F.lit(values.tolist()).cast("array<long>")


def _lookup_by_bucket(values: np.ndarray) -> Column:
    return F.get(_long_array_literal(values), F.col("bucket"))
