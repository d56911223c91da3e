"""ORC storage for a tokenized corpus, sorted by document id.

ORC stores token ids with integer run-length encoding, in stripes that tasks read independently.
Within a stripe, the row index and Bloom filters on ``doc_id`` let pushed-down predicates skip row
groups without decoding them.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.llm.arrays import to_list_array
from tillbook.llm.tasks import (
    STEP_SPARK_CONF,
    Columns,
    map_batches,
    split_text_batches,
    to_utf8_bytes,
)
from tillbook.llm.vocabulary import Vocabulary
from tillbook.operators.joins import broadcast_if_small
from tillbook.runtime import setting_defaults

TOKENS_SCHEMA = "doc_id long, shard int, offset long, n_tokens long, ids array<int>"
SHARDS_SCHEMA = "shard int, shard_start long"


@dataclass(frozen=True)
class TokenFiles:
    """ORC shards under ``folder``/tokens, with their start offsets under ``folder``/shards."""

    spark: SparkSession
    folder: str
    stripe_bytes: int = 16 << 20
    index_stride: int = 1000

    def write(self, docs: DataFrame, vocabulary: Vocabulary, end_id: int) -> None:
        """Tokenize each ``text`` in full, append ``end_id``, and write the ids to a new folder.

        A null or empty text encodes to just ``end_id``. All rows are written, including duplicates.
        Rows sharing an id are ordered by text hash, and null ids sort last. Other columns are
        ignored, and empty input produces files with no rows.
        """

        def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            tokens_written = 0
            for batch, texts in split_text_batches(batches):
                ids, offsets = vocabulary.encode(texts)
                ids = np.insert(ids, offsets[1:], end_id)
                offsets = offsets + np.arange(len(offsets))
                yield {
                    "doc_id": batch["doc_id"],
                    "shard": np.full(len(batch), TaskContext.get().partitionId()),
                    "offset": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_list_array(ids, offsets),
                }
                tokens_written += len(ids)

        # Sort before tokenizing because the texts are smaller than their token ids.
        texts_df = docs.select(
            F.col("doc_id").cast("long"), to_utf8_bytes("text").alias("text")
        )
        sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
        sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        with setting_defaults(self.spark, STEP_SPARK_CONF):
            writer = map_batches(
                sorted_df, encode_partition, TOKENS_SCHEMA
            ).write.options(**self._orc_options())
            writer.orc(f"{self.folder}/tokens")

        # The unpartitioned window is safe because there is only one row per file.
        totals = self._stored().groupBy("shard").agg(F.sum("n_tokens").alias("tokens"))
        shard_start = F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")
        totals.select("shard", shard_start.alias("shard_start")).write.parquet(
            f"{self.folder}/shards"
        )

    def read(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids``.

        Filters on ``doc_id`` are pushed down to the ORC statistics and Bloom filters.
        """
        shards = self.spark.read.schema(SHARDS_SCHEMA).parquet(f"{self.folder}/shards")
        start = F.col("shard_start") + F.col("offset")
        joined_df = self._stored().join(broadcast_if_small(shards), "shard")
        return joined_df.select("doc_id", start.alias("start"), "n_tokens", "ids")

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(TOKENS_SCHEMA).orc(f"{self.folder}/tokens")

    def _orc_options(self) -> dict[str, str]:
        return {
            "compression": "zstd",
            "orc.write.format": "0.12",
            "orc.stripe.size": str(self.stripe_bytes),
            "orc.rows.between.memory.checks": "1000",
            "orc.create.index": "true",
            "orc.row.index.stride": str(self.index_stride),
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": "0.01",
        }
