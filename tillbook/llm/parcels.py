"""A packed shuffle that groups one small record per corpus word at a few bytes and nanoseconds each.

One Spark row per word would cost many times more than the text itself. Instead, each task packs
all its records for a bucket into one compressed row, called a block, and Spark groups the blocks
by bucket. A record is a few 64-bit integers; a set of records is a matrix with one row per field.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from math import ceil
from operator import itemgetter
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from tillbook.llm.arrays import find_run_offsets
from tillbook.llm.tasks import Columns, arrow_schema, map_batches
from tillbook.runtime import get_task_slots

PACKED_BLOCK_SCHEMA = "bucket long, records long, content binary"
RECORDS_PER_BUCKET = 1 << 20


@dataclass(frozen=True)
class PackedShuffle:
    """Shuffles records of ``fields`` integers into ``buckets`` buckets.

    With more buckets than ``fan_out``, blocks would shrink to single records. In that case they are
    first shuffled by bucket range and then repacked, at the cost of an extra shuffle.
    """

    fields: int
    buckets: int
    fan_out: int = 4096

    @classmethod
    def sized(cls, spark: SparkSession, n_fields: int, n_records: int) -> Self:
        """Create a shuffle with enough buckets to keep each one small and all task slots busy."""
        return cls(
            n_fields,
            max(ceil(n_records / RECORDS_PER_BUCKET), 2 * get_task_slots(spark)),
        )

    def pack(self, partition_keys: np.ndarray, *fields: np.ndarray) -> Columns:
        """Pack records into ``PACKED_BLOCK_SCHEMA`` rows by partition key modulo bucket count."""
        return self._pack(
            partition_keys % self.buckets, fields, self._range_widths()[0]
        )

    def reduce(
        self,
        packed_df: DataFrame,
        func: Callable[[int, np.ndarray], Columns],
        schema: str,
    ) -> DataFrame:
        """Call ``func`` once per bucket with the bucket id and all its records."""
        output_schema = arrow_schema(schema)

        def reduce_bucket(blocks: pa.Table) -> pa.Table:
            return pa.table(
                dict(func(blocks["bucket"][0].as_py(), self.unpack(blocks))),
                schema=output_schema,
            )

        return (
            self.relayed(packed_df)
            .groupBy("bucket")
            .applyInArrow(reduce_bucket, schema)
        )

    def map(
        self,
        packed_df: DataFrame,
        func: Callable[[int, np.ndarray], Columns],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to bounded chunks of each bucket, splitting skewed buckets across tasks."""
        return _map_parts(self.relayed(packed_df), self.fields, func, schema)

    def relayed(self, packed_df: DataFrame) -> DataFrame:
        """Shuffle and repack blocks until each belongs to a single bucket."""
        for width in self._range_widths()[1:]:

            def repack(_: int, records: np.ndarray, width: int = width) -> Columns:
                return self._pack(records[-1], records[:-1], width)

            packed_df = _map_parts(
                packed_df, self.fields + 1, repack, PACKED_BLOCK_SCHEMA
            )
        return packed_df

    def unpack(self, blocks: pa.Table) -> np.ndarray:
        """Decode the records in blocks returned by ``relayed``."""
        return _unpack(blocks["content"].to_pylist(), self.fields)

    def _range_widths(self) -> list[int]:
        widths = [1]
        while widths[0] * self.fan_out < self.buckets:
            widths.insert(0, widths[0] * self.fan_out)
        return widths

    @staticmethod
    def _pack(buckets: np.ndarray, fields: Sequence[np.ndarray], width: int) -> Columns:
        range_ids = buckets // width
        relative_ids = range_ids - range_ids.min(initial=np.iinfo(np.int64).max)
        sort_keys = relative_ids.astype(np.min_scalar_type(relative_ids.max(initial=0)))
        order = np.argsort(sort_keys, kind="stable")
        offsets = find_run_offsets(sort_keys[order])
        payload_fields = [*fields, buckets] if width > 1 else fields
        # Split values into byte planes so that small and similar numbers compress well.
        planes = np.zeros((len(payload_fields), 8, len(order)), np.uint8)
        for plane, field in zip(planes, payload_fields):
            values = field[order].astype("<i8", copy=False)
            n_bytes = ceil(int(values.view("<u8").max(initial=0)).bit_length() / 8)
            plane[:n_bytes] = values.view(np.uint8).reshape(-1, 8).T[:n_bytes]
        compress = zstandard.ZstdCompressor(level=1).compress
        # Copy first: tobytes() reads a strided slice byte by byte, while copy() moves whole rows.
        blocks = (
            planes[..., a:b].copy().tobytes() for a, b in zip(offsets, offsets[1:])
        )
        return {
            "bucket": range_ids[order[offsets[:-1]]],
            "records": np.diff(offsets),
            "content": [compress(block) for block in blocks],
        }


def _unpack(contents: Iterable[bytes], n_fields: int) -> np.ndarray:
    decompress = zstandard.ZstdDecompressor().decompress
    blocks = [
        np.frombuffer(decompress(content), np.uint8) for content in contents if content
    ]
    block_planes = [block.reshape(n_fields, 8, -1) for block in blocks]
    planes = np.concatenate(
        [np.empty((n_fields, 8, 0), np.uint8), *block_planes], axis=2
    )
    records = np.empty((n_fields, planes.shape[2], 8), np.uint8)
    for byte_index in range(8):
        records[..., byte_index] = planes[:, byte_index]
    return records.view("<i8")[..., 0]


def _map_parts(
    packed_df: DataFrame,
    n_fields: int,
    func: Callable[[int, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        blocks = (block for batch in batches for block in batch.to_pylist())
        for bucket, group in groupby(blocks, itemgetter("bucket")):
            buffer, n_records = [], 0
            for block in group:
                if n_records >= RECORDS_PER_BUCKET:
                    yield func(bucket, _unpack(buffer, n_fields))
                    buffer, n_records = [], 0
                buffer.append(block["content"])
                n_records += block["records"]
            yield func(bucket, _unpack(buffer, n_fields))

    rebalanced_df = packed_df.hint("rebalance", "bucket").sortWithinPartitions("bucket")
    return map_batches(rebalanced_df, process_partition, schema)
