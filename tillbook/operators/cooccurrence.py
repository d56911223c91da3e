"""Count product co-occurrences without exploding baskets into one row per pair.

The counts are the product of the sparse basket-by-product matrix with its transpose. Each task
computes that product one small chunk of baskets at a time and emits the non-zero cells for Spark
to sum, so memory use is linear in basket size.
"""

import sys
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Chunks are sized by the working memory needed to count them, which is many times the input size.
CHUNK_BYTES = 32 * 1024 * 1024
BYTES_PER_PRODUCT = 40
BYTES_PER_KEY = 24
CELLS_PER_BATCH = 65_536


def count_pairs(baskets: DataFrame, first_column: str, second_column: str) -> DataFrame:
    """Count the ``baskets`` containing each product pair, ``first_column`` < ``second_column``.

    ``products`` must be an ascending array of distinct long codes. Any other columns must be longs
    and are used as grouping keys.
    """
    group_columns = [name for name in baskets.columns if name != "products"]
    output_columns = [*group_columns, first_column, second_column, "baskets"]

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _rechunk_batches(batches):
            rows = _build_cooccurrence_rows(chunk, group_columns)
            for cells in _batch_by_weight(
                rows, lambda row: row.shape[1], CELLS_PER_BATCH
            ):
                yield pa.record_batch(list(np.hstack(cells)), names=output_columns)

    return (
        baskets.mapInArrow(
            compute_partial_counts, ", ".join(f"{name} long" for name in output_columns)
        )
        .groupBy(*group_columns, first_column, second_column)
        .agg(F.sum("baskets").alias("baskets"))
    )


def _rechunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split and merge batches into chunks that exceed ``CHUNK_BYTES`` by less than one basket."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        sizes = batch["products"].value_lengths().to_numpy().astype(np.int64)
        basket_bytes = np.maximum(sizes, 1) * (
            BYTES_PER_PRODUCT + BYTES_PER_KEY * batch.num_columns
        )
        cumulative_bytes = buffered_bytes + np.append(0, np.cumsum(basket_bytes))
        boundaries = [0, *np.flatnonzero(np.diff(cumulative_bytes // CHUNK_BYTES)) + 1]
        for start, end in pairwise(boundaries):
            yield pa.concat_batches([*buffer, batch[start:end]])
            buffer = []
        buffer.append(batch[boundaries[-1] :])
        buffered_bytes = cumulative_bytes[-1] % CHUNK_BYTES
    if buffer:
        yield pa.concat_batches(buffer)


def _build_cooccurrence_rows(
    baskets: pa.RecordBatch, group_columns: list[str]
) -> Iterator[np.ndarray]:
    """For each group and product, yield its co-occurrence counts with higher product codes."""
    products = baskets["products"].flatten().to_numpy()
    sizes = baskets["products"].value_lengths().to_numpy()
    suffix_lengths = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(products)) - 1
    keys = np.stack(
        [
            *(np.repeat(baskets[name].to_numpy(), sizes) for name in group_columns),
            products,
        ]
    )

    left_indices = np.flatnonzero(suffix_lengths)
    if not len(left_indices):
        return
    left_indices = left_indices[np.lexsort(keys[:, left_indices])]
    key_boundaries = np.flatnonzero(np.diff(keys[:, left_indices]).any(axis=0)) + 1
    for indices in np.split(left_indices, key_boundaries):
        lengths = suffix_lengths[indices]
        ends = np.cumsum(lengths)
        right_indices = np.repeat(indices + 1 + lengths - ends, lengths) + np.arange(
            ends[-1]
        )
        right_codes, counts = np.unique(products[right_indices], return_counts=True)
        yield np.vstack(
            [
                np.repeat(keys[:, indices[:1]], len(right_codes), axis=1),
                right_codes,
                counts,
            ]
        )


def _batch_by_weight(
    items: Iterator, weight_fn: Callable, limit: int
) -> Iterator[list]:
    """Batch consecutive items, flushing each batch once its total weight reaches ``limit``."""
    batch, batch_weight = [], 0
    for item in items:
        batch.append(item)
        batch_weight += weight_fn(item)
        if batch_weight >= limit:
            yield batch
            batch, batch_weight = [], 0
    if batch:
        yield batch
