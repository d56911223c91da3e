"""NumPy helpers for ragged arrays, represented as flat 64-bit values plus row offsets."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15).view(np.int64)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer. Every output bit depends on all input bits."""
    bits = values.astype(np.uint64)
    bits ^= bits >> 30
    bits *= MIX_MULTIPLIERS[0]
    bits ^= bits >> 27
    bits *= MIX_MULTIPLIERS[1]
    bits ^= bits >> 31
    return bits.view(np.int64)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return row start offsets plus the final end offset: ``[2, 0, 1]`` gives ``[0, 2, 2, 3]``."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_row_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the row index of each value: ``[2, 0, 1]`` gives ``[0, 0, 2]``."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ranges: starts ``[5, 9]`` and sizes ``[2, 3]`` give ``[5, 6, 9, 10, 11]``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in every column."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row. Integers wrap around on overflow."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    is_nonempty = offsets[:-1] < offsets[1:]
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative index and the sum of values for each key, in ascending key order."""
    order = np.argsort(keys)
    offsets = find_run_offsets(keys[order])
    return order[offsets[:-1]], row_sums(values[order], offsets)


def merge_spans(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each group.

    Returns each merged span's first input index, start and end, ordered by group and start.
    """
    order = np.lexsort((starts, groups))
    group_offsets = sizes_to_row_indices(np.diff(find_run_offsets(groups[order]))) * (
        int(ends.max(initial=0)) + 1
    )
    max_ends = np.maximum.accumulate(ends[order] + group_offsets)
    is_boundary = np.ones(len(order) + 1, bool)
    is_boundary[1:-1] = (starts[order] + group_offsets)[1:] > max_ends[:-1]
    first_indices = order[is_boundary[:-1]]
    return (
        first_indices,
        starts[first_indices],
        (max_ends - group_offsets)[is_boundary[1:]],
    )


def chunk_slices(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split rows into contiguous chunks, each exceeding ``limit`` by less than one row's size."""
    offsets = find_run_offsets(sizes_to_offsets(sizes)[:-1] // limit).tolist()
    return [slice(start, end) for start, end in zip(offsets, offsets[1:])]


def to_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray | list[int]
) -> pa.ListArray:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row offsets of an Arrow list array. Null lists count as empty."""
    return column.flatten().to_numpy(), sizes_to_offsets(
        column.value_lengths().fill_null(0).to_numpy()
    )
