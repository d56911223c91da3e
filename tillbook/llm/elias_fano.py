"""Elias-Fano sequences and trie levels built on them, both searchable without full decoding.

See Pibiri and Venturini, "Handling Massive N-Gram Datasets Efficiently" (2019).
"""

from functools import cached_property

import numpy as np

from tillbook.llm.arrays import sizes_to_offsets, find_run_offsets

HEADER_BYTES = 16
# Quantize log10 values from 0 to -16 into one byte, with finer steps near 0.
LOG_RANGE = 16
CODEBOOK = -LOG_RANGE * (np.arange(256) / 255) ** 2


def encode_monotone(values: np.ndarray) -> bytes:
    """Encode ascending integers in ``2 + log2(largest / count)`` bits each.

    The low bits of each value are bit-packed unchanged. Its high part plus its index gives the
    position of a set bit in a bit vector.
    """
    low_bits = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
    low_bytes = values.astype("<i8").view(np.uint8).reshape(-1, 8)
    lows = np.unpackbits(low_bytes, axis=1, count=low_bits, bitorder="little")
    highs = np.zeros(len(values) + (int(values[-1]) >> low_bits) + 1, bool)
    highs[(values >> low_bits) + np.arange(len(values))] = True
    header = np.array([len(values), low_bits], "<i8")
    packed = [np.packbits(bits, bitorder="little").tobytes() for bits in (lows, highs)]
    return header.tobytes() + packed[0] + bytes(8) + packed[1]


class MonotoneSequence:
    """Vectorized random access and successor search over the output of ``encode_monotone``."""

    def __init__(self, buffer: memoryview):
        self.size, self._low_bits = np.frombuffer(buffer, "<i8", 2).tolist()
        low_bytes = -(-self.size * self._low_bits // 8)
        self._lows = np.ndarray(low_bytes + 1, "<i8", buffer, HEADER_BYTES, strides=1)
        highs = np.frombuffer(buffer, np.uint8, offset=HEADER_BYTES + low_bytes + 8)
        self._highs = np.unpackbits(highs, bitorder="little").view(bool)
        self._ones = np.flatnonzero(self._highs)

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        highs = self._ones[indices] - indices
        return highs << self._low_bits | self._low(indices)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        highs = targets >> self._low_bits
        lows = targets & (1 << self._low_bits) - 1
        positions, ends = [
            self._counts_below.take(high, mode="clip") for high in (highs, highs + 1)
        ]
        active = np.flatnonzero(positions < ends)
        sizes = (ends - positions)[active]
        while len(active):
            starts, half_sizes = positions[active], sizes >> 1
            is_below = self._low(starts + half_sizes) < lows[active]
            positions[active] = starts + is_below * (sizes - half_sizes)
            remaining = np.flatnonzero(half_sizes > 0)
            active = active[remaining]
            sizes = half_sizes[remaining]
        return positions, (positions < ends) & (self._low(positions) == lows)

    @cached_property
    def _counts_below(self) -> np.ndarray:
        """Number of values before each high-part bucket. A zero bit terminates each bucket."""
        zeros = np.flatnonzero(~self._highs)
        return np.append(0, zeros - np.arange(len(zeros)))

    def _low(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._low_bits
        return (
            self._lows[bit_offsets >> 3] >> (bit_offsets & 7)
            & (1 << self._low_bits) - 1
        )


def encode_level(
    offsets: np.ndarray, words: np.ndarray, weights: np.ndarray
) -> dict[str, bytes]:
    """Encode one trie level from its nodes' word ids and weights (between 0 and 1).

    The children of parent ``i`` are the nodes ``offsets[i]:offsets[i + 1]``, sorted by word id.
    Every parent must have at least one child. Each word id is offset by the last value of the
    previous sibling group, which makes the whole level monotonically increasing.
    """
    bases = sizes_to_offsets(np.append(0, words + 1)[offsets[1:]])[:-1]
    values = np.repeat(bases, np.diff(offsets)) + words + 1
    codes = np.rint(255 * np.sqrt(np.clip(-np.log10(weights) / LOG_RANGE, 0, 1)))
    return {
        "pointers": encode_monotone(offsets),
        "words": encode_monotone(np.append(0, values)),
        "weights": codes.astype(np.uint8).tobytes(),
    }


class TrieLevel:
    """Read-only view of a trie level encoded by ``encode_level``."""

    def __init__(self, pointers: memoryview, words: memoryview, weights: memoryview):
        self._pointers = MonotoneSequence(pointers)
        self._words = MonotoneSequence(words)
        self._weights = np.frombuffer(weights, np.uint8)

    def children(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the child node for each (parent, word), or -1 if missing or the parent is -1."""
        run_offsets = find_run_offsets(parents, words)
        nodes = np.full(len(run_offsets) - 1, -1)
        valid_runs = np.flatnonzero(parents[run_offsets[:-1]] >= 0)
        parents = parents[run_offsets[valid_runs]]
        words = words[run_offsets[valid_runs]]
        parent_offsets = find_run_offsets(parents)
        run_parents = parents[parent_offsets[:-1]]
        run_lengths = np.diff(parent_offsets)
        bases = np.repeat(self._words[self._pointers[run_parents]], run_lengths)
        ends = np.repeat(self._pointers[run_parents + 1], run_lengths)
        positions, is_equal = self._words.successor(bases + words + 1)
        nodes[valid_runs] = np.where(is_equal & (positions <= ends), positions - 1, -1)
        return np.repeat(nodes, np.diff(run_offsets))

    def log_weights(self, nodes: np.ndarray) -> np.ndarray:
        """Return the log10 weight of each node, or 0 for a missing node (-1)."""
        log_values = np.zeros(len(nodes))
        log_values[nodes >= 0] = CODEBOOK[self._weights[nodes[nodes >= 0]]]
        return log_values
