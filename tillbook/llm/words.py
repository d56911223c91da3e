"""Vectorized word splitting and hashing for UTF-8 text batches, with no per-word Python objects."""

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa

from tillbook.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    mix64,
    concat_ranges,
    row_sums,
    sizes_to_row_indices,
)

WHITESPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64).view(
    np.int64
)


class Words:
    """A batch of texts split on ``separators``, with words indexed across the whole batch.

    Text ``i`` has ``sizes[i]`` words, starting at word index ``bounds[i]``. Word ``j`` is
    ``data[begins[j]:ends[j]]``. With ``lower``, ASCII letters are lowercased.
    """

    def __init__(
        self,
        texts: Sequence[bytes],
        separators: bytes = WHITESPACE,
        lower: bool = False,
    ):
        # Pad the buffer so that an 8-byte read at any word stays in bounds.
        joined = b" ".join([b"", *texts, b" " * 8])
        self.data = joined.lower() if lower else joined
        is_word_byte = bytes(code not in separators for code in range(256))
        self._inside = np.frombuffer(self.data.translate(is_word_byte), bool)
        boundaries = np.flatnonzero(self._inside[1:] != self._inside[:-1]) + 1
        self.begins = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(
            self.begins, sizes_to_offsets([len(text) + 1 for text in texts])
        )
        self.sizes = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.begins)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        word_bytes = np.frombuffer(self.data, np.uint8)[self._inside]
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(self.ends - self.begins)),
            pa.py_buffer(word_bytes),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each full word, deterministic across tasks."""
        lengths = self.ends - self.begins
        sums = self._eight_bytes(self.begins, lengths) + lengths * GOLDEN_GAMMA
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        offsets = 8 * concat_ranges(np.ones_like(long_words), extra_chunks)
        word_indices = np.repeat(long_words, extra_chunks)
        chunks = self._eight_bytes(
            self.begins[word_indices] + offsets, lengths[word_indices] - offsets
        )
        sums[long_words] += row_sums(
            mix64(chunks + offsets * GOLDEN_GAMMA), sizes_to_offsets(extra_chunks)
        )
        return mix64(sums)

    def windows(
        self, width: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start word index of each ``width``-word n-gram within a text.

        With ``keep_short``, a non-empty text with fewer than ``width`` words yields one window.
        """
        counts = np.maximum(self.sizes - width + 1, (self.sizes > 0) & keep_short)
        return sizes_to_row_indices(counts), concat_ranges(self.bounds[:-1], counts)

    def window_hashes(
        self, text_indices: np.ndarray, starts: np.ndarray, width: int
    ) -> np.ndarray:
        """Return a 64-bit hash of the words in each given window."""
        # Zero-pad each text so that short windows do not run into the next one.
        padded = np.zeros(len(self) + width * (len(self.sizes) + 1), np.int64)
        padded[np.arange(len(self)) + width * sizes_to_row_indices(self.sizes)] = (
            self.hashes
        )
        sums = np.zeros(len(padded) - width, np.int64)
        for position, weight in enumerate(position_weights(width)):
            sums += padded[position : position - width] * weight
        return mix64(sums[starts + width * text_indices])

    def _eight_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        strided_view = np.ndarray(len(self.data) - 7, "<i8", self.data, strides=1)
        return strided_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def position_weights(width: int) -> np.ndarray:
    """Return pseudorandom odd multipliers that make a window's sum of hashes order-sensitive."""
    return mix64(np.arange(1, width + 1) * GOLDEN_GAMMA) | 1
