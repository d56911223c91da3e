"""Recompression of word sequences (Jez, "Recompression: a simple and powerful technique", 2016).

Each round replaces every run of a repeated symbol with a new symbol, then labels each symbol left
or right and replaces every adjacent left-right pair with a new symbol. A symbol's id and side are
hashes of its content, so they are consistent across tasks without a shared dictionary.

Only the boundary symbols of a window can merge with symbols outside it. Popping these in each round
encodes the window as a few symbols that depend only on its words, regardless of its position.
"""

from itertools import count, pairwise

import numpy as np

from tillbook.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    sizes_to_row_indices,
    find_run_offsets,
)
from tillbook.llm.words import position_weights

# Windows are parsed in chunks of this many words so that all levels fit in the CPU cache.
STRETCH_WORDS = 1 << 15


class ParsedWindows:
    """Recompressed windows of ``width`` words at the ascending ``window_starts`` in ``words``.

    Identical windows have the same ``anchor``, their longest symbol, which starts at word offset
    ``anchor_at``. They also have the same ``signature``, a hash of all their symbols.
    """

    def __init__(self, words: np.ndarray, window_starts: np.ndarray, width: int):
        self.signature, self.anchor, self.anchor_at, self.anchor_words = np.zeros(
            (4, len(window_starts)), np.int64
        )
        self._firsts = window_starts
        self._weights = position_weights(width)
        for begin, end in pairwise(find_run_offsets(window_starts // STRETCH_WORDS)):
            self._parse(words, np.arange(begin, end), width)

    def _parse(self, words: np.ndarray, windows: np.ndarray, width: int) -> None:
        starts = self._firsts[windows]
        begin, end = starts[0], starts[-1] + width
        # Current level: the hash and starting word offset of each symbol.
        self._names, self._bounds = words[begin:end], np.arange(begin, end + 1)
        # Windows still being parsed, and the remaining symbol range of each.
        self._open, self._low, self._high = (
            windows,
            starts - begin,
            starts - begin + width,
        )
        for level in count(1):
            if not len(self._open):
                break
            self._compress_runs()
            self._compress_pairs(level)

    def _compress_runs(self) -> None:
        names = self._names
        low = self._low
        high = self._high
        runs = find_run_offsets(names)
        parents = sizes_to_row_indices(np.diff(runs))
        first_run = parents[low]
        last_run = parents[high - 1]
        first_end = np.minimum(runs[first_run + 1], high)
        last_begin = runs[last_run]
        self._peel(self._open, _hash_runs(names[low], first_end - low), low, first_end)
        multi_run = np.flatnonzero(first_run < last_run)
        begin = last_begin[multi_run]
        end = high[multi_run]
        self._peel(
            self._open[multi_run], _hash_runs(names[begin], end - begin), begin, end
        )
        self._rise(
            _hash_runs(names[runs[:-1]], np.diff(runs)), runs, first_run + 1, last_run
        )

    def _compress_pairs(self, level: int) -> None:
        names = self._names
        low = self._low
        high = self._high
        is_left = mix64(names + level) < 0
        may_merge_before = ~is_left[low]
        may_merge_after = is_left[high - 1]
        for may_merge, boundary in (
            (may_merge_before, low),
            (may_merge_after, high - 1),
        ):
            mergeable = np.flatnonzero(may_merge)
            positions = boundary[mergeable]
            self._peel(
                self._open[mergeable], names[positions], positions, positions + 1
            )

        is_symbol_start = np.ones(len(names) + 1, bool)
        is_symbol_start[1:-1] = ~is_left[:-1] | is_left[1:]
        right_indices = np.flatnonzero(~is_symbol_start)
        paired = names.copy()
        paired[right_indices - 1] = mix64(
            mix64(names[right_indices - 1]) + names[right_indices]
        )
        offsets = np.flatnonzero(is_symbol_start)
        parents = np.cumsum(is_symbol_start) - 1
        inner_range = parents[low + may_merge_before], parents[high - may_merge_after]
        self._rise(paired[offsets[:-1]], offsets, *inner_range)

    def _peel(
        self, windows: np.ndarray, names: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> None:
        """Update signatures and anchors with the popped symbols ``names`` at ``[low, high)``."""
        begins = self._bounds[low]
        lengths = self._bounds[high] - begins
        self.signature[windows] += names * self._weights[begins - self._firsts[windows]]
        longest = np.flatnonzero(lengths >= self.anchor_words[windows])
        updated_windows = windows[longest]
        self.anchor[updated_windows] = names[longest]
        self.anchor_at[updated_windows] = begins[longest]
        self.anchor_words[updated_windows] = lengths[longest]

    def _rise(
        self, names: np.ndarray, offsets: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> None:
        """Advance to the next level, whose symbols start at ``offsets`` in the current level."""
        self._names, self._bounds = names, self._bounds[offsets]
        active = np.flatnonzero(low < high)
        self._open, self._low, self._high = (
            self._open[active],
            low[active],
            high[active],
        )


def _hash_runs(names: np.ndarray, run_lengths: np.ndarray) -> np.ndarray:
    hashes = names.copy()
    repeated = np.flatnonzero(run_lengths > 1)
    hashes[repeated] = mix64(names[repeated] + run_lengths[repeated] * GOLDEN_GAMMA)
    return hashes
