"""One shard of a trigram model: interpolated Kneser-Ney estimates in an Elias-Fano trie.

The top level is keyed by the middle word of a trigram, which is the last word of its context::

    middles (back-off weight) -> bigrams (probability)
                              -> contexts, by first word (back-off weight) -> trigrams (probability)

This lets a single shard score a token at every n-gram order. Trigrams are stored as the columns of
a matrix whose rows are the first, middle and last word ids.
"""

import numpy as np
import pyarrow as pa

from tillbook.llm.arrays import row_sums, sizes_to_row_indices, find_run_offsets
from tillbook.llm.elias_fano import TrieLevel, encode_level
from tillbook.llm.files import create_file, open_file
from tillbook.llm.lexicon import ANY_ID, START_ID, Lexicon


def extract_trigrams(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the trigram ending at each token, left-padding each text with ``START_ID``."""
    rows = [ids]
    for _ in range(2):
        rows.insert(0, np.roll(rows[0], 1))
        rows[0][offsets[:-1]] = START_ID
    return np.stack(rows)


def extract_bigrams(trigrams: np.ndarray) -> np.ndarray:
    """Return the last two words of each trigram, encoded as a trigram starting with ``ANY_ID``."""
    return np.stack([np.full_like(trigrams[0], ANY_ID), *trigrams[1:]])


def deduplicate_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams sorted by middle, first and last id, and the inverse indices."""
    first, middle, last = ngrams
    order = indices = np.arange(len(first))
    index_bits = _max_bit_length(indices)
    keys = _pack_sort_keys((last, first, middle), 63 - index_bits)
    # Sorting keys with the index packed into the low bits is stable and much faster than argsort.
    for key in keys:
        order = order[
            np.sort(key[order] << index_bits | indices) & (1 << index_bits) - 1
        ]
    offsets = find_run_offsets(*[key[order] for key in keys])
    inverse = np.empty_like(order)
    inverse[order] = sizes_to_row_indices(np.diff(offsets))
    return ngrams.take(order[offsets[:-1]], axis=1), inverse


def write_trie(
    path: str, ngrams: np.ndarray, counts: np.ndarray, lexicon: Lexicon, discount: float
) -> dict[str, int]:
    """Build and write the trie for distinct, sorted ``ngrams`` and return its size statistics.

    Bigrams use continuation counts (the number of distinct preceding words). If a middle word's
    contexts span several shards, its bigrams are passed in ``ngrams`` with precomputed counts;
    otherwise the counts are computed here.
    """
    is_bigram = ngrams[0] == ANY_ID
    (_, middles, successors), bigram_indices = deduplicate_ngrams(
        extract_bigrams(ngrams)
    )
    continuation_counts = np.bincount(bigram_indices)
    continuation_counts[bigram_indices[is_bigram]] = counts[is_bigram]
    middle_offsets = find_run_offsets(middles)
    bigram_probs, middle_backoffs = _interpolate(
        continuation_counts, middle_offsets, lexicon.probabilities(successors), discount
    )

    first_ids, context_middles, last_ids = ngrams.compress(~is_bigram, axis=1)
    context_offsets = find_run_offsets(context_middles, first_ids)
    trigram_probs, context_backoffs = _interpolate(
        counts[~is_bigram],
        context_offsets,
        bigram_probs[bigram_indices[~is_bigram]],
        discount,
    )
    middles = middles[middle_offsets[:-1]]
    context_starts = context_offsets[:-1]
    contexts_by_middle = np.append(
        np.searchsorted(context_middles[context_starts], middles), len(context_starts)
    )

    levels = pa.Table.from_pylist(
        [
            encode_level(np.array([0, len(middles)]), middles, middle_backoffs),
            encode_level(middle_offsets, successors, bigram_probs),
            encode_level(
                contexts_by_middle, first_ids[context_starts], context_backoffs
            ),
            encode_level(context_offsets, last_ids, trigram_probs),
        ]
    )
    with create_file(path) as file, pa.ipc.new_file(file, levels.schema) as writer:
        writer.write_table(levels)
    return {
        "bigrams": len(successors),
        "trigrams": len(last_ids),
        "bytes": levels.nbytes,
    }


def compute_log_probabilities(
    path: str, trigrams: np.ndarray, lexicon: Lexicon
) -> np.ndarray:
    """Return the log10 probability of each trigram's last word given the two preceding words."""
    with open_file(path) as file:
        levels = pa.ipc.open_file(file).read_all()
        middles, bigrams, contexts, leaves = [
            TrieLevel(
                *[memoryview(column[row].as_buffer()) for column in levels.columns]
            )
            for row in range(len(levels))
        ]
        first, middle, last = trigrams
        middle_nodes = middles.children(np.zeros_like(middle), middle)
        context_nodes = contexts.children(middle_nodes, first)
        leaf_nodes = leaves.children(context_nodes, last)
        log_probs = leaves.log_weights(leaf_nodes)

        unseen = np.flatnonzero(leaf_nodes < 0)
        middle_nodes, last = middle_nodes[unseen], last[unseen]
        bigram_nodes = bigrams.children(middle_nodes, last)
        unigram_fallback = middles.log_weights(middle_nodes) + np.log10(
            lexicon.probabilities(last)
        )
        lower_order = np.where(
            bigram_nodes >= 0, bigrams.log_weights(bigram_nodes), unigram_fallback
        )
        log_probs[unseen] = contexts.log_weights(context_nodes[unseen]) + lower_order
        return log_probs


def _interpolate(
    counts: np.ndarray, offsets: np.ndarray, lower_order: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's interpolated probability and each context's back-off weight."""
    totals = row_sums(counts, offsets)
    contexts = sizes_to_row_indices(np.diff(offsets))
    backoffs = discount * np.diff(offsets) / totals
    return (counts - discount) / totals[contexts] + backoffs[
        contexts
    ] * lower_order, backoffs


def _pack_sort_keys(fields: tuple[np.ndarray, ...], key_bits: int) -> list[np.ndarray]:
    """Bit-pack fields into ``key_bits``-bit keys. Both are ordered least significant first."""
    keys = [np.zeros(len(fields[0]), np.int64)]
    used_bits = 0
    for field in fields:
        values = field.astype(np.int64, copy=False)
        remaining_bits = _max_bit_length(field)
        while remaining_bits > (free_bits := key_bits - used_bits):
            keys[-1] |= (values & (1 << free_bits) - 1) << used_bits
            keys.append(np.zeros_like(values))
            values = values >> free_bits
            remaining_bits = remaining_bits - free_bits
            used_bits = 0
        keys[-1] |= values << used_bits
        used_bits += remaining_bits
    return keys


def _max_bit_length(values: np.ndarray) -> int:
    return int(values.max(initial=0)).bit_length()
