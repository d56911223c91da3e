"""Encode text with a pretrained tokenizer, caching each distinct word's token ids per worker."""

import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import batched, chain
from typing import Self

import numpy as np
import pandas as pd
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillbook.llm.arrays import sizes_to_offsets, concat_ranges
from tillbook.llm.tasks import get_stage_cache
from tillbook.llm.words import Words

# A worker clears its word cache once it exceeds this size.
REMEMBERED_BYTES = 64 << 20
TEXTS_PER_CALL = 64


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer backed by a SentencePiece ``.model`` or Hugging Face tokenizers ``.json`` file.

    The file must exist at ``path`` on every executor. With ``by_word``, texts are split on ASCII
    whitespace and each word is encoded separately, which is many times faster. The result matches
    whole-text encoding only if the tokenizer itself discards whitespace.
    """

    path: str
    by_word: bool = False

    @classmethod
    def named(
        cls, name: str, directory: str | None = None, by_word: bool = False
    ) -> Self:
        """Create a vocabulary from file ``name`` in ``directory`` (default: ``$TOKENIZER_DIR``)."""
        return cls(
            os.path.join(directory or os.environ["TOKENIZER_DIR"], name), by_word
        )

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, without special tokens, and the per-text offsets."""
        return (
            self.encode_words(Words(texts))
            if self.by_word
            else _encode(self.path, texts)
        )

    def encode_words(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Encode pre-split texts word by word, returning the same format as ``encode``."""
        ids, word_offsets = (
            get_stage_cache().setdefault(self, _WordCache(self.path)).encode(words)
        )
        return ids, word_offsets[words.bounds]

    def is_byte_fallback(self, ids: np.ndarray) -> np.ndarray:
        """Return a mask of the ids that encode raw bytes of out-of-vocabulary characters."""
        return np.isin(ids, _load(self.path).byte_ids, kind="table")


@dataclass(frozen=True)
class _Model:
    encode: Callable[[list[str]], list[list[int]]]
    byte_ids: np.ndarray


class _WordCache:
    """A cache of token ids per word, indexed by sorted word hashes."""

    def __init__(self, path: str):
        self._path = path
        self._forget()

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        if self._ids.nbytes + 2 * self._hashes.nbytes > REMEMBERED_BYTES:
            self._forget()
        codes, unique_hashes = pd.factorize(words.hashes, sort=True)
        word_indices = np.empty(len(unique_hashes), np.int64)
        word_indices[codes] = np.arange(len(words))
        positions = np.searchsorted(self._hashes, unique_hashes)
        is_new = positions == np.searchsorted(self._hashes, unique_hashes, side="right")
        self._learn(words, word_indices[is_new], positions[is_new])

        positions += sizes_to_offsets(is_new)[:-1]
        sizes = self._sizes[positions][codes]
        ids = self._ids[concat_ranges(self._begins[positions][codes], sizes)]
        return ids.astype(np.int32), sizes_to_offsets(sizes)

    def _learn(self, words: Words, new: np.ndarray, positions: np.ndarray) -> None:
        spans = zip(words.begins[new].tolist(), words.ends[new].tolist())
        ids, offsets = _encode(
            self._path, [words.data[start:end] for start, end in spans]
        )
        self._hashes = np.insert(self._hashes, positions, words.hashes[new])
        self._begins = np.insert(self._begins, positions, len(self._ids) + offsets[:-1])
        self._sizes = np.insert(self._sizes, positions, np.diff(offsets))
        self._ids = np.concatenate(
            [self._ids, ids.astype(np.min_scalar_type(ids.max(initial=0)))]
        )

    def _forget(self) -> None:
        self._hashes = np.empty(0, np.int64)
        self._begins = self._sizes = np.empty(0, np.int32)
        self._ids = np.empty(0, np.uint16)


def _encode(path: str, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    ids, sizes = [np.empty(0, np.int32)], []
    for batch in batched(texts, TEXTS_PER_CALL):
        encoded = _load(path).encode([text.decode(errors="replace") for text in batch])
        ids.append(np.fromiter(chain.from_iterable(encoded), np.int32))
        sizes += map(len, encoded)
    return np.concatenate(ids), sizes_to_offsets(sizes)


@cache
def _load(path: str) -> _Model:
    if path.endswith(".model"):
        processor = SentencePieceProcessor(model_file=path)
        byte_ids = [
            token_id
            for token_id in range(len(processor))
            if processor.is_byte(token_id)
        ]
        return _Model(
            lambda texts: processor.encode(texts, num_threads=1),
            np.array(byte_ids, int),
        )

    # Disable tokenizer parallelism by default, since Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            enc.ids
            for enc in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    byte_ids = {tokenizer.token_to_id(f"<0x{byte:02X}>") for byte in range(256)} - {
        None
    }
    return _Model(encode, np.array(sorted(byte_ids), int))
