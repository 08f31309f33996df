"""Dictionary-encoded word sequences, so that expensive operations run once per distinct word."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ridemill.llm.arrays import flatten_lists

TOKEN_CACHE_MAX_BYTES = 40 << 20

WordEncoder = Callable[[pa.Array], pa.ListArray]


@dataclass(frozen=True)
class EncodedSequences:
    """Dictionary-encoded texts: text ``i`` is ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, items: pa.Array, bounds: np.ndarray) -> EncodedSequences:
        """Dictionary-encode a ragged array."""
        encoded = items.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    @property
    def lengths(self) -> np.ndarray:
        """The number of items in each text."""
        return np.diff(self.bounds)


def split_words(texts: pa.Array) -> EncodedSequences:
    """Split texts on ASCII whitespace, dropping empty strings."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().cast(pa.string())
    empty_indices = np.flatnonzero(pc.binary_length(words).to_numpy() == 0)
    bounds = word_lists.offsets.to_numpy()
    encoded = EncodedSequences.of(words, bounds)
    codes = np.delete(encoded.codes, empty_indices)
    return EncodedSequences(
        encoded.distinct, codes, bounds - np.searchsorted(empty_indices, bounds)
    )


def lookup_indices(table: pa.Array, distinct: pa.Array) -> np.ndarray:
    """Return each distinct value's index in a larger table, or -1. Hashes the smaller side."""
    matches = pc.index_in(table, distinct).fill_null(-1).to_numpy()
    matched_indices = np.flatnonzero(matches >= 0)
    positions = np.full(len(distinct), -1)
    positions[matches[matched_indices]] = matched_indices
    return positions


class WordTokenCache:
    """A least-frequently-used (LFU) cache of token IDs per word, with a size limit in bytes.

    Caching only affects performance: a word is re-encoded on a cache miss.
    """

    def __init__(
        self, encode_words: WordEncoder, capacity_bytes: int = TOKEN_CACHE_MAX_BYTES
    ) -> None:
        self._encode_words = encode_words
        self._capacity_bytes = capacity_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.empty(0, np.int32)

    @property
    def size_bytes(self) -> int:
        """The memory used by the cached words and their token IDs."""
        return self._words.nbytes + self._ids.nbytes

    def encode(self, words: EncodedSequences) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs of all words in order, and each text's offsets."""
        cache_indices = lookup_indices(self._words, words.distinct)
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            self._remember(words.distinct.take(misses))
        self._uses[cache_indices] += 1
        ids, word_bounds = flatten_lists(
            self._ids.take(cache_indices).take(words.codes)
        )
        if self.size_bytes > self._capacity_bytes:
            self._forget_rarest()
        return ids, word_bounds[words.bounds]

    def _remember(self, words: pa.Array) -> None:
        self._ids = pa.concat_arrays([self._ids, self._encode_words(words)])
        self._words = pa.concat_arrays([self._words, words])
        self._uses = np.pad(self._uses, (0, len(words)))

    def _forget_rarest(self) -> None:
        id_counts = self._ids.value_lengths().to_numpy()
        entry_bytes = pc.binary_length(self._words).to_numpy() + 4 * id_counts + 8
        by_frequency = np.argsort(-self._uses, kind="stable")
        retained_indices = by_frequency[
            np.cumsum(entry_bytes[by_frequency]) <= 0.75 * self._capacity_bytes
        ]
        self._words, self._ids = self._words.take(retained_indices), self._ids.take(
            retained_indices
        )
        self._uses = self._uses[retained_indices]


@lru_cache(maxsize=1)
def worker_memo(
    make_encoder: Callable[..., WordEncoder], *vocabularies: object
) -> WordTokenCache:
    """Return the Python worker's single token cache, which is reused across tasks."""
    return WordTokenCache(make_encoder(*vocabularies))
