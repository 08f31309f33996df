"""Tokenisation with offsets, and hashed features for token tagging."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ridemill.llm.arrays import lengths_to_offsets, get_string_buffers, string_array
from ridemill.llm.words import EncodedSequences

# Byte lengths of the prefix features, which follow the whole-token feature.
PREFIX_BYTES = (12, 11, 10, 9, 8, 7, 6, 5, 4, 3)

_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Tokens:
    """Lowercased alphanumeric tokens from a batch of texts, with their byte offsets."""

    words: EncodedSequences
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    continuation_bytes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        """Tokenise whole texts."""
        data, bounds = get_string_buffers(texts)
        in_token = _is_token_byte(data)
        is_start = in_token.copy()
        is_end = in_token.copy()
        same_token = in_token[1:] & in_token[:-1]
        same_token[bounds[(bounds > 0) & (bounds < len(data))] - 1] = False
        is_start[1:] &= ~same_token
        is_end[:-1] &= ~same_token
        starts = np.flatnonzero(is_start)
        ends = np.flatnonzero(is_end) + 1
        raw_tokens = string_array(
            data[in_token], lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        lowercased = pc.utf8_lower(raw_tokens.dictionary).dictionary_encode()
        codes = lowercased.indices.take(raw_tokens.indices).to_numpy()
        words = EncodedSequences(
            lowercased.dictionary, codes, np.searchsorted(starts, bounds)
        )
        return cls(words, starts, ends, bounds[:-1], np.flatnonzero(data >> 6 == 0b10))

    @property
    def is_first(self) -> np.ndarray:
        """Whether each token is the first of its text."""
        is_first = np.zeros(len(self.starts) + 1, bool)
        is_first[self.words.bounds] = True
        return is_first[:-1]

    def offsets(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the given tokens' start and end offsets, in code points within their own texts."""
        text_starts = self.text_starts[
            np.searchsorted(self.words.bounds, indices, "right") - 1
        ]
        byte_offsets = np.stack((text_starts, self.starts[indices], self.ends[indices]))
        text_starts, starts, ends = byte_offsets - np.searchsorted(
            self.continuation_bytes, byte_offsets
        )
        return starts - text_starts, ends - text_starts


def word_features(words: pa.Array) -> Iterator[np.ndarray]:
    """Yield one array of 64-bit hashes per feature, most specific first; zero if a word lacks it.

    Each feature is a polynomial hash of a word prefix, so one cumulative sum computes them all.
    """
    data, bounds = get_string_buffers(words)
    starts, lengths = bounds[:-1], np.diff(bounds)
    powers = np.cumprod(np.full(lengths.max(initial=0), _BASE, np.uint64))
    terms = powers[np.arange(len(data)) - np.repeat(starts, lengths)] * data
    prefix_sums = np.cumsum(np.pad(terms, (1, 0)))
    start_sums = prefix_sums[starts]
    yield ~(prefix_sums[bounds[1:]] - start_sums)
    for size in PREFIX_BYTES:
        yield prefix_sums[starts + size * (lengths >= size)] - start_sums


def _is_token_byte(data: np.ndarray) -> np.ndarray:
    """Flag ASCII alphanumeric bytes and all non-ASCII bytes outside U+0080-00BF and U+2000-2FFF.

    The excluded ranges contain the common spaces, quotes, dashes and symbols.
    """
    in_token = ((data | 32) - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
    for lead_byte, size in ((0xC2, 2), (0xE2, 3)):
        in_token[np.flatnonzero(data == lead_byte)[:, None] + np.arange(size)] = False
    return in_token
