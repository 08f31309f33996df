"""Encoding with the ``tokenizers`` library, which is asked once for each distinct part of a text.

The library takes microseconds for a word, and a lookup a small fraction of that. The more a
tokenizer ignores, the fewer distinct parts there are.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ridemill.llm.arrays import (
    flatten_lists,
    list_array,
    to_python_strings,
    get_string_buffers,
    string_array,
)
from ridemill.llm.vocabularies import Vocabulary
from ridemill.llm.words import (
    EncodedSequences,
    WordEncoder,
    WordTokenCache,
    split_words,
    worker_memo,
)

_TEXTS_PER_CALL = 64
_WORDS_PER_LINE = 64
# Left out are the marks that begin a contraction or a special token.
_TRAILING_PUNCTUATION = re.sub("['<[]", "", string.punctuation)
# Latin and Cyrillic letters, but for İ, whose lower case ends in a combining mark.
_LETTERS = "[A-Za-zÀ-ÖØ-öø-įı-ſА-я]+"
_PLAIN_WORD = f"^{_LETTERS}[{re.escape(_TRAILING_PUNCTUATION)}]*$"
_PROBE_TEXT = " In to\tTHE\n\nmid day,\r\n 1\x0b2\x0c's ! ! " + " ".join(
    f"Café{mark} мир{mark}{mark}" for mark in _TRAILING_PUNCTUATION
)

Encoded = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class CachingEncoder:
    """A tokenizer, and the way of cutting texts that leaves its ids unchanged."""

    vocabulary: Vocabulary
    strategy: Callable[[pa.Array, WordTokenCache], Encoded]

    @classmethod
    def of(cls, vocabulary: Vocabulary) -> CachingEncoder:
        """Choose the finest cut under which a text of all the cases that matter keeps its ids."""
        probe = pa.array([_PROBE_TEXT])
        memo = WordTokenCache(_build_word_encoder(vocabulary))
        expected, _ = _encode_by_text(probe, memo)
        for strategy in (_encode_by_normalized_word, _encode_by_word):
            if np.array_equal(strategy(probe, memo)[0], expected):
                return cls(vocabulary, strategy)
        return cls(vocabulary, _encode_by_text)

    def encode(self, texts: pa.Array) -> Encoded:
        """The ids of each text, without special tokens added, as a ragged array."""
        return self.strategy(
            texts.cast(pa.string()), worker_memo(_build_word_encoder, self.vocabulary)
        )


def _encode_by_text(texts: pa.Array, memo: WordTokenCache) -> Encoded:
    return memo.encode(EncodedSequences.of(texts, np.arange(len(texts) + 1)))


def _encode_by_word(texts: pa.Array, memo: WordTokenCache) -> Encoded:
    """For tokenizers to which white space only parts words."""
    return memo.encode(split_words(texts))


def _encode_by_normalized_word(texts: pa.Array, memo: WordTokenCache) -> Encoded:
    """For those that also ignore case and part a word from its closing marks."""
    words = split_words(texts)
    written = words.distinct
    is_plain = pc.match_substring_regex(written, _PLAIN_WORD)
    data, bounds = get_string_buffers(
        pc.if_else(is_plain, pc.ascii_lower(written), written)
    )
    stems = pc.if_else(
        is_plain, pc.ascii_rtrim(written, _TRAILING_PUNCTUATION), written
    )
    spaced = np.insert(data, bounds[:-1] + pc.binary_length(stems).to_numpy(), ord(" "))
    parted = string_array(spaced, bounds + np.arange(len(bounds)))
    ids, word_bounds = flatten_lists(
        list_array(*_encode_by_word(parted, memo)).take(words.codes)
    )
    return ids, word_bounds[words.bounds]


def _build_word_encoder(vocabulary: Vocabulary) -> WordEncoder:
    # A task has one core; the library's own threads would only take time from other tasks.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(vocabulary.content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    one_by_one = partial(_encode_each, tokenizer)
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    if not suffix:
        return one_by_one
    last_ids = [
        number
        for token, number in tokenizer.get_vocab().items()
        if token.endswith(suffix)
    ]
    in_lines = partial(_encode_packed_words, tokenizer, np.array(last_ids))
    probe = pa.array(_PROBE_TEXT.split())
    return in_lines if in_lines(probe).equals(one_by_one(probe)) else one_by_one


def _encode_each(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    ids, bounds = array("i"), [0]
    for some in batched(to_python_strings(texts), _TEXTS_PER_CALL):
        for encoding in tokenizer.encode_batch_fast(some, add_special_tokens=False):
            ids.fromlist(encoding.ids)
            bounds.append(len(ids))
    return list_array(np.frombuffer(ids, np.int32), np.array(bounds))


def _encode_packed_words(
    tokenizer: Tokenizer, last_ids: np.ndarray, words: pa.Array
) -> pa.ListArray:
    """Encode words of letters alone many to a text, and part their ids after the ``last_ids``.

    Nearly half of the library's time for a single word goes into setting up its text.
    """
    is_bare = pc.match_substring_regex(words, f"^{_LETTERS}$").to_numpy(
        zero_copy_only=False
    )
    bare = np.flatnonzero(is_bare)
    others = np.flatnonzero(~is_bare)
    line_bounds = np.append(np.arange(0, len(bare), _WORDS_PER_LINE), len(bare))
    lines = pc.binary_join(list_array(words.take(bare), line_bounds), " ")
    ids, _ = flatten_lists(_encode_each(tokenizer, lines))
    ends = np.flatnonzero(np.isin(ids, last_ids)) + 1
    if len(ends) != len(bare):
        return _encode_each(tokenizer, words)
    encoded = [
        list_array(ids, np.append(0, ends)),
        _encode_each(tokenizer, words.take(others)),
    ]
    return pa.concat_arrays(encoded).take(
        np.argsort(np.append(bare, others), kind="stable")
    )
