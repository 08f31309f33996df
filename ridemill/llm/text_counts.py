"""Basic text statistics: counts of words, symbols, duplicate lines and repeated phrases."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from ridemill.llm.arrays import get_string_buffers, row_indices, row_sums
from ridemill.llm.words import EncodedSequences

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def text_counts(texts: pa.Array, words: EncodedSequences) -> dict[str, np.ndarray]:
    """Compute the ``COUNT_COLUMNS`` statistics for each text.

    ``word_chars`` counts code points in words. ``n_dup_lines`` counts non-blank lines that
    duplicate an earlier line. ``n_repeat_words`` counts words in any three-word window that occurs
    more than once in the text, including its first occurrence.
    """
    data, bounds = get_string_buffers(texts)
    word_lengths = pc.utf8_length(words.distinct).to_numpy()
    return {
        "n_words": words.lengths,
        "word_chars": row_sums(word_lengths.take(words.codes), words.bounds),
        "n_symbols": np.diff(np.searchsorted(np.flatnonzero(_IS_SYMBOL[data]), bounds)),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_words_in_repeated_windows(words),
    }


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    line_lists = pc.split_pattern(texts, "\n")
    lines = EncodedSequences.of(line_lists.flatten(), line_lists.offsets.to_numpy())
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines.distinct)).to_numpy() > 0
    line_keys = pd.Index(row_indices(lines.bounds) * len(lines.distinct) + lines.codes)
    return row_sums(line_keys.duplicated() & has_word[lines.codes], lines.bounds)


def _count_words_in_repeated_windows(words: EncodedSequences) -> np.ndarray:
    rows = row_indices(words.bounds)
    codes = words.codes
    vocab_size = len(words.distinct)
    bigrams, _ = pd.factorize(
        (rows[:-2] * vocab_size + codes[:-2]) * vocab_size + codes[1:-1]
    )
    starts = np.flatnonzero(
        (np.bincount(bigrams)[bigrams] > 1) & (rows[:-2] == rows[2:])
    )
    starts = starts[
        pd.Index(bigrams[starts] * vocab_size + codes[starts + 2]).duplicated(
            keep=False
        )
    ]
    is_repeated = np.zeros(len(codes), bool)
    is_repeated[starts[:, None] + np.arange(3)] = True
    return row_sums(is_repeated, words.bounds)
