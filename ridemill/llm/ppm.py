"""A pretrained byte model: prediction by partial matching (Cleary and Witten, 1984; Moffat, 1990).

A byte is predicted from the longest context in which it was observed. Each longer context
contributes an escape probability, whose count is the number of distinct bytes it predicts
(method C), and those bytes are excluded from the shorter contexts.

The context trie is stored as a Spark table. An n-gram is packed into an integer whose lowest byte
is the predicted byte and whose higher bytes are the preceding context, so a bit mask gives a node's
parent. The last two branching levels are partitioned by subtree, and the levels above them (the
crown) are sent to every task. Neither a subtree nor the crown can exceed 256 ** 3 n-grams,
regardless of corpus size.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemill.llm.arrays import get_string_buffers
from ridemill.llm.batches import prepare_workers
from ridemill.llm.count_models import Splitter, count_keys
from ridemill.llm.words import EncodedSequences

# Neither byte occurs in UTF-8. START pads the context at the start of a text and is never predicted.
START, END = 0xFE, 0xFF
ALPHABET_SIZE = 255
ORDER = 4
MAX_ORDER = 5

_GRAMS_PER_GROUP = 2_000


@dataclass(frozen=True)
class PpmModel:
    """A PPM model stored as a ``count`` per n-gram ``key`` (``order`` context bytes plus the next).

    A text is encoded as its UTF-8 bytes, with ASCII letters lowercased, plus an end symbol. The
    probabilities of all texts sum to at most one, and a text's code length in bits is
    ``-log10 / log10(2)``. ``counts`` holds all trained state: save it to rebuild the model later.
    """

    counts: DataFrame
    order: int = ORDER

    @classmethod
    def train(cls, documents: DataFrame, order: int = ORDER) -> PpmModel:
        """Train by counting the n-grams in every row. Empty input gives a uniform distribution."""
        if not 1 <= order <= MAX_ORDER:
            raise ValueError(f"the order must be from 1 to {MAX_ORDER}")
        return cls(count_keys(documents, partial(_grams, order=order), "bigint"), order)

    @property
    def split(self) -> Splitter:
        """A function that splits texts into one n-gram per byte, plus one for the end symbol."""
        return partial(_grams, order=self.order)

    def weigh(self, keys: DataFrame) -> DataFrame:
        """Return each distinct n-gram's ``count`` and the ``log10`` probability of its last byte."""
        order = self.order
        depth = self._subtree_depth
        top_levels = self._crown

        def score_subtrees(table: pa.Table) -> pa.Table:
            grams = table["key"].to_numpy()
            counts = table["count"].to_numpy()
            is_training = counts > 0
            query_grams = grams[counts == 0]
            levels = list(top_levels)
            for length in range(depth, order + 1):
                levels.append(
                    _TrieLevel(
                        length, grams[is_training], counts[is_training], levels[-1]
                    )
                )
            log10 = _log10_probabilities(query_grams, levels)
            return pa.table(
                {
                    "key": query_grams,
                    "count": levels[-1].count(query_grams),
                    "log10": log10,
                }
            )

        prepare_workers(keys.sparkSession)
        subtree = F.shiftright("key", 8).bitwiseAND(_low_bytes_mask(depth))
        return (
            self.counts.select("key", "count")
            .union(keys.select("key", F.lit(0)))
            .withColumn("subtrees", F.pmod(F.xxhash64(subtree), F.lit(self._groups)))
            .groupBy("subtrees")
            .applyInArrow(score_subtrees, "key bigint, count bigint, log10 double")
        )

    @property
    def _subtree_depth(self) -> int:
        return max(1, self.order - 2)

    @cached_property
    def _groups(self) -> int:
        return 1 + self.counts.count() // _GRAMS_PER_GROUP

    @cached_property
    def _crown(self) -> list[_TrieLevel]:
        short_gram = F.col("key").bitwiseAND(_low_bytes_mask(self._subtree_depth))
        table = self.counts.groupBy(short_gram).sum("count").toArrow()
        grams, counts = (column.to_numpy() for column in table.columns)
        levels = [_TrieLevel(0, grams, counts, None)]
        for length in range(1, self._subtree_depth):
            levels.append(_TrieLevel(length, grams, counts, levels[-1]))
        return levels


class _TrieLevel:
    """The trie nodes for one context length, stored as sorted arrays."""

    def __init__(
        self,
        length: int,
        grams: np.ndarray,
        counts: np.ndarray,
        parent: _TrieLevel | None,
    ) -> None:
        self._mask = _low_bytes_mask(length + 1)
        self._grams, self._counts = _sum_by_key(grams & self._mask, counts)
        parent_counts = (
            parent.count(self._grams) if parent else np.ones_like(self._counts)
        )
        stats = np.column_stack(
            (self._counts, np.ones_like(self._counts), parent_counts)
        )
        self._contexts, self._nodes = _sum_by_key(self._grams >> 8, stats)

    def count(self, grams: np.ndarray) -> np.ndarray:
        """Return how often each n-gram's last byte followed its context at this level."""
        return _look_up_sorted(self._grams, self._counts, grams & self._mask)

    def node(self, grams: np.ndarray) -> np.ndarray:
        """Return each context's total, distinct byte count, and those bytes' total in the parent."""
        return _look_up_sorted(self._contexts, self._nodes, (grams & self._mask) >> 8).T


def _log10_probabilities(grams: np.ndarray, levels: list[_TrieLevel]) -> np.ndarray:
    log10 = np.zeros(len(grams))
    escaping = np.ones(len(grams), bool)
    excluded_total = excluded_bytes = np.zeros(len(grams), np.int64)
    for level in reversed(levels):
        count, (total, n_bytes, total_in_parent) = level.count(grams), level.node(grams)
        escape = n_bytes - excluded_bytes
        # A context whose bytes are all excluded is skipped without an escape penalty.
        active = escaping & (escape > 0)
        prob = (
            np.where(count > 0, count, escape)[active]
            / (total - excluded_total + escape)[active]
        )
        log10[active] += np.log10(prob)
        escaping &= count == 0
        excluded_total = total_in_parent
        excluded_bytes = n_bytes
    log10[escaping] -= np.log10(ALPHABET_SIZE - excluded_bytes[escaping])
    return log10


def _grams(texts: pa.Array, order: int) -> EncodedSequences:
    data, bounds = get_string_buffers(pc.ascii_lower(texts))
    symbols = np.concatenate((np.zeros(7, np.uint8), np.insert(data, bounds[1:], END)))
    bounds = bounds + np.arange(len(bounds))
    byte_windows = np.ndarray(bounds[-1], ">i8", symbols, strides=1)
    grams = byte_windows & _low_bytes_mask(order + 1)
    padding = int.from_bytes(bytes([START]) * (order + 1))
    for position in range(order):
        pad_indices = (bounds[:-1] + position)[np.diff(bounds) > position]
        text_mask = _low_bytes_mask(position + 1)
        grams[pad_indices] = grams[pad_indices] & text_mask | padding & ~text_mask
    codes, distinct = pd.factorize(grams, size_hint=len(grams) // 16)
    return EncodedSequences(pa.array(distinct), codes, bounds)


def _low_bytes_mask(n_bytes: int) -> int:
    return (1 << 8 * n_bytes) - 1


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    distinct, starts = np.unique(keys[order], return_index=True)
    return distinct, np.add.reduceat(values[order], starts)


def _look_up_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Look up the values of ``query_keys`` in sorted ``keys``, returning zero for missing keys."""
    indices = np.searchsorted(keys, query_keys)
    is_match = np.append(keys, -1)[indices] == query_keys
    result = np.zeros((len(query_keys), *values.shape[1:]), np.int64)
    result[is_match] = values[indices[is_match]]
    return result
