"""Convert texts to sets of hashed word n-grams (shingles) and compute their intersection sizes."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ridemill.llm.arrays import (
    lengths_to_offsets,
    to_python_strings,
    concat_ranges,
    row_indices,
)
from ridemill.llm.words import split_words

# Columns that produce more row pairs than this use blocked dense matrix multiplication.
_SPARSE_COLUMN_PAIRS = 64
_PANEL_CELLS = 1 << 21
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

ShingleSets = tuple[np.ndarray, np.ndarray]


def shingle_sets(texts: pa.Array, words_per_shingle: int) -> ShingleSets:
    """Return each text's distinct shingles as sorted 64-bit hashes, in a ragged array.

    ASCII letters are lowercased. A text with fewer than ``words_per_shingle`` words produces one
    shingle, and a text with no words produces none.
    """
    words = split_words(pc.ascii_lower(texts))
    word_bytes = to_python_strings(words.distinct.view(pa.binary()))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64).take(
        words.codes
    )
    n_pad = words_per_shingle - 1
    padded = np.insert(hashes, np.repeat(words.bounds[1:], n_pad), 0)
    window_hashes = padded[: len(padded) - n_pad].copy()
    for offset in range(1, words_per_shingle):
        window_hashes *= _HASH_MULTIPLIER
        window_hashes ^= window_hashes >> np.uint64(29)
        window_hashes += padded[offset : len(padded) - n_pad + offset]

    counts = np.maximum(words.lengths - n_pad, words.lengths > 0)
    starts = words.bounds[:-1] + n_pad * np.arange(len(texts))
    shingles = window_hashes.view(np.int64).take(concat_ranges(starts, counts))
    bounds = lengths_to_offsets(counts)
    for start, stop in pairwise(bounds.tolist()):
        shingles[start:stop].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[bounds] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return shingles.take(unique_indices), np.searchsorted(unique_indices, bounds)


def overlap_counts(left: ShingleSets, right: ShingleSets) -> np.ndarray:
    """Return pairwise intersection sizes as the product ``L @ R.T`` of the incidence matrices.

    Sparse columns are counted by enumerating their row pairs. Dense columns, which come from
    near-duplicates, are grouped into dense blocks and multiplied.
    """
    height = len(left[1]) - 1
    width = len(right[1]) - 1
    columns, distinct = pd.factorize(np.concatenate((left[0], right[0])))
    left_columns, right_columns = np.split(columns, [len(left[0])])
    left_rows = row_indices(left[1])
    right_rows = row_indices(right[1])
    right_counts = np.bincount(right_columns, minlength=len(distinct))
    pair_counts = np.bincount(left_columns, minlength=len(distinct)) * right_counts

    sparse_entries = np.flatnonzero(pair_counts[left_columns] <= _SPARSE_COLUMN_PAIRS)
    match_counts = right_counts[left_columns[sparse_entries]]
    rows_by_column = right_rows[np.argsort(right_columns)]
    matched_rows = rows_by_column[
        concat_ranges(
            lengths_to_offsets(right_counts)[left_columns[sparse_entries]], match_counts
        )
    ]
    flat_indices = (
        np.repeat(left_rows[sparse_entries] * width, match_counts) + matched_rows
    )
    overlaps = np.bincount(flat_indices, minlength=height * width).reshape(
        height, width
    )

    dense_columns = np.flatnonzero(pair_counts > _SPARSE_COLUMN_PAIRS)
    block_width = max(1, _PANEL_CELLS // max(height, width, 1))
    for start in range(0, len(dense_columns), block_width):
        block = dense_columns[start : start + block_width]
        positions = np.full(len(distinct), -1)
        positions[block] = np.arange(len(block))
        left_block = _to_dense_matrix(
            left_rows, positions[left_columns], (height, len(block))
        )
        right_block = _to_dense_matrix(
            right_rows, positions[right_columns], (width, len(block))
        )
        overlaps += (left_block @ right_block.T).astype(np.int64)
    return overlaps


def _to_dense_matrix(
    rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    matrix = np.zeros(shape, np.float32)
    in_block = columns >= 0
    matrix[rows[in_block], columns[in_block]] = 1
    return matrix
