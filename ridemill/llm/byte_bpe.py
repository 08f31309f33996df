"""Byte-level BPE encoding and decoding from a rank file, vectorized with padded NumPy matrices.

Pieces are bucketed by length into matrices, one piece per row. Each iteration merges the leftmost
lowest-rank pair in every row, shifts the remaining tokens left and drops the finished rows.
Neither encoding nor decoding requires a shuffle.
"""

import heapq
from array import array
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ridemill.functions import ColumnOrName
from ridemill.llm.arrays import (
    lengths_to_offsets,
    flatten_lists,
    list_array,
    to_python_strings,
    get_string_buffers,
    string_array,
    struct_array,
)
from ridemill.llm.batches import map_texts, prepare_workers, iter_row_slices
from ridemill.llm.pieces import pretokenize
from ridemill.llm.vocabularies import Vocabulary
from ridemill.llm.words import (
    EncodedSequences,
    WordEncoder,
    lookup_indices,
    worker_memo,
)

BUCKET_WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256)

_MAX_BATCH_CELLS = 1 << 19
_PAD = -1
_NO_MERGE = np.iinfo(np.int32).max

# Non-ASCII Unicode whitespace code points.
_UNICODE_SPACES = [
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]


def encode(text: ColumnOrName, vocabulary: Vocabulary) -> Column:
    """Encode text as ``array<int>`` token ids without truncation.

    Null or empty text yields an empty array. Each match of the split pattern is encoded
    independently, and special tokens are treated as ordinary text. The result is a column
    expression, so duplicate rows get the same ids and other columns are unaffected.
    """
    return map_texts(text, lambda texts: _encode_texts(texts, vocabulary), "array<int>")


def encode_and_verify(text: ColumnOrName, vocabulary: Vocabulary) -> Column:
    """Return a struct of the ``ids`` from ``encode`` and a ``round_trips`` flag.

    The flag is true if the ids decode back to the text. Both steps run in one Python worker,
    whereas chaining ``encode`` and ``decode`` would use two.
    """

    def round_trip(texts: pa.Array) -> pa.StructArray:
        ids = _encode_texts(texts, vocabulary)
        decoded = _load_merge_ranks(vocabulary).decode(ids)
        return struct_array(
            ids=ids, round_trips=pc.equal(decoded, texts.cast(pa.binary()))
        )

    return map_texts(text, round_trip, "ids array<int>, round_trips boolean")


def decode(ids: ColumnOrName, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. A null array yields empty bytes; an unknown id raises an error."""

    def decode_lists(id_lists: pa.Array) -> pa.Array:
        row_slices = iter_row_slices(flatten_lists(id_lists)[1], _MAX_BATCH_CELLS)
        return pa.concat_arrays(
            [
                _load_merge_ranks(vocabulary).decode(id_lists[rows])
                for rows in row_slices
            ]
        )

    prepare_workers(SparkSession.active())
    return F.arrow_udf(decode_lists, "binary")(ids)


class MergeRanks:
    """An array-backed vocabulary with a hash table mapping token id pairs to their merged ids."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(map(by_rank.get, range(max(by_rank) + 1)), pa.binary())
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._merges = {
            ranks[token[:split_pos]] << 32 | ranks[token[split_pos:]]: rank
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        }
        self._pairs = pd.Index(list(self._merges), np.int64)
        # A missing pair resolves to index -1, which selects the trailing _NO_MERGE sentinel.
        self._merged = np.array([*self._merges.values(), _NO_MERGE], np.int32)

    def encode(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty binary pieces as a ragged array of token ids and offsets."""
        data, offsets = get_string_buffers(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        ids = np.full(len(data), _PAD, np.int32)
        dict_encoded = pieces.dictionary_encode()
        ids[starts] = lookup_indices(self._tokens, dict_encoded.dictionary)[
            dict_encoded.indices.to_numpy()
        ]
        lengths[ids[starts] != _PAD] = 0

        for prev_width, width in pairwise((0, *BUCKET_WIDTHS)):
            bucket = np.flatnonzero((prev_width < lengths) & (lengths <= width))
            for batch_start in range(0, len(bucket), _MAX_BATCH_CELLS // width):
                rows = bucket[
                    batch_start : batch_start + _MAX_BATCH_CELLS // width, None
                ]
                valid_mask = np.arange(width) < lengths[rows]
                positions = (starts[rows] + np.arange(width))[valid_mask]
                matrix = np.full(valid_mask.shape, _PAD, np.int32)
                matrix[valid_mask] = self._byte_ids[data[positions]]
                ids[positions] = self._merge_rows(matrix)[valid_mask]
        for row in np.flatnonzero(lengths > BUCKET_WIDTHS[-1]):
            positions = slice(offsets[row], offsets[row + 1])
            ids[positions] = self._merge_long_piece(self._byte_ids[data[positions]])

        token_positions = np.flatnonzero(ids != _PAD)
        return ids[token_positions], np.searchsorted(token_positions, offsets)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids, offsets = flatten_lists(id_lists)
        tokens = self._tokens.take(ids)
        if tokens.null_count:
            raise ValueError("an id has no token in the vocabulary")
        data, token_offsets = get_string_buffers(tokens)
        return string_array(data, token_offsets[offsets]).view(pa.binary())

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        return self._merged[self._pairs.get_indexer(pairs.ravel())].reshape(pairs.shape)

    def _merge_rows(self, matrix: np.ndarray) -> np.ndarray:
        merged = np.full_like(matrix, _PAD)
        rows = np.arange(len(matrix))
        matrix = np.pad(matrix, ((0, 0), (1, 1)), constant_values=_PAD)
        ranks = self._rank(matrix[:, :-1], matrix[:, 1:])
        while len(rows):
            merge_pos = ranks.argmin(axis=1)
            min_rank = ranks[np.arange(len(rows)), merge_pos]
            is_active = min_rank != _NO_MERGE
            merged[rows[~is_active], : matrix.shape[1] - 2] = matrix[~is_active, 1:-1]
            rows = rows[is_active]
            matrix = matrix[is_active]
            ranks = ranks[is_active]
            merge_pos = merge_pos[is_active]
            min_rank = min_rank[is_active]
            row_idx = np.arange(len(rows))

            shift_mask = np.arange(matrix.shape[1] - 1) > merge_pos[:, None]
            matrix = np.where(shift_mask, matrix[:, 1:], matrix[:, :-1])
            ranks = np.where(shift_mask[:, :-1], ranks[:, 1:], ranks[:, :-1])
            matrix[row_idx, merge_pos] = min_rank
            ranks[row_idx, merge_pos - 1] = self._rank(
                matrix[row_idx, merge_pos - 1], min_rank
            )
            ranks[row_idx, merge_pos] = self._rank(
                min_rank, matrix[row_idx, merge_pos + 1]
            )
        return merged

    def _merge_long_piece(self, byte_ids: np.ndarray) -> array:
        """Apply BPE merges using a heap, since the matrix approach is quadratic in piece length."""
        ids = array("i", np.pad(byte_ids, 1, constant_values=_PAD).tobytes())
        prev_pos = array("i", range(-1, len(ids)))
        next_pos = array("i", range(1, len(ids) + 1))
        ranks = array("i", [_NO_MERGE]) * len(ids)
        heap = []

        def push_candidate(pos: int) -> None:
            ranks[pos] = self._merges.get(
                ids[pos] << 32 | ids[next_pos[pos]], _NO_MERGE
            )
            if ranks[pos] != _NO_MERGE:
                heapq.heappush(heap, ranks[pos] << 32 | pos)

        for pos in range(1, len(ids) - 1):
            push_candidate(pos)
        while heap:
            rank, pos = divmod(heapq.heappop(heap), 1 << 32)
            if ranks[pos] == rank:
                right_pos = next_pos[pos]
                ids[pos], ids[right_pos], ranks[right_pos] = rank, _PAD, _NO_MERGE
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return ids[1:-1]


@lru_cache(maxsize=1)
def _load_merge_ranks(vocabulary: Vocabulary) -> MergeRanks:
    return MergeRanks(vocabulary.ranks())


def _encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    return list_array(
        *worker_memo(_build_word_encoder, vocabulary).encode(
            _split_before_whitespace(texts)
        )
    )


def _build_word_encoder(vocabulary: Vocabulary) -> WordEncoder:
    ranks = _load_merge_ranks(vocabulary)

    def encode_words(words: pa.Array) -> pa.ListArray:
        pieces = [pretokenize(word) for word in to_python_strings(words)]
        ids, offsets = ranks.encode(
            pa.array(list(chain.from_iterable(pieces)), pa.binary())
        )
        return list_array(
            ids, offsets[lengths_to_offsets(np.fromiter(map(len, pieces), np.int64))]
        )

    return encode_words


def _split_before_whitespace(texts: pa.Array) -> EncodedSequences:
    """Split texts before each ASCII whitespace character that follows non-whitespace.

    The split pattern never matches or looks across these boundaries, so it only needs to run on
    uncached words.
    """
    data, offsets = get_string_buffers(texts)
    is_space = (data == 32) | (data - 9 <= 4)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    after_multibyte = 1 + np.flatnonzero(is_boundary[1:] & (data >= 0x80))
    suffixes = (
        data[after_multibyte - 2].astype(np.int32) << 8 | data[after_multibyte - 1]
    )
    space_suffixes = [
        int.from_bytes(chr(code_point).encode()[-2:]) for code_point in _UNICODE_SPACES
    ]
    is_boundary[after_multibyte[np.isin(suffixes, space_suffixes)]] = False
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return EncodedSequences.of(
        string_array(data, word_offsets), np.searchsorted(word_offsets, offsets)
    )
