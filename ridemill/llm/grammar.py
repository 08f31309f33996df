"""Re-Pair compression of one shard of token ids (Larsson and Moffat, 2000).

The original algorithm replaces only the most frequent pair in each step. This variant replaces
every frequent pair that does not overlap a more frequent one, so a few vectorized passes suffice.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from ridemill.llm.arrays import lengths_to_offsets

# A rule is stored as two symbols and a length, so it only saves space with five or more uses.
MIN_USES = 5
# Stop once a pass shortens the sequence by less than this fraction.
MIN_GAIN = 0.03

_SLOT_BITS = 18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Grammar:
    """A sequence of symbols and the rules that expand them.

    Symbol ``s`` is the token id ``terminals[s]`` if ``s < len(terminals)``, and otherwise the pair
    ``rules[s - len(terminals)]``. It expands to ``lengths[s]`` token ids.
    """

    terminals: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def compress(cls, token_ids: np.ndarray) -> Grammar:
        """Compress non-negative token ids into a grammar."""
        is_used = np.bincount(token_ids) > 0
        terminals = np.flatnonzero(is_used)
        sequence = (np.cumsum(is_used, dtype=np.int32) - 1).take(token_ids)
        rules = np.empty((0, 2), np.int32)
        lengths = np.ones(len(terminals), np.int32)
        while len(sequence) > MIN_USES:
            prev_length = len(sequence)
            sequence, new_rules = _replace_frequent_pairs(sequence, len(lengths))
            rules = np.concatenate((rules, new_rules))
            lengths = np.concatenate(
                (lengths, lengths[new_rules].sum(axis=1, dtype=np.int32))
            )
            if prev_length - len(sequence) < MIN_GAIN * prev_length:
                break
        return cls(terminals, rules, lengths, sequence)

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the token ids in ``[start, stop)``, expanding only overlapping symbols."""
        offsets = lengths_to_offsets(self.lengths.take(self.sequence))
        stop = offsets[-1] if stop is None else min(stop, offsets[-1])
        if start >= stop:
            return np.empty(0, np.uint32)
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, stop)
        symbols = self.sequence[first:last]
        positions = offsets[first:last] - offsets[first]
        leaves = np.empty(offsets[last] - offsets[first], self.sequence.dtype)
        while len(symbols):
            leaves[positions] = symbols
            nonterminal_idx = np.flatnonzero(symbols >= len(self.terminals))
            rule_ids = symbols.take(nonterminal_idx).astype(np.int64) - len(
                self.terminals
            )
            left, right = self.rules.take(rule_ids, axis=0).T
            symbols = np.concatenate((left, right))
            positions = positions.take(nonterminal_idx)
            positions = np.concatenate((positions, positions + self.lengths.take(left)))
        leaves_in_range = leaves[start - offsets[first] : stop - offsets[first]]
        return self.terminals.astype(np.uint32).take(leaves_in_range)

    def to_bytes(self) -> dict[str, bytes]:
        """Serialize fields as little-endian integers. Symbols use 2 bytes if they fit, else 4."""
        symbol_dtype = _symbol_type(len(self.lengths))
        return {
            "terminals": self.terminals.astype("<u4").tobytes(),
            "rules": self.rules.astype(symbol_dtype).tobytes(),
            "lengths": self.lengths.astype("<u4").tobytes(),
            "sequence": self.sequence.astype(symbol_dtype).tobytes(),
        }

    @classmethod
    def from_bytes(
        cls, terminals: bytes, rules: bytes, lengths: bytes, sequence: bytes
    ) -> Grammar:
        """Deserialize a grammar from the output of ``to_bytes``."""
        symbol_dtype = _symbol_type(len(lengths) // 4)
        return cls(
            np.frombuffer(terminals, "<u4"),
            np.frombuffer(rules, symbol_dtype).reshape(-1, 2),
            np.frombuffer(lengths, "<u4"),
            np.frombuffer(sequence, symbol_dtype),
        )


def _symbol_type(n_symbols: int) -> str:
    return "<u2" if n_symbols <= 1 << 16 else "<u4"


def _replace_frequent_pairs(
    sequence: np.ndarray, n_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one pass and return the shortened sequence and new rules, numbered from ``n_symbols``.

    Pairs are ranked by the count of their slot in a hash table that fits in the CPU cache. Each
    slot yields at most one rule, even if pairs collide; the next pass uses a different hash.
    """
    slots = sequence[:-1].view(np.uint32) * _HASH_MULTIPLIER + sequence[1:].view(
        np.uint32
    )
    slots *= np.uint32(int(_HASH_MULTIPLIER) * (2 * n_symbols + 1) & 0xFFFFFFFF)
    slots >>= 32 - _SLOT_BITS
    counts = np.bincount(slots, minlength=1 << _SLOT_BITS)
    ranks = (np.log1p(counts, dtype=np.float32) * 256).astype(np.uint32) << _SLOT_BITS
    # Alternate the low bit to break ties, so a run of one symbol is replaced at every other index.
    priority = (ranks.take(slots) | slots) << 1
    priority[::2] |= 1
    is_increasing = priority[1:] > priority[:-1]
    positions = np.flatnonzero(
        np.append(True, is_increasing) & np.append(~is_increasing, True)
    )

    slots = slots.take(positions).astype(np.intp)
    pairs = sequence.take(positions).astype(np.int64) << 32 | sequence.take(
        positions + 1
    )
    pair_by_slot = np.zeros(len(counts), np.int64)
    pair_by_slot[slots] = pairs
    is_selected = pair_by_slot.take(slots) == pairs
    is_rule = np.bincount(slots[is_selected], minlength=len(counts)) >= MIN_USES
    replace_idx = np.flatnonzero(is_selected & is_rule.take(slots))
    positions = positions.take(replace_idx)
    slots = slots.take(replace_idx)

    sequence[positions] = (n_symbols - 1 + np.cumsum(is_rule, dtype=np.int32)).take(
        slots
    )
    keep_mask = np.ones(len(sequence), bool)
    keep_mask[positions + 1] = False
    new_rules = np.column_stack(np.divmod(pair_by_slot[is_rule], 1 << 32)).astype(
        np.int32
    )
    return sequence.take(np.flatnonzero(keep_mask)), new_rules
