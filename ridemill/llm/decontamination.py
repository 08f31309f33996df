"""Detect benchmark contamination in training text, allowing for word substitutions.

A spaced seed hashes the words at a mask's 1 positions and ignores those at its 0 positions. The
masks guarantee that at least one seed matches wherever the allowed substitutions fall in a window,
so there are no false negatives (Kucherov, Noé and Roytberg, "Multiseed lossless filtration", 2005).
Matching seeds produce candidate item-document alignments, which are then verified word by word.

Only built-in Spark functions are used. A fixed-size Bloom filter prefilters the corpus seeds during
the scan, and only those that pass are joined.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemill.llm.documents import (
    IDENTITY_COLUMNS,
    identity_columns,
    join_by_identity,
    sanitize_text,
)
from ridemill.llm.spans import let
from ridemill.operators.joins import broadcast_if_small
from ridemill.operators.prefilters import apply_bloom_filter
from ridemill.storage import materialize, materialized


def _set_bit_positions(mask: str) -> list[int]:
    return [pos for pos, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """Overlap criteria: ``window`` aligned words with at most ``substitutions`` mismatches.

    An item shorter than the window is treated as a single window, allowing only as many
    substitutions as the masks are guaranteed to tolerate at that length. Items with fewer than
    ``min_words`` words are too short to indicate contamination and never match. Words are the
    lowercased matches of ``word_pattern``, so punctuation and whitespace are ignored.
    """

    window: int = 13
    substitutions: int = 3
    masks: tuple[str, ...] = ("110111", "111011", "1101000011")
    min_words: int = 8
    word_pattern: str = r"[\p{L}\p{M}\p{N}]+"

    def __post_init__(self) -> None:
        for window, substitutions in (
            (self.window, self.substitutions),
            (self.min_words, 0),
        ):
            if not self._finds_all(window, substitutions):
                raise ValueError(
                    f"the masks {self.masks} would miss overlaps of {window} words"
                )

    def equal_words_needed(self, window: int) -> int:
        """Return the minimum number of matching words for a window of the given length."""
        allowed = [
            n for n in range(self.substitutions + 1) if self._finds_all(window, n)
        ]
        return window - max(allowed, default=0)

    def words(self) -> Column:
        """Split ``text`` into words and return their 64-bit hashes."""
        words = F.regexp_extract_all(
            F.lower(sanitize_text()), F.lit(self.word_pattern), 0
        )
        return F.transform(words, lambda word: F.xxhash64(word)).alias("words")

    def _finds_all(self, window: int, substitutions: int) -> bool:
        placements = [
            {start + offset for offset in _set_bit_positions(mask)}
            for mask in self.masks
            for start in range(window - len(mask) + 1)
        ]
        return all(
            any(placement.isdisjoint(mismatches) for placement in placements)
            for mismatches in combinations(range(window), substitutions)
        )


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return each document's ``doc_id``, ``contaminated`` flag and benchmark ``overlaps``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Each overlap holds the item id, the
    document word range from ``start`` to ``end`` (exclusive), the word offset in the item
    (``item_start``) and the number of ``substitutions`` in that range.

    Texts are searched without truncation; null or empty text on either side never matches. The
    output has one row per document row, including duplicates and null ids. Benchmark rows are
    deduplicated, but distinct items with identical text are all reported. Other columns are
    ignored. If the benchmark is empty, no documents are flagged.
    """
    overlaps = _find_overlaps(documents, benchmark, rule)
    return join_by_identity(
        documents.select("doc_id", "text"), overlaps, "left"
    ).select(
        "doc_id",
        F.isnotnull("overlaps").alias("contaminated"),
        F.coalesce("overlaps", F.array()).alias("overlaps"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all columns."""
    overlaps = _find_overlaps(documents, benchmark, rule)
    return join_by_identity(documents, overlaps.select(*IDENTITY_COLUMNS), "left_anti")


@materialized("overlaps")
def _find_overlaps(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return the identity columns and ``overlaps`` of documents with at least one overlap."""
    documents = documents.select("doc_id", "text")
    items = (
        benchmark.select("item_id", "text").distinct().select("item_id", rule.words())
    )
    items = materialize(
        items.withColumn("item", F.monotonically_increasing_id()), "benchmark"
    )

    # Keep only the aligned slice for each alignment, not the document's full word array.
    start = F.greatest("shift", F.lit(0))
    stop = F.col("shift") + F.col("item_words")
    aligned = (
        join_by_identity(
            documents, _find_candidate_alignments(documents, items, rule), "inner"
        )
        .select(*identity_columns(), rule.words(), "alignments")
        .select(*IDENTITY_COLUMNS, "words", F.inline("alignments"))
        .select(
            *IDENTITY_COLUMNS,
            "item",
            start.alias("origin"),
            (start - F.col("shift")).alias("item_origin"),
            F.slice("words", start + 1, stop - start).alias("stretch"),
        )
    )
    verified = aligned.join(broadcast_if_small(items), "item").select(
        *IDENTITY_COLUMNS, F.explode(_verify_alignment(rule)).alias("overlap")
    )
    return verified.groupBy(*IDENTITY_COLUMNS).agg(
        F.sort_array(F.collect_set("overlap")).alias("overlaps")
    )


def _find_candidate_alignments(
    documents: DataFrame, items: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Collect candidate items and their word offsets (``shift``) in each document with a seed match."""
    items = items.withColumn("item_words", F.size("words")).filter(
        f"item_words >= {rule.min_words}"
    )
    index = _extract_seeds(items, rule, "item", "item_words").withColumnRenamed(
        "place", "item_place"
    )
    index = materialize(index, "benchmark-seeds")
    seeds = _extract_seeds(
        documents.select(*identity_columns(), rule.words()), rule, *IDENTITY_COLUMNS
    )
    hits = apply_bloom_filter(seeds, index, F.col("seed")).join(
        broadcast_if_small(index), "seed"
    )
    alignment = F.struct("item", "item_words", F.expr("place - item_place AS shift"))
    candidates = hits.groupBy(*IDENTITY_COLUMNS).agg(
        F.collect_set(alignment).alias("alignments")
    )
    return materialize(candidates, "alignments")


def _extract_seeds(df: DataFrame, rule: OverlapRule, *key_cols: str) -> DataFrame:
    """Compute a ``seed`` hash for each mask at every position (``place``) where it fits in ``words``."""
    pos = F.col("place")
    seeds = (
        F.when(
            pos + len(mask) <= F.size("words"),
            F.xxhash64(
                F.lit(mask_id),
                *(F.get("words", pos + offset) for offset in _set_bit_positions(mask)),
            ),
        )
        for mask_id, mask in enumerate(rule.masks)
    )
    # posexplode_outer stops the optimizer from adding a non-empty filter that re-tokenizes each text.
    exploded = df.select(
        *key_cols, "words", F.posexplode_outer("words").alias("place", "word")
    )
    return exploded.select(
        *key_cols, "place", F.explode(F.array(*seeds)).alias("seed")
    ).dropna(subset="seed")


def _verify_alignment(rule: OverlapRule) -> Column:
    """Return an alignment's overlap as a one-element array, or null if no window has enough matches."""
    length = F.size("stretch")
    window = F.least(F.size("words"), F.lit(rule.window))
    min_matches = F.lit([rule.equal_words_needed(n) for n in range(rule.window + 1)])[
        window
    ]

    def is_match(i: Column) -> Column:
        return F.col("stretch")[i] == F.col("words")[F.col("item_origin") + i]

    def find_overlap(match_positions: Column) -> Column:
        def starts_valid_window(idx: Column) -> Column:
            return (
                F.get(match_positions, idx + min_matches - 1) - match_positions[idx]
                < window
            )

        def build_overlap(start_indices: Column) -> Column:
            first = F.array_min(start_indices)
            last = F.array_max(start_indices) + min_matches - 1
            overlap = F.struct(
                "item_id",
                (F.col("origin") + match_positions[first]).alias("start"),
                (F.col("origin") + match_positions[last] + 1).alias("end"),
                (F.col("item_origin") + match_positions[first]).alias("item_start"),
                (match_positions[last] - match_positions[first] - (last - first)).alias(
                    "substitutions"
                ),
            )
            return F.when(
                (F.size(start_indices) > 0) & (length >= window), F.array(overlap)
            )

        return let(
            F.filter(
                F.transform(match_positions, lambda _, idx: idx), starts_valid_window
            ),
            build_overlap,
        )

    return let(F.filter(F.sequence(F.lit(0), length - 1), is_match), find_overlap)
