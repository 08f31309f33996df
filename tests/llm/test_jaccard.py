"""Tests for the Jaccard similarity join, checked against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from ridemill.llm.arrays import lengths_to_offsets
from ridemill.llm.jaccard import JaccardJoin
from ridemill.llm.shingles import overlap_counts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    generate_text,
    replace_words,
    split_words,
)
from tests.support.compare import assert_same_rows


def link_by_brute_force(rows, shingle_size, threshold_percent):
    shingle_sets = []
    for _, text in rows:
        words = split_words(ascii_lower(text))
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    components = [{n} for n in range(len(rows))]
    link_counts = [0] * len(rows)
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        ):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    member_ids = [
        [rows[n][0] for n in component if rows[n][0] is not None]
        for component in components
    ]
    return [
        (doc_id, len(shingle_sets[n]), min(member_ids[n], default=None), link_counts[n])
        for n, (doc_id, _) in enumerate(rows)
    ]


def build_mixed_corpus():
    rng = random.Random(5)
    base = generate_text(0, 150)
    edited = [
        replace_words(
            base, rng.sample(range(150), rng.randint(0, 4)), rng.choice("xyz")
        )
        for _ in range(70)
    ]
    sliding = [
        " ".join(generate_text(1, 300).split()[start : start + 100])
        for start in range(0, 200, 4)
    ]
    templated = [f"{generate_text(2, 60)} page{n}" for n in range(12)]
    # Each variant meets the similarity threshold with the unsuffixed text, but not with the others.
    star_cluster = [f"{generate_text(3, 42)} a{n} b{n} c{n} d{n}" for n in range(4)] + [
        generate_text(3, 42)
    ]
    near_misses = [f"{generate_text(4, 42)} e{n} f{n} g{n} h{n}" for n in range(3)]
    at_threshold = [
        generate_text(5, 11),
        generate_text(5, 12),
        generate_text(6, 10),
        generate_text(6, 11),
    ]
    short = ["Hi", "hi\n", "hi  THERE", "hi there", "É", "é", "a a a", "a a a a a a a"]
    long = [generate_text(7, 30_000), generate_text(7, 29_000)]
    unrelated = [generate_text(seed, 40) for seed in range(100, 120)]
    texts = (
        edited
        + sliding
        + templated
        + star_cluster
        + near_misses
        + at_threshold
        + short
        + long
    )
    texts += unrelated + [near_misses[0], star_cluster[0]]
    rng.shuffle(texts)
    return EDGE_CASE_ROWS + [(None, base), (5, base)] + list(enumerate(texts, 10))


@pytest.mark.parametrize(
    "join", [JaccardJoin(3, 90, tile_rows=16), JaccardJoin(), JaccardJoin(1, 50)]
)
def test_components_and_link_counts_match_brute_force(spark, join):
    rows = build_mixed_corpus()
    result = join.link(documents(spark, rows, "size", "node", "component_id"))
    assert_same_rows(
        result.collect(), link_by_brute_force(rows, join.words, join.percent)
    )


def test_overlap_counts_match_matrix_product_with_sparse_and_dense_columns():
    rng = np.random.default_rng(0)
    density = np.append(np.full(30, 0.8), np.full(400, 0.03))
    left, right = (rng.random((n_rows, len(density))) < density for n_rows in (40, 55))
    sets = [
        (np.nonzero(matrix)[1], lengths_to_offsets(matrix.sum(axis=1)))
        for matrix in (left, right)
    ]
    assert (overlap_counts(*sets) == left.astype(int) @ right.T).all()


def test_deduplicate_keeps_one_row_per_component_and_preserves_columns(spark):
    text = generate_text(1, 100)
    rows = EDGE_CASE_ROWS + [
        (None, text),
        (8, text.title()),
        (7, f"{text} more"),
        (9, text),
    ]
    deduplicated_df = JaccardJoin().deduplicate(
        documents(spark, rows, "stays", "text_hash")
    )
    expected = [*dict.fromkeys(EDGE_CASE_ROWS), (7, f"{text} more")]
    assert_same_rows(
        deduplicated_df.collect(), [(*row, "mine", "mine") for row in expected]
    )


def test_empty_table_has_no_components(spark):
    assert JaccardJoin().link(documents(spark, [])).collect() == []
