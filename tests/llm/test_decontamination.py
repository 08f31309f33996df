"""Tests for the spaced-seed search, checked against a brute-force scan of all alignments."""

import random
import re
from itertools import combinations

import pytest

from ridemill.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, replace_words
from tests.support.compare import assert_same_rows, collect_sorted_values


def create_benchmark_df(spark, rows):
    return documents(spark, rows, "words", "item").withColumnRenamed(
        "doc_id", "item_id"
    )


def overlaps_by_brute_force(text, item):
    doc_words, item_words = (
        re.findall(r"\w+", value.lower()) for value in (text, item)
    )
    return any(
        sum(a == b for a, b in zip(doc_words[i : i + 13], item_words[j : j + 13])) >= 10
        for i in range(len(doc_words) - 12)
        for j in range(len(item_words) - 12)
    )


def test_matches_with_any_three_substitutions_but_not_four(spark):
    item = generate_text(0, 13)
    substitutions = [*combinations(range(13), 3), *combinations(range(13), 4)]
    rows = [
        (len(positions), f"so {replace_words(item, positions)} it goes")
        for positions in substitutions
    ]
    result = find_contamination(
        documents(spark, rows), create_benchmark_df(spark, [(1, item)])
    )
    assert (
        collect_sorted_values(result, "doc_id", "contaminated")
        == [(3, True)] * 286 + [(4, False)] * 715
    )


def test_edited_and_partial_passages_match_brute_force(spark):
    rng = random.Random(3)
    items = [generate_text(seed, 30) for seed in range(4)]
    rows = []
    for doc_id in range(150):
        start = rng.randrange(15)
        passage = " ".join(
            rng.choice(items).split()[start : start + rng.randint(9, 25)]
        )
        edited = replace_words(passage, rng.sample(range(25), rng.randint(0, 9)))
        padding = [
            generate_text(1000 + doc_id + offset, rng.choice([0, 2, 9]))
            for offset in (0, 500)
        ]
        rows.append((doc_id, f"{padding[0]} {edited} {padding[1]}"))
    result = find_contamination(
        documents(spark, rows), create_benchmark_df(spark, list(enumerate(items)))
    )
    expected = [
        (
            doc_id,
            [n for n, item in enumerate(items) if overlaps_by_brute_force(text, item)],
        )
        for doc_id, text in rows
    ]
    assert 30 < sum(bool(item_ids) for _, item_ids in expected) < 120
    assert collect_sorted_values(result, "doc_id", "overlaps.item_id") == expected


def test_locates_overlap_in_long_text_ignoring_case_and_punctuation(spark):
    item = generate_text(0, 20)
    passage = replace_words(item, {5, 11}).upper().replace(" ", " | ")
    rows = [(1, f"{generate_text(1, 100_000)} {passage}!")]
    items = create_benchmark_df(spark, [(7, item), (7, item), (8, item), (9, None)])
    (row,) = find_contamination(documents(spark, rows), items).collect()
    assert row.overlaps == [(item_id, 100_000, 100_020, 0, 2) for item_id in (7, 8)]


def test_short_items_need_full_length_match_and_items_below_minimum_are_ignored(spark):
    short = generate_text(1, 9)
    too_short = generate_text(2, 7)
    texts = [
        short,
        replace_words(short, {4}),
        replace_words(short, {2, 6}),
        too_short,
        short[:-1],
    ]
    texts.append(" ".join(short.split()[1:]))
    items = create_benchmark_df(spark, [(1, short), (2, too_short)])
    result = find_contamination(documents(spark, list(enumerate(texts))), items)
    assert collect_sorted_values(result.filter("contaminated"), "doc_id") == [0, 1, 4]


def test_rows_with_null_or_duplicate_ids_are_checked_independently(spark):
    item = generate_text(0, 15)
    rows = EDGE_CASE_ROWS + [(None, item), (5, item), (5, item)]
    df = documents(spark, rows, "overlaps", "text_hash")
    items = create_benchmark_df(spark, [(None, item), (2, "")])
    result = find_contamination(df, items)
    assert collect_sorted_values(result.filter("contaminated"), "doc_id") == [
        None,
        5,
        5,
    ]
    clean_rows = drop_contaminated(df, items).collect()
    assert_same_rows(clean_rows, [(*row, "mine", "mine") for row in EDGE_CASE_ROWS])


def test_empty_tables(spark):
    assert (
        find_contamination(
            documents(spark, []), create_benchmark_df(spark, EDGE_CASE_ROWS)
        ).collect()
        == []
    )
    result = find_contamination(
        documents(spark, EDGE_CASE_ROWS), create_benchmark_df(spark, [])
    )
    assert collect_sorted_values(result, "contaminated", "overlaps") == [
        (False, [])
    ] * len(EDGE_CASE_ROWS)


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        OverlapRule(masks=("11111",))
