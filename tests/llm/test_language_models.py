"""Tests for the PPM and unigram models, checked against reference implementations."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ridemill.llm.count_models import score_documents
from ridemill.llm.ppm import START, PpmModel
from ridemill.llm.unigram import UnigramModel
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    generate_text,
    split_words,
)
from tests.support.compare import assert_same_rows

TRAINING_ROWS = EDGE_CASE_ROWS + [
    (10, "abracadabra"),
    (11, "ab"),
    (12, generate_text(1, 500)),
]


def extract_context_symbol_pairs(text, order):
    symbols = ("start",) * order + tuple(ascii_lower(text).encode()) + ("end",)
    return [(symbols[i - order : i], symbols[i]) for i in range(order, len(symbols))]


def build_ppm_scorer(training_rows, order):
    trie = defaultdict(Counter)
    for _, text in training_rows:
        for context, symbol in extract_context_symbol_pairs(text, order):
            for start in range(order + 1):
                trie[context[start:]][symbol] += 1

    def compute_probability(context, symbol):
        escape_prob, excluded = 1.0, set()
        for start in range(order + 1):
            candidates = {
                s: n for s, n in trie[context[start:]].items() if s not in excluded
            }
            total = sum(candidates.values()) + len(candidates)
            if symbol in candidates:
                return escape_prob * candidates[symbol] / total
            escape_prob *= len(candidates) / total if candidates else 1
            excluded |= candidates.keys()
        return escape_prob / (255 - len(excluded))

    def score(text):
        pair_counts = Counter(extract_context_symbol_pairs(text, order))
        return sum(
            n * math.log10(compute_probability(*pair))
            for pair, n in pair_counts.items()
        )

    return score


def build_unigram_scorer(training_rows):
    counts = Counter(
        token
        for _, text in training_rows
        for token in [*split_words(ascii_lower(text)), 0]
    )
    total = counts.total() + len(counts) + 1

    def score(text):
        frequencies = [counts[token] for token in [*split_words(ascii_lower(text)), 0]]
        return (
            len(frequencies),
            sum(map(bool, frequencies)),
            sum(math.log10((n + 1) / total) for n in frequencies),
        )

    return score


@pytest.mark.parametrize(("order", "frequent_keys"), [(1, 0), (4, 40), (5, 10**6)])
def test_scores_match_reference_for_each_lookup_strategy(spark, order, frequent_keys):
    rows = TRAINING_ROWS + [
        (20, "Abracadabrx\0"),
        (21, "ÿ未知"),
        (22, generate_text(2, 30_000)),
    ]
    training_df = documents(spark, TRAINING_ROWS, "key", "count")
    models = {
        "bytes": PpmModel.train(training_df, order),
        "words": UnigramModel.train(training_df),
    }
    scores = score_documents(
        documents(spark, rows, "words", "found"), models, frequent_keys
    )
    score_ppm = build_ppm_scorer(TRAINING_ROWS, order)
    score_unigram = build_unigram_scorer(TRAINING_ROWS)
    assert_same_rows(
        scores.select("doc_id", "words.*", "bytes.log10").collect(),
        [(doc_id, *score_unigram(text), score_ppm(text)) for doc_id, text in rows],
    )


def test_symbol_probabilities_sum_to_one_per_context(spark):
    model = PpmModel.train(documents(spark, TRAINING_ROWS))
    contexts = [
        int.from_bytes(context) for context in (b"abra", b"xbra", b"\1\2\3\4", b" ba ")
    ]
    keys = (
        spark.range(256)
        .filter(f"id != {START}")
        .select("id", F.explode(F.lit(contexts)))
    )
    log_probs = model.weigh(keys.selectExpr("256L * col + id AS key"))
    sums = log_probs.groupBy(F.shiftright("key", 8)).agg(F.sum(F.pow(10, "log10")))
    assert [total for _, total in sums.collect()] == pytest.approx([1] * 4)


def test_empty_tables(spark):
    empty_df = documents(spark, [])
    models = {"bytes": PpmModel.train(empty_df), "words": UnigramModel.train(empty_df)}
    assert score_documents(empty_df, models).collect() == []
    (row,) = score_documents(documents(spark, [(1, "ab")]), models).collect()
    assert row.words == (2, 0, 0.0)
    assert row.bytes.log10 == pytest.approx(-3 * math.log10(255))
