"""Test the CRF against brute-force enumeration and the toxicity model on held-out texts.

All insults are synthetic.
"""

import random
from itertools import product

import numpy as np
import pytest

from ridemill.llm import crf
from ridemill.llm.toxicity import ToxicityModel, drop_toxic
from ridemill.llm.toxicity_training import train_toxicity_model
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, replace_words
from tests.support.compare import assert_same_rows, collect_sorted_values

LABEL_SCHEMA = "doc_id bigint, toxic int"
TRANSITIONS = np.array([[0.3, -1.2], [-0.4, 1.5]])


def enumerate_taggings(scores):
    tags = np.array(list(product((0, 1), repeat=len(scores))))
    weights = np.exp(tags @ scores + TRANSITIONS[tags[:, :-1], tags[:, 1:]].sum(axis=1))
    return tags, weights / weights.sum()


def generate_document_text(doc_id):
    """Generate text; every fourth ID gets insults (a fixed word or a stem with varying suffixes)."""
    rng = random.Random(doc_id)
    text = generate_text(doc_id, 80)
    for position in rng.sample(range(80), 3 * (doc_id % 4 == 0)):
        text = replace_words(
            text,
            {position},
            rng.choice(["Grubnik!", f"snorv{generate_text(position, 1)}"]),
        )
    return text


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, generate_document_text(doc_id)) for doc_id in range(10, 400)
    ] + EDGE_CASE_ROWS
    rows += [(doc_id, generate_document_text(12)) for doc_id in range(400, 800, 4)]
    labels = [
        (doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows if doc_id and doc_id >= 10
    ]
    labels += [(None, 1), (5, None), (12, 1), (12, 0), (1, 0)]
    docs_df = documents(spark, rows, "toxic", "fits")
    return train_toxicity_model(
        docs_df, spark.createDataFrame(labels, LABEL_SCHEMA), sample_documents=150
    )


def test_batched_marginals_match_enumeration():
    rng = np.random.default_rng(0)
    sequences = [rng.normal(0, 2, length) for length in rng.integers(1, 9, 120)]
    is_first = np.concatenate([np.arange(len(scores)) == 0 for scores in sequences])
    expected = [
        probabilities @ tags
        for tags, probabilities in map(enumerate_taggings, sequences)
    ]
    actual = crf.marginals(np.concatenate(sequences), is_first, TRANSITIONS)
    assert actual == pytest.approx(np.concatenate(expected))


def test_evidence_propagates_across_long_sequence():
    scores = np.zeros(1_000)
    scores[500] = 40
    actual = crf.marginals(scores, np.arange(1_000) == 0, 8.0 * np.eye(2))
    assert actual == pytest.approx((1 + np.tanh(4) ** abs(np.arange(1_000) - 500)) / 2)


def test_loss_matches_enumeration_and_gradient_matches_finite_differences():
    scores = np.array([0.5, -1.0, 2.0, 0.1, -0.3])
    tags = np.array([1, 0, 1, 1, 1], bool)
    is_first = np.array([1, 0, 0, 1, 0], bool)
    weights = np.array([2.0, 2, 2, 1, 1])

    def loss(params):
        return crf.log_loss(
            params[:5], is_first, params[5:].reshape(2, 2), tags, weights
        )

    params = np.append(scores, TRANSITIONS)
    first_prob = enumerate_taggings(scores[:3])[1][0b101]
    second_prob = enumerate_taggings(scores[3:])[1][0b11]
    assert loss(params)[0] == pytest.approx(
        -2 * np.log(first_prob) - np.log(second_prob)
    )
    numerical_gradient = [
        (loss(params + step)[0] - loss(params - step)[0]) / 2e-6
        for step in 1e-6 * np.eye(9)
    ]
    assert np.append(*loss(params)[1:]) == pytest.approx(numerical_gradient, abs=1e-6)


def test_classifies_held_out_texts_despite_training_duplicates(spark, model):
    docs_df = documents(
        spark,
        [(doc_id, generate_document_text(doc_id)) for doc_id in range(1000, 1200)],
    )
    assert collect_sorted_values(drop_toxic(docs_df, model), "doc_id") == [
        n for n in range(1000, 1200) if n % 4
    ]


def test_spans_use_code_point_offsets_in_short_and_long_texts(spark, model):
    texts = [
        "🙂 é “GRUBNIK” ba ba",
        "ba",
        "grubnik",
        f"{generate_text(1, 200_000)} snorvzeta.",
    ]
    restored_model = ToxicityModel.from_json(model.to_json())
    rows = (
        documents(spark, list(enumerate(texts)))
        .select("doc_id", restored_model.judge("text"))
        .collect()
    )
    actual = [
        [texts[doc_id][span.start : span.end] for span in row.spans]
        for doc_id, row in sorted(rows)
    ]
    assert actual == [["GRUBNIK"], [], ["grubnik"], ["snorvzeta"]]


def test_learns_toxic_phrases_of_benign_words_from_span_labels(spark):
    rows, labels = [], []
    for doc_id in range(120):
        toxic = doc_id % 2
        start = len(generate_text(doc_id, 9)) + 1
        phrase = "wet sock" if toxic else f"wet {generate_text(doc_id, 4)} sock"
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, 9)} {phrase} {generate_text(-doc_id, 5 + doc_id % 7)}",
            )
        )
        labels.append((doc_id, toxic, [(start, start + 8)] if toxic else None))
    labels = spark.createDataFrame(
        labels, f"{LABEL_SCHEMA}, marked array<struct<start: int, end: int>>"
    )
    model = train_toxicity_model(documents(spark, rows), labels, spans="marked")
    docs_df = documents(spark, [(1, "ba wet sock ba"), (2, "ba wet ba sock ba")])
    actual = sorted(docs_df.select("doc_id", model.judge("text")["spans"]).collect())
    assert [[span[:2] for span in spans] for _, spans in actual] == [[(3, 11)], []]


def test_drop_toxic_preserves_edge_case_rows_and_input_columns(spark, model):
    filtered_df = drop_toxic(
        documents(
            spark, EDGE_CASE_ROWS + [(4, generate_document_text(4))] * 2, "score"
        ),
        model,
    )
    assert_same_rows(filtered_df.collect(), [(*row, "mine") for row in EDGE_CASE_ROWS])
    assert drop_toxic(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(4, 0)], [(1, 1), (2, 0)]])
def test_predicts_non_toxic_when_training_data_has_no_toxic_words(spark, labels):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    model = train_toxicity_model(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert all(
        0 <= row[0] < 0.5
        for row in docs_df.select(model.judge("text")["score"]).collect()
    )
