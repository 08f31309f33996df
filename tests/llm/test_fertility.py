"""Tests for fertility metrics, checked against reference tokenizers, and their outlier bands."""

import base64
import math
import random
import re
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F

from ridemill.llm.fertility import flag_outlier_documents, compute_document_metrics
from ridemill.llm.text_counts import COUNT_COLUMNS
from ridemill.llm.vocabularies import Vocabulary
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, split_words
from tests.llm.test_byte_bpe import build_reference_encoder
from tests.support.compare import assert_same_rows, collect_sorted_values

PIECES = "piece_bpe_32k.model"
BYTES = "byte_bpe_multi_50k.tiktoken"


@pytest.fixture(scope="module")
def vocabularies():
    return [Vocabulary.load(PIECES), Vocabulary.load(BYTES)]


def create_documents_with_lang(spark, rows, lang="en"):
    df = documents(spark, rows, "measures", "kept", "found", "band_group")
    return df.withColumn("lang", F.lit(lang).cast("string"))


def compute_reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_counts_match_reference_implementation(spark, vocabularies):
    half_repeated = (
        f"{generate_text(1, 15)} {generate_text(2, 30)} {generate_text(1, 15)}"
    )
    texts = ["a b c", "a b c", "a a a a", "x\n \nx\n \nx \n<y>|#\nx", half_repeated]
    texts += [
        half_repeated + " " + generate_text(1, 3),
        generate_text(3, 49),
        generate_text(3, 50),
        generate_text(4, 200_000),
    ]
    rows = EDGE_CASE_ROWS + list(enumerate(texts, 10))
    metrics_df = compute_document_metrics(
        create_documents_with_lang(spark, rows), vocabularies
    )
    expected_counts = [
        (doc_id, *compute_reference_counts(text)) for doc_id, text in rows
    ]
    assert_same_rows(
        metrics_df.select("doc_id", *COUNT_COLUMNS, "base_failed").collect(),
        [(*row, row[1] < 50 or 2 * row[5] > row[1]) for row in expected_counts],
    )


def test_metrics_match_reference_tokenizers(spark, vocabularies):
    texts = [generate_text(1, 80), "naïve ᚠᚢᚦ 漢字 🦜🦜 the the", "Ещё один текст"]
    model = sentencepiece.SentencePieceProcessor()
    ranks = vocabularies[1].ranks()
    model.load(model_proto=vocabularies[0].content)
    reference_encode = build_reference_encoder(ranks)
    fallback_ids = {
        rank
        for token, rank in ranks.items()
        if "\ufffd" in token.decode(errors="replace")
    }
    tokenizers = {
        PIECES: (model.encode, model.is_byte),
        BYTES: (lambda text: reference_encode(f" {text}"), fallback_ids.__contains__),
    }
    rows = compute_document_metrics(
        create_documents_with_lang(spark, list(enumerate(texts)), None), vocabularies
    )
    rows = sorted(rows.collect())
    assert [row.band_group for row in rows] == [
        "script:Latin",
        "script:Latin",
        "script:Cyrillic",
    ]
    for row, text in zip(rows, texts):
        for name, (tokenize, is_fallback) in tokenizers.items():
            ids = tokenize(text)
            probabilities = [count / len(ids) for count in Counter(ids).values()]
            expected = {
                "chars_per_token": len(text.replace(" ", "")) / len(ids),
                "fallback_share": sum(map(is_fallback, ids)) / len(ids),
                "token_entropy": -sum(p * math.log2(p) for p in probabilities),
            }
            actual = {metric: row.measures[f"{name}/{metric}"] for metric in expected}
            assert actual == pytest.approx(expected)


def test_bands_flag_corrupted_text_per_language(spark, vocabularies):
    # Synthetic, deliberately corrupted texts.
    rng = random.Random(0)
    base64_text = " ".join(
        base64.b64encode(rng.randbytes(30)).decode() for _ in range(60)
    )

    def generate_runic_text():
        return " ".join("".join(rng.choices("ᚠᚢᚦᚨᚱᚲᚷᚹ", k=5)) for _ in range(80))

    clean_rows = [
        (doc_id, generate_text(doc_id, 50 + 9 * doc_id)) for doc_id in range(40)
    ]
    df = create_documents_with_lang(
        spark,
        clean_rows + [(100, base64_text), (101, generate_runic_text()), (102, None)],
    ).union(
        create_documents_with_lang(
            spark, [(doc_id, generate_runic_text()) for doc_id in range(200, 205)], None
        )
    )
    flagged_df = flag_outlier_documents(df, vocabularies)
    reasons = dict(
        flagged_df.filter("NOT kept").select("doc_id", "out_of_band").collect()
    )
    assert reasons.keys() == {100, 101, 102}
    assert f"{PIECES}/chars_per_token" in reasons[100]
    assert f"{BYTES}/fallback_share" in reasons[101]


def test_explicit_bands_apply_per_group_with_inclusive_bounds(spark, vocabularies):
    bands = spark.sql(f"""VALUES ('en', '{PIECES}/fallback_share', 0d, 0d),
            ('de', '{PIECES}/token_entropy', 0d, 1d)
        AS bands(band_group, measure, low, high)""")
    df = create_documents_with_lang(spark, [(1, generate_text(1, 60))])
    for doc_id, lang in ((2, "de"), (3, "fr")):
        df = df.union(
            create_documents_with_lang(spark, [(doc_id, generate_text(1, 60))], lang)
        )
    assert collect_sorted_values(
        flag_outlier_documents(df, vocabularies, bands).filter("kept"), "doc_id"
    ) == [1, 3]


def test_flags_all_edge_case_rows_and_handles_empty_table(spark, vocabularies):
    assert (
        flag_outlier_documents(
            create_documents_with_lang(spark, []), vocabularies
        ).collect()
        == []
    )
    flagged_df = flag_outlier_documents(
        create_documents_with_lang(spark, EDGE_CASE_ROWS, None), vocabularies
    )
    assert collect_sorted_values(flagged_df, "kept") == [False] * len(EDGE_CASE_ROWS)
