"""Test PII detection and redaction against Python regex references. All test data is synthetic."""

import random
import re

import pytest

from ridemill.llm.pii import find_pii_spans, redact_documents
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support.compare import assert_same_rows, get_physical_plan


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def is_card(digits):
    luhn_sum = sum(sum(divmod(n << i % 2, 10)) for i, n in enumerate(reversed(digits)))
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


CORE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", lambda text: is_card(extract_digits(text))),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def core_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in CORE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_pii_spans(spark, texts):
    spans_df = documents(spark, list(enumerate(texts))).select(
        "doc_id", find_pii_spans("text")
    )
    return [spans for _, spans in sorted(spans_df.collect())]


def test_core_spans_equal_leftmost_matches_in_code_points(spark):
    fragments = "a@b.c|_|@|.|-| |+|+1 (212) 555-0100|4111111111111111|10.0.0.1|256|007|1|é|🙂|x|\n"
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments.split("|"), k=25)) for _ in range(400)]
    texts += [
        None,
        "",
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "1.2.3." + "9" * 30,
        "1.2.3." + "0" * 30,
    ]
    for text, spans in zip(texts, collect_pii_spans(spark, texts)):
        assert [span[:3] for span in spans if span.core] == core_spans(text), text


def test_checksums_validate_matches_and_context_words_adjust_score(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": [("iban", 0.8)],
        "pay GB83 WEST 1234 5698 7654 32 now": [],
        "my Visa is 4111 1111 1111 1111": [("card", 1.0)],
        "it is 4111 1111 1111 1112": [],
        "order 4111111111111111": [("card", 0.45)],
        "x 378282246310005": [("other_card", 0.55)],
        "serial 378282246310005": [],
        "4111111111111111 5555555555554444": [("other_card", 0.55)] * 2,
        "SSN 123-45-6789": [("ssn", 0.7)],
        "part 123-45-6789": [],
        "SSN 666-45-6789": [],
        "routing 123456780": [("routing_number", 0.6)],
        "routing 123456781": [],
        "12345678Z and 12345678A": [("dni", 0.55)],
        "(212) 555-0100": [("us_phone", 0.55)],
        "+1 (212) 555-0100": [("phone", 0.6)],
        "020 7946 0000, Teléfono": [("local_phone", 0.6)],
        "call" + " " * 60 + "020 7946 0000": [],
    }
    actual = [
        [(span.kind, span.score) for span in spans]
        for spans in collect_pii_spans(spark, cases)
    ]
    assert dict(zip(cases, actual)) == cases


def test_redaction_replaces_only_pii_spans(spark):
    cases = {
        "🙂é a@b.example 10.0.0.1\n10.0.0.2é": "🙂é <EMAIL> <IP>\n<IP>é",
        "x 10.0.0.1@b.example y": "x <EMAIL> y",
        "+1 212 555 0100@b.example!": "<PHONE>!",
        "a@b.c_d@e.f": "<EMAIL><EMAIL>",
    }
    rows = EDGE_CASE_ROWS + [(9, text) for text in cases]
    redacted_df = redact_documents(documents(spark, rows, "spans"))
    expected = EDGE_CASE_ROWS + [(9, text) for text in cases.values()]
    assert_same_rows(redacted_df.collect(), [(*row, "mine") for row in expected])
    assert redact_documents(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("unit", "found"), [("é 10.0.0.1 ", 30_000), ("1234", 0), ("a.b", 1)]
)
def test_long_texts_avoid_stack_overflow_and_quadratic_time(spark, unit, found):
    (spans,) = collect_pii_spans(spark, [unit * 15_000 + "@" + unit * 15_000])
    assert len(spans) == found


def test_redaction_plan_has_no_python_udf_or_shuffle(spark, sample_data):
    docs_df = spark.read.parquet(f"{sample_data}/sf0.001/documents.parquet")
    assert not re.search(
        "Python|Arrow|Exchange", get_physical_plan(redact_documents(docs_df))
    )
