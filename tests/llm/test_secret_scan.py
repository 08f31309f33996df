"""Test secret detection and ownership-based classification. All credentials are synthetic."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from ridemill.llm.secret_scan import scan_secrets
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support.compare import assert_same_rows

ASSIGNMENT_PATTERN = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
GENERIC_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 8),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def generic_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in GENERIC_RULES.items()
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def generate_fake_key(seed):
    return hashlib.sha1(seed.encode()).hexdigest()


def collect_secrets(spark, texts):
    docs_df = documents(spark, list(enumerate(texts)))
    return [
        secrets
        for _, secrets in sorted(scan_secrets(docs_df, F.lit("a"), "doc_id").collect())
    ]


def test_generic_spans_equal_leftmost_matches_in_code_points(spark):
    fragments = "Token|API_KEY|passwd|=|:| |'|\"|AKIA|ABCDEF12|0123456789abcdef|abc|é|🙂|\n|toKen"
    rng = random.Random(2)
    texts = ["".join(rng.choices(fragments.split("|"), k=40)) for _ in range(500)]
    texts += [
        "AKIA" + "B" * 11,
        "AKIA" + "B" * 12,
        "a" * 31,
        "secret=1234567",
        "secret=12345678",
    ]
    texts += ["f" * 500_000, f"é token: {generate_fake_key('long')}\n" * 10_000]
    for text, secrets in zip(texts, collect_secrets(spark, texts)):
        assert [secret[:3] for secret in secrets] == generic_spans(text), text[:200]


def test_detects_known_token_formats_without_exposing_secret_values(spark):
    body = "Zq7" * 14
    texts = {
        "github": f"ghp_{body}",
        "slack": f"xoxb-{body}",
        "stripe": f"sk_live_{body}",
        "google": f"AIza{body}",
        "jwt": f"eyJ{body}.eyJ{body}.{body}",
        "bearer": f"Bearer {body}",
        "url_password": f"db://user:{body}@host.example",
        "private_key": f"-----BEGIN EC PRIVATE KEY-----\n{body}\n-----END EC PRIVATE KEY-----",
    }
    actual = collect_secrets(spark, texts.values())
    assert [[secret.kind for secret in secrets] for secrets in actual] == [
        [kind] for kind in texts
    ]
    assert body not in str(actual)


def test_ownership_distinguishes_examples_from_live_credentials(spark):
    locations = {
        "manual": [("ann", "a"), ("bob", "a"), (None, None)],
        "own": [("ann", f"repository {i % 20}") for i in range(60)],
        "forked": [("ann", "a"), ("bob", "a")],
        "template": [("ann", "a"), *(("bob", str(i)) for i in range(9))],
    }
    rows = [
        (generate_fake_key(name), *location)
        for name in locations
        for location in locations[name]
    ]
    rows += [
        ("password = changeme123", "ann", "a"),
        (f"token={generate_fake_key('own')}", "ann", "b"),
    ]
    schema = "doc_id bigint, text string, who string, repo string"
    docs_df = spark.createDataFrame(
        [(doc_id, *row) for doc_id, row in enumerate(rows)], schema
    )
    secrets_df = scan_secrets(docs_df, "who", "repo").select(F.inline("secrets"))
    assert_same_rows(
        secrets_df.select("verdict", "n_owners", "n_repositories").distinct().collect(),
        [
            ("example", 3, 3),
            ("live", 1, 21),
            ("shared", 2, 2),
            ("example", 2, 10),
            ("placeholder", 1, 1),
        ],
    )


def test_scan_preserves_row_count_for_edge_cases_and_empty_input(spark):
    secret_rows = [
        (None, generate_fake_key("a")),
        (9, generate_fake_key("b")),
        (9, generate_fake_key("b")),
    ]
    docs_df = documents(
        spark, EDGE_CASE_ROWS + secret_rows, "row", "secrets", "kind", "owner"
    )
    result_df = scan_secrets(docs_df, "owner", "doc_id").select(
        "doc_id", "secrets.n_repositories"
    )
    expected = [(doc_id, []) for doc_id, _ in EDGE_CASE_ROWS] + [
        (doc_id, [1]) for doc_id, _ in secret_rows
    ]
    assert_same_rows(result_df.collect(), expected)
    assert scan_secrets(documents(spark, []), "doc_id", "doc_id").collect() == []
