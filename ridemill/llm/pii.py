"""PII detection and redaction using built-in Spark functions, without a shuffle.

A regular expression finds candidate spans, a checksum or range check validates them, and context
words raise or lower their confidence score.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemill.functions import ColumnOrName
from ridemill.llm import checksums
from ridemill.llm.documents import sanitize_text
from ridemill.llm.spans import (
    Match,
    prefilter_text,
    let,
    map_matches,
    replace_spans,
    sorted_by,
    drop_nested_spans,
)

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
POSITIVE_CONTEXT_BONUS = 0.3
NEGATIVE_CONTEXT_PENALTY = 0.25

# Context words suggesting that a number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = (
    "version",
    "build",
    "section",
    "isbn",
    "serial",
    "order",
    "invoice",
    "tracking",
)

_CARD_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "karte",
    "carte",
    "tarjeta",
)
_PHONE_WORDS = (
    "phone",
    "call",
    "tel",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)


@dataclass(frozen=True)
class Recognizer:
    """Matching, validation and scoring rules for one kind of PII.

    The pattern only runs on texts that match the cheaper ``trigger``. Validated spans of a ``core``
    kind are always reported. Others must meet the minimum score and not be nested in another span.
    """

    kind: str
    pattern: str
    score: float
    supporting_words: Sequence[str]
    confirm: Callable[[Column], Column] = F.isnotnull
    trigger: str = "[0-9]"
    core: bool = False


RECOGNIZERS = (
    Recognizer(
        "email",
        # Anchor at the start of the local part or the end of the last match to run in linear time.
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        ("email", "mail", "contact", "courriel", "correo"),
        trigger="@",
        core=True,
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        0.6,
        ("ip", "address", "host", "server", "client", "login"),
        checksums.is_ipv4,
        core=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.7,
        _CARD_WORDS,
        lambda value: checksums.passes_luhn(value, 16, 19),
        core=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.6,
        _PHONE_WORDS,
        lambda value: F.length(checksums.extract_digits(value)).between(8, 15),
        core=True,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        0.8,
        ("iban", "account", "bank", "transfer", "konto", "compte", "cuenta"),
        checksums.passes_mod_97,
    ),
    # Shorter card numbers, and card numbers adjacent to another number.
    Recognizer(
        "other_card",
        r"(?<![0-9])(?:[0-9]{4}(?:[ -]?[0-9]{4}){3}|3[0-9]{3}[ -]?[0-9]{6}[ -]?[0-9]{4,5})\b",
        0.55,
        _CARD_WORDS,
        lambda value: checksums.passes_luhn(value, 14, 16),
    ),
    Recognizer(
        "us_phone",
        r"(?:\+1 )?\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        0.55,
        _PHONE_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9])[0-9]{2,5}(?:[ ./-][0-9]{2,8}){1,4}(?![0-9])",
        0.3,
        _PHONE_WORDS,
        lambda value: F.length(checksums.extract_digits(value)).between(9, 12),
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        0.4,
        ("ssn", "social security", "taxpayer"),
        checksums.is_issuable_ssn,
    ),
    Recognizer(
        "routing_number",
        r"\b[0-9]{9}\b",
        0.3,
        ("routing", "aba", "wire", "bank"),
        checksums.is_routing_number,
    ),
    Recognizer(
        "dni",
        r"\b[0-9]{8}-?[A-Z]\b",
        0.55,
        ("dni", "nif", "documento"),
        checksums.has_dni_letter,
    ),
)


def find_pii_spans(
    text: ColumnOrName,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return all PII spans in a text of any length, sorted by recognizer order and start offset.

    Each span has ``kind``, ``score``, ``core``, and start and end offsets in code points and bytes.
    Null or empty texts have no spans. Core spans of different kinds may overlap or coincide.
    """

    def run_recognizers(filtered_text: Column, trigger: str) -> Column:
        selected = (r for r in recognizers if r.trigger == trigger)
        return F.concat(
            *(
                map_matches(filtered_text, r.pattern, partial(_score_match, r))
                for r in selected
            )
        )

    triggers = dict.fromkeys(recognizer.trigger for recognizer in recognizers)
    candidate_spans = F.concat(
        *(
            let(
                prefilter_text(sanitize_text(text), t),
                partial(run_recognizers, trigger=t),
            )
            for t in triggers
        )
    )
    accepted_spans = F.filter(
        candidate_spans, lambda span: span["core"] | (span["score"] >= min_score)
    )
    kinds = F.lit([recognizer.kind for recognizer in recognizers])
    return sorted_by(
        drop_nested_spans(accepted_spans, lambda span: span["core"]),
        lambda span: [F.array_position(kinds, span["kind"]), span["start"]],
    )


def redact_documents(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``<EMAIL>``.

    All rows and other columns are preserved, including duplicates and null ids. Texts without PII,
    including null or empty ones, are unchanged. Overlapping spans are merged into one placeholder.
    """

    def redact(spans: Column) -> Column:
        redacted_text = replace_spans(
            sanitize_text(),
            spans,
            lambda span: F.format_string("<%s>", F.upper(span["kind"])),
        )
        return F.when(F.size(spans) > 0, redacted_text).otherwise(F.col("text"))

    spans = find_pii_spans("text", recognizers, min_score)
    return documents.withColumn("text", let(spans, redact))


def _score_match(recognizer: Recognizer, match: Match) -> Column:
    width = F.lit(CONTEXT_CHARS)
    context = F.concat_ws(" ", F.right(match.before, width), F.left(match.after, width))

    def has_context_word(words: Sequence[str]) -> Column:
        return context.rlike(rf"(?iU)\b(?:{'|'.join(words) or '(?!)'})\b").cast("int")

    score = (
        recognizer.score
        + POSITIVE_CONTEXT_BONUS * has_context_word(recognizer.supporting_words)
        - NEGATIVE_CONTEXT_PENALTY * has_context_word(NEGATIVE_CONTEXT_WORDS)
    )
    span = F.struct(
        F.lit(recognizer.kind).alias("kind"),
        match.start.alias("start"),
        match.end.alias("end"),
        match.byte_start.alias("byte_start"),
        match.byte_end.alias("byte_end"),
        F.round(F.least(score, F.lit(1.0)), 2).alias("score"),
        F.lit(recognizer.core).alias("core"),
    )
    return F.when(recognizer.confirm(match.value), span)
