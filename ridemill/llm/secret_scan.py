"""Detect credentials and classify them by how widely they are shared across the corpus.

A key committed by many unrelated owners is assumed to be copied from documentation. A key with a
single owner, however often it occurs, is probably real and may still be valid. Candidate values
are only emitted as hashes, and the scan uses only built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemill.functions import ColumnOrName, as_column
from ridemill.llm.documents import sanitize_text
from ridemill.llm.spans import Match, prefilter_text, let, map_matches, sorted_by
from ridemill.operators.joins import broadcast_if_small
from ridemill.storage import materialize

EXAMPLE_OWNER_THRESHOLD = 3
EXAMPLE_REPOSITORY_THRESHOLD = 10

# Placeholder heuristics: known keywords, a long run of one character, or no digits or capitals.
_PLACEHOLDER = r"(?i:example|sample|dummy|placeholder|change_?me|your[_-]|redacted)|(.)\1{5}|^[a-z_.-]*$"


@dataclass(frozen=True)
class Detector:
    """A regex detection rule for one kind of credential.

    The span covers the full match. The secret is capture group ``group`` and must have at least
    ``min_length`` characters. The pattern only runs on texts that match the cheaper ``trigger``.
    """

    kind: str
    pattern: str
    trigger: str
    group: int = 0
    min_length: int = 1


_SEPARATOR_PATTERN = "[-_:=]"

GENERIC_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        _SEPARATOR_PATTERN,
        group=2,
        min_length=8,
    ),
    Detector("access", "AKIA[A-Z0-9]{12,}", ""),
    Detector("hex", "[0-9a-f]{32,}", ""),
)

# The published formats of common tokens.
FORMAT_DETECTORS = (
    Detector(
        "github",
        r"gh[opsur]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{40,}",
        _SEPARATOR_PATTERN,
    ),
    Detector("slack", r"xox[abeprs]-[A-Za-z0-9-]{20,}", _SEPARATOR_PATTERN),
    Detector("stripe", r"[rs]k_live_[A-Za-z0-9]{20,}", _SEPARATOR_PATTERN),
    Detector("google", r"AIza[A-Za-z0-9_-]{35}", ""),
    Detector("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}+", r"\.eyJ"),
    Detector("bearer", r"Bearer ([A-Za-z0-9+/_.~-]{20,}=*)", "", group=1),
    Detector(
        "url_password",
        r"://[^\s:/@]++:([^\s/@]++)@",
        _SEPARATOR_PATTERN,
        group=1,
        min_length=6,
    ),
    Detector(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s]{40,}+)-----END [A-Z ]++-----",
        _SEPARATOR_PATTERN,
        group=1,
    ),
)

DETECTORS = GENERIC_DETECTORS + FORMAT_DETECTORS


def find_secret_candidates(
    text: ColumnOrName, detectors: Sequence[Detector] = DETECTORS
) -> Column:
    """Return candidate secrets: ``kind``, ``start``, ``end``, ``secret_hash``, ``placeholder``."""

    def run_detectors(filtered_text: Column, trigger: str) -> Column:
        selected = (detector for detector in detectors if detector.trigger == trigger)
        return F.concat(
            *(
                map_matches(
                    filtered_text, d.pattern, partial(_build_hashed_candidate, d)
                )
                for d in selected
            )
        )

    def run_all_detectors(full_text: Column) -> Column:
        triggers = dict.fromkeys(detector.trigger for detector in detectors)
        return F.concat(
            *(
                let(prefilter_text(full_text, t), partial(run_detectors, trigger=t))
                for t in triggers
            )
        )

    return let(sanitize_text(text), run_all_detectors)


def aggregate_ownership(findings: DataFrame) -> DataFrame:
    """Compute ``n_owners``, ``n_repositories`` and ``n_occurrences`` per ``secret_hash``.

    Aggregation is staged to avoid skew: even a secret in a third of all documents is distributed
    by repository rather than sent to one task. A null owner or repository counts as a distinct value.
    """
    per_repository = findings.groupBy("secret_hash", "owner", "repository").count()
    per_owner = per_repository.groupBy("secret_hash", "owner").agg(
        F.count("*").alias("repositories"), F.sum("count").alias("occurrences")
    )
    return per_owner.groupBy("secret_hash").agg(
        F.count("*").alias("n_owners"),
        F.sum("repositories").alias("n_repositories"),
        F.sum("occurrences").alias("n_occurrences"),
    )


def scan_secrets(
    documents: DataFrame,
    owner: ColumnOrName,
    repository: ColumnOrName,
    detectors: Sequence[Detector] = DETECTORS,
    owner_threshold: int = EXAMPLE_OWNER_THRESHOLD,
    repository_threshold: int = EXAMPLE_REPOSITORY_THRESHOLD,
) -> DataFrame:
    """Return each document's ``doc_id`` and ``secrets``, sorted by start and then detector order.

    Each secret has a span in code points, a hash, ``aggregate_ownership`` counts and a ``verdict``:

    - ``example``: has at least ``owner_threshold`` owners, or multiple owners across at least
      ``repository_threshold`` repositories;
    - ``placeholder``: less widespread, but its value matches the placeholder pattern;
    - ``shared``: has more than one owner, for example after a fork;
    - ``live``: looks real and has a single owner.

    Texts of any length are scanned in full, and null or empty texts have no secrets. Each input
    row produces one output row, including duplicates and null ids; duplicates add occurrences but
    not repositories or owners. Other columns are ignored, and empty input gives an empty result.
    """
    scanned = materialize(
        documents.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            as_column(owner).alias("owner"),
            as_column(repository).alias("repository"),
            find_secret_candidates("text", detectors).alias("candidates"),
        ),
        "secret-candidates",
    )
    findings = scanned.select(
        "row", "doc_id", "owner", "repository", F.inline("candidates")
    )

    is_shared = F.col("n_owners") > 1
    is_widely_forked = is_shared & (F.col("n_repositories") >= repository_threshold)
    verdict = (
        F.when((F.col("n_owners") >= owner_threshold) | is_widely_forked, "example")
        .when(F.col("placeholder"), "placeholder")
        .when(is_shared, "shared")
        .otherwise("live")
    )
    count_cols = ("n_owners", "n_repositories", "n_occurrences")
    secret = F.struct(
        "kind", "start", "end", "secret_hash", *count_cols, verdict.alias("verdict")
    )
    kinds = F.lit([detector.kind for detector in detectors])
    sorted_secrets = sorted_by(
        F.col("secrets"),
        lambda span: [span["start"], F.array_position(kinds, span["kind"])],
    )
    # Materialize first: AQE only splits a skewed join key if both sides are plain shuffles.
    ownership = broadcast_if_small(
        materialize(aggregate_ownership(findings), "secret-ownership")
    )
    classified = (
        findings.join(ownership, "secret_hash")
        .groupBy("row", "doc_id")
        .agg(F.collect_list(secret).alias("secrets"))
        .select("doc_id", sorted_secrets.alias("secrets"))
    )
    return classified.union(
        scanned.filter(F.size("candidates") == 0).select("doc_id", F.array())
    )


def _build_hashed_candidate(detector: Detector, match: Match) -> Column:
    secret = match.value
    if detector.group:
        secret = F.regexp_extract(secret, detector.pattern, detector.group)
    candidate = F.struct(
        F.lit(detector.kind).alias("kind"),
        match.start.alias("start"),
        match.end.alias("end"),
        F.sha2(secret, 256).alias("secret_hash"),
        secret.rlike(_PLACEHOLDER).alias("placeholder"),
    )
    return F.when(F.length(secret) >= detector.min_length, candidate)
