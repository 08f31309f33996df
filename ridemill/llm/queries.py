"""Queries that run each corpus operator on a directory of tables with production settings.

The directory contains ``documents`` and, for some queries, ``labels``, ``benchmark`` or
``conversations``. Vocabulary files are looked up in ``$TOKENIZER_DIR``.
"""

import hashlib
from collections.abc import Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemill.llm import byte_bpe, pii, secret_scan, toxicity
from ridemill.llm.arrays import flatten_lists
from ridemill.llm.count_models import score_documents
from ridemill.llm.decontamination import find_contamination
from ridemill.llm.documents import in_fold
from ridemill.llm.fertility import flag_outlier_documents
from ridemill.llm.jaccard import JaccardJoin
from ridemill.llm.perspectives import rotate_perspectives
from ridemill.llm.ppm import PpmModel
from ridemill.llm.spans import format_spans
from ridemill.llm.token_store import TokenStore
from ridemill.llm.toxicity_training import train_toxicity_model
from ridemill.llm.unigram import UnigramModel
from ridemill.llm.vocabularies import Vocabulary
from ridemill.storage import new_scratch_path

FERTILITY_VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")
BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
STORE_VOCABULARY = "word_bpe_49k.json"
STORE_END_ID = 2

# Folds held out from training, as (number of folds, held-out fold index).
TOXICITY_HOLDOUT = (5, 0)
LANGUAGE_MODEL_HOLDOUT = (7, 2)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fit_toxicity(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the held-out fold."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(*TOXICITY_HOLDOUT))
    return train_toxicity_model(read_table(spark, data_dir, "documents"), labels)


def tokeniser_fertility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outlier documents by text statistics and tokeniser fertility under two vocabularies."""
    vocabularies = [Vocabulary.load(file) for file in FERTILITY_VOCABULARIES]
    return flag_outlier_documents(
        read_table(spark, data_dir, "documents"), vocabularies
    )


def secret_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect credentials in each document and distinguish copied examples from live secrets.

    Each source is treated as an owner, and each of its documents as a repository.
    """
    documents = read_table(spark, data_dir, "documents")
    kinds = [detector.kind for detector in secret_scan.GENERIC_DETECTORS]
    return secret_scan.scan_secrets(
        documents, owner="source", repository="doc_id"
    ).select(
        "doc_id",
        *_span_summary("secrets", kinds),
        *(
            _count_spans("secrets", "verdict", verdict)
            for verdict in ("live", "example")
        ),
        "secrets",
    )


def toxic_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and return the offsets of its toxic words."""
    verdict = fit_toxicity(spark, data_dir).judge("text")
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", verdict.alias("verdict"))
        .select(
            "doc_id",
            in_fold(*TOXICITY_HOLDOUT).alias("held_out"),
            "verdict.score",
            (F.col("verdict.score") >= toxicity.THRESHOLD)
            .cast("int")
            .alias("predicted"),
            "verdict.toxic_tokens",
            "verdict.spans",
        )
    )


def grammar_token_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as grammar-compressed token ids, then read back a per-document summary."""
    store = TokenStore(spark, output_dir or new_scratch_path(spark, "token-store"))
    documents = read_table(spark, data_dir, "documents")
    store.write(documents, Vocabulary.load(STORE_VOCABULARY), STORE_END_ID)
    checksum = F.crc32("ids").alias("ids_crc32")
    return store.documents().select("doc_id", "start", "n_tokens", checksum)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document, validated by checksums and scored by context."""
    kinds = [recognizer.kind for recognizer in pii.RECOGNIZERS if recognizer.core]
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", pii.find_pii_spans("text").alias("found"))
        .select(
            "doc_id",
            *_span_summary("found", kinds),
            F.col("found.score").alias("scores"),
        )
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning digests of both results."""
    vocabulary = Vocabulary.load(BYTE_VOCABULARY)
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", byte_bpe.encode("text", vocabulary).alias("ids"))
        .select(
            "doc_id",
            F.size("ids").cast("bigint").alias("n_tokens"),
            F.arrow_udf(_sha256_of_ids, "string")("ids").alias("ids_sha256"),
            F.sha2(byte_bpe.decode("ids", vocabulary), 256).alias("decoded_sha256"),
        )
    )


def ppm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a byte PPM model of the corpus and a word unigram baseline."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(*LANGUAGE_MODEL_HOLDOUT)
    train_df = documents.filter(~held_out)
    baseline = UnigramModel.train(train_df)
    scores = score_documents(
        documents, {"words": baseline, "bytes": PpmModel.train(train_df)}
    )
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("words.n_keys").alias("n_tokens"),
        "words.n_known",
        F.lit(baseline.n_tokens).cast("bigint").alias("train_tokens"),
        F.col("words.log10").alias("base_score"),
        F.col("bytes.log10").alias("score"),
        F.expr("-bytes.log10 / log10(2) / bytes.n_keys AS bits_per_byte"),
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 90% Jaccard similarity over three-word shingles."""
    return JaccardJoin(words=3, percent=90).link(
        read_table(spark, data_dir, "documents")
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation once per participant, with a mask of that participant's turns."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations"))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find benchmark passages in each document, including those with word substitutions."""
    documents = read_table(spark, data_dir, "documents")
    return find_contamination(documents, read_table(spark, data_dir, "benchmark"))


QUERIES = (
    tokeniser_fertility,
    secret_ownership,
    toxic_spans,
    grammar_token_store,
    personal_data,
    byte_bpe_round_trip,
    ppm_scores,
    jaccard_components,
    chat_perspectives,
    benchmark_overlaps,
)


def _count_spans(spans_col: str, field: str, value: str) -> Column:
    matching = F.filter(spans_col, lambda span: span[field] == value)
    return F.size(matching).cast("bigint").alias(f"n_{value}")


def _span_summary(spans_col: str, base_kinds: Sequence[str]) -> list[Column]:
    """Return a span count per base kind, one digest of those spans, and all spans as text."""
    base_spans = F.filter(spans_col, lambda span: span["kind"].isin(*base_kinds))
    return [
        *(_count_spans(spans_col, "kind", kind) for kind in base_kinds),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col(spans_col)).alias("spans"),
    ]


def _sha256_of_ids(lists: pa.Array) -> pa.Array:
    """Return the SHA-256 digest of each list, packed as little-endian 32-bit integers."""
    ids, bounds = flatten_lists(lists)
    packed = ids.astype("<i4", copy=False)
    digests = (
        hashlib.sha256(packed[a:b]).hexdigest() for a, b in pairwise(bounds.tolist())
    )
    return pa.array(digests, pa.string())
