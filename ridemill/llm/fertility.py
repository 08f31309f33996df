"""Document quality filter based on tokenizer fertility.

Public vocabularies are trained on real text, so documents that tokenize into unusually short, rare
or repetitive tokens are seldom prose: encoded blobs, mojibake, all-caps text, gibberish. Normal
ranges vary by language, so outlier bounds are fitted per language, or per script for documents
without a language. Texts are read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemill.llm.arrays import (
    flatten_lists,
    list_array,
    to_python_strings,
    row_sums,
    struct_array,
)
from ridemill.llm.batches import map_texts
from ridemill.llm.text_counts import COUNT_COLUMNS, text_counts
from ridemill.llm.vocabularies import SPLIT_PATTERN, Vocabulary
from ridemill.llm.words import WordEncoder, split_words, worker_memo
from ridemill.operators.joins import broadcast_if_small
from ridemill.operators.percentiles import exact_percentiles
from ridemill.storage import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Minimum interquartile range per metric, so that bounds stay wide on a homogeneous corpus.
MIN_SPREADS = {"chars_per_token": 0.15, "fallback_share": 0.02, "token_entropy": 0.6}

SCRIPTS = (
    *(
        "Latin",
        "Cyrillic",
        "Greek",
        "Armenian",
        "Georgian",
        "Hebrew",
        "Arabic",
        "Ethiopic",
    ),
    *(
        "Devanagari",
        "Bengali",
        "Tamil",
        "Telugu",
        "Thai",
        "Hangul",
        "Hiragana",
        "Katakana",
        "Han",
    ),
)


def flag_outlier_documents(
    documents: DataFrame,
    vocabularies: Sequence[Vocabulary],
    bounds: DataFrame | None = None,
) -> DataFrame:
    """Return each document's metrics, its ``out_of_band`` metric names and a ``kept`` flag.

    ``bounds`` has the schema returned by ``fit_outlier_bounds`` and is fitted on the full input by
    default. Groups without bounds are evaluated on ``base_failed`` only. Bounds are inclusive.
    See ``compute_document_metrics`` for null and duplicate handling.
    """
    metrics_df = compute_document_metrics(documents, vocabularies)
    if bounds is None:
        metrics_df = materialize(metrics_df, "fertility")
        bounds = fit_outlier_bounds(metrics_df)
    group_bounds = bounds.groupBy("band_group").agg(
        F.sort_array(F.collect_list(F.struct("measure", "low", "high"))).alias("bands")
    )
    violations_sql = "filter(bands, band -> measures[band.measure] NOT BETWEEN band.low AND band.high)"
    return (
        metrics_df.join(
            broadcast_if_small(materialize(group_bounds, "bands")), "band_group", "left"
        )
        .withColumn(
            "out_of_band", F.expr(f"coalesce({violations_sql}.measure, array())")
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("out_of_band") == 0))
        .select(
            "doc_id",
            *COUNT_COLUMNS,
            "base_failed",
            "kept",
            "band_group",
            "measures",
            "out_of_band",
        )
    )


def compute_document_metrics(
    documents: DataFrame, vocabularies: Sequence[Vocabulary]
) -> DataFrame:
    """Compute basic counts, ``band_group`` and fertility ``measures`` over each full text.

    ``vocabularies`` are SentencePiece models or ``.tiktoken`` rank files. Every word is encoded
    with a leading space, so whitespace has no effect. ``measures`` maps ``<file>/<measure>`` to
    characters per token, the fraction of byte or partial-character tokens, and token entropy in
    bits. ``base_failed`` flags texts with fewer than ``MIN_WORDS`` words, or with more than
    ``MAX_REPEATED_PERCENT`` percent of their words in repeated phrases.

    Null or empty texts get all-zero metrics and fail. A null ``lang`` falls back to the text's
    dominant script. Returns exactly one row per input row, including duplicates and null ids.
    Columns other than ``doc_id``, ``text`` and ``lang`` are ignored.
    """
    count_fields = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    text_metrics = map_texts(
        "text",
        lambda texts: _compute_text_metrics(texts, tuple(vocabularies)),
        f"{count_fields}, script string, values array<double>",
    )
    metric_names = [
        f"{vocab.name}/{metric}" for vocab in vocabularies for metric in MIN_SPREADS
    ]
    base_failed_sql = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    return (
        documents.select("doc_id", "lang", text_metrics.alias("found"))
        .select("doc_id", "lang", "found.*")
        .select(
            "doc_id",
            *COUNT_COLUMNS,
            F.expr(base_failed_sql).alias("base_failed"),
            F.coalesce("lang", F.concat(F.lit("script:"), "script")).alias(
                "band_group"
            ),
            F.map_from_arrays(F.lit(metric_names), "values").alias("measures"),
        )
    )


def fit_outlier_bounds(metrics_df: DataFrame, iqr_multiplier: float = 3.0) -> DataFrame:
    """Fit ``low`` and ``high`` bounds for each ``measure`` in each ``band_group``.

    Bounds lie ``iqr_multiplier`` interquartile ranges beyond the quartiles of all documents that
    pass the base rules. Quartiles are computed from counts of values rounded to three decimals,
    which scales to any group size.
    """
    metric_values = (
        metrics_df.filter("NOT base_failed")
        .select("band_group", F.explode("measures").alias("measure", "value"))
        .withColumn("value", F.round("value", 3))
    )
    quartiles = exact_percentiles(
        metric_values,
        ["band_group", "measure"],
        "value",
        {"lower": 25, "upper": 75},
        "n_documents",
    )
    margin = iqr_multiplier * F.greatest(
        F.col("upper") - F.col("lower"), _min_spread("measure")
    )
    return quartiles.select(
        "band_group",
        "measure",
        (F.col("lower") - margin).alias("low"),
        (F.col("upper") + margin).alias("high"),
        "n_documents",
    )


def _min_spread(metric_col: str) -> Column:
    min_spreads = F.map_from_arrays(
        F.lit(list(MIN_SPREADS)), F.lit(list(MIN_SPREADS.values()))
    )
    return min_spreads[F.substring_index(metric_col, "/", -1)]


@dataclass(frozen=True)
class _Tokenizer:
    encode: Callable[[list[str]], list[list[int]]]
    is_fallback: np.ndarray


@lru_cache(maxsize=4)
def _load_tokenizer(vocabulary: Vocabulary) -> _Tokenizer:
    if vocabulary.name.endswith(".tiktoken"):
        ranks = vocabulary.ranks()
        encode = tiktoken.Encoding(
            vocabulary.name,
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        ).encode_ordinary
        is_partial = np.zeros(max(ranks.values()) + 1, bool)
        for token, rank in ranks.items():
            is_partial[rank] = token.decode(errors="ignore").encode() != token
        return _Tokenizer(
            lambda words: [encode(f" {word}") for word in words], is_partial
        )
    model = sentencepiece.SentencePieceProcessor(model_proto=vocabulary.content)
    is_fallback = [
        model.is_byte(piece) or model.is_unknown(piece) for piece in range(len(model))
    ]
    return _Tokenizer(
        lambda words: model.encode(words, num_threads=1), np.array(is_fallback)
    )


def _build_word_encoder(*vocabularies: Vocabulary) -> WordEncoder:
    """Build a word encoder over all vocabularies, offsetting their ids into consecutive ranges."""

    def encode_words(words: pa.Array) -> pa.ListArray:
        chunks, id_offset = [], 0
        for tokenizer in map(_load_tokenizer, vocabularies):
            for batch in batched(to_python_strings(words), 4096):
                ids, offsets = flatten_lists(
                    pa.array(tokenizer.encode([*batch]), pa.list_(pa.int32()))
                )
                chunks.append(list_array(ids + id_offset, offsets))
            id_offset += len(tokenizer.is_fallback)
        word_order = (
            np.arange(len(words) * len(vocabularies)).reshape(-1, len(words)).T.ravel()
        )
        ids, offsets = flatten_lists(pa.concat_arrays(chunks).take(word_order))
        return list_array(ids, offsets[:: len(vocabularies)])

    return encode_words


def _compute_text_metrics(
    texts: pa.Array, vocabularies: tuple[Vocabulary, ...]
) -> pa.StructArray:
    words = split_words(texts)
    counts = text_counts(texts, words)
    ids, offsets = worker_memo(_build_word_encoder, *vocabularies).encode(words)
    fallback_masks = [
        _load_tokenizer(vocabulary).is_fallback for vocabulary in vocabularies
    ]
    *id_offsets, n_ids = np.cumsum([0, *map(len, fallback_masks)]).tolist()

    # Count tokens by (text, id) key. Sorting makes each (text, vocabulary) a contiguous segment.
    base_keys = (
        np.arange(len(texts) + 1, dtype=np.min_scalar_type((len(texts) + 1) * n_ids))
        * n_ids
    )
    keys, freqs = np.unique(
        np.repeat(base_keys[:-1], np.diff(offsets)) + ids.astype(base_keys.dtype),
        return_counts=True,
    )
    segments = np.append(
        np.searchsorted(keys, (base_keys[:-1, None] + id_offsets).ravel()), len(keys)
    )
    n_tokens = np.maximum(row_sums(freqs, segments), 1)
    metrics = {
        "chars_per_token": np.repeat(counts["word_chars"], len(vocabularies))
        / n_tokens,
        "fallback_share": row_sums(
            freqs * np.concatenate(fallback_masks)[keys % n_ids], segments
        )
        / n_tokens,
        "token_entropy": np.log2(n_tokens)
        - row_sums(freqs * np.log2(freqs), segments) / n_tokens,
    }
    matrix = np.column_stack([metrics[metric] for metric in MIN_SPREADS]).reshape(
        len(texts), -1
    )
    return struct_array(
        **counts,
        script=pa.array(map(_dominant_script, to_python_strings(texts)), pa.string()),
        values=list_array(matrix.ravel(), np.arange(len(texts) + 1) * matrix.shape[1]),
    )


def _dominant_script(text: str) -> str:
    script_ids = _build_script_lookup().take(
        np.frombuffer(text.encode("utf-32-le"), "<u4")
    )
    script_counts = np.bincount(script_ids, minlength=2)[1:]
    return SCRIPTS[script_counts.argmax()] if script_counts.any() else "Other"


@cache
def _build_script_lookup() -> np.ndarray:
    """Map each code point to its script's 1-based index in ``SCRIPTS``, or 0 if not listed."""
    lookup = np.zeros(0x110000, np.uint8)
    planes_with_letters = "".join(map(chr, range(0x40000)))
    for script_id, script in enumerate(SCRIPTS, 1):
        for match in regex.finditer(rf"\p{{Script={script}}}+", planes_with_letters):
            lookup[match.start() : match.end()] = script_id
    return lookup
