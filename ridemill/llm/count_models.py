"""Training and scoring for count-based language models of any size.

A model splits text into keys, such as words or byte n-grams, and assigns each a log probability.
The most frequent keys are sent to every task for a map-side lookup, which resolves nearly all
occurrences, including every hot key. The remaining keys are joined to the full table. Scores do
not depend on which path a key takes, no keys are pruned, and document text is never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridemill.llm.arrays import list_array, row_sums, struct_array
from ridemill.llm.batches import map_texts, prepare_workers, iter_text_chunks
from ridemill.llm.documents import sanitize_text
from ridemill.llm.words import EncodedSequences, lookup_indices
from ridemill.operators.joins import broadcast_if_small
from ridemill.storage import materialize, materialized

# Limits on the number and size of keys in the lookup table sent to each task.
MAX_FREQUENT_KEYS = 500_000
MAX_FREQUENT_KEY_BYTES = 48

_MAX_KEYS_PER_TASK = 1_500_000

Splitter = Callable[[pa.Array], EncodedSequences]


class CountModel(Protocol):
    """A ``key``/``count`` table with functions for splitting texts into keys and scoring them."""

    counts: DataFrame
    split: Splitter

    def weigh(self, keys: DataFrame) -> DataFrame:
        """Return the ``count`` and ``log10`` probability of each distinct ``key``, even if unseen."""


def count_keys(documents: DataFrame, split: Splitter, key_type: str) -> DataFrame:
    """Materialize occurrence counts per key, pre-aggregating each partition before the shuffle."""

    def merge_counts(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        combined = pa.concat_batches(batches)
        keys = combined["key"].dictionary_encode()
        counts = np.bincount(keys.indices, combined["count"]).astype(np.int64)
        return pa.record_batch({"key": keys.dictionary, "count": counts}).filter(
            counts > 0
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for keys in map(split, iter_text_chunks(batch["text"])):
                counts = np.bincount(keys.codes, minlength=len(keys.distinct))
                buffer.append(pa.record_batch({"key": keys.distinct, "count": counts}))
                if sum(map(len, buffer)) > _MAX_KEYS_PER_TASK:
                    yield merge_counts(buffer)
                    buffer.clear()
        if buffer:
            yield merge_counts(buffer)

    prepare_workers(documents.sparkSession)
    partial_counts = documents.select(sanitize_text().alias("text")).mapInArrow(
        count_partition, f"key {key_type}, count bigint"
    )
    return materialize(
        partial_counts.groupBy("key").agg(F.sum("count").alias("count")), "key-counts"
    )


@materialized("document-scores")
def score_documents(
    documents: DataFrame,
    models: Mapping[str, CountModel],
    frequent_keys: int = MAX_FREQUENT_KEYS,
) -> DataFrame:
    """Score documents in one pass over the texts, returning ``doc_id`` and a struct per named model.

    Each struct holds the key count (``n_keys``), the number seen in training (``n_known``) and the
    text's ``log10`` probability. Texts are not truncated, and null text is treated as empty. The
    output has one row per input row, including duplicates and null ids, so empty input yields empty
    output. Other columns are ignored.
    """
    lookups = {
        name: (
            model.split,
            model.weigh(_most_frequent(model.counts, frequent_keys)).toArrow(),
        )
        for name, model in models.items()
    }
    result_schema = ", ".join(
        f"{name} struct<n_keys: bigint, n_known: bigint, log10: double, "
        f"rare: array<{model.counts.schema['key'].dataType.simpleString()}>>"
        for name, model in models.items()
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        fields = {
            name: _look_up_frequent_keys(split(texts), table)
            for name, (split, table) in lookups.items()
        }
        return struct_array(**fields)

    partial_scores = documents.select(
        "doc_id", map_texts("text", score_batch, result_schema).alias("found")
    )
    partial_scores = partial_scores.select(
        F.monotonically_increasing_id().alias("_row"), "doc_id", "found.*"
    )
    scores = partial_scores = materialize(partial_scores, "frequent-key-scores")
    for name in models:
        scores = scores.withColumn(name, F.col(name).dropFields("rare"))
    for name, model in models.items():
        rare_scores = _aggregate_rare_keys(
            partial_scores.select("_row", F.explode(f"{name}.rare").alias("key")), model
        )
        totals = (
            (F.col(name)[field] + F.coalesce(f"_rare_{field}", F.lit(0))).alias(field)
            for field in ("n_known", "log10")
        )
        scores = (
            scores.join(rare_scores, "_row", "left")
            .withColumn(name, F.struct(f"{name}.n_keys", *totals))
            .select(partial_scores.columns)
        )
    return scores.drop("_row")


def _most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` of the most frequent keys within the key size limit.

    The count threshold comes from a histogram with fewer than 600 rows.
    """
    short_keys = counts.filter(
        F.octet_length(F.col("key").cast("string")) <= MAX_FREQUENT_KEY_BYTES
    )
    min_count = (
        short_keys.groupBy(F.floor(8 * F.log2("count")))
        .agg(F.min("count").alias("least"), F.count("*").alias("keys"))
        .withColumn("keys", F.sum("keys").over(Window.orderBy(F.desc("least"))))
        .filter(F.col("keys") <= limit)
        .agg(F.min("least"))
        .first()[0]
    )
    return short_keys.filter(F.col("count") >= F.lit(min_count)).select("key")


def _look_up_frequent_keys(keys: EncodedSequences, table: pa.Table) -> pa.StructArray:
    positions = lookup_indices(
        table["key"].combine_chunks().cast(keys.distinct.type), keys.distinct
    )
    log10 = np.append(table["log10"].to_numpy(), 0.0)[positions]
    rare_idx = np.flatnonzero((positions < 0).take(keys.codes))
    rare_offsets = np.searchsorted(rare_idx, keys.bounds)
    return struct_array(
        n_keys=keys.lengths,
        n_known=keys.lengths - np.diff(rare_offsets),
        log10=row_sums(log10.take(keys.codes), keys.bounds),
        rare=list_array(keys.distinct.take(keys.codes[rare_idx]), rare_offsets),
    )


def _aggregate_rare_keys(occurrences: DataFrame, model: CountModel) -> DataFrame:
    weights = materialize(
        model.weigh(occurrences.select("key").distinct()), "rare-keys"
    )
    return (
        occurrences.join(broadcast_if_small(weights), "key")
        .groupBy("_row")
        .agg(
            F.expr("count_if(count > 0) AS _rare_n_known"),
            F.expr("sum(log10) AS _rare_log10"),
        )
    )
