"""On-disk storage for a tokenised corpus, with per-shard grammar compression and random access.

A store is a directory of two Parquet tables. Each row of ``shards`` holds consecutive documents as
one Re-Pair grammar. The shards written by one task form a run, and ``runs`` records each run's
start offset in the corpus. Spark commits the files, so task retries leave no duplicates, and
``runs`` is written last, so an incomplete store cannot be read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridemill.llm.arrays import (
    lengths_to_offsets,
    list_array,
    get_string_buffers,
    string_array,
)
from ridemill.llm.batches import BATCH_BYTES, prepare_workers, iter_row_slices
from ridemill.llm.caching_encoder import CachingEncoder
from ridemill.llm.documents import sanitize_text
from ridemill.llm.grammar import Grammar
from ridemill.llm.vocabularies import Vocabulary
from ridemill.operators.joins import broadcast_if_small

SHARD_TOKENS = 1 << 20

_SORT_PREFIX_CHARS = 32
_GRAMMAR_PARTS = ("terminals", "rules", "lengths", "sequence")
_SHARD_SCHEMA = (
    "run int, offset bigint, n_tokens bigint, doc_ids array<bigint>, doc_lengths array<bigint>, "
    + ", ".join(f"{part} binary" for part in _GRAMMAR_PARTS)
)
_RUN_SCHEMA = "run int, run_start bigint, run_tokens bigint"
# Rows are large and distinct: use small row groups, per-row size checks and no dictionary encoding.
_WRITE_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class TokenStore:
    """The token ids of a corpus, stored under ``path`` in ascending ``doc_id`` order."""

    spark: SparkSession
    path: str

    def write(
        self,
        documents: DataFrame,
        vocabulary: Vocabulary,
        end_id: int,
        shard_tokens: int = SHARD_TOKENS,
    ) -> None:
        """Encode every text with a ``tokenizers`` file, append ``end_id`` and store the ids.

        The directory must not already contain a store. A null or empty text is stored as just
        ``end_id``. Documents never span shards: a shard ends after the document that fills it.
        Every row is stored, including duplicates. Null ids sort first, and ties on id are broken
        by text prefix and then by text hash. Other columns are ignored, and empty input gives an
        empty store.
        """
        prepare_workers(self.spark)
        encoder = CachingEncoder.of(vocabulary)

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            offset = 0
            for doc_ids, ids, bounds in _encode_batches(batches, encoder, end_id):
                for rows in iter_row_slices(bounds, shard_tokens):
                    doc_bounds = bounds[rows.start : rows.stop + 1]
                    yield _build_shard(
                        offset,
                        doc_ids[rows],
                        np.diff(doc_bounds),
                        ids[doc_bounds[0] : doc_bounds[-1]],
                    )
                    offset += doc_bounds[-1] - doc_bounds[0]

        # Compact range keys let rows with the same id span partitions. Adding the partition id also
        # splits exact duplicates, whose relative order does not matter.
        sort_keys = (
            "doc_id",
            F.substring("text", 1, _SORT_PREFIX_CHARS),
            F.xxhash64("text"),
        )
        (
            documents.select(F.col("doc_id").cast("bigint"), "text")
            .repartitionByRange(*sort_keys, F.spark_partition_id())
            .sortWithinPartitions(*sort_keys)
            .withColumn("text", sanitize_text())
            .mapInArrow(encode_partition, _SHARD_SCHEMA)
            .write.options(**_WRITE_OPTIONS)
            .parquet(f"{self.path}/shards")
        )
        # There is only one row per write task, so an unpartitioned window is safe.
        preceding_runs = Window.orderBy("run").rowsBetween(
            Window.unboundedPreceding, -1
        )
        (
            self._read("shards", _SHARD_SCHEMA)
            .groupBy("run")
            .agg(F.sum("n_tokens").alias("run_tokens"))
            .withColumn(
                "run_start",
                F.coalesce(F.sum("run_tokens").over(preceding_runs), F.lit(0)),
            )
            .write.parquet(f"{self.path}/runs")
        )

    def shards(self) -> DataFrame:
        """Return the stored shards, each with the corpus offset of its first token as ``start``."""
        runs = broadcast_if_small(self._read("runs", _RUN_SCHEMA))
        joined = self._read("shards", _SHARD_SCHEMA).join(runs, "run")
        start = (F.col("run_start") + F.col("offset")).alias("start")
        return joined.select(
            "run", start, "n_tokens", "doc_ids", "doc_lengths", *_GRAMMAR_PARTS
        )

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

        ``ids`` is binary: little-endian uint32 values, the format training loaders memory-map.
        """
        prepare_workers(self.spark)
        schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        return self.shards().mapInArrow(_expand_documents, schema)

    def window(self, start: int, stop: int) -> DataFrame:
        """Return the tokens in ``[start, stop)`` as one row of ``start`` and ``ids`` per shard.

        Only files of runs that overlap the range are read, and only the rules needed are expanded.
        """
        prepare_workers(self.spark)

        def expand_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard, grammar in _iter_grammars(batches):
                shard_start = shard["start"].as_py()
                slice_start = max(start, shard_start)
                ids = grammar.expand(
                    slice_start - shard_start, stop - shard_start
                ).astype("<u4")
                yield pa.record_batch({"start": [slice_start], "ids": [ids.tobytes()]})

        overlaps_range = f"run_start < {stop:d} AND run_start + run_tokens > {start:d}"
        run_range = (
            self._read("runs", _RUN_SCHEMA)
            .filter(overlaps_range)
            .agg(F.min("run"), F.max("run"))
            .first()
        )
        return (
            self.shards()
            .filter(F.col("run").between(*run_range))
            .filter(f"greatest(start, {start:d}) < least(start + n_tokens, {stop:d})")
            .mapInArrow(expand_range, "start bigint, ids binary")
        )

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{table}")


def _encode_batches(
    batches: Iterator[pa.RecordBatch], encoder: CachingEncoder, end_id: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Encode documents in chunks, yielding ``doc_id`` values and a ragged array of token ids."""
    for batch in batches:
        for rows in iter_row_slices(get_string_buffers(batch["text"])[1], BATCH_BYTES):
            ids, bounds = encoder.encode(batch["text"][rows])
            terminated_ids = np.insert(ids, bounds[1:], end_id)
            yield batch["doc_id"][rows], terminated_ids, bounds + np.arange(len(bounds))


def _build_shard(
    offset: int, doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray
) -> pa.RecordBatch:
    list_offsets = np.array([0, len(doc_ids)])
    columns = {
        "run": pa.array([TaskContext.get().partitionId()], pa.int32()),
        "offset": pa.array([offset], pa.int64()),
        "n_tokens": pa.array([len(ids)], pa.int64()),
        "doc_ids": list_array(doc_ids, list_offsets),
        "doc_lengths": list_array(lengths, list_offsets),
    }
    parts = Grammar.compress(ids).to_bytes()
    return pa.record_batch(columns | {part: [parts[part]] for part in _GRAMMAR_PARTS})


def _iter_grammars(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.StructScalar, Grammar]]:
    for batch in batches:
        for shard in batch.to_struct_array():
            yield shard, Grammar.from_bytes(
                *(shard[part].as_py() for part in _GRAMMAR_PARTS)
            )


def _expand_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard, grammar in _iter_grammars(batches):
        lengths = shard["doc_lengths"].values
        bounds = lengths_to_offsets(lengths.to_numpy())
        packed = grammar.expand().astype("<u4", copy=False).view(np.uint8)
        yield pa.record_batch(
            {
                "doc_id": shard["doc_ids"].values,
                "start": shard["start"].as_py() + bounds[:-1],
                "n_tokens": lengths,
                "ids": string_array(packed, 4 * bounds).view(pa.binary()),
            }
        )
