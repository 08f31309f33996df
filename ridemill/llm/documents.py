"""Shared document helpers for sanitizing text and joining operator results back to their source rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemill.functions import ColumnOrName
from ridemill.operators.joins import broadcast_if_small

IDENTITY_COLUMNS = ("doc_id", "text_hash")


def sanitize_text(text: ColumnOrName = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def identity_columns() -> list[Column]:
    """Return expressions for ``IDENTITY_COLUMNS``. The text hash disambiguates null or duplicate ids."""
    return [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]


def join_by_identity(documents: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join documents to a materialized results table on ``IDENTITY_COLUMNS``.

    Document text is shuffled only if the results are too large to broadcast.
    """
    right_df = broadcast_if_small(results)
    join_conditions = [
        documents["doc_id"].eqNullSafe(right_df["doc_id"]),
        F.xxhash64(documents["text"]) == right_df["text_hash"],
    ]
    joined = documents.join(right_df, join_conditions, how)
    if how in ("left_semi", "left_anti"):
        return joined
    return joined.drop(*(right_df[name] for name in IDENTITY_COLUMNS))


def in_fold(num_folds: int, fold_idx: int) -> Column:
    """Check whether ``doc_id`` hashes to the given fold (CRC-32 of its string form); false if null."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold_idx)
