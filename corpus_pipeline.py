"""Pipeline that turns raw documents into training-ready token ids.

Each stage takes a SparkSession, the previous stage's output and the data directory. Stage output
is checkpointed to Parquet, so losing an executor recomputes at most part of one stage.

Every stage treats null or empty text as clean and keeps it, processes texts without truncation,
passes other columns through regardless of name, and returns empty output for empty input.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemill.llm import byte_bpe
from ridemill.llm.cli import main
from ridemill.llm.decontamination import drop_contaminated
from ridemill.llm.jaccard import JaccardJoin
from ridemill.llm.pii import redact_documents
from ridemill.llm.queries import BYTE_VOCABULARY, fit_toxicity, read_table
from ridemill.llm.toxicity import drop_toxic
from ridemill.llm.vocabularies import Vocabulary
from ridemill.storage import IterationCheckpoint

logger = logging.getLogger("ridemill.corpus_pipeline")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the span tagger on the labelled data in ``sf_dir`` and drop the documents it flags."""
    return drop_toxic(docs, fit_toxicity(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest id per near-duplicate cluster.

    Documents are linked at a Jaccard similarity threshold of 80% on five-word shingles.
    """
    return JaccardJoin(words=5, percent=80).deduplicate(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars`` from the redacted text."""
    return redact_documents(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise ``text`` and replace it with ``token_ids``, ``n_tokens`` and ``round_trips``.

    ``round_trips`` is true if the ids decode back to the text. Existing columns with these names
    are overwritten.
    """
    encoded = byte_bpe.encode_and_verify("text", Vocabulary.load(BYTE_VOCABULARY))
    token_columns = {
        "token_ids": F.col("text.ids"),
        "n_tokens": F.size("text.ids").cast("bigint"),
        "round_trips": F.col("text.round_trips"),
    }
    return docs.withColumn("text", encoded).withColumns(token_columns).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("pii", redact_personal_data),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean, deduplicate, decontaminate, redact and tokenise the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = IterationCheckpoint(spark, "corpus")
    for name, stage in STAGES:
        logger.info("starting the stage %s", name)
        docs = checkpoint.advance(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    main([run])
