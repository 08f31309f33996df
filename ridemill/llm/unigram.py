"""A word-level unigram model, used as the baseline for other language models."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemill.llm.count_models import count_keys
from ridemill.llm.words import EncodedSequences, split_words

# The end token is whitespace, so it cannot collide with a word.
END_TOKEN = "\n"


@dataclass(frozen=True)
class UnigramModel:
    """A unigram model with add-one (Laplace) smoothing and one out-of-vocabulary bucket."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int

    @classmethod
    def train(cls, documents: DataFrame) -> UnigramModel:
        """Train by counting tokens in all rows. With empty input, every text has probability 1."""
        counts = count_keys(documents, cls.split, "string")
        n_tokens, n_distinct = counts.agg(F.sum("count"), F.count("*")).first()
        return cls(counts, n_tokens or 0, n_distinct)

    @staticmethod
    def split(texts: pa.Array) -> EncodedSequences:
        """Split each text into ASCII-lowercased words and append an end token."""
        words = split_words(pc.ascii_lower(texts))
        return EncodedSequences(
            pa.concat_arrays([words.distinct, pa.array([END_TOKEN])]),
            np.insert(words.codes, words.bounds[1:], len(words.distinct)),
            words.bounds + np.arange(len(words.bounds)),
        )

    def weigh(self, keys: DataFrame) -> DataFrame:
        """Return the ``count`` and ``log10`` probability of each distinct ``key``."""
        probability = (F.col("count") + 1) / (self.n_tokens + self.n_distinct + 1)
        key_counts = keys.join(self.counts, "key", "left").fillna(0, "count")
        return key_counts.withColumn("log10", F.log10(probability))
