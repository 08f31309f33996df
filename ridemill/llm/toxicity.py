"""Toxic span tagging and document scoring with a conditional random field (CRF).

The forward-backward algorithm computes each token's marginal probability of being toxic. Runs of
high-probability tokens form the toxic spans, and the document score is derived from the expected
fraction of toxic tokens. Scoring is a single pass with no shuffle. See ``toxicity_training`` for
model training.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from ridemill.functions import ColumnOrName
from ridemill.llm import crf
from ridemill.llm.arrays import list_array, row_sums, struct_array
from ridemill.llm.batches import map_texts
from ridemill.llm.token_features import Tokens, word_features

THRESHOLD = 0.5

# Smooth the toxic fraction with extra clean tokens so that one word cannot flag a short text.
_CLEAN_PSEUDO_TOKENS = 50
# Toxic fractions below this value all score about the same.
_MIN_TOXIC_SHARE = 0.001

_PREDICTION_SCHEMA = (
    "score double, n_tokens bigint, toxic_tokens double, "
    "spans array<struct<start: bigint, end: bigint, probability: double>>"
)


@dataclass(frozen=True)
class SpanTagger:
    """CRF parameters for token tagging. Unknown features have zero weight."""

    features: list[int]
    weights: list[float]
    bias: float
    transitions: list[list[float]]

    def marginals(self, tokens: Tokens) -> np.ndarray:
        """Return each token's marginal probability of being toxic."""
        feature_index = pd.Index(self.features, np.uint64)
        weights = np.append(self.weights, 0.0)
        word_scores = self.bias + sum(
            weights[feature_index.get_indexer(feature)]
            for feature in word_features(tokens.words.distinct)
        )
        token_scores = word_scores.take(tokens.words.codes)
        return crf.marginals(token_scores, tokens.is_first, np.array(self.transitions))


@dataclass(frozen=True)
class ToxicityModel:
    """A span tagger and the logistic calibration curve that maps ``log_share`` to a score."""

    tagger: SpanTagger
    intercept: float
    slope: float

    def judge(self, text: ColumnOrName) -> Column:
        """Score each text as a struct of ``score``, ``n_tokens``, ``toxic_tokens`` and ``spans``.

        ``score`` ranges from 0 to 1, and ``toxic_tokens`` is the sum of the marginals. Each span
        has ``start`` and ``end`` offsets in code points and its maximum marginal as
        ``probability``. The score depends only on the text, so identical texts score the same.
        Null texts and texts with no tokens get the lowest score.
        """
        return map_texts(text, self._judge_texts, _PREDICTION_SCHEMA)

    def to_json(self) -> str:
        """Serialize the model to a JSON string that ``from_json`` can load."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> ToxicityModel:
        """Deserialize a model from a JSON string."""
        fields = json.loads(text)
        return cls(SpanTagger(**fields.pop("tagger")), **fields)

    def _judge_texts(self, texts: pa.Array) -> pa.StructArray:
        tokens = Tokens.of(texts)
        marginals = self.tagger.marginals(tokens)
        toxic_tokens = row_sums(marginals, tokens.words.bounds)
        logit = self.intercept + self.slope * log_share(
            toxic_tokens, tokens.words.lengths
        )
        return struct_array(
            score=np.exp(-np.logaddexp(0, -logit)),
            n_tokens=tokens.words.lengths,
            toxic_tokens=toxic_tokens,
            spans=_extract_toxic_spans(tokens, marginals),
        )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows scoring below the threshold, with all columns. Duplicate texts score the same."""
    return documents.where(model.judge("text")["score"] < threshold)


def log_share(toxic_tokens: np.ndarray, n_tokens: np.ndarray) -> np.ndarray:
    """Return the smoothed, log-scaled fraction of toxic tokens, or zero if there are none."""
    return np.log1p(toxic_tokens / (n_tokens + _CLEAN_PSEUDO_TOKENS) / _MIN_TOXIC_SHARE)


def _extract_toxic_spans(tokens: Tokens, marginals: np.ndarray) -> pa.ListArray:
    toxic_indices = np.flatnonzero(marginals >= THRESHOLD)
    run_starts = np.flatnonzero(
        (np.diff(toxic_indices, prepend=-2) > 1) | tokens.is_first[toxic_indices]
    )
    starts, ends = tokens.offsets(toxic_indices)
    spans = struct_array(
        start=starts[run_starts],
        end=np.maximum.reduceat(ends, run_starts),
        probability=np.maximum.reduceat(marginals[toxic_indices], run_starts),
    )
    return list_array(
        spans, np.searchsorted(toxic_indices[run_starts], tokens.words.bounds)
    )
