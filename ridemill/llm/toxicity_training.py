"""Toxicity model training on a bounded sample of labelled documents.

The CRF is trained on token labels, taken from annotated spans when available. With only document
labels, training uses weak supervision: it first finds marker words and stems that are far more
frequent in toxic documents than in clean ones, then tags them as toxic in toxic documents only.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridemill.llm import crf
from ridemill.llm.arrays import row_indices, row_sums
from ridemill.llm.documents import sanitize_text
from ridemill.llm.token_features import Tokens, word_features
from ridemill.llm.toxicity import SpanTagger, ToxicityModel, log_share

SAMPLE_DOCUMENTS = 2_000
SAMPLE_BYTES = 4 << 20

# A marker must be at least MIN_LIFT times as frequent in toxic text, with a log-likelihood ratio
# that only about one in a million features would reach by chance.
MIN_LIFT = 5.0
MIN_EVIDENCE = 12.0

_WINDOW_TOKENS = 4
_CLEAN_WINDOWS = 10_000
_L2_PENALTY = 0.1


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    spans: str | None = None,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_bytes: int = SAMPLE_BYTES,
) -> ToxicityModel:
    """Train on the documents that have a 0/1 ``toxic`` label in ``labels``, joined on ``doc_id``.

    ``spans`` optionally names a column of ``labels`` holding arrays of ``start`` and ``end``
    offsets in code points. At most ``sample_documents`` whole texts and ``sample_bytes`` bytes are
    collected per class. Documents are sampled by ID hash and reweighted to the true class
    proportions.

    Rows with a null ID or label are ignored. Labels are deduplicated, and conflicts resolve to
    toxic. With no toxic examples (e.g. empty input), the model classifies every text as clean.
    """
    label_columns = [
        F.col("toxic").cast("boolean"),
        *([F.col(spans).alias("spans")] if spans else []),
    ]
    labels = labels.select("doc_id", *label_columns).dropna(subset=["doc_id", "toxic"])
    labels = labels.groupBy("doc_id").agg(
        *(F.max(name).alias(name) for name in labels.columns[1:])
    )
    class_sizes = dict(labels.groupBy("toxic").count().collect())
    return _fit(
        _sample_documents(documents, labels, sample_documents, sample_bytes),
        class_sizes,
    )


def _fit(sample: pa.Table, class_sizes: dict[bool, int]) -> ToxicityModel:
    is_toxic = sample["toxic"].to_numpy().astype(bool)
    weights = _class_weights(is_toxic, class_sizes)
    tokens = Tokens.of(sample["text"].combine_chunks())
    doc_indices = row_indices(tokens.words.bounds)
    if "spans" in sample.column_names:
        tags = _spans_to_tags(tokens, sample["spans"].to_pylist())
    else:
        tags = (
            _find_toxic_marker_words(tokens, is_toxic[doc_indices])[tokens.words.codes]
            & is_toxic[doc_indices]
        )
    tagger = _fit_tagger(tokens, tags, weights[doc_indices])
    toxic_tokens = row_sums(tagger.marginals(tokens), tokens.words.bounds)
    coefficients = _fit_calibration_curve(
        log_share(toxic_tokens, tokens.words.lengths), is_toxic, weights
    )
    return ToxicityModel(tagger, *coefficients)


def _sample_documents(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    sort_keys = [F.xxhash64("doc_id"), "doc_id"]
    clean, toxic = (
        labels.where(condition).orderBy(sort_keys).limit(max_rows)
        for condition in ("!toxic", "toxic")
    )
    running_window = (
        Window.partitionBy("toxic")
        .orderBy(*sort_keys, "text")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    text_bytes = F.octet_length("text")
    within_limits = (F.sum(text_bytes).over(running_window) <= max_bytes) & (
        F.count("*").over(running_window) <= max_rows
    )
    return (
        documents.select("doc_id", "text")
        .join(F.broadcast(clean.union(toxic)), "doc_id")
        .where(F.coalesce(text_bytes, F.lit(0)) <= max_bytes)
        .withColumn("text", sanitize_text())
        .withColumn("fits", within_limits)
        .where("fits")
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("text", "ascending")])
    )


def _class_weights(is_toxic: np.ndarray, class_sizes: dict[bool, int]) -> np.ndarray:
    """Weight each document by its class's inverse sampling rate, scaled to a minimum of 1."""
    sizes = np.array([class_sizes.get(False, 0), class_sizes.get(True, 0)])
    weights = (sizes / np.bincount(is_toxic, minlength=2).clip(1))[is_toxic.astype(int)]
    return weights / weights.min(initial=np.inf)


def _spans_to_tags(
    tokens: Tokens, spans_by_text: list[list[dict] | None]
) -> np.ndarray:
    starts, ends = tokens.offsets(np.arange(len(tokens.starts)))
    tags = np.zeros(len(starts), bool)
    for first, stop, spans in zip(
        tokens.words.bounds, tokens.words.bounds[1:], spans_by_text
    ):
        doc_slice = slice(first, stop)
        for span in spans or ():
            tags[doc_slice] |= (starts[doc_slice] < span["end"]) & (
                ends[doc_slice] > span["start"]
            )
    return tags


def _find_toxic_marker_words(tokens: Tokens, in_toxic_doc: np.ndarray) -> np.ndarray:
    """Return a mask of the distinct words with a feature strongly associated with toxic texts.

    A word is counted once per (previous word, next word) context, so duplicate texts add no
    evidence. Each stem is evaluated only on words not already marked by a longer feature.
    """
    codes = tokens.words.codes
    vocab_size = len(tokens.words.distinct)
    prev_codes = np.roll(codes, 1) * ~tokens.is_first
    next_codes = np.roll(codes * ~tokens.is_first, -1)
    context_ids, _ = pd.factorize(prev_codes.astype(np.int64) * vocab_size + next_codes)
    counts_by_class = [
        np.bincount(
            pd.unique((context_ids * vocab_size + codes)[mask]) % max(vocab_size, 1),
            minlength=vocab_size,
        )
        for mask in (in_toxic_doc, ~in_toxic_doc)
    ]
    totals = np.array([[counts.sum() + 1] for counts in counts_by_class])
    is_marker = np.zeros(vocab_size, bool)
    for feature in word_features(tokens.words.distinct):
        candidates = np.flatnonzero((feature != 0) & ~is_marker)
        groups, _ = pd.factorize(feature[candidates])
        observed = np.stack(
            [np.bincount(groups, counts[candidates]) for counts in counts_by_class]
        )
        expected = observed.sum(axis=0) * totals / totals.sum()
        log_likelihood_ratio = (
            observed * np.log(observed.clip(1e-9) / expected.clip(1e-9))
        ).sum(axis=0)
        toxic_rate, clean_rate = observed / totals
        is_significant = (toxic_rate >= MIN_LIFT * clean_rate) & (
            log_likelihood_ratio >= MIN_EVIDENCE
        )
        is_marker[candidates] = is_significant[groups]
    return is_marker


def _fit_tagger(tokens: Tokens, tags: np.ndarray, weights: np.ndarray) -> SpanTagger:
    """Fit the CRF by L2-regularized maximum likelihood, using only features of tagged tokens."""
    if not tags.any():
        return SpanTagger([], [], -np.finfo(float).max, [[0.0, 0.0], [0.0, 0.0]])
    words = tokens.words
    tagged_words = words.distinct.take(np.unique(words.codes[tags]))
    features = pd.Index(np.setdiff1d(list(word_features(tagged_words)), np.uint64(0)))
    columns = np.array(
        [
            features.get_indexer(feature).astype(np.int32)
            for feature in word_features(words.distinct)
        ]
    )
    sampled_indices, is_first, sample_weights = _sample_training_windows(
        tokens, (columns >= 0).any(axis=0)[words.codes], tags
    )
    used_words, codes = np.unique(words.codes[sampled_indices], return_inverse=True)
    template_indices, word_indices = np.nonzero(columns[:, used_words] >= 0)
    feature_indices = columns[template_indices, used_words[word_indices]]
    tags, weights = tags[sampled_indices], weights[sampled_indices] * sample_weights

    # Parameter layout: feature weights, then the bias, then the four transition weights.
    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        scores = parameters[-5] + np.bincount(
            word_indices, parameters[feature_indices], len(used_words)
        )
        transitions = parameters[-4:].reshape(2, 2)
        loss, score_grad, transition_grad = crf.log_loss(
            scores[codes], is_first, transitions, tags, weights
        )
        weight_grad = np.bincount(
            feature_indices, np.bincount(codes, score_grad)[word_indices], len(features)
        )
        gradient = np.concatenate(
            (weight_grad, [score_grad.sum()], transition_grad.ravel())
        )
        return (
            loss + _L2_PENALTY / 2 * parameters @ parameters,
            gradient + _L2_PENALTY * parameters,
        )

    fitted = crf.minimize(objective, np.zeros(len(features) + 5), tolerance=1e-4)
    transitions = fitted[-4:].reshape(2, 2).tolist()
    return SpanTagger(
        features.tolist(), fitted[:-5].tolist(), float(fitted[-5]), transitions
    )


def _sample_training_windows(
    tokens: Tokens, has_feature: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sample short training windows, returning token indices, window-start flags and weights.

    All windows with a tagged token are kept. Hard negatives (untagged windows that share a feature
    with a tagged token) and the remaining windows are each downsampled at a fixed stride and
    reweighted to compensate.
    """
    is_first = tokens.is_first
    is_first[::_WINDOW_TOKENS] = True
    bounds = np.append(np.flatnonzero(is_first), len(is_first))
    is_tagged = row_sums(tags, bounds) > 0
    shares_feature = row_sums(has_feature, bounds) > 0
    sample_weights = is_tagged.astype(float)
    for stratum in (shares_feature & ~is_tagged, ~shares_feature):
        windows = np.flatnonzero(stratum)
        step = 1 + len(windows) // _CLEAN_WINDOWS
        sample_weights[windows[::step]] = step
    sample_weights = np.repeat(sample_weights, np.diff(bounds))
    sampled_indices = np.flatnonzero(sample_weights)
    return sampled_indices, is_first[sampled_indices], sample_weights[sampled_indices]


def _fit_calibration_curve(
    log_shares: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray
) -> list[float]:
    """Fit a logistic regression. One clean and one fully toxic anchor favour a positive slope."""
    anchors = log_share(np.array([0, 1000]), np.array([1000, 1000]))
    inputs = np.column_stack(
        (np.ones(len(log_shares) + 2), np.append(log_shares, anchors))
    )
    is_toxic, weights = np.append(is_toxic, [False, True]), np.append(weights, [1, 1])

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        logits = inputs @ parameters
        loss = weights @ (np.logaddexp(0, logits) - is_toxic * logits)
        errors = weights * (np.exp(-np.logaddexp(0, -logits)) - is_toxic)
        return (
            loss + _L2_PENALTY / 2 * parameters @ parameters,
            errors @ inputs + _L2_PENALTY * parameters,
        )

    intercept, slope = crf.minimize(objective, np.zeros(2), tolerance=1e-9).tolist()
    return [intercept, max(slope, 0.0)]
