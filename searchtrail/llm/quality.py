"""A Bradley-Terry quality classifier trained on pairwise preferences.

A document's *strength* is a linear function of its text features. The probability that it is
preferred to another is the logistic function of their strength difference. Preferences provide no
absolute decision boundary, so the threshold is a quantile of the strengths in the corpus.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from searchtrail.llm.batches import (
    as_matrix,
    hash_shingles,
    hash_words,
    apply_text_udf,
    utf8_bytes,
)
from searchtrail.operators.skew import join_split
from searchtrail.storage.scratch import Workspace, materialize

# Maximum number of preference pairs sampled for training. All other steps use every document.
MAX_PAIRS = 20_000

# Score of a document whose strength equals the threshold.
PASS_SCORE = 0.7

# Byte classes whose relative frequencies are features. Unmatched bytes form one additional class.
_BYTE_CLASSES = (
    rb"[a-z\x80-\xff]",
    rb"[A-Z]",
    rb"[0-9]",
    rb"\s",
    rb"[.,;:'\"()-]",
    rb"[!?]",
)
_BYTE_CLASS_LOOKUP = np.array(
    [
        next(
            (
                i
                for i, pattern in enumerate(_BYTE_CLASSES, 1)
                if re.match(pattern, bytes([byte]))
            ),
            0,
        )
        for byte in range(256)
    ],
    np.uint8,
)
_NUM_TEXT_STATS = len(_BYTE_CLASSES) + 9
_WORD_BUCKETS = 128
_NUM_FEATURES = _NUM_TEXT_STATS + _WORD_BUCKETS

_PRIOR_PRECISION = 1.0
_MAX_STRENGTH = 32.0
_BINS_PER_UNIT = 16
# Process the training sample in batches to avoid making a full copy of it.
_ROWS_PER_BATCH = 512


@dataclass(frozen=True, eq=False)
class Ranker:
    """A linear ranking model with feature `weights` and a `centre` vector whose strength is 0."""

    weights: np.ndarray
    centre: np.ndarray

    def strength(self, text: Column | str) -> Column:
        """Compute the strength of a text. Null and blank texts get the minimum strength."""

        def predict_strengths(texts: pa.Array) -> np.ndarray:
            features = extract_text_features(texts)
            raw_strengths = ((features - self.centre) * self.weights).sum(axis=1)
            return np.where(features.any(axis=1), raw_strengths, -np.inf).clip(
                -_MAX_STRENGTH, _MAX_STRENGTH
            )

        return apply_text_udf(text, predict_strengths, pa.float64())


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_pairs: int = MAX_PAIRS,
) -> DataFrame:
    """Score each row from its text alone, returning `doc_id, strength, score, predicted`.

    `labels` has `doc_id` and `quality`, where quality 1 is preferred to 0. `score` increases from
    0 to 1 with strength and equals `PASS_SCORE` at the threshold from `compute_strength_threshold`.

    Null and blank texts get the lowest score. Null, conflicting and unmatched labels are ignored;
    unless both classes remain, no model is fitted and every text with a word passes. Identical texts
    get identical predictions, and null and duplicate ids are preserved. Texts are never truncated,
    and empty input returns an empty result.
    """
    _, strengths, threshold = _train_and_score(docs, labels, reject_share, max_pairs)
    score = _strength_to_score(col("strength"), threshold)
    return strengths.withColumns(
        {"score": score, "predicted": (score >= PASS_SCORE).cast("int")}
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_pairs: int = MAX_PAIRS,
) -> DataFrame:
    """Return the rows that pass `score_quality`, preserving all columns. No text is shuffled."""
    ranker, _, threshold = _train_and_score(docs, labels, reject_share, max_pairs)
    return docs.filter(
        _strength_to_score(ranker.strength("text"), threshold) >= PASS_SCORE
    )


def preferences_from_labels(labels: DataFrame, max_pairs: int = MAX_PAIRS) -> DataFrame:
    """Hash-sample up to `max_pairs` `better_id, worse_id` pairs from the two label classes."""
    hash_order = [xxhash64("doc_id"), "doc_id"]

    def sample_class(quality: int) -> DataFrame:
        sampled = (
            labels.filter(col("quality") == quality)
            .orderBy(*hash_order)
            .limit(max_pairs)
        )
        index = (
            row_number().over(Window.partitionBy("quality").orderBy(*hash_order)) - 1
        )
        return materialize(
            sampled.select(index.alias("place"), "doc_id"), "drawn-labels"
        )

    samples = {"better_id": sample_class(1), "worse_id": sample_class(0)}
    sizes = {name: sample.count() for name, sample in samples.items()}
    pairs = labels.sparkSession.range(min(max_pairs, math.prod(sizes.values())))
    for name, sample in samples.items():
        index = pmod(xxhash64(lit(name), "id"), lit(sizes[name] or 1))
        ids = broadcast(sample.toDF("place", name))
        pairs = pairs.withColumn("place", index).join(ids, "place")
    return pairs.select("better_id", "worse_id")


def fit_ranker(
    docs: DataFrame, preferences: DataFrame, max_pairs: int = MAX_PAIRS
) -> Ranker:
    """Minimise the logistic loss on the feature differences of up to `max_pairs` preferences.

    Pairs that reference a missing document are ignored. If an id has several texts, one is chosen
    deterministically. If no pairs remain, all weights are 0.
    """
    id_cols = ["better_id", "worse_id"]
    sample = (
        preferences.select(id_cols)
        .dropna()
        .orderBy(xxhash64(*id_cols), *id_cols)
        .limit(max_pairs)
    )

    def extract_feature_rows(texts: pa.Array) -> list[np.ndarray]:
        return list(extract_text_features(texts))

    with Workspace() as workspace:
        sample = workspace.store(sample, "preferences")
        sampled_ids = broadcast(sample.select(explode(array(*id_cols)).alias("doc_id")))
        features = apply_text_udf(
            "text", extract_feature_rows, pa.list_(pa.float32())
        ).alias("features")
        train_docs = docs.select("doc_id", "text").join(
            sampled_ids, "doc_id", "left_semi"
        )
        train_docs = train_docs.select("doc_id", features).groupBy("doc_id")
        pairs = np.array(sorted(sample.collect()), np.int64).reshape(-1, 2)
        ids, matrix = _sort_features_by_id(
            train_docs.agg(F.max("features").alias("features")).toArrow()
        )
    pa.default_memory_pool().release_unused()

    better_idx, worse_idx = np.searchsorted(
        ids, pairs[np.isin(pairs, ids).all(axis=1)]
    ).T
    if not len(better_idx):
        return Ranker(np.zeros(_NUM_FEATURES), np.zeros(_NUM_FEATURES))
    mean = matrix.mean(axis=0, dtype=float)
    std = matrix[:, :_NUM_TEXT_STATS].astype(float).std(0)
    # Leave the small word frequency features unscaled so they are regularised more strongly.
    scale = np.append(std + 0.01, np.ones(_WORD_BUCKETS))
    differences = np.empty((len(better_idx), _NUM_FEATURES))
    for batch in _batch_slices(len(better_idx)):
        differences[batch] = (
            matrix[better_idx[batch]].astype(float) - matrix[worse_idx[batch]]
        ) / scale
    # Pairs reuse documents, so the effective sample size is the smaller side's distinct count.
    effective_size = min(len(np.unique(better_idx)), len(np.unique(worse_idx)))
    weights = _fit_newton(
        differences, _PRIOR_PRECISION * len(better_idx) / effective_size
    )
    return Ranker(weights / scale, mean)


def compute_strength_threshold(
    strengths: DataFrame, labels: DataFrame, reject_share: float | None
) -> float:
    """Return the strength quantile with `reject_share` of the documents below it.

    The threshold comes from an exact histogram with a fixed number of bins and lies midway between
    two non-empty bins. If `reject_share` is None, use the share that best separates the labels.
    """
    bins = floor(col("strength") * _BINS_PER_UNIT).alias("bin")
    counts = [count("*"), count_if(col("quality") == 1), count_if(col("quality") == 0)]
    histogram = (
        join_split(strengths, labels, ["doc_id"], "left").groupBy(bins).agg(*counts)
    )
    bins, totals, positives, negatives = (
        np.array(sorted(histogram.collect()), float).reshape(-1, 4).T
    )
    if (
        not len(bins)
        or reject_share is None
        and not (positives.any() and negatives.any())
    ):
        return 1 - _MAX_STRENGTH

    midpoints = (bins + 0.5) / _BINS_PER_UNIT
    quantiles = np.concatenate(
        [midpoints[:1] - 1, (midpoints[1:] + midpoints[:-1]) / 2, midpoints[-1:] + 1]
    )
    cdf = np.append(0, np.cumsum(totals)) / totals.sum()
    if reject_share is None:
        # Soft error counts favour a wide margin and cap the loss from a mislabelled row at 1.
        pass_probs = _logistic(2 * (midpoints - quantiles[:, None]))
        reject_share = cdf[
            np.argmin((1 - pass_probs) @ positives + pass_probs @ negatives)
        ]
    return float(quantiles[np.argmin(np.abs(cdf - reject_share))])


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Extract byte class, length, repetition and hashed word frequency features for each text.

    Texts without words produce an all-zero row.
    """
    data, offsets = utf8_bytes(texts)
    byte_classes = _BYTE_CLASS_LOOKUP[data]
    features = np.zeros((len(texts), _NUM_FEATURES), np.float32)
    for row, words, (start, end) in zip(
        features, hash_words(texts), pairwise(offsets.tolist())
    ):
        if not (num_words := len(words)):
            continue
        lines = data[start:end].tobytes().splitlines()
        frequencies = np.unique_counts(words).counts
        row[:_NUM_TEXT_STATS] = [
            *np.bincount(byte_classes[start:end], minlength=len(_BYTE_CLASSES) + 1)
            / (end - start),
            math.log(num_words),
            math.log((end - start) / num_words),
            len(frequencies) / num_words,
            (frequencies.max() - 1) / num_words,
            np.count_nonzero(words[1:] == words[:-1]) / num_words,
            1 - len(hash_shingles(words, 2)) / max(1, num_words - 1),
            1 - len(hash_shingles(words, 4)) / max(1, num_words - 3),
            1 - len(set(lines)) / len(lines),
        ]
        buckets = (words % _WORD_BUCKETS).astype(np.intp)
        row[_NUM_TEXT_STATS:] = np.sqrt(
            np.bincount(buckets, minlength=_WORD_BUCKETS) / num_words
        )
    return features


def _train_and_score(
    docs: DataFrame, labels: DataFrame, reject_share: float | None, max_pairs: int
) -> tuple[Ranker, DataFrame, float]:
    """Return the fitted ranker, each row's `doc_id` and `strength`, and the threshold."""
    docs = docs.select("doc_id", "text")
    binary_labels = labels.select("doc_id", col("quality").cast("int")).filter(
        "quality in (0, 1)"
    )
    consistent_labels = binary_labels.groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("quality").alias("top")
    )
    consistent_labels = consistent_labels.filter("quality = top").drop("top")
    with Workspace() as workspace:
        labels = workspace.store(
            join_split(consistent_labels, docs.select("doc_id").distinct(), ["doc_id"]),
            "labels",
        )
        ranker = fit_ranker(docs, preferences_from_labels(labels, max_pairs), max_pairs)
        strengths = docs.select("doc_id", ranker.strength("text").alias("strength"))
        strengths = materialize(strengths, "strengths")
        return (
            ranker,
            strengths,
            compute_strength_threshold(strengths, labels, reject_share),
        )


def _sort_features_by_id(feature_table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted document ids and a feature matrix with rows in the same order."""
    ids, row_indices = np.unique(
        feature_table["doc_id"].to_numpy(), return_inverse=True
    )
    matrix = np.empty((len(ids), _NUM_FEATURES), np.float32)
    for batch in _batch_slices(len(ids)):
        matrix[row_indices[batch]] = as_matrix(
            feature_table["features"][batch], _NUM_FEATURES
        )
    return ids, matrix


def _batch_slices(num_rows: int) -> list[slice]:
    return [
        slice(start, start + _ROWS_PER_BATCH)
        for start in range(0, num_rows, _ROWS_PER_BATCH)
    ]


def _strength_to_score(strength: Column, threshold: float) -> Column:
    return 1 / (1 + (1 / PASS_SCORE - 1) * exp(threshold - strength))


def _logistic(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _fit_newton(differences: np.ndarray, l2_penalty: float) -> np.ndarray:
    """Return the weights that minimise L2-regularised logistic loss, using damped Newton steps."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -(differences @ weights)).sum()
            + l2_penalty * weights @ weights / 2
        )

    weights = np.zeros(differences.shape[1])
    while True:
        error_probs = _logistic(-(differences @ weights))
        variances = error_probs * (1 - error_probs)
        hessian = sum(
            (differences[batch].T * variances[batch]) @ differences[batch]
            for batch in _batch_slices(len(variances))
        )
        gradient = l2_penalty * weights - error_probs @ differences
        step = np.linalg.solve(hessian + l2_penalty * np.eye(len(weights)), gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            return weights
