"""Classify text quality with regularized quadratic discriminant analysis (Friedman, 1989).

Each document is represented by about a dozen features, transformed to be roughly normal. Each class
is a Gaussian with its own covariance, because high-quality texts are similar while low-quality texts
deviate in many directions. Fitting is one aggregation over all labeled rows, and scoring is one
column expression.

Null, empty and very long texts are scored normally, and duplicate rows get the same score. Rows with
a null ID or conflicting labels are scored but excluded from training. Empty input returns no rows,
and extra columns are ignored.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, exp

from transfermart.llm import ragged
from transfermart.llm.corpus import resolve_labels, doc_id, text
from transfermart.llm.ragged import Words
from transfermart.llm.tasks import Columns, map_chunks
from transfermart.operators.joins import lookup

# Shrinkage of each class covariance towards the pooled covariance, then towards its own diagonal.
TOWARDS_POOLED, TOWARDS_DIAGONAL = 0.1, 0.1

# Character groups whose relative frequencies in a text are used as features.
_CHARACTER_GROUPS = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "separators": "|\t",
    "symbols": "#*$%&<>{}[]\\^~",
}

STATISTICS = (
    "length",
    "word_length",
    "short_words",
    "doubled_words",
    "repeated_pairs",
    *_CHARACTER_GROUPS,
)

# Smooth ratios with a pseudocount of typical words so that short texts do not get extreme values.
_PLAIN_WORDS = 20
_PLAIN_WORD_BYTES = 5
_PLAIN_SHORT_SHARE = 0.4
_MIN_VARIANCE = 1e-6


@dataclass(frozen=True)
class Gaussian:
    """The prior probability, feature mean and feature covariance of one class."""

    prior: float
    mean: np.ndarray
    covariance: np.ndarray

    @cached_property
    def whitening(self) -> np.ndarray:
        """The inverse Cholesky factor, which turns Mahalanobis distance into Euclidean distance."""
        return np.linalg.inv(np.linalg.cholesky(self.covariance))

    def log_density(self, feature_cols: Sequence[Column]) -> Column:
        """Return log(prior * density), up to an additive constant shared by all classes."""
        centered = [
            value - mean for value, mean in zip(feature_cols, self.mean.tolist())
        ]
        whitened = [
            sum(weight * value for weight, value in zip(row[: index + 1], centered))
            for index, row in enumerate(self.whitening.tolist())
        ]
        log_scale = math.log(self.prior) + float(np.log(np.diag(self.whitening)).sum())
        return log_scale - 0.5 * sum(F.pow(value, 2) for value in whitened)


@dataclass(frozen=True)
class Discriminant:
    """Binary quadratic discriminant classifier over the columns named in `features`."""

    features: tuple[str, ...]
    bad: Gaussian
    good: Gaussian

    def probability(self) -> Column:
        """Return the posterior probability of label 1."""
        feature_cols = [col(name) for name in self.features]
        return 1 / (
            1
            + exp(
                self.bad.log_density(feature_cols) - self.good.log_density(feature_cols)
            )
        )


def document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the `STATISTICS`, which depend only on the text and are always finite."""
    schema = ", ".join(f"{name} double" for name in STATISTICS)
    return map_chunks(
        docs.select(doc_id(), text()),
        _compute_chunk_statistics,
        schema,
        carry=["doc_id"],
    )


def fit(
    features_df: DataFrame,
    labels_df: DataFrame,
    features: Sequence[str] = STATISTICS,
    pooled_shrinkage: float = TOWARDS_POOLED,
    diagonal_shrinkage: float = TOWARDS_DIAGONAL,
) -> Discriminant:
    """Fit the classifier on all rows of `features_df` that have a label from `resolve_labels`.

    If either class is missing, the model always predicts the smoothed proportion of label 1, which
    is 0.5 when there are no labels.
    """
    feature_pairs = combinations_with_replacement(features, 2)
    moments_df = (
        lookup(features_df, resolve_labels(labels_df), ["doc_id"], "inner")
        .groupBy("label")
        .agg(
            F.count("*"),
            array(*(avg(name) for name in features)),
            array(*(avg(col(left) * col(right)) for left, right in feature_pairs)),
        )
    )
    dim = len(features)
    counts = np.zeros(2)
    means = np.zeros((2, dim))
    covariances = np.zeros((2, dim, dim))
    for label, count, mean, second_moments in moments_df.collect():
        counts[label], means[label], upper_idx = count, mean, np.triu_indices(dim)
        covariances[label][upper_idx] = covariances[label].T[upper_idx] = second_moments
        covariances[label] -= np.outer(mean, mean)
    if not counts.all():
        means[:], covariances[:] = 0, np.eye(dim)

    priors = (counts + 1) / (counts.sum() + 2)
    shrunk_covs = covariances + pooled_shrinkage * (
        np.tensordot(priors, covariances, 1) - covariances
    )
    shrunk_covs += diagonal_shrinkage * (
        shrunk_covs * np.eye(dim) - shrunk_covs
    ) + _MIN_VARIANCE * np.eye(dim)
    return Discriminant(tuple(features), *map(Gaussian, priors, means, shrunk_covs))


def _compute_chunk_statistics(chunk: pa.RecordBatch) -> Columns:
    """Compute features, taking logs of counts and square roots of ratios to stabilize variance."""
    words = Words.of(chunk["text"])
    smoothed_count = words.counts + _PLAIN_WORDS

    def smoothed_mean(values: np.ndarray, prior_mean: float = 0) -> np.ndarray:
        return (
            ragged.segment_sums(values, words.offsets) + prior_mean * _PLAIN_WORDS
        ) / smoothed_count

    word_lengths = pc.binary_length(words.values).to_numpy()
    data, offsets = ragged.from_binary(chunk["text"])
    smoothed_bytes = np.diff(offsets) + _PLAIN_WORDS * (_PLAIN_WORD_BYTES + 1)
    bins = 256 * ragged.lengths_to_segment_ids(np.diff(offsets)) + data
    histograms = np.bincount(bins, minlength=256 * len(chunk)).reshape(-1, 256)
    char_counts = (
        histograms[:, list(group.encode())].sum(axis=1)
        for group in _CHARACTER_GROUPS.values()
    )
    return [
        np.log(smoothed_count),
        np.log(smoothed_mean(word_lengths, _PLAIN_WORD_BYTES)),
        np.sqrt(smoothed_mean(word_lengths <= 3, _PLAIN_SHORT_SHARE)),
        *(np.sqrt(count / smoothed_count) for count in _count_repetitions(words)),
        *(np.sqrt(count / smoothed_bytes) for count in char_counts),
    ]


def _count_repetitions(words: Words) -> list[np.ndarray]:
    """Count consecutive duplicate words and repeated bigrams per text, excluding first occurrences."""
    word_ids, vocabulary = words.numbered()
    doc_idx, base = ragged.lengths_to_segment_ids(words.counts), max(len(vocabulary), 1)
    same_doc = doc_idx[1:] == doc_idx[:-1]
    doc_idx, left, right = (
        doc_idx[1:][same_doc],
        word_ids[:-1][same_doc],
        word_ids[1:][same_doc],
    )
    bigram_keys = np.sort((doc_idx * base + left) * base + right)
    repeat_doc_idx = bigram_keys[1:][bigram_keys[1:] == bigram_keys[:-1]] // base**2
    return [
        np.bincount(x, minlength=len(words.counts))
        for x in (doc_idx[left == right], repeat_doc_idx)
    ]
