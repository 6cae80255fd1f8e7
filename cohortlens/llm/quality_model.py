"""A quality classifier on document statistics: kernel ridge regression, then isotonic calibration.

Random Fourier features (Rahimi and Recht 2007) approximate a Gaussian kernel, so the fit needs only
the normal equations, which are summed across partitions. Summing them per fold gives out-of-fold
scores for the calibration at no extra cost. All labelled documents are used for training.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, stddev_pop

from cohortlens.llm.words import TokenizedTexts, apply_text_udf
from cohortlens.operators.frames import checkpoint_dataframe
from cohortlens.operators.tasks import (
    Batches,
    from_matrix,
    sum_over_partitions,
    to_matrix,
    with_computed_vector,
)

QUALITY_THRESHOLD = 0.7

# RE2 patterns for the word categories whose frequencies are used as text statistics.
WORD_PATTERNS = {
    "no_letter": r"^\PL+$",
    "shouted": r"\p{Lu}\p{Lu}",
    "capitalised": r"^\p{Lu}",
    "with_digit": r"[0-9]",
    "with_symbol": r"[#*$%&|<>{}\[\]\\^~=_]",
    "ends_sentence": r"[.?!]$",
    "ends_clause": r"[,;:]$",
}
STATISTIC_NAMES = (
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "distinct_words",
    "repeated_pairs",
    "stutters",
    *WORD_PATTERNS,
)

_NUM_FOLDS = 5
_ROWS_PER_PARTITION = 250_000
_MAX_Z_SCORE = 8.0
# The regression targets are 0 and 1. Scores are aggregated into these narrow bins for calibration.
_BIN_EDGES = np.linspace(-0.5, 1.5, 2001)


@dataclass(frozen=True)
class FourierFeatures:
    """Random features whose inner products approximate a Gaussian kernel on standardised inputs."""

    center: np.ndarray
    spread: np.ndarray
    frequencies: np.ndarray

    @property
    def width(self) -> int:
        return 2 * self.frequencies.shape[1] + 1

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        """Return a cosine and a sine feature per frequency, followed by an intercept column."""
        z_scores = (vectors - self.center) / self.spread
        angles = z_scores.clip(-_MAX_Z_SCORE, _MAX_Z_SCORE) @ self.frequencies
        sinusoids = np.hstack([np.cos(angles), np.sin(angles)]) / math.sqrt(
            angles.shape[1]
        )
        return np.column_stack([sinusoids, np.ones(len(vectors))])


@dataclass(frozen=True)
class QualityModel:
    """A ridge model with a piecewise-linear calibration from ``knots`` (scores) to ``levels``."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def score(self, vectors: np.ndarray) -> np.ndarray:
        has_words = vectors[:, 0] > 0
        return (
            np.interp(self.features(vectors) @ self.weights, self.knots, self.levels)
            * has_words
        )


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add ``statistics``, the ``STATISTIC_NAMES`` values of each full text; 0s if null or blank."""
    return docs.withColumn(
        "statistics",
        apply_text_udf(docs.sparkSession, _compute_statistics, "array<double>"),
    )


def train_quality_model(
    stats_df: DataFrame,
    labels_df: DataFrame,
    num_frequencies: int = 128,
    bandwidth: float = 5.0,
    ridge: float = 0.1,
    seed: int = 42,
) -> QualityModel:
    """Fit the model on materialised (doc_id, statistics) rows and binary (doc_id, label) rows.

    The statistics are standardised over all rows, and ``bandwidth`` is in standard deviations.
    If no row is labelled, every text that contains words scores 0.5.
    """
    features = _sample_fourier_features(stats_df, num_frequencies, bandwidth, seed)
    labelled_df = stats_df.select("doc_id", "statistics").join(labels_df, "doc_id")
    # Duplicates have the same statistics and hence the same fold, so they cannot leak across folds.
    train_df = labelled_df.selectExpr(
        "statistics",
        "double(label) AS label",
        f"pmod(hash(statistics), {_NUM_FOLDS}) AS fold_no",
    )
    parallelism = stats_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, math.ceil(labels_df.count() / _ROWS_PER_PARTITION)
    )
    train_df = checkpoint_dataframe(train_df.repartition(num_partitions))
    moments_bytes = 8 * _NUM_FOLDS * (features.width + 1) ** 2
    moments = sum_over_partitions(
        train_df, partial(_compute_moments, features), num_partitions, moments_bytes
    )[0]
    total_moments = moments.sum(axis=0)
    out_of_fold_weights = np.array(
        [_solve_ridge(total_moments - held_out, ridge) for held_out in moments]
    )
    bin_scores = partial(_bin_out_of_fold_scores, features, out_of_fold_weights)
    bins = sum_over_partitions(
        train_df, bin_scores, num_partitions, 3 * _BIN_EDGES.nbytes
    )[0]
    return QualityModel(
        features, _solve_ridge(total_moments, ridge), *fit_isotonic_curve(*bins)
    )


def score_quality(
    stats_df: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Add ``score``, the calibrated probability of good quality, and the ``predicted`` label.

    ``predicted`` is 1 if the score is at least ``threshold``. Null texts and texts without words
    score 0. Rows are scored independently and without a shuffle, so duplicates and empty input need
    no special handling. Existing columns with these names are overwritten.
    """
    scored_df = with_computed_vector(
        stats_df, "score", lambda vectors: model.score(vectors)[:, None], "statistics"
    )
    score = col("score")[0]
    return scored_df.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )


def fit_isotonic_curve(
    counts: Sequence[float], score_sums: Sequence[float], label_sums: Sequence[float]
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool-adjacent-violators and return each non-empty bin's mean score and fitted value."""
    bins = np.column_stack([counts, score_sums, label_sums])[np.asarray(counts) > 0]
    if not len(bins):
        return np.zeros(1), np.full(1, 0.5)
    blocks: list[np.ndarray] = []
    for count, _, positives in bins:
        block = np.array([count, positives, 1])
        while blocks and blocks[-1][1] * block[0] >= block[1] * blocks[-1][0]:
            block += blocks.pop()
        blocks.append(block)
    row_counts, positives, bin_counts = np.transpose(blocks)
    return bins[:, 1] / bins[:, 0], np.repeat(
        positives / row_counts, bin_counts.astype(int)
    )


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = TokenizedTexts.between_blanks(texts)
    doc_indices = words.owners
    word_counts = np.maximum(words.counts, 1)
    is_same_doc = doc_indices[1:] == doc_indices[:-1]
    first, second, bigram_doc_indices = (
        values[is_same_doc]
        for values in (words.indices[:-1], words.indices[1:], doc_indices[1:])
    )
    bigram_offsets = np.searchsorted(bigram_doc_indices, np.arange(len(texts) + 1))
    bigrams = TokenizedTexts.of(
        pa.array(first * len(words.distinct) + second), bigram_offsets
    )
    line_counts = pc.count_substring(texts, "\n").to_numpy() + 1
    feature_counts = [
        words.once_each().counts,
        bigrams.counts - bigrams.once_each().counts,
        np.bincount(bigram_doc_indices, first == second, len(texts)),
    ]
    for pattern in WORD_PATTERNS.values():
        matches = pc.match_substring_regex(words.distinct, pattern)
        feature_counts.append(words.totals(matches.to_numpy(zero_copy_only=False)))
    char_counts = words.totals(pc.utf8_length(words.distinct).to_numpy())
    log_sizes = np.log1p(
        [words.counts, char_counts / word_counts, words.counts / line_counts]
    )
    return from_matrix(
        np.vstack([log_sizes, np.sqrt(np.divide(feature_counts, word_counts))]).T
    )


def _sample_fourier_features(
    stats_df: DataFrame, num_frequencies: int, bandwidth: float, seed: int
) -> FourierFeatures:
    columns = [col("statistics")[i] for i in range(len(STATISTIC_NAMES))]
    agg_exprs = (array(*map(agg_func, columns)) for agg_func in (avg, stddev_pop))
    mean, stddev = np.nan_to_num(np.array(stats_df.select(*agg_exprs).first(), float))
    frequencies = np.random.default_rng(seed).normal(
        0, 1 / bandwidth, (len(columns), num_frequencies)
    )
    return FourierFeatures(mean, np.where(stddev > 1e-9, stddev, 1), frequencies)


def _featurize_batches(
    features: FourierFeatures, batches: Batches
) -> Iterator[tuple[np.ndarray, ...]]:
    for batch in batches:
        inputs = features(to_matrix(batch["statistics"]))
        yield inputs, batch["label"].to_numpy(), batch["fold_no"].to_numpy()


def _compute_moments(
    features: FourierFeatures, batches: Batches
) -> Iterator[tuple[int, np.ndarray]]:
    """Compute each fold's Gram matrix of the features, with the label as the last column."""
    sums = np.zeros((_NUM_FOLDS, features.width + 1, features.width + 1))
    for inputs, labels, fold_ids in _featurize_batches(features, batches):
        augmented = np.column_stack([inputs, labels])
        for fold_id in range(_NUM_FOLDS):
            fold_rows = augmented[fold_ids == fold_id]
            sums[fold_id] += fold_rows.T @ fold_rows
    yield 0, sums


def _solve_ridge(moments: np.ndarray, ridge: float) -> np.ndarray:
    penalties = np.append(np.full(len(moments) - 2, ridge), 1e-9)
    return np.linalg.solve(moments[:-1, :-1] + np.diag(penalties), moments[:-1, -1])


def _bin_out_of_fold_scores(
    features: FourierFeatures, without_fold: np.ndarray, batches: Batches
) -> Iterator[tuple[int, np.ndarray]]:
    """Compute the row count, score sum and label sum for each bin of out-of-fold scores."""
    sums = np.zeros((3, len(_BIN_EDGES) + 1))
    for inputs, labels, fold_ids in _featurize_batches(features, batches):
        scores = (inputs * without_fold[fold_ids]).sum(axis=1)
        bin_indices = np.searchsorted(_BIN_EDGES, scores)
        sums += [
            np.bincount(bin_indices, weights, sums.shape[1])
            for weights in (None, scores, labels)
        ]
    yield 0, sums
