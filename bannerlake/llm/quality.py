"""A document quality classifier trained on pairwise preferences (Bradley and Terry, 1952).

A text's *strength* is the weighted sum of its features. The probability that one text is preferred to
another is the sigmoid of their difference in strength. The weights minimise logistic loss on the feature
differences of preference pairs. This gives a ranking with no intercept, so the decision threshold is set
afterwards at a quantile of the strengths across the corpus.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bannerlake.llm.batches import to_padded_matrix, numbers
from bannerlake.llm.text_features import FEATURES, text_features
from bannerlake.llm.working import ScratchTables
from bannerlake.operators.joins import salted_join

PASS_SCORE = 0.3
# Quantiles come from a histogram of asinh(strength) with bin width 1/256: a few thousand rows for any corpus.
_STEPS_PER_UNIT = 256
_MAX_NEWTON_STEPS = 100
_RIDGE_PENALTY = 0.1


@dataclass(frozen=True)
class QualityModel:
    """Weights for `FEATURES` and a threshold: the strength at quantile `reject_share`, which maps to `PASS_SCORE`."""

    weights: tuple[float, ...]
    threshold: float = 0.0
    reject_share: float = 0.0

    def strength(self, features: Column) -> Column:
        """Return the dot product of the feature array and the model weights."""
        terms = F.zip_with(
            features, F.lit(list(self.weights)), lambda value, weight: value * weight
        )
        return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)

    def score(self, features: Column) -> Column:
        """Return the probability of being preferred to a fixed reference document slightly above the threshold."""
        logit = (
            self.strength(features)
            - self.threshold
            + math.log(PASS_SCORE / (1 - PASS_SCORE))
        )
        return 1 / (1 + F.exp(-logit))


def fit_pairwise_logistic(differences: np.ndarray, ridge: float) -> np.ndarray:
    """Fit weights minimising mean logistic loss plus a `ridge` penalty on (preferred - other) feature differences."""

    def compute_loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, -differences @ candidate).mean()
            + ridge / 2 * candidate @ candidate
        )

    num_pairs, num_features = differences.shape
    weights = np.zeros(num_features)
    for _ in range(_MAX_NEWTON_STEPS):
        error_prob = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = ridge * weights - error_prob @ differences / num_pairs
        hessian = (
            ridge * np.eye(num_features)
            + (differences.T * (error_prob * (1 - error_prob)))
            @ differences
            / num_pairs
        )
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-12:
            break
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights = weights - step
    return weights


def extract_document_features(docs_df: DataFrame) -> DataFrame:
    """Materialise `doc_id` and `features` for each row. Features depend only on the text; null is treated as empty."""
    features_df = docs_df.select(
        "doc_id", text_features(F.col("text")).alias("features")
    )
    return ScratchTables(docs_df.sparkSession, "quality").store("features", features_df)


def _sample_examples(
    labelled_df: DataFrame, label: bool, max_examples: int, seed: int
) -> np.ndarray:
    sample_df = (
        labelled_df.filter(F.col("good") == label)
        .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "features")
        .limit(max_examples)
    )
    return to_padded_matrix(sample_df.toArrow()["features"], len(FEATURES), np.float64)


def _fit_feature_weights(
    positives: np.ndarray, negatives: np.ndarray, pairs_per_example: int, seed: int
) -> np.ndarray:
    """Fit weights on seeded positive/negative pairs, using each example at least `pairs_per_example` times.

    Features are scaled by their standard deviation among positives, so those stable in prose are regularised less.
    """
    if not (len(positives) and len(negatives)):
        return np.zeros(len(FEATURES))
    pair_idx = np.arange(pairs_per_example * max(len(positives), len(negatives)))
    differences = (
        positives[pair_idx % len(positives)]
        - negatives[np.random.default_rng(seed).permutation(pair_idx) % len(negatives)]
    )
    scale = (
        positives.std(axis=0) + np.sqrt(np.square(differences).mean(axis=0)) / 10 + 1e-3
    )
    return fit_pairwise_logistic(differences / scale, _RIDGE_PENALTY) / scale


def _compute_quantile_threshold(
    labelled_df: DataFrame, strength: Column, reject_share: float | None
) -> tuple[float, float]:
    """Return the strength threshold at a corpus quantile and the fraction of documents below it."""
    grouped = labelled_df.groupBy(
        F.floor(F.asinh(strength) * _STEPS_PER_UNIT).alias("step")
    )
    histogram = (
        grouped.agg(F.count("*"), F.count_if("good"), F.count_if(~F.col("good")))
        .toArrow()
        .sort_by("step")
    )
    if not histogram:
        return -1.0, 0.0
    bins, *bin_counts = map(numbers, histogram.columns)
    docs_below, pos_below, neg_below = (
        np.cumsum(counts) - counts for counts in bin_counts
    )
    share_below = docs_below / bin_counts[0].sum()
    # Any threshold between the end of the previous non-empty bin and the start of this one rejects the same rows.
    upper_bounds = np.sinh(bins / _STEPS_PER_UNIT)
    lower_bounds = np.append(
        upper_bounds[0] - 2, np.sinh((bins[:-1] + 1) / _STEPS_PER_UNIT)
    )
    if reject_share is None:
        candidates = np.flatnonzero(
            pos_below - neg_below == (pos_below - neg_below).min()
        )
    else:
        candidates = np.searchsorted(share_below, [reject_share], "right") - 1
    midpoint = (lower_bounds[candidates[0]] + upper_bounds[candidates[-1]]) / 2
    best_idx = candidates[np.searchsorted(upper_bounds[candidates], midpoint)]
    return float(max(midpoint, lower_bounds[best_idx])), float(share_below[best_idx])


def train_quality_model(
    features_df: DataFrame,
    labels_df: DataFrame,
    reject_share: float | None = None,
    max_examples: int = 20_000,
    pairs_per_example: int = 4,
    seed: int = 0,
) -> QualityModel:
    """Train a model to rank documents with `quality` 1 in `labels_df` above those with `quality` 0.

    `features_df` is the output of `extract_document_features`. Weights are fitted on a seeded sample of at
    most `max_examples` documents per class. The threshold is the strength quantile that rejects at most
    `reject_share` of all documents or, by default, the one that misclassifies the fewest labelled
    documents. Documents with equal strength always get the same prediction.

    Null labels and labels with null or unknown ids are ignored. If an id has several labels, the minimum
    is used. If either class has no examples, no pairs can be formed and the model accepts every document.
    """
    if reject_share is not None and not 0 <= reject_share <= 1:
        raise ValueError("reject_share must lie between 0 and 1")
    deduped_labels_df = labels_df.groupBy("doc_id").agg(
        (F.min("quality") > 0).alias("good")
    )
    labelled_df = ScratchTables(features_df.sparkSession, "quality").store(
        "labelled", salted_join(features_df, deduped_labels_df, ["doc_id"], "left")
    )
    positives, negatives = (
        _sample_examples(labelled_df, label, max_examples, seed)
        for label in (True, False)
    )
    weights = tuple(
        _fit_feature_weights(positives, negatives, pairs_per_example, seed).tolist()
    )
    strength = QualityModel(weights).strength(F.col("features"))
    return QualityModel(
        weights, *_compute_quantile_threshold(labelled_df, strength, reject_share)
    )


def keep_good_documents(docs_df: DataFrame, model: QualityModel) -> DataFrame:
    """Filter to rows whose `text` scores at least `PASS_SCORE`, preserving all columns. Requires no shuffle.

    The score depends only on the full text (null is treated as empty), so duplicate rows get the same result.
    """
    return docs_df.filter(model.score(text_features(F.col("text"))) >= PASS_SCORE)
