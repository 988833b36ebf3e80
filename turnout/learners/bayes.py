"""Gaussian naive Bayes, fitted with a single aggregation and scored with a single expression."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.functions.measures import sigmoid
from turnout.learners.base import Learner, Model, select_by_fold
from turnout.learners.training_set import FOLDS, NO_FOLD, TrainingSet, UnfitTrainingData

# Probabilities below this threshold are set to 0.
MIN_SCORE = 1e-300


@dataclass(frozen=True)
class BayesModel(Model):
    """Row counts, feature means and smoothed feature variances for each sub-model and class."""

    held_out: Sequence[int]
    counts: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    def _score(self, df: DataFrame) -> DataFrame:
        log_odds = select_by_fold(
            [self._log_odds(i) for i in range(len(self.held_out))], self.held_out
        )
        thresholded_score = F.when(F.col("score") < MIN_SCORE, 0.0).otherwise(
            F.col("score")
        )
        return df.withColumn("score", sigmoid(log_odds)).withColumn(
            "score", thresholded_score
        )

    def _log_odds(self, model_idx: int) -> str:
        negatives, positives = self.counts[model_idx].tolist()
        if not (negatives and positives):
            return "double('inf')" if positives else "double('-inf')"
        means = self.means[model_idx].tolist()
        variances = self.variances[model_idx].tolist()

        def quadratic_term(label: int, feature: int) -> str:
            deviation = f"features[{feature}] - {means[label][feature]!r}D"
            return f"pow({deviation}, 2) / {2 * variances[label][feature]!r}D"

        log_std_ratio = (
            sum(math.log(a / b) for a, b in zip(*variances, strict=True)) / 2
        )
        # The classes are compared feature by feature, so a huge term common to both cancels exactly.
        feature_terms = [
            f"({quadratic_term(0, i)} - {quadratic_term(1, i)})"
            for i in range(len(means[0]))
        ]
        return " + ".join(
            [f"{math.log(positives / negatives) + log_std_ratio!r}D", *feature_terms]
        )


@dataclass(frozen=True)
class GaussianBayes(Learner):
    """Gaussian naive Bayes. Adds ``smoothing`` times the largest feature variance to every variance."""

    smoothing: float = 1e-9

    def fit(
        self, training: TrainingSet, held_out: Sequence[int] = (NO_FOLD,)
    ) -> BayesModel:
        training.require_both_classes()
        features = [f"features[{i}]" for i in range(training.n_features)]
        moments = [
            F.expr(
                f"array({', '.join(f'{moment}({feature})' for feature in features)})"
            )
            for moment in ("avg", "var_pop")
        ]
        sizes = np.zeros((2, len(FOLDS)))
        moments_by_fold = np.zeros((2, *sizes.shape, training.n_features))
        stats_df = training.examples.groupBy("label", "fold").agg(
            F.count("*"), *moments
        )
        for label, fold, size, *group_moments in stats_df.collect():
            sizes[label, fold], moments_by_fold[:, label, fold] = size, group_moments

        train_mask = np.not_equal.outer(held_out, FOLDS)[:, None]
        counts, means, variances = _pool_moments(sizes * train_mask, *moments_by_fold)
        max_variance = _pool_moments(counts, means, variances)[2].max(axis=1)
        if not max_variance.any():
            raise UnfitTrainingData(
                "Naive Bayes needs a feature that varies, but all are constant."
            )
        variances += (
            self.smoothing
            * np.where(max_variance > 0, max_variance, 1.0)[:, None, None]
        )
        return BayesModel(list(held_out), counts, means, variances)


def _pool_moments(
    sizes: np.ndarray, means: np.ndarray, variances: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the combined size, means and variances of the groups along the last axis of ``sizes``."""
    weights = (sizes / sizes.sum(axis=-1, keepdims=True).clip(1))[..., None]
    pooled_means = (weights * means).sum(axis=-2)
    pooled_variances = (
        weights * (variances + (means - pooled_means[..., None, :]) ** 2)
    ).sum(axis=-2)
    return sizes.sum(axis=-1), pooled_means, pooled_variances
