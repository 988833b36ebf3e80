"""Boosted trees with log loss: first-order (Friedman, 2001) and second-order (Chen, 2016).

Trees are grown sequentially, each from all rows and the residuals of all previous trees. All folds
and hyperparameter combinations in a search share the same passes over the data.
"""

from abc import abstractmethod
from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.functions.measures import predicted_class
from turnout.learners.base import Learner
from turnout.learners.boosted_model import BoostedModel
from turnout.learners.boosting_passes import boost
from turnout.learners.training_set import FOLDS, NO_FOLD, TrainingSet
from turnout.operators.sampling import SEED
from turnout.sources.fitted import CheckpointStore

# Smaller than any row's Hessian. Avoids division by zero, so an empty leaf has value 0.
_EPSILON = 1e-12


@dataclass(frozen=True)
class Boosting(Learner):
    """Hyperparameters shared by both boosting variants. The ``subsample`` is redrawn for each tree."""

    n_rounds: int = 100
    max_depth: int = 3
    learning_rate: float = 0.1
    subsample: float = 1.0
    seed: int = SEED

    def fit(
        self, training: TrainingSet, held_out: Sequence[int] = (NO_FOLD,)
    ) -> BoostedModel:
        [[model]] = boost([self], training, held_out, [self.n_rounds])
        return model

    def shared_work(self) -> Hashable:
        return type(self)

    @classmethod
    def cross_predict(
        cls,
        candidates: Sequence[Self],
        training: TrainingSet,
        checkpoints: CheckpointStore,
    ) -> Iterator[tuple[Sequence[Self], DataFrame]]:
        # For candidates that differ only in n_rounds, the smaller ensemble is a prefix of the larger one.
        sizes = sorted({candidate.n_rounds for candidate in candidates})
        configs = list(
            dict.fromkeys(candidate.tuned(n_rounds=0) for candidate in candidates)
        )
        patterns_df = training.patterns.withColumn("held_out", F.col("fold"))
        for size, models in zip(
            sizes,
            boost(configs, training, FOLDS, sizes, checkpoints.recall(configs)),
            strict=True,
        ):
            if size < sizes[-1]:
                checkpoints.keep(configs, models)
            completed = [
                candidate for candidate in candidates if candidate.n_rounds == size
            ]
            scores = [
                models[configs.index(candidate.tuned(n_rounds=0))].scores()
                for candidate in completed
            ]
            yield completed, patterns_df.withColumn(
                "predictions", F.array(*map(predicted_class, scores))
            )

    @abstractmethod
    def amounts(
        self, gradient: np.ndarray, hessian: np.ndarray, counts: np.ndarray
    ) -> list:
        """Return the histogram statistics. ``gain`` uses the first two; the second is positive for every row."""

    @abstractmethod
    def gain(self, left: np.ndarray, total: np.ndarray) -> np.ndarray:
        """Compute split gains from left-child sums and node totals. A gain of 0 disallows the split."""

    @abstractmethod
    def leaf_values(self, sums: np.ndarray) -> np.ndarray:
        """Compute each leaf's contribution to the margin from its summed statistics."""

    def worth(self, gains: np.ndarray) -> float:
        """Return a feature's importance as the total gain of its splits."""
        return gains.sum()


@dataclass(frozen=True)
class GradientBoosting(Boosting):
    """Least-squares trees fitted to the residuals, with one Newton step per leaf."""

    min_split: int = 2

    def amounts(
        self, gradient: np.ndarray, hessian: np.ndarray, counts: np.ndarray
    ) -> list:
        return [gradient, counts, hessian]

    def gain(self, left: np.ndarray, total: np.ndarray) -> np.ndarray:
        count_product = left[1] * (total[1] - left[1])
        sse_reduction = (
            (left[0] - left[1] * (total[0] / total[1])) ** 2 * total[1] / count_product
        )
        return np.where(
            (count_product > 0) & (total[1] >= self.min_split), sse_reduction, 0.0
        )

    def leaf_values(self, sums: np.ndarray) -> np.ndarray:
        return -self.learning_rate * sums[0] / np.maximum(sums[2], _EPSILON)


@dataclass(frozen=True)
class NewtonBoosting(Boosting):
    """Trees that minimize the second-order loss, with an L2 ``penalty`` on leaf values."""

    max_depth: int = 6
    learning_rate: float = 0.3
    penalty: float = 1.0
    min_curvature: float = 1.0

    def amounts(
        self, gradient: np.ndarray, hessian: np.ndarray, counts: np.ndarray
    ) -> list:
        return [gradient, hessian]

    def gain(self, left: np.ndarray, total: np.ndarray) -> np.ndarray:
        def loss_reduction(sums: np.ndarray) -> np.ndarray:
            return sums[0] ** 2 / (sums[1] + self.penalty)

        right = total - left
        is_valid = np.minimum(left[1], right[1]) >= max(self.min_curvature, _EPSILON)
        return np.where(
            is_valid,
            loss_reduction(left) + loss_reduction(right) - loss_reduction(total),
            0.0,
        )

    def leaf_values(self, sums: np.ndarray) -> np.ndarray:
        return (
            -self.learning_rate * sums[0] / np.maximum(sums[1] + self.penalty, _EPSILON)
        )

    def worth(self, gains: np.ndarray) -> float:
        """Return a feature's importance as its mean split gain, as is customary for second-order boosting."""
        return gains.sum() / max(len(gains), 1)
