"""Fitted boosted trees. Model size depends only on the hyperparameters, so every task gets a full copy."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.learners.base import Model
from turnout.learners.newton import expit
from turnout.operators.arrays import as_matrix, take_unchecked
from turnout.workspace import ship_package

if TYPE_CHECKING:
    from turnout.learners.boosting import Boosting

# Number of trees evaluated per vectorized batch.
TREES_PER_STEP = 8


@dataclass(frozen=True)
class Ensemble:
    """Full binary trees stored in level order, one per array row, with their split ``gains``.

    On a level of ``w`` nodes, node ``i`` routes a row to ``i + w`` on the next level if its feature
    exceeds the threshold, and to ``i`` otherwise. A node that does not split has an infinite threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    gains: np.ndarray
    leaves: np.ndarray

    @classmethod
    def blank(cls, n_trees: int, depth: int) -> Ensemble:
        """Create an ensemble with no splits and all-zero leaf values."""
        shape = (n_trees, (1 << depth) - 1)
        return cls(
            np.zeros(shape, int),
            np.full(shape, np.inf),
            np.zeros(shape),
            np.zeros((n_trees, 1 << depth)),
        )

    def __len__(self) -> int:
        return len(self.leaves)

    def __getitem__(self, index: slice) -> Ensemble:
        return Ensemble(*(values[index] for values in vars(self).values()))

    def __add__(self, other: Ensemble) -> Ensemble:
        return Ensemble(
            *map(
                np.concatenate,
                zip(vars(self).values(), vars(other).values(), strict=True),
            )
        )

    def descend(self, node: np.ndarray, level: int, features: np.ndarray) -> np.ndarray:
        """Route each row from its ``node`` to a child in each tree. Data rows are columns of ``features``."""
        n_rows = features.shape[1]
        flat_idx = node + (
            np.arange(len(self))[:, None] * self.features.shape[1] + (1 << level) - 1
        )
        values = take_unchecked(
            features,
            take_unchecked(self.features * n_rows, flat_idx) + np.arange(n_rows),
        )
        return node + ((values > take_unchecked(self.thresholds, flat_idx)) << level)

    def reached(self, features: np.ndarray, depth: int) -> np.ndarray:
        """Return the node that each row reaches in each tree after ``depth`` levels."""
        node = np.zeros((len(self), features.shape[1]), int)
        for level in range(depth):
            node = self.descend(node, level, features)
        return node

    def advance(self, margin: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Return ``margin`` plus each tree's leaf value, added in tree order."""
        for start in range(0, len(self), TREES_PER_STEP):
            trees = self[start : start + TREES_PER_STEP]
            leaf_indices = trees.reached(features, self.features.shape[1].bit_length())
            for values, leaf in zip(trees.leaves, leaf_indices, strict=True):
                margin = margin + take_unchecked(values, leaf)
        return margin


@dataclass(frozen=True)
class BoostedModel(Model):
    """A boosted model with an initial margin and a tree ensemble for each sub-model."""

    held_out: Sequence[int]
    settings: Boosting
    n_features: int
    starts: Sequence[float]
    ensembles: Sequence[Ensemble]

    def importances(self) -> np.ndarray:
        trees = self.ensembles[0]
        features = trees.features[trees.gains > 0]
        gains = trees.gains[trees.gains > 0]
        importance = np.array(
            [self.settings.worth(gains[features == f]) for f in range(self.n_features)]
        )
        return importance / (importance.sum() or 1.0)

    def scores(self) -> Column:
        """Return a column that scores each row with the sub-model selected by its ``held_out`` value."""

        @F.arrow_udf("double")
        def score(features: pa.Array, held_out: pa.Array) -> pa.Array:
            vectors = as_matrix(features)
            margins = np.empty(len(features))
            for fold in np.unique(held_out):
                mask = held_out.to_numpy() == fold
                model_idx = self.held_out.index(fold)
                margins[mask] = self.ensembles[model_idx].advance(
                    self.starts[model_idx], vectors[mask].T.copy()
                )
            return pa.array(expit(margins))

        return score("features", "held_out")

    def _score(self, df: DataFrame) -> DataFrame:
        ship_package(df.sparkSession)
        return df.withColumn("score", self.scores())
