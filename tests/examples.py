"""Small synthetic training sets as NumPy arrays and DataFrames."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tests.brute_force import sigmoid
from turnout.sources.tables import create_local_table


@dataclass(frozen=True)
class Examples:
    """A training set in which row ``i`` has key ``i`` and belongs to fold ``i % 5``."""

    x: np.ndarray
    labels: np.ndarray
    frame: DataFrame

    @classmethod
    def of(cls, spark, x, labels):
        x, labels = np.asarray(x, float), np.asarray(labels, int)
        rows = [(i, int(labels[i]), i % 5, x[i].tolist()) for i in range(len(x))]
        schema = "key bigint, label int, fold int, features array<double>"
        return cls(x, labels, create_local_table(spark, rows, schema))

    @classmethod
    def noisy(cls, spark, n_rows=600, seed=1):
        """Generate rounded features with constant and collinear columns and an outlier.

        A third of the rows have identical features.
        """
        rng = np.random.default_rng(seed)
        x = rng.normal(size=(n_rows, 3)).round(1)
        x[::3] = 0.5
        x[1, 2] = 9.0
        x = np.column_stack([x, np.zeros(n_rows), x[:, 2] > 0, 2 * x[:, 2]])
        return cls.of(
            spark, x, rng.random(n_rows) < sigmoid(2 * x[:, 0] - 2 * x[:, 1] ** 2)
        )

    @property
    def folds(self):
        return np.arange(len(self.x)) % 5

    def scored(self, model, column="score", by_fold=False):
        """Score the examples with ``model`` and return ``column`` in input row order."""
        predictions = (
            model.score(self.frame, by_fold)
            .select("key", column)
            .toArrow()
            .sort_by("key")
        )
        assert predictions["key"].to_pylist() == list(range(len(self.x)))
        return predictions[column].to_numpy()
