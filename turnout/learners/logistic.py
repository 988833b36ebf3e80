"""L2-regularized logistic regression, using one Spark aggregation per Newton step."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.functions.measures import sigmoid
from turnout.learners.base import Learner, Model, select_by_fold
from turnout.learners.newton import LossTerms, minimize
from turnout.learners.training_set import NO_FOLD, TrainingSet


@dataclass(frozen=True)
class LogisticModel(Model):
    """Stores each fit's feature weights followed by its intercept. Scoring uses only Spark SQL."""

    held_out: Sequence[int]
    weights: np.ndarray

    def _score(self, df: DataFrame) -> DataFrame:
        log_odds = [
            " + ".join(
                [
                    f"{intercept!r}D",
                    *(f"{w!r}D * features[{i}]" for i, w in enumerate(coefficients)),
                ]
            )
            for *coefficients, intercept in self.weights.tolist()
        ]
        return df.withColumn("score", sigmoid(select_by_fold(log_odds, self.held_out)))


@dataclass(frozen=True)
class LogisticRegression(Learner):
    """Minimizes ``c`` times the total log loss plus half the squared L2 norm of the weights."""

    c: float = 1.0
    max_iterations: int = 1000
    tolerance: float = 1e-12

    def fit(
        self, training: TrainingSet, held_out: Sequence[int] = (NO_FOLD,)
    ) -> LogisticModel:
        training.require_both_classes()
        initial_weights = dict.fromkeys(held_out, np.zeros(training.n_features + 1))
        loss_fn = partial(_log_loss_terms, training)
        weights = minimize(
            loss_fn, initial_weights, self.c, self.tolerance, self.max_iterations
        )
        return LogisticModel(list(held_out), np.array(list(weights.values())))


def _log_loss_terms(
    training: TrainingSet, trials: dict[int, np.ndarray]
) -> dict[int, LossTerms]:
    """Compute the log loss and its derivatives per fit. Each group sums one gradient entry and one Hessian row."""
    inputs = [*(f"features[{i}]" for i in range(training.n_features)), "1D"]
    fit_structs = ", ".join(
        f"struct({fold} AS held_out, array({', '.join(f'{w!r}D' for w in weights.tolist())}) AS w)"
        for fold, weights in trials.items()
    )
    log_odds = " + ".join(f"w[{i}] * {x}" for i, x in enumerate(inputs))
    derivatives_df = (
        training.examples.selectExpr(
            "label", "fold", "features", f"inline(array({fit_structs}))"
        )
        .filter("fold != held_out")
        .selectExpr("held_out", "label", "features", f"{log_odds} AS z")
        .selectExpr(
            "held_out",
            "features",
            "greatest(z, 0D) + log1p(exp(-abs(z))) - label * z AS loss",
            "1 / (1 + exp(-z)) - label AS slope",
            "1 / (2 + exp(z) + exp(-z)) AS curvature",
        )
    )
    hessian_row = ", ".join(f"sum(curvature * x * {x_j})" for x_j in inputs)
    sums_df = (
        derivatives_df.selectExpr(
            "*", f"posexplode(array({', '.join(inputs)})) AS (i, x)"
        )
        .groupBy("held_out", "i")
        .agg(F.expr(f"array(sum(loss), sum(slope * x), {hessian_row})"))
    )
    sums_by_fold = {fold: np.zeros((len(inputs), 2 + len(inputs))) for fold in trials}
    for fold, i, values in sums_df.collect():
        sums_by_fold[fold][i] = values
    return {
        fold: LossTerms(sums[0, 0], sums[:, 1], sums[:, 2:])
        for fold, sums in sums_by_fold.items()
    }
