"""A support vector classifier with a Gaussian (RBF) kernel and calibrated probabilities.

An exact solver evaluates the kernel for all pairs of rows. The Nystroem approximation (Williams and
Seeger, 2001) instead represents each row by its similarity to a fixed number of landmarks. A linear
classifier is fitted on all rows in that space, using a hinge loss with decreasing smoothing (Chapelle, 2007).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnout.functions.measures import sigmoid
from turnout.learners.base import Learner, Model, select_by_fold
from turnout.learners.newton import LossTerms, expit, minimize
from turnout.learners.training_set import NO_FOLD, TrainingSet
from turnout.operators.arrays import Columns, Record, as_matrix, explode_records
from turnout.operators.calibration import fit_sigmoids
from turnout.operators.sampling import SEED
from turnout.workspace import collect_and_release, ship_package

# Each stage is warm-started from the previous one. The final loss is within 0.035 of the hinge everywhere.
SMOOTHING_SCHEDULE = (1.0, 0.35, 0.125, 0.05)
MAX_PASSES = 200

# Rows per kernel evaluation, sized so that the result fits in the CPU cache.
ROWS_PER_CHUNK = 512


@dataclass(frozen=True)
class GaussianKernel:
    """Computes the similarity ``exp(-gamma * squared distance)`` to each landmark."""

    landmarks: np.ndarray
    gamma: float

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        # Unlike matmul, einsum gives the same result for a row regardless of its position in the batch.
        exponent = np.einsum(
            "ij,jk->ik", vectors, np.ascontiguousarray(2 * self.landmarks.T)
        )
        exponent -= np.square(vectors).sum(axis=1)[:, None]
        exponent -= np.square(self.landmarks).sum(axis=1)
        exponent *= self.gamma
        return np.exp(exponent, out=exponent)

    def whitening(self) -> np.ndarray:
        """Return the matrix that maps similarities to features whose dot products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(self(self.landmarks))
        nonzero = eigenvalues > 1e-9 * eigenvalues[-1]
        return eigenvectors[:, nonzero] / np.sqrt(eigenvalues[nonzero])


@dataclass(frozen=True)
class SvmModel(Model):
    """Stores each fit's kernel, landmark weights and bias, and calibration slope and intercept.

    Scoring also adds a ``margin`` column, whose sign determines the prediction.
    """

    held_out: Sequence[int]
    kernels: Sequence[GaussianKernel]
    weights: Sequence[np.ndarray]
    sigmoids: np.ndarray

    def _score(self, df: DataFrame) -> DataFrame:
        log_odds = [
            f"{slope!r}D * margin + {intercept!r}D"
            for slope, intercept in self.sigmoids.tolist()
        ]
        margins_df = _with_margin(df, self.held_out, self.kernels, self.weights)
        return margins_df.withColumn(
            "score", sigmoid(select_by_fold(log_odds, self.held_out))
        )

    def _prediction(self) -> Column:
        return (F.col("margin") > 0).cast("int")


@dataclass(frozen=True)
class KernelSvm(Learner):
    """A soft-margin SVM with ``gamma = 1 / (n_features * pooled variance)``."""

    c: float = 1.0
    n_landmarks: int = 256
    seed: int = SEED

    def fit(
        self, training: TrainingSet, held_out: Sequence[int] = (NO_FOLD,)
    ) -> SvmModel:
        training.require_both_classes()
        kernels = self._kernels(training, held_out)
        designs = {
            fold: (kernel, kernel.whitening())
            for fold, kernel in zip(held_out, kernels, strict=True)
        }
        coefs = {
            fold: np.zeros(whitening.shape[1] + 1)
            for fold, (_, whitening) in designs.items()
        }
        for softness in SMOOTHING_SCHEDULE:
            loss_fn = partial(_hinge_terms, training.shards, designs, softness)
            coefs = minimize(
                loss_fn,
                coefs,
                self.c,
                1e-4 if softness == SMOOTHING_SCHEDULE[-1] else 1e-2,
                MAX_PASSES,
            )
        weights = [
            np.append(designs[fold][1] @ w[:-1], w[-1]) for fold, w in coefs.items()
        ]
        exploded_df = training.patterns.withColumn(
            "held_out", F.explode(F.lit(list(held_out)))
        )
        margins_df = _with_margin(
            exploded_df.filter("fold != held_out"), held_out, kernels, weights
        )
        return SvmModel(
            list(held_out), kernels, weights, _calibrate(margins_df, training, held_out)
        )

    def _kernels(
        self, training: TrainingSet, held_out: Sequence[int]
    ) -> list[GaussianKernel]:
        """Sample landmarks and compute gamma for each fit, using only its training folds."""
        patterns = training.patterns.withColumn(
            "draw", F.xxhash64("key", F.lit(self.seed))
        )
        ranked_df = patterns.withColumn(
            "nth", F.row_number().over(Window.partitionBy("fold").orderBy("draw"))
        )
        sample = (
            ranked_df.filter(F.col("nth") <= self.n_landmarks).toArrow().sort_by("draw")
        )
        values_df = patterns.selectExpr(
            "fold", "positives + negatives AS n", "explode(features) AS x"
        )
        agg_exprs = map(F.expr, ("sum(n)", "sum(n * x)", "sum(n * x * x)"))
        moments = np.array(values_df.groupBy("fold").agg(*agg_exprs).collect())
        kernels = []
        for fold in held_out:
            landmarks = as_matrix(sample["features"])[
                sample["fold"].to_numpy() != fold
            ][: self.n_landmarks]
            _, n, total, sum_squares = (
                moments[moments[:, 0] != fold].sum(axis=0).tolist()
            )
            variance = sum_squares / n - (total / n) ** 2 if n else 0.0
            gamma = 1 / (training.n_features * variance) if variance > 0 else 1.0
            kernels.append(
                GaussianKernel(
                    landmarks if n else np.zeros((1, training.n_features)), gamma
                )
            )
        return kernels


def _hinge_terms(
    shards: DataFrame,
    designs: dict[int, tuple[GaussianKernel, np.ndarray]],
    softness: float,
    trials: dict[int, np.ndarray],
) -> dict[int, LossTerms]:
    """Compute the smoothed hinge loss and its derivatives per fit.

    The loss is ``softness * log(1 + exp((1 - y * f) / softness))``, where ``y`` is -1 or 1.
    Each shard emits the loss, the gradient and the Hessian's upper triangle as indexed entries.
    """

    def compute_chunk_terms(
        fold: int, vectors: np.ndarray, counts: np.ndarray
    ) -> LossTerms:
        (kernel, whitening), sign = designs[fold], np.array([[1], [-1]])
        inputs = np.column_stack([kernel(vectors) @ whitening, np.ones(len(vectors))])
        violation = (1 - sign * (inputs @ trials[fold])) / softness
        slope = expit(violation)
        loss = softness * (counts * np.logaddexp(0, violation)).sum()
        gradient = -(counts * sign * slope).sum(axis=0) @ inputs
        inputs *= np.sqrt((counts * slope * (1 - slope)).sum(axis=0) / softness)[
            :, None
        ]
        return LossTerms(loss, gradient, inputs.T @ inputs)

    def compute_shard_terms(shard: Record) -> Iterator[Columns]:
        for fold, weights in trials.items():
            total = LossTerms(
                0.0, np.zeros(len(weights)), np.zeros((len(weights), len(weights)))
            )
            for indices in _chunk_row_indices(shard["fold"] != fold):
                chunk_terms = compute_chunk_terms(
                    fold, shard["features"].T[indices], shard["counts"][:, indices]
                )
                total = LossTerms(*map(np.add, total, chunk_terms))
            values = np.concatenate(
                [
                    [total.loss],
                    total.gradient,
                    total.hessian[np.triu_indices(len(weights))],
                ]
            )
            yield {
                "held_out": np.full(len(values), fold),
                "entry": np.arange(len(values)),
                "value": values,
            }

    entries = explode_records(
        shards, compute_shard_terms, "held_out int, entry int, value double"
    )
    sums = collect_and_release(
        entries.groupBy("held_out", "entry").agg(F.sum("value").alias("value"))
    ).sort_by("entry")
    terms = {}
    for fold, weights in trials.items():
        fold_sums = sums["value"].to_numpy()[sums["held_out"].to_numpy() == fold]
        n = len(weights)
        hessian = np.zeros((n, n))
        hessian[np.triu_indices(n)] = hessian.T[np.triu_indices(n)] = fold_sums[1 + n :]
        terms[fold] = LossTerms(fold_sums[0], fold_sums[1 : 1 + n], hessian)
    return terms


def _with_margin(
    df: DataFrame,
    held_out: Sequence[int],
    kernels: Sequence[GaussianKernel],
    weights: Sequence[np.ndarray],
) -> DataFrame:
    ship_package(df.sparkSession)

    @F.arrow_udf("double")
    def margin(features: pa.Array, folds: pa.Array) -> pa.Array:
        vectors = as_matrix(features)
        margins = np.empty(len(features))
        for fold, kernel, fold_weights in zip(held_out, kernels, weights, strict=True):
            for indices in _chunk_row_indices(folds.to_numpy() == fold):
                margins[indices] = (kernel(vectors[indices]) * fold_weights[:-1]).sum(
                    axis=1
                ) + fold_weights[-1]
        return pa.array(margins)

    return df.withColumn("margin", margin("features", "held_out"))


def _chunk_row_indices(mask: np.ndarray) -> list[np.ndarray]:
    indices = np.flatnonzero(mask)
    return np.split(indices, range(0, len(indices), ROWS_PER_CHUNK))[1:]


def _calibrate(
    margins_df: DataFrame, training: TrainingSet, held_out: Sequence[int]
) -> np.ndarray:
    """Return each fit's calibration sigmoid, falling back to its smoothed positive rate if all margins are equal."""
    counts_df = margins_df.selectExpr(
        "held_out", "margin AS score", "positives", "negatives"
    )
    params_by_fold = {
        row.held_out: row for row in fit_sigmoids(counts_df, ["held_out"]).collect()
    }
    sigmoids = np.zeros((len(held_out), 2))
    for fit, fold in enumerate(held_out):
        if fold in params_by_fold:
            sigmoids[fit] = params_by_fold[fold].slope, params_by_fold[fold].intercept
        else:
            negatives, positives = training.class_counts(fold)
            sigmoids[fit, 1] = np.log((positives + 1) / (negatives + 1))
    return sigmoids
