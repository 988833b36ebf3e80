"""Fitting and scoring interfaces shared by all classifiers.

A learner fits several sub-models in the same passes over the data, each holding out one fold or none,
so cross-validation adds computation but no extra Spark jobs.
"""

import dataclasses
from abc import ABC, abstractmethod
from collections.abc import Hashable, Iterator, Sequence
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.functions.measures import predicted_class
from turnout.learners.training_set import FOLDS, NO_FOLD, TrainingSet
from turnout.sources.fitted import CheckpointStore


class Model(ABC):
    """A fitted classifier with one sub-model per fold in ``held_out``."""

    held_out: Sequence[int]

    def score(self, df: DataFrame, by_fold: bool = False) -> DataFrame:
        """Add ``score`` (the probability of class 1) and ``prediction`` to a DataFrame with ``features``.

        With ``by_fold``, each row that has a fold is scored by the sub-model that held out that fold.
        """
        if not by_fold and NO_FOLD not in self.held_out:
            raise ValueError("This model was fitted for cross-validation only.")
        if (
            by_fold
            and not set(self.held_out) & set(FOLDS)
            and not df.filter("fold IS NOT NULL").isEmpty()
        ):
            raise ValueError("This model holds no fit that left out a fold.")
        held_out_fold = (
            F.coalesce("fold", F.lit(NO_FOLD)) if by_fold else F.lit(NO_FOLD)
        )
        scored_df = self._score(df.withColumn("held_out", held_out_fold)).drop(
            "held_out"
        )
        return scored_df.withColumn("prediction", self._prediction())

    def importances(self) -> np.ndarray | None:
        """Return the first sub-model's normalized feature importances, or ``None`` for non-tree models."""
        return None

    @abstractmethod
    def _score(self, df: DataFrame) -> DataFrame:
        """Add ``score`` using the sub-model selected by each row's ``held_out`` value."""

    def _prediction(self) -> Column:
        return predicted_class(F.col("score"))


class Learner(ABC):
    """A classification algorithm and its hyperparameters, as a frozen dataclass."""

    @abstractmethod
    def fit(self, training: TrainingSet, held_out: Sequence[int] = (NO_FOLD,)) -> Model:
        """Fit one sub-model per fold in ``held_out``, on the examples outside that fold."""

    def try_out(
        self, training: TrainingSet, validation_df: DataFrame | None
    ) -> tuple[Model, DataFrame]:
        """Fit a model and return it with out-of-sample scores for the examples and any validation rows.

        If ``validation_df`` is given, the model includes the sub-model fitted on all examples. It is not
        required to include the per-fold sub-models.
        """
        model = self.fit(
            training, list(FOLDS) if validation_df is None else [NO_FOLD, *FOLDS]
        )
        df = (
            training.examples
            if validation_df is None
            else training.examples.unionByName(validation_df)
        )
        return model, model.score(df, by_fold=True)

    def tuned(self, **params) -> Self:
        """Return a copy of this learner with the given hyperparameters replaced."""
        return dataclasses.replace(self, **params)

    def shared_work(self) -> Hashable:
        """Return a grouping key for candidates that are best batched in one ``cross_predict`` call."""
        return repr(self)

    @classmethod
    def cross_predict(
        cls,
        candidates: Sequence[Self],
        training: TrainingSet,
        checkpoints: CheckpointStore,
    ) -> Iterator[tuple[Sequence[Self], DataFrame]]:
        """Yield each batch of candidates once fitted, along with the patterns and their ``predictions``.

        Predictions are out-of-fold. Intermediate results that later candidates reuse are saved
        in ``checkpoints``.
        """
        for candidate in candidates:
            scored_df = candidate.fit(training, FOLDS).score(
                training.patterns, by_fold=True
            )
            yield [candidate], scored_df.withColumn(
                "predictions", F.array("prediction")
            )


def select_by_fold(expressions: Sequence[str], held_out: Sequence[int]) -> Column:
    """Select the SQL expression matching each row's ``held_out`` value."""
    cases = (
        f"WHEN {fold} THEN {sql}"
        for fold, sql in zip(held_out, expressions, strict=True)
    )
    return F.expr(f"CASE held_out {' '.join(cases)} END")
