"""Jobs that fit one classifier and score every teacher with it."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.learners.base import Model
from turnout.learners.catalog import LEARNERS
from turnout.learners.permutation import compute_permutation_importance
from turnout.learners.predictor import Predictor
from turnout.learners.training_set import TrainingSet
from turnout.operators.features import Preprocessing
from turnout.plans.engagement import load_labelled_teachers
from turnout.plans.preparation import materialize_teacher_features, split_and_scale
from turnout.session import map_concurrently
from turnout.sources.tables import create_local_table
from turnout.workspace import materialize, scratch

TOP_FEATURES = 10
NON_TREE_MODELS = (
    "logistic_regression",
    "rbf_svm",
    "gaussian_naive_bayes",
    "knn_classify",
)


@dataclass(frozen=True)
class Cohort:
    """Labelled teacher examples with a ``split`` column, and their fitted preprocessing."""

    examples: DataFrame
    preprocessing: Preprocessing

    @classmethod
    def split(
        cls,
        labelled_df: DataFrame,
        key: str = "teacher_id",
        encode_on_train: bool = False,
    ) -> "Cohort":
        """Build a cohort with splits and folds for model selection and evaluation.

        Features are scaled using statistics from the training split.
        """
        with scratch() as temp_store:
            scaled_df, preprocessing = split_and_scale(
                labelled_df, key, encode_on_train, temp_store
            )
            examples_df = scaled_df.selectExpr(
                f"{key} AS key", "engaged AS label", "split", "fold", "features"
            )
            return cls(materialize(examples_df), preprocessing)

    @classmethod
    def whole(cls, labelled_df: DataFrame) -> "Cohort":
        """Build a cohort with every teacher in the training split, for scoring new sign-ups."""
        features_df = materialize_teacher_features(labelled_df)
        preprocessing = Preprocessing.fit(features_df)
        examples_df = preprocessing.transform(features_df).selectExpr(
            "teacher_id AS key",
            "engaged AS label",
            "'train' AS split",
            "0 AS fold",
            "features",
        )
        return cls(examples_df, preprocessing)

    def rows(self, *splits: str) -> DataFrame:
        """Return the examples in the given splits."""
        return self.examples.filter(self.examples["split"].isin(*splits))

    def fit(self, name: str) -> Predictor:
        """Fit one of the ``LEARNERS`` on the training split."""
        with TrainingSet(self.rows("train")) as training_set:
            return Predictor(name, self.preprocessing, LEARNERS[name].fit(training_set))

    def rank_features(self, model: Model, n_rows: int) -> DataFrame | None:
        """Rank the selected features by importance, or return ``None`` if ``model`` is not tree-based."""
        importances = model.importances()
        if importances is None:
            return None
        rows = [
            (name, n_rows, importances[feature_index], rank, rank <= TOP_FEATURES)
            for rank, (feature_index, name) in self._by_importance(importances)
        ]
        schema = "feature string, n_rows bigint, importance double, place int, top_ten boolean"
        return create_local_table(self.examples.sparkSession, rows, schema)

    def rank_by_shuffling(self, model: Model) -> DataFrame:
        """Rank the selected features by permutation importance (test F1 drop) for any fitted ``model``."""
        n_test, base_f1, f1_drops = compute_permutation_importance(
            model, self.rows("test"), len(self.preprocessing.encoder.kept)
        )
        means = f1_drops.mean(axis=1)
        stddevs = f1_drops.std(axis=1)
        rows = [
            (name, n_test, base_f1, means[feature_index], stddevs[feature_index], rank)
            for rank, (feature_index, name) in self._by_importance(means)
        ]
        schema = "feature string, n_test bigint, base_f1 double, importance double, importance_sd double, place int"
        return create_local_table(self.examples.sparkSession, rows, schema)

    def _by_importance(
        self, importances: np.ndarray
    ) -> Iterator[tuple[int, tuple[int, str]]]:
        """Return ``(rank, (feature_index, name))`` pairs by descending importance, starting at rank 1."""
        features = enumerate(self.preprocessing.encoder.kept)
        return enumerate(
            sorted(features, key=lambda pair: (-importances[pair[0]], pair[1])), start=1
        )


def to_teacher_columns(examples_df: DataFrame, *columns: str) -> DataFrame:
    """Select ``key`` as ``teacher_id`` and ``label`` as ``engaged``, followed by ``columns``."""
    return examples_df.selectExpr("key AS teacher_id", "label AS engaged", *columns)


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit regularized logistic regression on all teachers and score them."""
    cohort = Cohort.whole(load_labelled_teachers(spark, data_dir))
    model = cohort.fit("logistic_regression").model
    return to_teacher_columns(model.score(cohort.examples), "score", "prediction")


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an unpruned Gini decision tree on the training split and score all teachers."""
    return _fit_and_score(spark, data_dir, "decision_tree")


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 100 unpruned trees on samples of the training split and score all teachers."""
    return _fit_and_score(spark, data_dir, "random_forest")


def gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 100 gradient-boosted trees of depth 3 on the training split and score all teachers."""
    return _fit_and_score(spark, data_dir, "gradient_boosting")


def newton_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 100 regularized trees of depth 6 with second-order boosting and score all teachers."""
    return _fit_and_score(spark, data_dir, "newton_boosting")


def rbf_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an RBF-kernel SVM and return a margin and a calibrated score for every teacher."""
    return _fit_and_score(spark, data_dir, "rbf_svm", "margin")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by impurity decrease in a random forest fitted on train plus validation."""
    cohort = Cohort.split(load_labelled_teachers(spark, data_dir))
    with TrainingSet(cohort.rows("train", "validation")) as training_set:
        return cohort.rank_features(
            LEARNERS["random_forest"].fit(training_set), training_set.n_rows
        )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by permutation importance (test F1 drop) for each non-tree model."""
    cohort = Cohort.split(load_labelled_teachers(spark, data_dir))
    with TrainingSet(cohort.rows("train", "validation")) as training_set:

        def fit_and_rank(name: str) -> DataFrame:
            return cohort.rank_by_shuffling(LEARNERS[name].fit(training_set)).select(
                F.lit(name).alias("model"), "*"
            )

        return reduce(
            DataFrame.unionByName,
            map_concurrently(spark, fit_and_rank, NON_TREE_MODELS),
        )


def _fit_and_score(
    spark: SparkSession, data_dir: str, name: str, *extra: str
) -> DataFrame:
    cohort = Cohort.split(load_labelled_teachers(spark, data_dir))
    scored_df = cohort.fit(name).model.score(cohort.examples)
    return to_teacher_columns(scored_df, "split", *extra, "score", "prediction")
