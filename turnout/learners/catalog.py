"""Registry of the classifiers to compare and their hyperparameter grids."""

from pyspark.ml.classification import LinearSVC

from turnout.learners.base import Learner
from turnout.learners.bayes import GaussianBayes
from turnout.learners.boosting import GradientBoosting, NewtonBoosting
from turnout.learners.forest import DecisionTree, RandomForest
from turnout.learners.knn import NearestNeighbours
from turnout.learners.logistic import LogisticRegression
from turnout.learners.mllib import MllibLearner
from turnout.learners.svm import KernelSvm

# Entry order breaks ties on the leaderboard.
LEARNERS: dict[str, Learner] = {
    "logistic_regression": LogisticRegression(),
    "decision_tree": DecisionTree(),
    "random_forest": RandomForest(),
    "gradient_boosting": GradientBoosting(),
    "newton_boosting": NewtonBoosting(),
    "rbf_svm": KernelSvm(),
    "gaussian_naive_bayes": GaussianBayes(),
    "knn_classify": NearestNeighbours(),
}

# Candidate values for each hyperparameter. Ties go to lower values, comparing parameters in the order listed.
PARAM_GRIDS: dict[str, dict[str, tuple]] = {
    "random_forest": {
        "max_depth": (0, 10, 20, 30),
        "min_leaf": (1, 2, 4),
        "min_split": (2, 5, 10),
        "n_trees": (50, 100, 200),
    },
    "gradient_boosting": {
        "learning_rate": (0.01, 0.1, 0.3),
        "max_depth": (3, 5, 7),
        "min_split": (2, 5, 10),
        "n_rounds": (50, 100, 200),
    },
    "newton_boosting": {
        "learning_rate": (0.01, 0.1, 0.3),
        "max_depth": (3, 5, 7),
        "n_rounds": (50, 100, 200),
        "subsample": (0.7, 0.8, 1.0),
    },
}

LINEAR_SVM_GRID = {"regParam": (0.001, 0.01, 0.1)}


def linear_svm() -> Learner:
    """Create a linear SVM (not in ``LEARNERS``) that minimizes mean hinge loss plus ``regParam / 2 * |weights|^2``."""
    return MllibLearner(LinearSVC(regParam=0.01, standardization=False, tol=1e-5))
