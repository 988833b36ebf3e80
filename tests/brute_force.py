"""Single-machine reference implementations of the models and metrics, written for clarity, not speed."""

import numpy as np


def sigmoid(log_odds):
    return np.exp(-np.logaddexp(0, -log_odds))


def roc_auc(labels, scores):
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return (np.sign(score_diffs).mean() + 1) / 2


def add_intercept(x):
    return np.column_stack([x, np.ones(len(x))])


def fit_logistic_weights(x, targets, penalty=1.0):
    x = add_intercept(x)
    ridge = np.diag([penalty] * (x.shape[1] - 1) + [0.0])
    weights = np.zeros(x.shape[1])
    for _ in range(200):
        p = sigmoid(x @ weights)
        hessian = (x.T * p * (1 - p)) @ x + ridge
        weights -= np.linalg.solve(hessian, x.T @ (p - targets) + ridge @ weights) / 2
    return weights


def nearest(points, keys, query, k):
    """Return the indices and distances of the k nearest neighbors."""
    distances = np.linalg.norm(points - query, axis=1)
    indices = np.lexsort((keys, distances.round(9)))[:k]
    return indices, distances[indices]


def solve_svm_dual(gram, labels, c):
    """Return a soft-margin SVM's signed dual coefficients and intercept, using maximal violating pair SMO."""
    y = 2.0 * labels - 1
    dual_coef = np.zeros(len(labels))
    lower = c * np.minimum(y, 0)
    upper = c * np.maximum(y, 0)
    while True:
        gradient = y - gram @ dual_coef
        i = np.where(dual_coef < upper - 1e-12, gradient, -np.inf).argmax()
        j = np.where(dual_coef > lower + 1e-12, gradient, np.inf).argmin()
        if gradient[i] - gradient[j] < 1e-4:
            return dual_coef, gradient[i]
        unclipped_step = (gradient[i] - gradient[j]) / max(
            gram[i, i] + gram[j, j] - 2 * gram[i, j], 1e-12
        )
        step = min(upper[i] - dual_coef[i], dual_coef[j] - lower[j], unclipped_step)
        dual_coef[[i, j]] += step, -step


def svm_margins(x, labels, queries):
    """Fit an exact soft-margin RBF-kernel SVM with C = 1 and return the margins for ``queries``."""
    gamma = 1 / (x.shape[1] * x.var())

    def rbf_kernel(rows):
        return np.exp(-gamma * np.square(rows[:, None] - x).sum(axis=2))

    dual_coef, intercept = solve_svm_dual(rbf_kernel(x), labels, 1.0)
    return rbf_kernel(queries) @ dual_coef + intercept


def min_hinge_objective(x, labels, penalty):
    """Return the minimum of mean hinge loss plus ``penalty / 2`` times the squared weight norm, via the dual."""
    dual_coef, _ = solve_svm_dual(x @ x.T, labels, 1 / (penalty * len(x)))
    return penalty * (np.abs(dual_coef).sum() - np.square(dual_coef @ x).sum() / 2)


def boosted_scores(x, labels, n_trees, depth, learning_rate, penalty=None, min_split=2):
    """Return training scores from greedy gradient-boosted trees; second-order if ``penalty`` is given."""
    margin = np.full(len(x), np.log(labels.mean() / (1 - labels.mean())))

    def grow_tree(rows, remaining_depth, gradients, hessians):
        weights = np.ones(len(x)) if penalty is None else hessians

        def node_score(node_rows):
            return gradients[node_rows].sum() ** 2 / (
                weights[node_rows].sum() + (penalty or 0)
            )

        splits = [
            (rows[col <= threshold], rows[col > threshold])
            for col in x[rows].T
            for threshold in np.unique(col)
        ]
        valid_splits = [
            split
            for split in splits
            if min(weights[child].sum() for child in split) >= 1
        ]
        if remaining_depth and valid_splits and len(rows) >= min_split:
            best_split = max(
                valid_splits, key=lambda split: sum(map(node_score, split))
            )
            if sum(map(node_score, best_split)) > node_score(rows):
                for child in best_split:
                    grow_tree(child, remaining_depth - 1, gradients, hessians)
                return
        margin[rows] -= (
            learning_rate
            * gradients[rows].sum()
            / (hessians[rows].sum() + (penalty or 0))
        )

    for _ in range(n_trees):
        p = sigmoid(margin)
        grow_tree(np.arange(len(x)), depth, p - labels, p * (1 - p))
    return sigmoid(margin)


def fit_gini_tree(x, labels, depth, min_leaf=1):
    """Fit a greedy decision tree and return its training scores and feature importances."""
    scores = np.zeros(len(x))
    impurity_decreases = np.zeros(x.shape[1])

    def impurity(rows):
        return 2 * len(rows) * labels[rows].var()

    def grow_tree(rows, remaining_depth):
        scores[rows] = labels[rows].mean()
        splits = [
            (feature, rows[col <= threshold], rows[col > threshold])
            for feature, col in enumerate(x[rows].T)
            for threshold in np.unique(col)
            if min_leaf <= (col <= threshold).sum() <= len(rows) - min_leaf
        ]
        if remaining_depth and splits and impurity(rows):
            feature, left, right = min(
                splits, key=lambda split: impurity(split[1]) + impurity(split[2])
            )
            impurity_decreases[feature] += (
                impurity(rows) - impurity(left) - impurity(right)
            )
            grow_tree(left, remaining_depth - 1)
            grow_tree(right, remaining_depth - 1)

    grow_tree(np.arange(len(x)), depth)
    return scores, impurity_decreases / impurity_decreases.sum()
