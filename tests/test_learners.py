"""Tests that learners match brute-force references and handle folds and persistence consistently."""

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from tests import brute_force
from tests.examples import Examples
from tests.support import parametrize_concurrently
from turnout.learners import boosting_passes, forest_growth, training_set
from turnout.learners.bayes import GaussianBayes
from turnout.learners.boosting import GradientBoosting, NewtonBoosting
from turnout.learners.forest import DecisionTree, RandomForest
from turnout.learners.knn import NearestNeighbours
from turnout.learners.logistic import LogisticRegression
from turnout.learners.svm import KernelSvm
from turnout.learners.training_set import FOLDS, NO_FOLD, TrainingSet, UnfitTrainingData
from turnout.operators.arrays import as_records
from turnout.sources.fitted import load_fitted, save_fitted

ALL_LEARNERS = [
    LogisticRegression(),
    DecisionTree(),
    RandomForest(n_trees=5),
    GradientBoosting(n_rounds=3),
    NewtonBoosting(n_rounds=3, max_depth=2, subsample=0.7),
    KernelSvm(n_landmarks=32),
    GaussianBayes(),
    NearestNeighbours(),
]

parametrize_learners = parametrize_concurrently(
    "learner", ALL_LEARNERS, ids=lambda learner: type(learner).__name__
)


@pytest.fixture(scope="module")
def noisy(spark):
    return Examples.noisy(spark)


@pytest.fixture(scope="module")
def training(noisy):
    with TrainingSet(noisy.frame) as train_set:
        yield train_set


def fit(learner, examples, held_out=(NO_FOLD,)):
    with TrainingSet(examples.frame) as train_set:
        return learner.fit(train_set, held_out)


def test_training_set_deduplicates_examples_per_fold(noisy, training):
    distinct_rows = np.unique(np.column_stack([noisy.x + 0.0, noisy.folds]), axis=0)
    assert training.n_patterns == len(distinct_rows)
    assert (training.n_rows, training.class_counts()[1]) == (
        len(noisy.x),
        noisy.labels.sum(),
    )


def test_logistic_regression_converges_to_the_optimum(noisy, training):
    weights = brute_force.fit_logistic_weights(noisy.x, noisy.labels)
    expected = brute_force.sigmoid(brute_force.add_intercept(noisy.x) @ weights)
    assert_allclose(
        noisy.scored(LogisticRegression().fit(training)), expected, atol=1e-10
    )


def test_fit_raises_on_non_convergence(training, monkeypatch):
    monkeypatch.setattr("turnout.learners.svm.MAX_PASSES", 1)
    for learner in (LogisticRegression(max_iterations=2), KernelSvm(n_landmarks=32)):
        with pytest.raises(ArithmeticError, match="did not converge"):
            learner.fit(training)


def test_bayes_scores_extreme_values(spark, training):
    extreme = Examples.of(
        spark, [[0, 1e6, 0, 1e6, 0, 0], [0, 0, 0, -1e9, 0, 0], [0] * 6], [0] * 3
    )
    outlier_score, constant_feature_outlier_score, baseline_score = extreme.scored(
        GaussianBayes().fit(training)
    )
    assert outlier_score == 0.0
    assert constant_feature_outlier_score == baseline_score


def test_svm_is_close_to_the_exact_solution(spark, noisy, training):
    test_set = Examples.noisy(spark, 300, seed=2)
    model = KernelSvm().fit(training)
    margins = test_set.scored(model, "margin")
    expected = brute_force.svm_margins(noisy.x, noisy.labels, test_set.x)
    assert np.abs(margins - expected).mean() < 0.05
    assert_array_equal(test_set.scored(model, "prediction"), margins > 0)
    scores = noisy.scored(model)
    assert scores.mean() == pytest.approx(noisy.labels.mean(), abs=1e-3)
    assert len(set(scores[::3])) == 1


def test_svm_separates_concentric_circles_unlike_a_linear_model(spark):
    angle = np.linspace(0, 40, 200)
    is_inner = np.arange(200) % 2
    circles = Examples.of(
        spark,
        (np.array([np.cos(angle), np.sin(angle)]) * (3 - 2 * is_inner)).T,
        is_inner,
    )
    assert_array_equal(
        circles.scored(fit(KernelSvm(), circles), "prediction"), is_inner
    )
    assert (
        brute_force.roc_auc(
            is_inner, circles.scored(fit(LogisticRegression(), circles))
        )
        < 0.6
    )


def test_tree_matches_greedy_reference(noisy, training):
    model = DecisionTree(max_depth=4, min_leaf=12).fit(training)
    scores, importances = brute_force.fit_gini_tree(
        noisy.x, noisy.labels, depth=4, min_leaf=12
    )
    assert_allclose(noisy.scored(model), scores)
    assert_allclose(model.importances()[:2], importances[:2])


def test_fully_grown_tree_has_pure_or_unsplittable_leaves(noisy, training):
    _, group_ids = np.unique(noisy.x + 0.0, axis=0, return_inverse=True)
    positive_rates = np.bincount(group_ids, noisy.labels) / np.bincount(group_ids)
    assert_array_equal(
        noisy.scored(DecisionTree().fit(training)), positive_rates[group_ids]
    )
    no_bootstrap_forest = RandomForest(n_trees=3, bootstrap=False)
    assert_allclose(
        noisy.scored(no_bootstrap_forest.fit(training)), positive_rates[group_ids]
    )


def test_tree_takes_zero_gain_splits_to_learn_xor(spark):
    xor = Examples.of(spark, [[0, 0], [0, 1], [1, 0], [1, 1]] * 5, [0, 1, 1, 0] * 5)
    assert_array_equal(xor.scored(fit(DecisionTree(), xor)), xor.labels)


def test_forest_ranks_features_and_generalizes(spark, training):
    model = RandomForest().fit(training)
    test_set = Examples.noisy(spark, seed=2)
    importances = model.importances()
    assert importances.sum() == pytest.approx(1)
    assert importances[3] == 0
    assert importances[:2].min() > importances[2:].max()
    assert brute_force.roc_auc(test_set.labels, test_set.scored(model)) > 0.8


@pytest.mark.parametrize(
    "limits",
    [
        {
            "forest_growth.TASK_PATTERNS": 40,
            "forest_growth.TREES_PER_STEP": 2,
            "forest.TASK_VOTES": 20,
        },
        {"forest_growth.GROVE_CROWN_NODES": 16},
    ],
    ids=["small_tasks", "small_groves"],
)
def test_forest_is_independent_of_task_and_batch_size(
    noisy, training, monkeypatch, limits
):
    learner = RandomForest(n_trees=5)
    default_model = learner.fit(training)
    scores = noisy.scored(default_model)
    importances = default_model.importances()
    for name, value in limits.items():
        monkeypatch.setattr(f"turnout.learners.{name}", value)
    limited_model = learner.fit(training)
    assert_allclose(noisy.scored(limited_model), scores)
    assert_allclose(limited_model.importances(), importances)


def test_subtrees_respect_task_size_limit_with_minimal_upper_tree_budget(
    noisy, training, monkeypatch
):
    monkeypatch.setattr(forest_growth, "TASK_PATTERNS", 90)
    monkeypatch.setattr(forest_growth, "GROVE_CROWN_NODES", 1)
    tree_batches = RandomForest(n_trees=2, bootstrap=False).fit(training).groves
    features = np.hstack(
        [shard["features"] for shard in as_records(training.shards.toArrow())]
    )
    assert [batch.n_trees for batch in tree_batches] == [1, 1]
    for batch in tree_batches:
        leaf_ids = batch.crowns.nodes.descend(
            np.zeros(training.n_patterns), np.arange(training.n_patterns), features
        )
        subtree_roots = leaf_ids[batch.crowns.bundle[leaf_ids] >= 0]
        assert np.bincount(subtree_roots).max() <= 90
        assert np.bincount(batch.crowns.bundle[subtree_roots]).max() <= 2 * 90


@parametrize_concurrently(
    ("learner", "options"),
    [
        (GradientBoosting(n_rounds=18, min_split=60), {"min_split": 60}),
        (NewtonBoosting(n_rounds=18, max_depth=4), {"penalty": 1.0}),
    ],
    ids=["gradient", "newton"],
)
def test_boosting_matches_greedy_reference_across_a_checkpoint(
    noisy, training, learner, options
):
    assert learner.n_rounds > boosting_passes.PASSES_PER_CHECKPOINT
    model = learner.fit(training)
    hyperparams = (learner.n_rounds, learner.max_depth, learner.learning_rate)
    expected = brute_force.boosted_scores(
        noisy.x, noisy.labels, *hyperparams, **options
    )
    assert_allclose(noisy.scored(model), expected, atol=1e-5)
    importances = model.importances()
    assert importances.sum() == pytest.approx(1)
    assert importances[:2].min() > importances[2:].max() and importances[3] == 0


def test_mispredicted_splits_add_passes_without_changing_trees(training, monkeypatch):
    passes = []
    original_run_pass = boosting_passes._run_pass
    monkeypatch.setattr(
        boosting_passes,
        "_run_pass",
        lambda *args: passes.append(original_run_pass(*args)),
    )
    learner = NewtonBoosting(n_rounds=3, max_depth=4, subsample=0.8)
    default_model = learner.fit(training, (NO_FOLD, 1))
    assert len(passes) == 3
    monkeypatch.setattr(boosting_passes, "GUESS_PATTERNS", 30)
    small_sample_model = learner.fit(training, (NO_FOLD, 1))
    assert 3 < len(passes) - 3 <= 3 * 4
    for expected, actual in zip(
        default_model.ensembles, small_sample_model.ensembles, strict=True
    ):
        np.testing.assert_equal(vars(actual), vars(expected))


@pytest.mark.parametrize(
    "learner",
    [
        KernelSvm(n_landmarks=32),
        RandomForest(n_trees=2, bootstrap=False),
        GradientBoosting(n_rounds=2),
    ],
    ids=lambda learner: type(learner).__name__,
)
def test_model_is_independent_of_shard_count(noisy, training, learner, monkeypatch):
    expected = noisy.scored(learner.fit(training))
    monkeypatch.setattr(training_set, "MAX_SHARD_PATTERNS", 100)
    with TrainingSet(noisy.frame) as train_set:
        assert train_set.n_shards == 5
        assert_allclose(noisy.scored(learner.fit(train_set)), expected, atol=1e-12)


@parametrize_learners
def test_held_out_labels_do_not_leak_into_saved_model(
    spark, noisy, training, learner, tmp_path
):
    model_dir = str(tmp_path / type(learner).__name__)
    save_fitted(spark, learner.fit(training, (NO_FOLD, *FOLDS)), model_dir)
    scores = noisy.scored(load_fitted(spark, model_dir), by_fold=True)
    in_fold = noisy.folds == 2
    flipped = Examples.of(spark, noisy.x, noisy.labels ^ in_fold)
    flipped_scores = flipped.scored(fit(learner, flipped, FOLDS), by_fold=True)
    assert_allclose(flipped_scores[in_fold], scores[in_fold], atol=1e-9)
    assert np.abs(flipped_scores - scores)[~in_fold].max() > 0.01


@parametrize_learners
def test_held_out_features_do_not_leak_into_model(spark, noisy, training, learner):
    perturbed = Examples.of(
        spark,
        np.where(noisy.folds[:, None] == 2, 0.37 * noisy.x + 0.011, noisy.x),
        noisy.labels,
    )
    held_out_df = perturbed.frame.filter("fold = 2")
    scores = [
        model.score(held_out_df, by_fold=True).toArrow().sort_by("key")["score"]
        for model in (learner.fit(training, [2]), fit(learner, perturbed, [2]))
    ]
    assert_allclose(*scores, atol=1e-9)


@parametrize_learners
def test_fits_and_scores_with_only_three_examples(spark, learner):
    examples = Examples.of(spark, [[0.0, 1.0], [1.0, 1.0], [2.0, 1.0]], [0, 0, 1])
    model = fit(learner, examples, (NO_FOLD, *FOLDS))
    scores = examples.scored(model, by_fold=True)
    assert ((scores >= 0) & (scores <= 1)).all()
    assert model.score(examples.frame.filter("key < 0")).count() == 0


@pytest.mark.parametrize(
    "learner", [LogisticRegression(), GaussianBayes(), KernelSvm()]
)
def test_fit_rejects_single_class_data(spark, learner):
    with pytest.raises(UnfitTrainingData, match="only one class"):
        fit(learner, Examples.of(spark, [[0.0], [1.0]], [1, 1]))


def test_bayes_rejects_constant_features(spark):
    with pytest.raises(UnfitTrainingData, match="constant"):
        fit(GaussianBayes(), Examples.of(spark, [[0.0], [0.0]], [0, 1]))


@parametrize_concurrently("n_values", [293, 1000])
def test_tree_separates_high_cardinality_feature(spark, n_values):
    values = np.arange(3 * n_values) % n_values
    alternating = Examples.of(spark, values[:, None], values % 2)
    assert_array_equal(
        alternating.scored(fit(DecisionTree(), alternating)), alternating.labels
    )


@pytest.mark.parametrize("kind", [GradientBoosting, NewtonBoosting])
def test_boosting_splits_between_any_two_distinct_values(spark, kind):
    values = np.arange(2000)
    examples = Examples.of(spark, values[:, None], (values > 700) & (values < 1502))
    model = fit(kind(n_rounds=1, max_depth=2, learning_rate=1.0), examples)
    assert_array_equal(examples.scored(model, "prediction"), examples.labels)
