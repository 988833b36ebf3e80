"""Tests that boosting uses few, cheap passes and builds the same trees however the work is partitioned."""

from pathlib import Path
from unittest.mock import Mock, patch
from urllib.parse import urlparse

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from tests import brute_force
from tests.examples import Examples
from turnout.learners import boosting_passes
from turnout.learners.boosting import GradientBoosting, NewtonBoosting
from turnout.learners.joint_codes import MASK_BITS, EncodedRows
from turnout.learners.training_set import FOLDS, NO_FOLD, TrainingSet


@pytest.fixture(scope="module")
def training(spark):
    with TrainingSet(Examples.noisy(spark).frame) as training_set:
        yield training_set


def get_trees(*models):
    return [vars(trees) for model in models for trees in model.ensembles]


def test_correlated_features_are_aggregated_jointly():
    rng, n_rows = np.random.default_rng(0), 2000
    state = rng.integers(40, size=n_rows)
    day = rng.integers(100, size=n_rows)
    node = np.arange(n_rows) % 3
    bins = np.array([state, 40 + state % 7, 47 + day, 147 + day // 30])
    rows = EncodedRows.load(EncodedRows.of(bins).arrays())
    weights = rng.integers(9, size=n_rows) / 8
    assert len(rows.codes) == 2
    actual = np.zeros((1, 3, 151))
    expected = np.zeros((3, 151))
    rows.add_to(actual, rows.codes, node, [weights])
    for feature_bins in bins:
        np.add.at(expected, (node, feature_bins), weights)
    assert_array_equal(actual[0], expected)


def test_supports_trees_with_more_nodes_than_mask_bits(spark):
    rng = np.random.default_rng(5)
    x = rng.integers(2, size=(6000, 8))
    examples = Examples.of(spark, x, rng.random(len(x)) < 0.4)
    with TrainingSet(examples.frame) as training_set:
        model = GradientBoosting(n_rounds=2, max_depth=8).fit(training_set)
    assert np.count_nonzero(model.ensembles[0].leaves[0]) > 2 * MASK_BITS
    assert_allclose(
        examples.scored(model),
        brute_force.boosted_scores(x, examples.labels, 2, 8, 0.1),
        atol=1e-5,
    )


def test_aggregates_one_child_per_split_after_failed_speculation(training, monkeypatch):
    requests = []
    original_request = boosting_passes._FitState.request

    def record_request(fit):
        requests.append(original_request(fit))
        return requests[-1]

    monkeypatch.setattr(boosting_passes, "GUESS_PATTERNS", 10)
    monkeypatch.setattr(boosting_passes._FitState, "request", record_request)
    NewtonBoosting(n_rounds=2, max_depth=3).fit(training)
    assert [request.n_nodes for request in requests if request.n_trees == 1] == [
        1,
        1,
        2,
    ]


def test_fits_with_uneven_progress_resume_to_same_trees(training, monkeypatch):
    monkeypatch.setattr(boosting_passes, "GUESS_PATTERNS", 10)
    monkeypatch.setattr(boosting_passes, "PASSES_PER_CHECKPOINT", 4)
    learners = [NewtonBoosting(max_depth=1), NewtonBoosting(max_depth=3, subsample=0.8)]
    with patch.object(
        boosting_passes, "_run_pass", wraps=boosting_passes._run_pass
    ) as run_pass_spy:
        partial_models, full_models = boosting_passes.boost(
            learners, training, [NO_FOLD], [1, 3]
        )
    assert [len(call.args[1]) for call in run_pass_spy.call_args_list[:4]] == [
        2,
        2,
        2,
        1,
    ]
    [resumed_models] = boosting_passes.boost(
        learners, training, [NO_FOLD], [3], partial_models
    )
    np.testing.assert_equal(get_trees(*resumed_models), get_trees(*full_models))


def test_stale_margin_checkpoints_are_deleted(spark, training, monkeypatch):
    monkeypatch.setattr(boosting_passes, "PASSES_PER_CHECKPOINT", 1)
    assert training.shards.count() == 2
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing_paths = set(checkpoint_dir.iterdir())
    GradientBoosting(n_rounds=3).fit(training)
    assert set(checkpoint_dir.iterdir()) <= existing_paths


def test_merging_histograms_on_executors_builds_same_trees(training, monkeypatch):
    learner = NewtonBoosting(n_rounds=2, subsample=0.7)
    expected = get_trees(learner.fit(training, FOLDS))
    monkeypatch.setattr(boosting_passes, "DRIVER_SUMS", 1)
    np.testing.assert_equal(get_trees(learner.fit(training, FOLDS)), expected)


def test_fits_in_parallel_groups_build_same_trees(spark, training, monkeypatch):
    learner = NewtonBoosting(n_rounds=2, max_depth=3, subsample=0.8)
    expected = get_trees(learner.fit(training, FOLDS))
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    for name, value in {
        "LANE_FITS": 3,
        "TASK_MARGINS": 1,
        "GUESS_PATTERNS": 10,
    }.items():
        monkeypatch.setattr(boosting_passes, name, value)
    with patch.object(
        boosting_passes, "_run_pass", wraps=boosting_passes._run_pass
    ) as run_pass_spy:
        np.testing.assert_equal(get_trees(learner.fit(training, FOLDS)), expected)
    assert {len(call.args[1]) for call in run_pass_spy.call_args_list} >= {2, 3}
    assert max(len(call.args[1]) for call in run_pass_spy.call_args_list) == 3


def test_margins_are_checkpointed_only_when_trees_are_pending(training, monkeypatch):
    monkeypatch.setattr(boosting_passes, "GUESS_PATTERNS", 10)
    monkeypatch.setattr(boosting_passes, "PASSES_PER_CHECKPOINT", 1)
    with patch.object(
        boosting_passes, "_caught_up", wraps=boosting_passes._caught_up
    ) as checkpoint_spy:
        NewtonBoosting(n_rounds=2, max_depth=3).fit(training)
    assert checkpoint_spy.call_count == 2


def test_subsample_is_cached_across_tree_levels(training):
    learner = NewtonBoosting(subsample=0.7)
    block = boosting_passes._block(boosting_passes._sample(training), training.binning)
    uncached_block = boosting_passes._PatternBlock(block)
    request = boosting_passes._FitState(
        learner, NO_FOLD, training, uncached_block
    ).request()
    margin = np.zeros(uncached_block.size)
    expected = uncached_block.histogram(request, margin)
    cached_block = boosting_passes._PatternBlock(
        boosting_passes._with_cached_samples(
            block, [boosting_passes._sample_key(learner, 0)]
        )
    )
    with patch.object(boosting_passes, "resample", side_effect=AssertionError):
        assert_array_equal(cached_block.histogram(request, margin), expected)


@pytest.mark.parametrize(
    ("n_patterns", "n_shards", "n_tasks"),
    [(200_000, 10, 2), (10**6, 21, 4), (10**7, 77, 12)],
)
def test_single_fit_task_count_scales_with_data_size(n_patterns, n_shards, n_tasks):
    training = Mock(
        n_patterns=n_patterns,
        n_shards=n_shards,
        **{"spark.sparkContext.defaultParallelism": 12},
    )
    assert boosting_passes._plan_parallelism(training, 1) == (1, 1, n_tasks)
