"""Tests that forests use little disk space during training, cross-validation and grid search."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_array_equal

from tests.examples import Examples
from turnout.learners import forest, forest_growth
from turnout.learners.training_set import FOLDS, TrainingSet
from turnout.learners.trees import TreeGrower, TreeLimits, Nodes, HistogramBuilder


@pytest.fixture(scope="module")
def noisy(spark):
    return Examples.noisy(spark)


@pytest.fixture(scope="module")
def training(noisy):
    with TrainingSet(noisy.frame) as train_set:
        assert train_set.shards.count() == 2
        yield train_set


@pytest.fixture
def tables_before_each_grove(spark, training, monkeypatch):
    """Force one tree per batch and record how many new checkpoints exist at the start of each batch."""
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing_checkpoints = set(checkpoint_dir.iterdir())
    counts = []
    original_grow = forest.grow

    def grow_spy(*args):
        counts.append(len(set(checkpoint_dir.iterdir()) - existing_checkpoints))
        return original_grow(*args)

    monkeypatch.setattr(forest_growth, "GROVE_PATTERNS_PER_CORE", 1)
    monkeypatch.setattr(forest, "grow", grow_spy)
    return counts


def test_subtree_serialization_is_compact_and_round_trips():
    rng, n_rows = np.random.default_rng(3), 4000
    features = rng.normal(size=(4, n_rows)).round(1)
    row_stats = np.array([rng.integers(2, size=n_rows), np.ones(n_rows, int)])
    grower = TreeGrower(np.ones(1, np.uint64), np.zeros(1), TreeLimits(), 4, 2)
    nodes = grower.finish(np.zeros(n_rows, int), np.arange(n_rows), row_stats, features)
    assert len(nodes.packed()) < 6 * len(nodes.left)
    np.testing.assert_equal(vars(Nodes.of({"nodes": nodes.packed()})), vars(nodes))
    np.testing.assert_equal(vars(Nodes.of(vars(nodes))), vars(nodes))


@pytest.mark.parametrize("n_nodes", [1, 200], ids=["crowded_nodes", "sparse_nodes"])
@pytest.mark.parametrize("copies", [1, 1 << 40], ids=["few_copies", "many_copies"])
def test_histograms_are_exact_for_every_aggregation_strategy(n_nodes, copies):
    rng, n_rows = np.random.default_rng(4), 500
    values = rng.integers(30, size=n_rows)
    node_ids = rng.integers(n_nodes, size=n_rows)
    row_stats = copies * np.array([rng.integers(3, size=n_rows), np.full(n_rows, 2)])
    actual = HistogramBuilder(values[None] / 2).histogram(
        node_ids, np.arange(n_rows), row_stats, np.zeros((1, n_nodes), int)
    )
    bins, bin_indices = np.unique(30 * node_ids + values, return_inverse=True)
    assert_array_equal(30 * actual["trial"] + 2 * actual["value"], bins)
    assert_array_equal(
        actual["sums"], [np.bincount(bin_indices, stat) for stat in row_stats]
    )


def test_sorting_rows_reduces_shuffle_payload_size():
    rng, n_rows = np.random.default_rng(7), 20_000
    features = rng.integers(30, size=(3, n_rows)) / 2
    leaf_ids = np.zeros(n_rows, int)
    root = Nodes.leaves(np.zeros(1), np.zeros(1), np.zeros((2, 1)))
    upper_trees, (order, *encoded) = forest_growth.UpperTrees(
        root, leaf_ids[:1], leaf_ids[:1]
    ), forest_growth.sort_and_encode(features)
    [unsorted_record] = upper_trees.deal(
        leaf_ids, np.arange(n_rows), *forest_growth.Binning.coded(features)
    )
    [sorted_record] = upper_trees.deal(leaf_ids, np.arange(n_rows), *encoded)
    assert len(sorted_record["piece"]) < 0.6 * len(unsorted_record["piece"])
    assert_array_equal(
        forest_growth.concat_bundle_records(pa.Table.from_pylist([sorted_record]))[
            "features"
        ],
        features[:, order],
    )
