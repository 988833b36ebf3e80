"""Tests for growing subtrees from bin-encoded, deduplicated rows."""

import numpy as np
from numpy.testing import assert_array_equal

from turnout.learners.binning import Binning
from turnout.learners.trees import TreeGrower, TreeLimits, HistogramBuilder


def make_random_rows(n_rows):
    rng = np.random.default_rng(6)
    return rng.normal(size=(4, n_rows)).round(1), np.array(
        [rng.integers(2, size=n_rows), np.ones(n_rows, int)]
    )


def grow_tree(counts, *features):
    rows = np.arange(counts.shape[1])
    return TreeGrower(np.ones(1, np.uint64), np.zeros(1), TreeLimits(), 4, 2).finish(
        0 * rows, rows, counts, *features
    )


def test_duplicate_rows_are_aggregated_before_splitting(monkeypatch):
    (features, counts), input_sizes, best_splits = (
        make_random_rows(300),
        [],
        HistogramBuilder.best_splits,
    )

    def spy_best_splits(builder, position, *args):
        input_sizes.append(len(position))
        return best_splits(builder, position, *args)

    monkeypatch.setattr(HistogramBuilder, "best_splits", spy_best_splits)
    tree = grow_tree(np.tile(counts, 3), np.tile(features, 3))
    assert input_sizes[0] == np.unique(features, axis=1).shape[1]
    np.testing.assert_equal(vars(tree), vars(grow_tree(3 * counts, features)))


def test_separately_encoded_partitions_produce_same_tree():
    features, counts = make_random_rows(500)
    parts, codes = zip(*map(Binning.coded, np.hsplit(features, [1, 200])), strict=True)
    binning, code_maps = Binning.merged(parts)
    partitions = zip(code_maps, codes, parts, strict=True)
    recoded = np.hstack(
        [
            code_map[local_codes + part.starts[:, None]]
            for code_map, local_codes, part in partitions
        ]
    )
    assert_array_equal(binning.values[recoded + binning.starts[:, None]], features)
    np.testing.assert_equal(
        vars(grow_tree(counts, recoded, binning)), vars(grow_tree(counts, features))
    )


def test_tree_is_independent_of_aggregation_strategy(monkeypatch):
    features, counts = make_random_rows(500)
    baseline = grow_tree(counts, features)
    descend_args = (np.zeros(500), np.arange(500), features)
    leaves = baseline.descend(*descend_args)
    assert_array_equal(baseline.share(leaves), counts[0])
    for name, value in {"STRETCH_ROWS": 37, "DENSE_CELLS": 0}.items():
        monkeypatch.setattr(f"turnout.learners.trees.{name}", value)
        np.testing.assert_equal(vars(grow_tree(counts, features)), vars(baseline))
        assert_array_equal(baseline.descend(*descend_args), leaves)
