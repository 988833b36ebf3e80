"""Tests that iterative training cleans up its shuffle files without relying on garbage collection."""

import time
from pathlib import Path

from tests.examples import Examples
from turnout.learners import svm
from turnout.learners.training_set import TrainingSet


def list_shuffle_files(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


def get_remaining_shuffle_files(spark, existing_files):
    """Return leftover shuffle files not in `existing_files`.

    Polls for up to five seconds because Spark deletes released shuffle files asynchronously.
    """
    deadline = time.monotonic() + 5
    while (
        remaining := list_shuffle_files(spark) - existing_files
    ) and time.monotonic() < deadline:
        time.sleep(0.02)
    return remaining


def test_patterns_and_shards_leave_no_shuffle_files(spark):
    with TrainingSet(Examples.noisy(spark).frame) as train_set:
        existing_files = list_shuffle_files(spark)
        assert train_set.patterns.columns
        assert not get_remaining_shuffle_files(spark, existing_files)
        assert train_set.n_patterns
        existing_files = list_shuffle_files(spark)
        assert train_set.shards.columns
        assert not get_remaining_shuffle_files(spark, existing_files)


def test_svm_passes_leave_no_shuffle_files(spark, monkeypatch):
    passes = []
    original_hinge_terms = svm._hinge_terms

    def hinge_terms_spy(*args):
        existing_files = list_shuffle_files(spark)
        passes.append(original_hinge_terms(*args))
        assert not get_remaining_shuffle_files(spark, existing_files)
        return passes[-1]

    monkeypatch.setattr(svm, "_hinge_terms", hinge_terms_spy)
    with TrainingSet(Examples.noisy(spark).frame) as train_set:
        svm.KernelSvm(n_landmarks=8).fit(train_set)
    assert len(passes) >= len(svm.SMOOTHING_SCHEDULE)
