"""Tests for model comparison, grid search and the season pipeline, with small ensembles in place of full-size ones."""

import json
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.examples import Examples
from tests.support import (
    parametrize_concurrently,
    run_sql,
    to_sorted_tuples,
    write_rows,
)
from turnout import cli
from turnout.learners import catalog, forest
from turnout.learners.bayes import GaussianBayes
from turnout.learners.boosting import GradientBoosting, NewtonBoosting
from turnout.learners.logistic import LogisticRegression
from turnout.learners.training_set import FOLDS, TrainingSet
from turnout.plans import evaluation, training


@pytest.fixture(scope="module")
def noisy(spark):
    return Examples.noisy(spark)


@pytest.fixture(scope="module")
def training_set(noisy):
    with TrainingSet(noisy.frame) as train_set:
        yield train_set


@pytest.fixture
def small_catalog():
    """Patch the catalog with three fast tree learners, so the best model is always tuned."""
    learners = {
        "stumps": GradientBoosting(n_rounds=3, max_depth=1, learning_rate=0.5),
        "gradient_boosting": GradientBoosting(n_rounds=3, learning_rate=0.5),
        "newton_boosting": NewtonBoosting(n_rounds=4, max_depth=2),
    }
    grids = dict.fromkeys(learners, {"max_depth": (1, 2), "n_rounds": (2, 4)})
    with patch.dict(catalog.LEARNERS, learners, clear=True), patch.dict(
        catalog.PARAM_GRIDS, grids
    ):
        yield


@pytest.fixture
def treeless_catalog():
    """Patch the catalog with three fast non-tree learners that have no parameter grids."""
    learners = {
        "loose": LogisticRegression(),
        "tight": LogisticRegression(c=0.001),
        "bayes": GaussianBayes(),
    }
    with patch.dict(catalog.LEARNERS, learners, clear=True):
        yield


@pytest.fixture
def export_folders(small_dir, tmp_path):
    select_sql = "SELECT origin, dataset, file_id, string_agg(line_text, chr(10) ORDER BY line_no)"
    for origin, dataset, file_id, text in to_sorted_tuples(
        run_sql(small_dir, f"{select_sql} FROM export_lines GROUP BY ALL")
    ):
        (tmp_path / origin / dataset).mkdir(parents=True, exist_ok=True)
        (tmp_path / origin / dataset / f"{file_id}.csv").write_text(
            text, encoding="utf-8"
        )
    (tmp_path / "fallback/teachers.csv").write_text(
        "IDProfessor;UF;Municipio\n;;\n;;\n7;A;B\n7;A;B"
    )
    return f"{tmp_path}/primary", f"{tmp_path}/fallback"


def f1(labels, predictions):
    return 2 * (labels * predictions).sum() / max(labels.sum() + predictions.sum(), 1)


def fold_f1(examples, scores):
    fold_masks = [examples.folds == fold for fold in FOLDS]
    return [f1(examples.labels[mask], scores[mask] > 0.5) for mask in fold_masks]


def stored(output_dir, name):
    return pq.read_table(Path(output_dir, name)).to_pandas()


def test_param_grids_have_expected_sizes_and_valid_hyperparameters():
    sizes = {
        name: np.prod([len(v) for v in grid.values()])
        for name, grid in catalog.PARAM_GRIDS.items()
    }
    assert sizes == {
        "random_forest": 108,
        "gradient_boosting": 81,
        "newton_boosting": 81,
    }
    for name, grid in catalog.PARAM_GRIDS.items():
        assert set(grid) <= set(vars(catalog.LEARNERS[name]))


@parametrize_concurrently(
    ("job", "least_area"),
    [
        (training.decision_tree, 0.6),
        (training.random_forest, 0.75),
        (training.gradient_boosting, 0.8),
        (training.newton_boosting, 0.75),
        (training.rbf_svm, 0.75),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_full_size_models_generalize(spark, sample_dir, job, least_area):
    scored = job(spark, sample_dir).where("split != 'train'").toPandas()
    assert brute_force.roc_auc(scored.engaged, scored.score) > least_area
    assert scored.score.mean() == pytest.approx(scored.engaged.mean(), abs=0.04)


def test_informative_features_get_all_the_importance(spark, tmp_path):
    teachers = [(i, "", "Alto" if i % 2 else None, "junk", None) for i in range(60)]
    schools = [(1, i, None) for i in range(1, 60, 2)] + [(None, 2, None)]
    input_dir = write_rows(tmp_path, teachers=teachers, schools=schools, students=[])
    ranked = (
        training.feature_importance(spark, input_dir).toPandas().sort_values("place")
    )
    assert (len(ranked), set(ranked.n_rows)) == (7, {48})
    assert set(ranked.feature[:2]) == {"has_city", "profile_complete"}
    assert ranked.importance[:2].sum() == pytest.approx(1)


def test_run_season_then_score_newcomers_end_to_end(
    spark, small_dir, export_folders, small_catalog, tmp_path
):
    out_dir = tmp_path / "out"
    cli.main(["run_season", *export_folders, str(out_dir)])

    report = stored(out_dir, "report").iloc[0]
    teachers = stored(out_dir, "tables/teachers.parquet")
    assert (report.origin, report.n_features) == ("fallback", 11)
    assert (
        report.n_train + report.n_validation + report.n_test
        == report.n_teachers
        == len(teachers)
    )
    assert report.tp + report.fp + report.fn + report.tn == report.n_test
    assert (
        report.best_model
        == stored(out_dir, "leaderboard").sort_values("place").model.iloc[0]
    )
    assert stored(out_dir, "confusion_matrix").n.sum() == report.n_test
    curve = stored(out_dir, "roc_curve").sort_values("point_no")
    assert np.trapezoid(curve.tpr, curve.fpr) == pytest.approx(report.auc)
    assert stored(out_dir, "top_features").measure.tolist() == ["splits"] * 10
    assert stored(out_dir, "feature_screen").query(
        "verdict != 'kept'"
    ).values.tolist() == [[12, "age", "absent"]]
    baseline = stored(out_dir, "baseline_metrics").iloc[0]
    assert (baseline.fn, baseline.tn, baseline.f1) == (
        report.tp + report.fn,
        report.fp + report.tn,
        0,
    )
    assert (
        stored(out_dir, "baseline_lift").set_index("baseline_class").lift_pct[0]
        == report.lift_pct
    )

    cli.main(["score_newcomers", small_dir, f"{out_dir}/final_model", str(out_dir)])
    assert stored(out_dir, "scores").score.between(0, 1).all()


def test_rerunning_report_overwrites_stale_roc_curve(spark, small_dir, tmp_path):
    out_dir = str(tmp_path / "out")
    evaluation.evaluation_report(spark, small_dir, out_dir)
    assert len(stored(out_dir, "roc_curve")) > 2
    unscored = [(1, "m", "validation", None, None, 1, 1, None, None)]
    report = evaluation.evaluation_report(
        spark, write_rows(tmp_path / "a", score_log=unscored), out_dir
    )
    assert to_sorted_tuples(report) == [
        ("m", 1.0, 1, 0, 0, 0, 0, 0.0, 0.0, 0.0, 0.0, None, 0.0)
    ]
    assert stored(out_dir, "roc_curve").empty
    assert evaluation.evaluation_report(
        spark, write_rows(tmp_path / "b", score_log=[]), out_dir
    ).isEmpty()
