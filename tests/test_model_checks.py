"""Tests for the backtest, permutation importance and bootstrap intervals against reference implementations."""

from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_allclose

from tests import brute_force
from tests.examples import Examples
from tests.support import run_sql, to_sorted_tuples, write_rows
from turnout.learners import permutation
from turnout.learners.logistic import LogisticModel
from turnout.learners.training_set import NO_FOLD
from turnout.operators.features import FEATURES
from turnout.plans import backtest, evaluation, features_sql, training
from turnout.plans.engagement_sql import TEACHERS_WITH_FEATURES
from turnout.plans.preparation_sql import encoded_features_sql

MONTHS_SQL = f"""
WITH dated AS (
    SELECT described.*, date_trunc('month', parsed.registered_at)::DATE AS month
    FROM ({TEACHERS_WITH_FEATURES}) described JOIN ({features_sql.PARSED_DATES}) parsed USING (teacher_id))
"""


def test_backtest_scores_each_month_with_model_trained_on_prior_months(
    spark, small_dir, tmp_path
):
    actual = (
        backtest.monthly_backtest(spark, small_dir, str(tmp_path))
        .toPandas()
        .set_index("teacher_id")
    )
    assert actual[actual.signup_month.isna()].score.isna().all()
    for month, month_df in actual.groupby("signup_month"):
        history_cte = f"history AS (FROM dated WHERE month < '{month}')"
        query = encoded_features_sql("teacher_id, engaged, month", "dated", "history")
        teachers = (
            run_sql(small_dir, f"{MONTHS_SQL}, {history_cte} {query}")
            .to_pandas()
            .set_index("teacher_id")
        )
        history = teachers[teachers.month < month]
        assert set(month_df.index) == set(teachers.index[teachers.month == month])
        assert set(month_df.n_history) == {len(history)}
        if history.engaged.nunique() < 2:
            assert month_df.score.isna().all() and month_df.prediction.isna().all()
            continue
        x_train = history[list(FEATURES)].dropna(axis=1)
        x = (teachers[x_train.columns] - x_train.mean()) / x_train.std(ddof=0).where(
            x_train.nunique() > 1, 1
        )
        weights = brute_force.fit_logistic_weights(
            x.loc[history.index].values, history.engaged.values
        )
        expected = brute_force.sigmoid(
            brute_force.add_intercept(x.loc[month_df.index].values) @ weights
        )
        assert_allclose(month_df.score, expected, atol=1e-9)
    monthly_metrics = (
        pq.read_table(tmp_path / "monthly_metrics")
        .to_pandas()
        .set_index("signup_month")
    )
    assert (
        monthly_metrics.n.to_dict()
        == actual.dropna().signup_month.value_counts().to_dict()
        != {}
    )


def test_backtest_returns_null_scores_without_usable_history(spark, tmp_path):
    teachers = [
        (1, None, None, "/Date(0)/", None),
        (2, None, None, "/Date(2678400000)/", None),
        (3, *[None] * 4),
    ]
    input_dir = write_rows(tmp_path, teachers=teachers, schools=[], students=[])
    assert to_sorted_tuples(backtest.monthly_backtest(spark, input_dir)) == [
        (1, date(1970, 1, 1), 0, 0, None, None),
        (2, date(1970, 2, 1), 1, 0, None, None),
        (3, None, 0, 0, None, None),
    ]


def test_permutation_importance_permutes_one_feature_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(permutation, "RING_ROWS", 50)
    labels = np.arange(400) % 2
    examples = Examples.of(
        spark, np.column_stack([labels, np.arange(400), np.ones(400)]), labels
    )
    model = LogisticModel([NO_FOLD], np.array([[2.0, 0.0, 1.0, -2.0]]))
    n_rows, base_f1, f1_drops = permutation.compute_permutation_importance(
        model, examples.frame, 3
    )
    assert (n_rows, base_f1) == (400, 1.0) and not f1_drops[1:].any()
    # A true permutation still yields 200 positive predictions, so every F1 is a multiple of 1 / 200.
    assert_allclose(200 * f1_drops[0], np.rint(200 * f1_drops[0]))
    assert_allclose(f1_drops[0], 0.5, atol=0.1)
    assert len(set(f1_drops[0])) > 1
    assert (
        permutation.compute_permutation_importance(
            model, examples.frame.repartition(3), 3
        )[2]
        == f1_drops
    ).all()


def test_has_city_is_important_for_every_non_tree_model(spark, sample_dir):
    ranked = training.permutation_importance(spark, sample_dir).toPandas()
    assert sorted(set(ranked.model)) == sorted(training.NON_TREE_MODELS)
    for _, model_df in ranked.groupby("model"):
        ordered = model_df.sort_values(
            ["importance", "feature"], ascending=[False, True]
        ).set_index("feature")
        assert ordered.place.tolist() == list(range(1, len(FEATURES) + 1))
        assert ordered.importance["has_city"] > max(0.02, ordered.importance["reg_day"])


def test_confidence_intervals_match_teacher_level_bootstrap(spark, tmp_path):
    rng, n_teachers = np.random.default_rng(8), 300
    log = [
        (0, "best", "validation", 1, 1),
        (0, "patchy", "validation", 1, 0),
        (0, "patchy", "test", None, 1),
    ]
    counts_by_model = {name: np.zeros((n_teachers, 2)) for name in ("best", "patchy")}
    for teacher, label in enumerate(rng.integers(2, size=n_teachers).tolist()):
        for name, n_rows, accuracy in (
            ("best", teacher > 20, 0.8),
            ("patchy", rng.integers(teacher <= 20, 4), 0.7),
        ):
            prediction = label if rng.random() < accuracy else 1 - label
            log += [(teacher, name, "test", label, prediction)] * n_rows
            counts_by_model[name][teacher] = n_rows * label * prediction, n_rows * (
                label != prediction
            )
    rows = [
        (teacher, name, stage, None, None, *outcome, None, None)
        for teacher, name, stage, *outcome in log
    ]
    input_dir = write_rows(tmp_path, score_log=rows)
    actual = (
        evaluation.f1_confidence_intervals(spark, input_dir)
        .toPandas()
        .set_index("model")
    )

    sample_indices = np.vstack(
        [np.arange(n_teachers), rng.integers(n_teachers, size=(5000, n_teachers))]
    )
    sums = {
        name: counts[sample_indices].sum(axis=1).T
        for name, counts in counts_by_model.items()
    }
    f1 = {name: 2 * tp / (2 * tp + errors) for name, (tp, errors) in sums.items()}
    for name, row in actual.iterrows():
        for metric, (observed, *resampled) in {
            "f1": f1[name],
            "gap": f1["best"] - f1[name],
        }.items():
            bounds = np.percentile(resampled, [1.5, 3.5, 96.5, 98.5])
            assert row[metric] == pytest.approx(observed)
            assert bounds[0] <= row[f"{metric}_low"] <= bounds[1]
            assert bounds[2] <= row[f"{metric}_high"] <= bounds[3]
    assert sorted(actual.index) == sorted(counts_by_model)


def test_f1_gap_is_null_without_a_validated_model(spark, tmp_path):
    input_dir = write_rows(
        tmp_path, score_log=[(1, "m", "test", None, None, 1, 1, None, None)]
    )
    assert to_sorted_tuples(evaluation.f1_confidence_intervals(spark, input_dir)) == [
        ("m", 1.0, 1.0, 1.0, None, None, None)
    ]
