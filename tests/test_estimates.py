"""Tests that sketch-based and iterative estimates are within their stated tolerance of the exact results."""

import numpy as np
import pytest

from tests import brute_force
from tests.support import run_sql, to_sorted_tuples, write_rows
from turnout.operators import roc
from turnout.plans import engagement, engagement_sql, evaluation, features


def load_scores_by_group(data_dir):
    valid_predicate = "label IN (0, 1) AND score BETWEEN 0 AND 1 AND NOT isnan(score)"
    score_log = run_sql(data_dir, f"FROM score_log WHERE {valid_predicate}").to_pandas()
    return {
        key: (rows.label.values, rows.score.values)
        for key, rows in score_log.groupby(["model", "stage"])
    }


def interpolate_tpr(labels, scores, target_fpr):
    thresholds = np.append(np.inf, np.unique(scores)[::-1])
    fpr, tpr = (
        (scores[labels == label] >= thresholds[:, None]).mean(axis=1)
        for label in (0, 1)
    )
    return np.interp(target_fpr + 1e-12, fpr, tpr, left=0, right=1)


def test_approx_roc_auc_is_within_tolerance(spark, data_dir):
    groups = load_scores_by_group(data_dir)
    actual = to_sorted_tuples(evaluation.approx_roc_auc(spark, data_dir))
    assert {row[:2] for row in actual} == set(groups)
    for model, stage, n_positive, n_negative, auc in actual:
        labels, scores = groups[model, stage]
        assert (n_positive, n_negative) == (labels.sum(), len(labels) - labels.sum())
        exact_auc = (
            brute_force.roc_auc(labels, scores) if n_positive and n_negative else None
        )
        assert auc == pytest.approx(exact_auc, abs=0.001)


def test_approx_roc_auc_handles_many_clustered_scores(spark):
    score_expr = "if(id % 3 = 0, 0.5D, 1 / (1 + exp(-40 * (randn(1) + id % 2 - 0.5))))"
    scored_df = spark.range(200_000).selectExpr(
        "int(id % 2) AS label", f"{score_expr} AS score"
    )
    exact_auc = roc.compute_roc_auc(scored_df).first().auc
    assert roc.estimate_roc_auc(scored_df).first().auc == pytest.approx(
        exact_auc, abs=0.001
    )


def test_approx_roc_curves_are_within_tolerance(spark, data_dir):
    groups = {
        key: rows
        for key, rows in load_scores_by_group(data_dir).items()
        if len(set(rows[0])) == 2
    }
    actual = (
        evaluation.approx_roc_curve(spark, data_dir).toPandas().sort_values("fpr_pct")
    )
    assert set(actual.groupby(["model", "stage"]).groups) == set(groups)
    for key, curve in actual.groupby(["model", "stage"]):
        fpr = curve.fpr_pct.values / 100
        tpr = curve.tpr.values
        assert curve.fpr_pct.tolist() == list(range(101))
        assert (np.diff(tpr) >= 0).all() and tpr[0] >= 0 and tpr[-1] == 1
        assert (tpr >= interpolate_tpr(*groups[key], fpr - 0.001) - 0.001).all()
        assert (tpr <= interpolate_tpr(*groups[key], fpr + 0.001) + 0.001).all()


def test_calibration_minimizes_log_loss(spark, data_dir):
    groups = load_scores_by_group(data_dir)
    expected_models = {
        model
        for (model, stage), (_, s) in groups.items()
        if stage == "cv" and np.ptp(s)
    }
    actual = to_sorted_tuples(evaluation.calibrate_scores(spark, data_dir))
    assert {row[0] for row in actual} == expected_models
    for model, n_positive, n_negative, slope, intercept, log_loss in actual:
        labels, scores = groups[model, "cv"]
        assert (n_positive, n_negative) == (labels.sum(), len(labels) - labels.sum())
        targets = np.where(
            labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        a, b = brute_force.fit_logistic_weights(
            scores / scores.max(), targets, penalty=0.0
        )
        p = brute_force.sigmoid(slope * scores + intercept)
        cross_entropy = -np.mean(targets * np.log(p) + (1 - targets) * np.log1p(-p))
        assert (slope, intercept, log_loss) == pytest.approx(
            (a / scores.max(), b, cross_entropy), 1e-8
        )


def test_calibration_handles_clustered_scores_with_outlier(spark, tmp_path):
    pairs = [(i % 2, i % 2 * 0.001 + i * 1e-9) for i in range(4000)] + [(1, 1.0)]
    score_log = [
        (1, "m", "cv", 0, None, label, 0, score, None) for label, score in pairs
    ]
    fit = evaluation.calibrate_scores(
        spark, write_rows(tmp_path, score_log=score_log)
    ).first()
    labels, scores = np.array(pairs).T
    targets = np.where(labels, 2002 / 2003, 1 / 2002)
    residuals = brute_force.sigmoid(fit.slope * scores + fit.intercept) - targets
    assert (residuals.sum(), residuals @ scores) == pytest.approx((0, 0), abs=1e-7)


def test_approx_medians_are_within_rank_tolerance(spark, data_dir):
    teachers = run_sql(
        data_dir, engagement_sql.row_features_sql("teachers")
    ).to_pandas()
    actual = to_sorted_tuples(features.approx_feature_medians(spark, data_dir))
    assert len(actual) == 5
    for feature, n_non_null, n_missing, median in actual:
        values = teachers[feature].dropna()
        assert (n_non_null, n_missing) == (len(values), len(teachers) - len(values))
        assert (
            max((values < median).sum(), (values > median).sum())
            <= 0.501 * n_non_null + 1
        )


def test_approx_state_reach_is_within_tolerance(spark, data_dir):
    def build_count_subquery(expr, table):
        join_clause = f"{table} JOIN teachers USING (teacher_id)"
        return f"(SELECT count({expr}) FROM {join_clause} WHERE state = states.state)"

    registration_tables = engagement.REGISTRATIONS.items()
    count_subqueries = [
        build_count_subquery(f"{quantifier} {id_column}", table)
        for quantifier in ("", "DISTINCT")
        for table, id_column in registration_tables
    ]
    states_subquery = (
        "(SELECT DISTINCT state FROM teachers WHERE state IS NOT NULL) states"
    )
    expected = to_sorted_tuples(
        run_sql(
            data_dir,
            f"SELECT state, {', '.join(count_subqueries)} FROM {states_subquery}",
        )
    )
    actual = to_sorted_tuples(engagement.approx_state_reach(spark, data_dir))
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row[:3] == expected_row[:3]
        assert actual_row[3:] == pytest.approx(expected_row[3:], rel=0.04)
