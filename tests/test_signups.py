"""Tests for the sign-up feed jobs against brute-force references, using features computed in DuckDB."""

from datetime import datetime

import numpy as np
import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from tests import brute_force
from tests.support import run_sql, to_sorted_tuples, write_rows
from turnout.operators.features import FEATURES
from turnout.plans import preparation, preparation_sql, signups, signups_sql, training


@pytest.fixture(scope="module")
def known(data_dir):
    teachers = (
        run_sql(data_dir, preparation_sql.FEATURE_TABLE)
        .to_pandas()
        .set_index("teacher_id")
    )
    x = teachers[list(FEATURES)]
    return teachers.assign(**((x - x.mean()) / x.std(ddof=0))).sort_index()


@pytest.fixture(scope="module")
def arrived(data_dir):
    return (
        run_sql(data_dir, signups_sql.MESSAGE_FEATURES)
        .to_pandas()
        .set_index("message_id")
    )


def to_feature_matrix(df):
    return df[list(FEATURES)].to_numpy()


def logistic_scores(train_df, query_df):
    weights = brute_force.fit_logistic_weights(
        to_feature_matrix(train_df), train_df.engaged.values
    )
    return brute_force.sigmoid(
        brute_force.add_intercept(to_feature_matrix(query_df)) @ weights
    )


def find_five_nearest(train_df, query_df):
    points = to_feature_matrix(train_df)
    keys = train_df.index.values
    results = [
        brute_force.nearest(points, keys, query, 5)
        for query in to_feature_matrix(query_df)
    ]
    return map(np.array, zip(*results, strict=True))


def test_existing_teacher_scores_match_logistic_reference(spark, data_dir, known):
    actual = (
        training.logistic_regression(spark, data_dir)
        .toPandas()
        .sort_values("teacher_id")
    )
    assert_array_equal(actual.teacher_id, known.index)
    assert_allclose(actual.score, logistic_scores(known, known), atol=1e-9)


def test_new_signups_are_scored_and_shortlisted(
    spark, data_dir, known, arrived, tmp_path
):
    shortlist = signups.outreach_shortlist(spark, data_dir, str(tmp_path)).toPandas()
    scores = pq.read_table(tmp_path / "scores").to_pandas().sort_values("teacher_id")
    merged = run_sql(data_dir, signups_sql.MERGED_TEACHERS).to_pandas()
    new_signups = merged[merged.outcome == "inserted"].sort_values("teacher_id")
    assert_array_equal(scores.message_id, new_signups.message_id)
    assert_allclose(
        scores.score, logistic_scores(known, arrived.loc[scores.message_id]), atol=1e-9
    )
    assert_array_equal(scores.prediction, scores.score > 0.5)
    ranked = scores.dropna().sort_values(
        ["state", "score"], ascending=[True, False], kind="stable"
    )
    expected = ranked.groupby("state").head(10).teacher_id
    assert_array_equal(shortlist.sort_values(["state", "place"]).teacher_id, expected)


def test_knn_scores_use_exact_nearest_neighbours(spark, data_dir, known, arrived):
    actual = signups.knn_classify(spark, data_dir).toPandas()
    assert sorted(actual.message_id) == sorted(arrived.index)
    nearest_indices, _ = find_five_nearest(known, arrived.loc[actual.message_id])
    assert_allclose(actual.score, known.engaged.values[nearest_indices].mean(axis=1))


def test_approximate_neighbour_search_has_high_recall(spark, data_dir, known, arrived):
    actual = signups.approx_nearest_teachers(spark, data_dir).toPandas()
    actual = actual.sort_values(["message_id", "place"])
    queries = arrived.sort_index()
    assert actual.place.tolist() == [1, 2, 3, 4, 5] * len(queries)
    assert not actual.duplicated(["message_id", "neighbour_id"]).any()
    diffs = to_feature_matrix(known.loc[actual.neighbour_id]) - to_feature_matrix(
        queries.loc[actual.message_id]
    )
    assert_allclose(actual.distance, np.linalg.norm(diffs, axis=1), atol=1e-9)
    _, distances = find_five_nearest(known, queries)
    assert (
        actual.distance.values.reshape(-1, 5) <= distances[:, 4:] + 1e-6
    ).mean() > 0.95


def test_merge_is_idempotent_and_handles_out_of_order_feeds(spark, tmp_path):
    teachers = [(1, "AA", None, None, None), (2, "BB", None, None, None)]
    newer = [(8, 1, "AA", None, None, None, datetime(2025, 10, 9))]
    older = [
        (m, t, "ZZ", None, None, None, datetime(2025, 10, 8))
        for m, t in ((9, 1), (10, 3))
    ]
    for batch_id, feed in enumerate([newer, older, older]):
        input_dir = write_rows(
            tmp_path / str(batch_id), teachers=teachers, signup_feed=feed
        )
        merged = signups.merge_signups(spark, input_dir, str(tmp_path / "out"))
    assert to_sorted_tuples(
        merged.select("teacher_id", "state", "message_id", "outcome")
    ) == [
        (1, "AA", 8, "unchanged"),
        (2, "BB", None, "unchanged"),
        (3, "ZZ", 10, "inserted"),
    ]


def test_handles_teachers_table_with_missing_date_column(spark, small_dir, tmp_path):
    for name in ("teachers", "schools", "students", "signup_feed"):
        table = pq.read_table(f"{small_dir}/{name}.parquet")
        columns_to_drop = ["birth_raw"] if name == "teachers" else []
        pq.write_table(
            table.drop_columns(columns_to_drop), tmp_path / f"{name}.parquet"
        )
    table = preparation.build_feature_table(spark, str(tmp_path), f"{tmp_path}/out")
    assert to_sorted_tuples(table.select("age").distinct()) == [(None,)]
    feature_screen_df = spark.read.parquet(f"{tmp_path}/out/feature_screen")
    assert to_sorted_tuples(feature_screen_df.where("NOT kept").select("feature")) == [
        ("age",)
    ]
    assert (
        signups.score_new_signups(spark, str(tmp_path)).where("score IS NULL").isEmpty()
    )
