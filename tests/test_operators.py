"""Tests for operators on hand-written inputs, and for the invariants their callers rely on."""

from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.examples import Examples
from tests.support import assert_same_table, settings, to_sorted_tuples
from turnout.operators import lookup, metrics, neighbours, roc
from turnout.operators.encoding import CategoryEncoder
from turnout.operators.preprocessing import MedianImputer, Scaler, compute_coverage
from turnout.operators.profiles import with_temporal_features
from turnout.operators.rollups import label_engagement
from turnout.operators.sampling import assign_splits, stratified_sample_sizes
from turnout.sources.tables import SCHEMAS, create_local_table


def test_engagement_counts_only_registrations_with_an_id(spark):
    teachers = create_local_table(
        spark, [(1,), (2,), (2,), (None,)], "teacher_id bigint"
    )
    schools = create_local_table(
        spark, [(None, 1, "done"), (7, None, None)], SCHEMAS["schools"]
    )
    student_rows = [
        (1, 2, "G1", None),
        (1, 2, "G1", None),
        (2, 2, None, ""),
        (3, 99, "G2", None),
    ]
    students = create_local_table(spark, student_rows, SCHEMAS["students"])
    assert to_sorted_tuples(
        label_engagement(teachers, schools, students, unique_ids=False)
    ) == [
        (1, 0, 1, 0, 0, 0, 0),
        (2, 0, 0, 3, 1, 1, 1),
        (2, 0, 0, 3, 1, 1, 1),
        (None, 0, 0, 0, 0, 0, 0),
    ]


def test_null_and_unseen_categories_get_the_overall_rate(spark):
    rows = [("A", 1, 2, 4), ("A", 0, 0, 0), ("B", 1, 1, 0), (None, 1, 5, 5)]
    train_df = create_local_table(
        spark, rows, "state string, engaged int, n_schools int, n_students int"
    )
    test_df = create_local_table(spark, [("A",), ("a",), (None,)], "state string")
    assert to_sorted_tuples(
        CategoryEncoder.fit(train_df, ["state"], "state").transform(test_df)
    ) == [
        ("A", 2, 0.5, 1.0, 2.0),
        ("a", 0, 0.75, 0.0, 0.0),
        (None, 0, 0.75, 0.0, 0.0),
    ]


def test_large_lookup_skips_broadcast_and_avoids_key_skew(spark, monkeypatch):
    df = spark.range(6000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS k"
    )
    lookup_table = lookup.Lookup.of(
        spark.range(3000).selectExpr("id AS k", "string(id) AS name"), ["k"]
    )
    assert lookup_table.n_bytes > 3000 * 16
    expected = lookup_table.attach(df).toArrow()
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 1000)
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_join_conf):
        assert_same_table(lookup_table.attach(df), expected)
        partition_counts = (
            lookup_table.attach(df).groupBy(F.spark_partition_id()).count()
        )
        assert partition_counts.agg(F.max("count")).first()[0] < 2000


def test_feature_is_kept_only_if_more_than_half_non_null(spark):
    df = create_local_table(
        spark, [(1, 1), (2, 2), (None, 4), (None, None)], "half int, most int"
    )
    assert to_sorted_tuples(
        compute_coverage(df, ["half", "most", "absent"]).select("feature", "kept")
    ) == [
        ("absent", False),
        ("half", False),
        ("most", True),
    ]
    imputer = MedianImputer.fit(df, ["half", "most"])
    assert (imputer.medians, imputer.covered) == ({"half": 1.5, "most": 2.0}, ["most"])


def test_scaler_uses_population_stddev_and_zeroes_constant_columns(spark):
    df = create_local_table(
        spark, [(float(x), 0.1) for x in (1, 2, 3, 4)] * 3, "x double, c double"
    )
    scaler = Scaler.fit(df, ["x", "c"])
    assert (scaler.centres["x"], scaler.spreads["x"]) == pytest.approx((2.5, 1.118034))
    assert to_sorted_tuples(scaler.transform(df).select("c").distinct()) == [(0.0,)]


def test_temporal_features_skip_missing_date_column(spark):
    birth_df = create_local_table(spark, [("/Date(0)/",)], "birth_raw string")
    assert to_sorted_tuples(with_temporal_features(birth_df)) == [
        ("/Date(0)/", 55, "50-60")
    ]


def test_stratified_sample_sizes_round_total_up_and_positives_half_down():
    assert stratified_sample_sizes((3, 3), Fraction(1, 2)) == (2, 1)
    assert stratified_sample_sizes((0, 1), Fraction(1, 5)) == (0, 1)
    assert stratified_sample_sizes((0, 0), Fraction(1, 5)) == (0, 0)


def test_splits_have_exact_sizes_regardless_of_partitioning(spark):
    df = spark.range(100).selectExpr("id", "int(id < 40) AS label")
    assigned = to_sorted_tuples(assign_splits(df, "id", "label"))
    sizes = Counter((split, label) for _, label, split, _ in assigned)
    assert [sizes[split, 1] for split in ("train", "validation", "test")] == [26, 6, 8]
    assert [sizes[split, 0] for split in ("train", "validation", "test")] == [
        38,
        10,
        12,
    ]
    for classes in ({0}, {1}, {0, 1}):
        fold_sizes = Counter(
            fold for _, c, split, fold in assigned if split == "train" and c in classes
        )
        assert sorted(fold_sizes) == [0, 1, 2, 3, 4]
        assert max(fold_sizes.values()) - min(fold_sizes.values()) <= 1
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            to_sorted_tuples(assign_splits(df.repartition(5), "id", "label"))
            == assigned
        )
    assert to_sorted_tuples(assign_splits(df, "id", "label", seed=1)) != assigned


def test_metrics_match_hand_computed_values(spark):
    rows = [(0, 0, 0.1), (0, 0, 0.4), (1, 0, 0.35), (1, 1, 0.8), (None, 1, 0.9)]
    scored_df = create_local_table(
        spark, rows, "label int, prediction int, score double"
    )
    assert to_sorted_tuples(metrics.evaluate(scored_df)) == [
        (4, 1, 0, 1, 2, 0.75, 1.0, 0.5, 2 / 3, 0.75)
    ]
    assert to_sorted_tuples(roc.compute_roc_curve(scored_df)) == [
        (0, float("inf"), 0.0, 0.0),
        (1, 0.8, 0.0, 0.5),
        (2, 0.4, 0.5, 0.5),
        (3, 0.35, 0.5, 1.0),
        (4, 0.1, 1.0, 1.0),
    ]


@pytest.mark.parametrize("reach", [1.0, 0.5])
def test_neighbour_search_with_many_cells_and_low_probe_limit(
    spark, monkeypatch, reach
):
    monkeypatch.setattr(neighbours, "PROBES_PER_TASK", 40)
    indexed = Examples.noisy(spark)
    queries = Examples.noisy(spark, 150, seed=5)
    index = neighbours.NeighbourIndex.build(indexed.frame, k=5, cell_points=16)
    assert (index.cells.left < 0).sum() > 25
    actual = index.nearest(
        queries.frame.withColumnRenamed("fold", "held_out"), reach
    ).toArrow()
    actual = actual.sort_by([("key", "ascending"), ("place", "ascending")])
    neighbour_ids, distances = (
        actual[c].to_numpy().reshape(-1, 5) for c in ("neighbour", "distance")
    )
    for row, query in enumerate(queries.x):
        candidate_ids = np.flatnonzero(indexed.folds != queries.folds[row])
        nearest_indices, true_distances = brute_force.nearest(
            indexed.x[candidate_ids], candidate_ids, query, 5
        )
        assert (distances[row] * reach <= true_distances + 1e-9).all()
        assert (
            reach < 1
            or neighbour_ids[row].tolist() == candidate_ids[nearest_indices].tolist()
        )


def test_cell_size_is_bounded_when_one_sample_is_too_small_to_split_all_cells(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "TASK_SAMPLE", 100)
    points = np.random.default_rng(0).lognormal(size=(3000, 3))
    index = neighbours.NeighbourIndex.build(
        Examples.of(spark, points, np.zeros(3000)).frame, k=5, cell_points=16
    )
    sizes = [size for _, size in index.points.groupBy("part").count().collect()]
    assert sum(sizes) == 3000 and max(sizes) <= 32
