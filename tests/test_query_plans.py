"""The physical plans keep the shapes that let them scale."""

import re

import pytest

from tests.examples import Examples
from turnout.operators.neighbours import NeighbourIndex
from turnout.operators.profiles import get_latest_messages
from turnout.plans import engagement, evaluation, exports, features, preparation
from turnout.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(frame):
        capsys.readouterr()
        frame.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        engagement.label_distribution,
        exports.read_teacher_export,
        features.city_encodings,
        features.median_impute,
        preparation.standardize,
        evaluation.roc_curve,
        evaluation.metrics_by_state,
        evaluation.rank_logged_models,
    ],
    ids=lambda job: job.__name__,
)
def test_no_python_no_cross_join_and_no_global_window(
    spark, small_dir, plan_of, monkeypatch, job
):
    frame_type, plans = type(spark.range(1)), []
    checkpoint = frame_type.checkpoint

    def recorded(frame):
        plans.append(plan_of(frame))
        return checkpoint(frame)

    monkeypatch.setattr(frame_type, "checkpoint", recorded)
    plans.append(plan_of(job(spark, small_dir)))
    for plan in plans:
        assert not re.search("Python|Arrow|CartesianProduct|NestedLoopJoin", plan)
        assert not re.search(r"(Sort|Window) .*\n.*Exchange SinglePartition", plan)


def test_registrations_are_pruned_and_combined_before_the_join(
    spark, small_dir, plan_of
):
    plan = plan_of(engagement.state_profile(spark, small_dir))
    assert "ReadSchema: struct<student_id:bigint,teacher_id:bigint>" in plan
    assert "PushedFilters: [IsNotNull(teacher_id)]" in plan
    assert "partial_count(student_id" in plan


def test_each_date_is_parsed_once(spark, small_dir, plan_of):
    assert (
        plan_of(features.temporal_features(spark, small_dir)).count("regexp_extract")
        == 2
    )


def test_older_messages_are_dropped_before_the_shuffle(spark, small_dir, plan_of):
    plan = plan_of(get_latest_messages(read_table(spark, small_dir, "signup_feed")))
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)


def test_cells_and_their_probes_are_shuffled_once_each(spark, plan_of):
    points = Examples.noisy(spark).frame
    index = NeighbourIndex.build(points, k=5, cell_points=64)
    plan = plan_of(index.nearest(points.withColumnRenamed("fold", "held_out")))
    assert len(re.findall(r"Exchange \w+\(.*_group", plan)) == 2
