"""Tests that cohort preparation cleans up its intermediate tables."""

from pathlib import Path
from urllib.parse import urlparse

from turnout.plans.engagement import load_labelled_teachers
from turnout.plans.training import Cohort
from turnout.workspace import get_shared_folder


def test_cohort_persists_only_examples_and_state_profile(spark, awkward_dir):
    get_shared_folder(spark)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing_paths = set(checkpoint_dir.iterdir())
    labelled_df = load_labelled_teachers(spark, awkward_dir)
    cohort = Cohort.split(labelled_df)
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 2
    assert cohort.examples.count() == labelled_df.count()
    assert cohort.preprocessing.encoder.states.profile.table.count() > 1
