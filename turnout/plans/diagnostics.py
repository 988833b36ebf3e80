"""Diagnostic jobs for target leakage, feature drift and score calibration."""

from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.operators import roc
from turnout.operators.encoding import CategoryEncoder
from turnout.operators.features import FeatureEncoder
from turnout.operators.profiles import with_row_features
from turnout.operators.sampling import assign_splits
from turnout.plans.engagement import load_labelled_teachers
from turnout.plans.preparation import materialize_teacher_features
from turnout.session import map_concurrently
from turnout.sources.tables import read_table
from turnout.workspace import materialize

CATEGORIES = {"state": ["state"], "city": ["state", "city"]}
RELIABILITY_BINS = 10


def encoding_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the leakage from fitting the state and city target encodings on all teachers.

    Each encoding is evaluated by ROC AUC on the holdout set, once fitted on ``all`` teachers
    (including the holdout labels) and once on ``train`` only. The AUC difference is the leakage.
    """
    labelled_df = load_labelled_teachers(spark, data_dir)
    projected_df = labelled_df.select(
        "teacher_id", "state", "city", "engaged", "n_schools", "n_students"
    )
    split_df = materialize(
        assign_splits(materialize(projected_df), "teacher_id", "engaged")
    )
    fit_dfs = {"all": split_df, "train": split_df.filter("split = 'train'")}

    def encode_holdout(variant: tuple[str, str]) -> DataFrame:
        category, fitted_on = variant
        encoder = CategoryEncoder.fit(
            fit_dfs[fitted_on], CATEGORIES[category], category
        )
        return encoder.transform(split_df.filter("split != 'train'")).select(
            F.lit(category).alias("category"),
            F.lit(fitted_on).alias("fitted_on"),
            F.col("engaged").alias("label"),
            F.col(f"{category}_rate").alias("score"),
        )

    rates_df = reduce(
        DataFrame.unionByName,
        map_concurrently(spark, encode_holdout, product(CATEGORIES, fit_dfs)),
    )
    return roc.compute_roc_auc(rates_df, ["category", "fitted_on"])


def signup_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each selected feature between the training data and the sign-up feed.

    ``shift`` is the difference in means divided by the training standard deviation, and is null for
    a constant feature.
    """
    teachers_df = materialize_teacher_features(load_labelled_teachers(spark, data_dir))
    encoder = FeatureEncoder.fit(teachers_df)
    feed_df = with_row_features(read_table(spark, data_dir, "signup_feed").distinct())
    combined_df = teachers_df.unionByName(feed_df, allowMissingColumns=True)
    unpivoted_df = encoder.transform(combined_df).unpivot(
        "message_id", encoder.kept, "feature", "value"
    )
    train_value, feed_value = (
        F.when(predicate("message_id"), F.col("value"))
        for predicate in (F.isnull, F.isnotnull)
    )
    train_stddev = F.when(
        F.min(train_value) < F.max(train_value), F.stddev_pop(train_value)
    )
    return unpivoted_df.groupBy("feature").agg(
        F.avg(train_value).alias("teacher_mean"),
        F.avg(feed_value).alias("feed_mean"),
        ((F.avg(feed_value) - F.avg(train_value)) / train_stddev).alias("shift"),
    )


def score_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each logged model's mean score with the observed engagement rate in ten equal-width score bins."""
    score_bin = F.least(
        F.floor(F.col("score") * RELIABILITY_BINS), F.lit(RELIABILITY_BINS - 1)
    )
    return (
        roc.filter_valid_scores(read_table(spark, data_dir, "score_log"))
        .groupBy("model", score_bin.cast("int").alias("band"))
        .agg(
            F.count("*").alias("n"),
            F.avg("score").alias("mean_score"),
            F.avg("label").alias("engagement_rate"),
        )
    )
