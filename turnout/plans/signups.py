"""Jobs that merge the sign-up feed into the teachers table and score new teachers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnout.learners.knn import NearestNeighbours
from turnout.learners.predictor import Predictor
from turnout.learners.training_set import NO_FOLD
from turnout.operators.features import FEATURES
from turnout.operators.lookup import compute_per_distinct_value
from turnout.operators.neighbours import NeighbourIndex
from turnout.operators.profiles import get_latest_messages, with_row_features
from turnout.plans.engagement import load_labelled_teachers
from turnout.plans.training import Cohort
from turnout.sources.keyed_table import KeyedTable
from turnout.sources.tables import PROFILE_COLUMNS, SCHEMAS, read_table, write_table
from turnout.workspace import resolve_output_folder

DEFAULT_MODEL = "logistic_regression"
SHORTLIST_SIZE = 10

# Approximate search only scans cells within this fraction of the exact search radius.
APPROX_RADIUS_FACTOR = 0.75

_STORED_TEACHERS_SCHEMA = (
    f"{SCHEMAS['teachers']}, message_id bigint, outcome string, sent_at timestamp_ntz"
)


def train_predictor(
    spark: SparkSession, data_dir: str, model_folder: str, name: str = DEFAULT_MODEL
) -> None:
    """Fit the preprocessing and the named model on all teachers, and save them together."""
    Cohort.whole(load_labelled_teachers(spark, data_dir)).fit(name).save(
        spark, model_folder
    )


def score_newcomers(
    spark: SparkSession, data_dir: str, model_folder: str, output: str
) -> DataFrame:
    """Score the feed's new teachers with any saved predictor and write the ``scores`` table."""
    teachers_df = read_table(spark, data_dir, "teachers")
    latest_df = get_latest_messages(read_table(spark, data_dir, "signup_feed"))
    new_teachers_df = latest_df.join(teachers_df, "teacher_id", "left_anti")
    scored_df = Predictor.load(spark, model_folder).score(new_teachers_df, "teacher_id")
    columns = ("teacher_id", "message_id", "state", "score", "prediction")
    return write_table(scored_df.select(*columns), f"{output}/scores")


def score_new_signups(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save the logistic ``model``, then score each new teacher's latest message."""
    output = resolve_output_folder(spark, output, "signups")
    train_predictor(spark, data_dir, f"{output}/model")
    return score_newcomers(spark, data_dir, f"{output}/model", output)


def outreach_shortlist(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List the ten new teachers in each state who are most likely to engage."""
    scored_df = score_new_signups(spark, data_dir, output).filter("state IS NOT NULL")
    state_rank = F.row_number().over(
        Window.partitionBy("state").orderBy(F.desc("score"), "teacher_id")
    )
    ranked_df = scored_df.select(
        "state", state_rank.alias("place"), "teacher_id", "score"
    )
    return ranked_df.filter(F.col("place") <= SHORTLIST_SIZE)


def transform_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scaled features for every message using preprocessing fitted on existing teachers."""
    preprocessing = Cohort.whole(load_labelled_teachers(spark, data_dir)).preprocessing
    features_df = preprocessing.transform(with_row_features(_messages(spark, data_dir)))
    return features_df.select("message_id", "teacher_id", *FEATURES)


def gaussian_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Gaussian naive Bayes on all teachers and score every message."""
    return _score_messages(spark, data_dir, "gaussian_naive_bayes")


def knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every message using exact k-nearest neighbours (k=5) over existing teachers."""
    return _score_messages(spark, data_dir, "knn_classify")


def approx_nearest_teachers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest teachers per message, scanning fewer cells than exact search."""
    cohort = Cohort.whole(load_labelled_teachers(spark, data_dir))
    index = NeighbourIndex.build(cohort.examples, NearestNeighbours.k)
    features_df = cohort.preprocessing.transform(
        with_row_features(_messages(spark, data_dir))
    )

    def find_neighbours(queries_df: DataFrame) -> DataFrame:
        neighbours_df = index.nearest(
            queries_df.withColumn("held_out", F.lit(NO_FOLD)), APPROX_RADIUS_FACTOR
        )
        distance_window = Window.partitionBy("key").orderBy("distance", "neighbour")
        return neighbours_df.withColumn("place", F.row_number().over(distance_window))

    neighbours_df = compute_per_distinct_value(
        features_df.selectExpr("message_id AS key", "features"),
        ["features"],
        find_neighbours,
    )
    return neighbours_df.filter("place IS NOT NULL").selectExpr(
        "key AS message_id",
        "place",
        "neighbour AS neighbour_id",
        "label AS engaged",
        "distance",
    )


def merge_signups(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each teacher's latest message into a stored copy of ``teachers`` and return the copy.

    The copy is created on the first run, and later merges write only the teachers in their feed.
    A stored message is replaced only by a newer one, so merges are idempotent and order-independent.
    ``outcome`` compares each stored record with the input teachers table.
    """
    folder = f"{resolve_output_folder(spark, output, 'merge')}/teachers"
    target_table = KeyedTable(
        spark,
        folder,
        _STORED_TEACHERS_SCHEMA,
        ["teacher_id"],
        ["sent_at", "message_id"],
    )
    teachers_df = read_table(spark, data_dir, "teachers").to(target_table.read().schema)
    if target_table.next_version() == 0:
        target_table.upsert(teachers_df.withColumn("outcome", F.lit("unchanged")), 0)

    profile = F.struct(*PROFILE_COLUMNS)
    outcome = (
        F.when(F.isnull("given"), "inserted")
        .when(F.col("given") == profile, "unchanged")
        .otherwise("updated")
    )
    latest_df = get_latest_messages(read_table(spark, data_dir, "signup_feed"))
    joined_df = latest_df.join(
        teachers_df.select("teacher_id", profile.alias("given")), "teacher_id", "left"
    )
    target_table.upsert(
        joined_df.withColumn("outcome", outcome), target_table.next_version()
    )
    return target_table.read().drop("sent_at")


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed and deduplicate redelivered messages, which are exact duplicates."""
    return read_table(spark, data_dir, "signup_feed").drop("sent_at").distinct()


def _score_messages(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    predictor = Cohort.whole(load_labelled_teachers(spark, data_dir)).fit(name)
    scored_df = predictor.score(_messages(spark, data_dir), "message_id")
    return scored_df.select("message_id", "teacher_id", "score", "prediction")
