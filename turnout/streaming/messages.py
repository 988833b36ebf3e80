"""Streaming jobs for sign-up messages, which may be redelivered or arrive days late."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.learners.predictor import Predictor
from turnout.operators.profiles import get_latest_messages, with_profile_flags
from turnout.plans.signups import train_predictor
from turnout.sources.fitted import is_saved
from turnout.sources.keyed_table import KeyedTable
from turnout.sources.tables import stream_table
from turnout.streaming.feeds import StreamingTable, start
from turnout.workspace import resolve_output_folder


def start_daily_counts_stream(
    messages: DataFrame, folder: str, every: str | None = None
) -> StreamingTable:
    """Start a stream that upserts message and complete-profile counts by day and state into ``<folder>/days``.

    Message IDs are never evicted from the state store, since a redelivery may arrive at any time.
    Deduplication uses an aggregation, which unlike ``dropDuplicates`` combines rows before the shuffle.
    A message is counted in the first micro-batch that contains it; batch timestamps are stable on replay.
    """
    keys = ["sent_on", "state"]
    schema = "sent_on date, state string, n_messages bigint, n_complete bigint"
    daily_table = KeyedTable(messages.sparkSession, f"{folder}/days", schema, keys)

    def upsert_batch(batch_df: DataFrame, version: int) -> None:
        increments = batch_df.filter("is_new").selectExpr(
            *keys, "1 AS n_messages", "profile_complete AS n_complete"
        )
        daily_table.upsert(daily_table.plus(increments, version), version)

    flagged_messages = (
        with_profile_flags(messages)
        .withColumns(
            {"sent_on": F.col("sent_at").cast("date"), "batch": F.current_timestamp()}
        )
        .groupBy("message_id", *keys, "profile_complete")
        .agg((F.min("batch") == F.max("batch")).alias("is_new"))
    )
    return StreamingTable(
        start(flagged_messages, upsert_batch, folder, every), daily_table
    )


def start_scores_stream(
    messages: DataFrame, model_folder: str, folder: str, every: str | None = None
) -> StreamingTable:
    """Start a stream that upserts the score of each teacher's latest message into ``<folder>/scores``.

    The first run snapshots the saved predictor to ``<folder>/model``, and every run scores with
    that snapshot, so retraining the source model never mixes two models' scores in one table.
    """
    spark = messages.sparkSession
    snapshot_folder = f"{folder}/model"
    if not is_saved(spark, snapshot_folder):
        Predictor.load(spark, model_folder).save(spark, snapshot_folder)
    predictor = Predictor.load(spark, snapshot_folder)
    schema = "teacher_id bigint, message_id bigint, sent_at timestamp_ntz, score double, prediction int"
    scores_table = KeyedTable(
        spark, f"{folder}/scores", schema, ["teacher_id"], ["sent_at", "message_id"]
    )

    def upsert_batch(batch_df: DataFrame, version: int) -> None:
        scores_table.upsert(
            predictor.score(get_latest_messages(batch_df), "teacher_id"), version
        )

    return StreamingTable(start(messages, upsert_batch, folder, every), scores_table)


def stream_signup_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream the available sign-up feed files into a table of counts per day and state."""
    messages = stream_table(spark, data_dir, "signup_feed")
    return start_daily_counts_stream(
        messages, resolve_output_folder(spark, output, "days"), every
    ).result()


def stream_score_signups(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    model_folder: str | None = None,
) -> DataFrame:
    """Stream the available sign-up feed files into a table of each teacher's latest score.

    If ``model_folder`` is omitted, the first run fits the logistic model on all known teachers.
    """
    output = resolve_output_folder(spark, output, "scores")
    if model_folder is None:
        model_folder = f"{output}/model"
        if not is_saved(spark, model_folder):
            train_predictor(spark, data_dir, model_folder)
    messages = stream_table(spark, data_dir, "signup_feed")
    return start_scores_stream(messages, model_folder, output, every).result()
