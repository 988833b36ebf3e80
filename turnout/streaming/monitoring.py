"""Streaming job that monitors model performance from scored outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.functions.periods import week_start
from turnout.operators.metrics import class_metrics
from turnout.sources.keyed_table import KeyedTable
from turnout.sources.tables import stream_table
from turnout.streaming.feeds import StreamingTable, start
from turnout.workspace import resolve_output_folder


def start_weekly_metrics_stream(
    outcomes: DataFrame, folder: str, every: str | None = None
) -> StreamingTable:
    """Start a stream that upserts weekly metrics per model into ``<folder>/weeks``; late data updates past weeks."""
    keys = ["model", "week_start"]
    weekly_metrics = class_metrics(
        outcomes.withColumn("week_start", week_start(F.col("scored_at"))), keys
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in weekly_metrics.dtypes)
    weekly_table = KeyedTable(outcomes.sparkSession, f"{folder}/weeks", schema, keys)
    return StreamingTable(
        start(weekly_metrics, weekly_table.upsert, folder, every), weekly_table
    )


def stream_model_monitor(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream the available score log files into a table of weekly metrics per model."""
    outcomes = stream_table(spark, data_dir, "score_log")
    return start_weekly_metrics_stream(
        outcomes, resolve_output_folder(spark, output, "weeks"), every
    ).result()
