"""Helpers for reading corpus tables and passing input columns through operators without name collisions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_KEY_COLUMNS = ["doc_id", "variant"]


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``variant``, a hash that distinguishes texts sharing an id."""
    return wrap(documents).select(
        *DOCUMENT_KEY_COLUMNS, F.col("row.text").alias("text")
    )


def wrap(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``variant`` and a ``row`` struct that nests the input columns to avoid name collisions."""
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.hash("text").alias("variant"),
        F.struct("*").alias("row"),
    )


def unwrap(wrapped: DataFrame, **new_columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``new_columns``, replacing existing columns of the same name."""
    row = F.col("row")
    for name, value in new_columns.items():
        row = row.withField(name, value)
    return wrapped.select(row.alias("row")).select("row.*")
