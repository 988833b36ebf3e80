"""Batch and streaming readers for the sign-up system's Parquet tables, and table writers."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from turnout.session import map_concurrently
from turnout.sources import files

PROFILE_COLUMNS = ("state", "city", "registered_raw", "birth_raw")

_PROFILE_SCHEMA = ", ".join(f"{name} string" for name in PROFILE_COLUMNS)

SCHEMAS = {
    "teachers": f"teacher_id bigint, {_PROFILE_SCHEMA}",
    "schools": "school_id bigint, teacher_id bigint, completed_raw string",
    "students": "student_id bigint, teacher_id bigint, grade string, completed_raw string",
    "export_lines": (
        "line_id bigint, origin string, dataset string, file_id bigint, line_no bigint, "
        "line_text string"
    ),
    "signup_feed": f"message_id bigint, teacher_id bigint, {_PROFILE_SCHEMA}, sent_at timestamp_ntz",
    "score_log": (
        "teacher_id bigint, model string, stage string, fold int, state string, label int, "
        "prediction int, score double, scored_at timestamp_ntz"
    ),
}

FILES_PER_BATCH = 1000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be one file or a folder of files."""
    # The date columns in teachers are optional, so infer that table's schema from its files.
    reader = spark.read if name == "teachers" else spark.read.schema(SCHEMAS[name])
    return reader.parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a stream, picking up new files as they arrive."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # A plain path must be an existing folder. A glob also allows a single file or a path created later.
    return reader.parquet(f"{files.escape_glob(str(data_dir))}/{{{name}.parquet}}")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(files.escape_glob(path))


def write_tables(folder: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Overwrite several tables in ``folder`` concurrently and read them back."""
    spark = next(iter(tables.values())).sparkSession
    written_dfs = map_concurrently(
        spark, lambda name: write_table(tables[name], f"{folder}/{name}"), tables
    )
    return dict(zip(tables, written_dfs, strict=True))


def truncate_stale_table(
    spark: SparkSession, path: str, schema: StructType | str
) -> None:
    """Truncate a table left by a previous run, for outputs that the current run does not produce."""
    if files.exists(spark, path):
        write_table(create_local_table(spark, [], schema), path)


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of fitted values or settings without launching a Spark task."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
