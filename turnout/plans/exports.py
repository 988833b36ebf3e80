"""Jobs that validate, parse and profile archived export lines before ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.operators.features import FEATURES, STATE_FEATURES
from turnout.operators.preprocessing import compute_coverage
from turnout.operators.profiles import with_row_features
from turnout.sources import exports
from turnout.sources.tables import PROFILE_COLUMNS, read_table, write_table
from turnout.workspace import resolve_output_folder


def export_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every export file's header for required and optional columns, and count its records."""
    headers_df = exports.file_headers(read_table(spark, data_dir, "export_lines"))
    validation_cols = ("missing_required", "missing_optional", "usable", "n_records")
    return headers_df.select(*exports.FILE_KEY, *validation_cols)


def export_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write records with malformed quoting, extra fields or an invalid id to ``quarantine``."""
    records_df = exports.parse_records(read_table(spark, data_dir, "export_lines"))
    output = resolve_output_folder(spark, output, "rejects")
    return write_table(exports.broken_records(records_df), f"{output}/quarantine")


def read_teacher_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid teacher records from all origins, parsing each file with its own header."""
    valid_df = exports.sound_records(
        read_table(spark, data_dir, "export_lines"), "teachers"
    )
    return valid_df.select("line_id", "origin", "teacher_id", *PROFILE_COLUMNS)


def read_registration_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid school and student records from all origins into one table."""
    lines_df = read_table(spark, data_dir, "export_lines")
    registered_id = F.coalesce("school_id", "student_id").alias("registered_id")
    return exports.sound_records(lines_df, "schools", "students").select(
        "line_id",
        "origin",
        "dataset",
        registered_id,
        "teacher_id",
        "grade",
        "completed_raw",
    )


def infer_export_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of every export column, including unused ones, from all of its values."""
    return exports.column_types(read_table(spark, data_dir, "export_lines"))


def coverage_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which features have enough non-null coverage for training in each origin's teacher export."""
    features_df = with_row_features(read_teacher_export(spark, data_dir))
    # State encodings fall back to defaults and are never null, so use placeholders instead of fitting them.
    encoded_df = features_df.withColumns(dict.fromkeys(STATE_FEATURES, F.lit(0)))
    return compute_coverage(encoded_df, FEATURES, by=["origin"])
