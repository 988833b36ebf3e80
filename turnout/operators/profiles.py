"""Row-level teacher profile features and deduplication of teacher records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnout.functions.dates import parse_date
from turnout.functions.periods import (
    SEASON_YEAR,
    age_band,
    age_in,
    calendar_parts,
    daypart,
)

FLAGS = ("has_city", "has_state", "profile_complete")
CALENDAR = ("reg_month", "reg_weekday", "reg_day", "reg_hour")
DATE_FEATURES = (*CALENDAR, "age")
DATE_COLUMN_BY_FEATURE = {
    **dict.fromkeys(CALENDAR, "registered_raw"),
    "age": "birth_raw",
}
TEMPORAL_FEATURES = (*CALENDAR, "daypart", "age", "age_band")


def with_profile_flags(df: DataFrame) -> DataFrame:
    """Add the 0/1 ``FLAGS`` columns. Only null counts as missing; blank strings count as present."""
    has_city = F.col("city").isNotNull()
    has_state = F.col("state").isNotNull()
    flags = zip(FLAGS, (has_city, has_state, has_city & has_state), strict=True)
    return df.withColumns({name: flag.cast("int") for name, flag in flags})


def with_temporal_features(
    df: DataFrame, lenient: bool = False, season_year: int = SEASON_YEAR
) -> DataFrame:
    """Add the ``TEMPORAL_FEATURES`` whose source date column exists.

    ``lenient`` also parses dates with a time zone or before 1970, and bins hour 0 and age 0.
    """
    if "registered_raw" in df.columns:
        df = (
            df.withColumn("_registered_at", parse_date("registered_raw", lenient))
            .withColumns(calendar_parts(F.col("_registered_at"), "reg"))
            .withColumn("daypart", daypart(F.col("reg_hour"), include_zero=lenient))
            .drop("_registered_at")
        )
    if "birth_raw" in df.columns:
        with_age_df = df.withColumn(
            "age", age_in(season_year, parse_date("birth_raw", lenient))
        )
        df = with_age_df.withColumn(
            "age_band", age_band(F.col("age"), include_zero=lenient)
        )
    return df


def with_row_features(df: DataFrame, season_year: int = SEASON_YEAR) -> DataFrame:
    """Replace the city and raw date columns with ``FLAGS`` and all five ``DATE_FEATURES``.

    A feature whose source date column is missing is added as an all-null column.
    """
    features_df = with_temporal_features(
        with_profile_flags(df), season_year=season_year
    )
    missing_cols = [name for name in DATE_FEATURES if name not in features_df.columns]
    padded_df = features_df.withColumns(
        {name: F.lit(None).cast("int") for name in missing_cols}
    )
    return padded_df.drop("city", "registered_raw", "birth_raw", "daypart", "age_band")


def get_latest_messages(messages_df: DataFrame) -> DataFrame:
    """Return the latest message for each teacher by ``sent_at``, breaking ties by highest ``message_id``.

    Spark also applies the rank limit before the shuffle, so each task emits one row per teacher.
    """
    latest_first = Window.partitionBy("teacher_id").orderBy(
        F.desc("sent_at"), F.desc("message_id")
    )
    return (
        messages_df.withColumn("_age", F.row_number().over(latest_first))
        .filter("_age = 1")
        .drop("_age")
    )
