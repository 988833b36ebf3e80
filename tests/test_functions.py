"""Edge-case tests for column expressions, checked against hand-computed values."""

import csv
import io
from datetime import date, datetime

import pytest
from hypothesis import settings
from pyspark.sql import functions as F

from turnout.functions import dates, measures, periods
from turnout.sources.tables import create_local_table


def assert_maps(spark, column_fn, data_type, expected):
    input_df = create_local_table(
        spark, [(value,) for value in expected], f"value {data_type}"
    )
    assert (
        dict(input_df.select("value", column_fn(F.col("value"))).collect()) == expected
    )


def test_parse_date_strict(spark):
    expected = {
        "/Date(0)/": datetime(1970, 1, 1),
        "x/Date(1748757600001)/y": datetime(2025, 6, 1, 6, 0, 0, 1000),
        "/Date(-5)/ /Date(00001000)/": datetime(1970, 1, 1, 0, 0, 1),
        "/Date(9223372036854)/": datetime(2262, 4, 11, 23, 47, 16, 854000),
        "/Date(9223372036855)/ /Date(0)/": None,
        f"/Date({'9' * 500})/": None,
        "/Date(-86400000)/": None,
        "/Date(1748736000000-0300)/": None,
        None: None,
    }
    assert_maps(spark, dates.parse_date, "string", expected)


def test_parse_date_lenient(spark):
    expected = {
        "/Date(-1)/": datetime(1969, 12, 31, 23, 59, 59, 999000),
        "/Date(1748736000000-0300)/": datetime(2025, 6, 1),
        "/Date(-62135596800000)/": None,
        "/Date(5+030)/": None,
    }
    assert_maps(
        spark, lambda raw: dates.parse_date(raw, lenient=True), "string", expected
    )


def test_bucket_upper_bounds_are_inclusive(spark):
    hours = {
        0: None,
        1: "night",
        6: "night",
        7: "morning",
        13: "afternoon",
        19: "evening",
    }
    assert_maps(spark, periods.daypart, "int", hours | {None: "morning"})
    ages = {
        0: None,
        30: "<30",
        31: "30-40",
        60: "50-60",
        100: "60+",
        101: None,
        None: "30-40",
    }
    assert_maps(spark, periods.age_band, "int", ages)


def test_weeks_start_on_monday(spark):
    expected = {
        datetime(2024, 5, 12, 23, 59): date(2024, 5, 6),
        datetime(2024, 5, 13): date(2024, 5, 13),
    }
    assert_maps(spark, periods.week_start, "timestamp_ntz", expected)


def test_lift_over_a_zero_baseline_uses_the_floor(spark):
    lift = spark.range(1).select(measures.lift_pct(F.lit(0.72), F.lit(0.0))).first()[0]
    assert lift == pytest.approx(72_000)
