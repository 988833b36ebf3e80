"""Column expressions for calendar fields, time of day, age and age band."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

SEASON_YEAR = 2025

# Band labels mapped to inclusive upper bounds, and the defaults used to impute nulls.
DAYPARTS = {"night": 6, "morning": 12, "afternoon": 18, "evening": 24}
DEFAULT_HOUR = 12
AGE_BANDS = {"<30": 30, "30-40": 40, "40-50": 50, "50-60": 60, "60+": 100}
DEFAULT_AGE = 40


def calendar_parts(moment: Column, prefix: str) -> dict[str, Column]:
    """Extract month, weekday (Monday is 0), day of month and hour, keyed by column name."""
    return {
        f"{prefix}_month": F.month(moment),
        f"{prefix}_weekday": F.weekday(moment),
        f"{prefix}_day": F.dayofmonth(moment),
        f"{prefix}_hour": F.hour(moment),
    }


def week_start(moment: Column) -> Column:
    """Return the Monday on or before a ``TIMESTAMP_NTZ`` value."""
    day = moment.cast("date")
    return F.date_sub(day, F.weekday(day))


def age_in(year: int, born_at: Column) -> Column:
    """Return the age reached during ``year``."""
    return F.lit(year) - F.year(born_at)


def band(
    value: Column, upper_bounds: Mapping[str, int], include_zero: bool = False
) -> Column:
    """Return the band label for ``value``, or null if out of range.

    Upper bounds are inclusive. The first band starts above zero unless ``include_zero`` is set.
    """
    band_expr = F.when(value < 0 if include_zero else value <= 0, None)
    for label, upper_bound in upper_bounds.items():
        band_expr = band_expr.when(value <= upper_bound, label)
    return band_expr


def daypart(hour: Column, include_zero: bool = False) -> Column:
    """Return the time-of-day band. Hour 0 maps to null unless ``include_zero`` is set."""
    return band(F.coalesce(hour, F.lit(DEFAULT_HOUR)), DAYPARTS, include_zero)


def age_band(age: Column, include_zero: bool = False) -> Column:
    """Return the age band, or null if the age is out of range."""
    return band(F.coalesce(age, F.lit(DEFAULT_AGE)), AGE_BANDS, include_zero)
