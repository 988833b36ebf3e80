"""Parse the sign-up system's date format: ``/Date(<epoch milliseconds>)/``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Format variants: plain, negative (before 1970), with a time zone offset, and any of the three.
PLAIN_DATE_PATTERN = r"/Date\(([0-9]+)\)/"
NEGATIVE_DATE_PATTERN = r"/Date\(-[0-9]+\)/"
ZONED_DATE_PATTERN = r"/Date\(-?[0-9]+[+-][0-9]{4}\)/"
LENIENT_DATE_PATTERN = r"/Date\((-?[0-9]+)(?:[+-][0-9]{4})?\)/"


def _epoch_nanos(raw: Column | str, pattern: str) -> Column:
    # A date is valid only if its epoch nanoseconds fit in 64 bits (years 1677 to 2262).
    millis = F.regexp_extract(raw, pattern, 1).try_cast("bigint")
    return F.try_multiply(millis, F.lit(1_000_000))


def parse_date(raw: Column | str, lenient: bool = False) -> Column:
    """Parse the first ``/Date(...)/`` value in a string as a UTC ``TIMESTAMP_NTZ``, or return null.

    Only unsigned digits are accepted unless ``lenient`` is set, which also accepts dates before 1970 and
    ignores a time zone offset. Invalid input never raises, and the session time zone has no effect.
    """
    micros = F.call_function(
        "div",
        _epoch_nanos(raw, LENIENT_DATE_PATTERN if lenient else PLAIN_DATE_PATTERN),
        F.lit(1000),
    )
    return F.timestamp_add(
        "MICROSECOND", micros, F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    )


def parse_outcome(raw: Column) -> Column:
    """Return the parse status: ``parsed``, or the reason ``parse_date`` returns null."""
    return (
        F.when(raw.isNull(), "missing")
        .when(_epoch_nanos(raw, PLAIN_DATE_PATTERN).isNotNull(), "parsed")
        .when(raw.rlike(PLAIN_DATE_PATTERN), "overflow")
        .when(raw.rlike(NEGATIVE_DATE_PATTERN), "negative")
        .when(raw.rlike(ZONED_DATE_PATTERN), "zoned")
        .otherwise("other")
    )
