"""UTC date and time fields, computed arithmetically to be independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    concat_ws,
    date_from_unix_date,
    lit,
    lpad,
    pmod,
    timestamp_seconds,
    trunc,
    unix_micros,
    weekday,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to epoch seconds, rounding down."""
    return floor_div(unix_micros(timestamp), MICROS_PER_SECOND)


def utc_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, or null if out of range."""
    return date_from_unix_date(floor_div(seconds, SECONDS_PER_DAY).try_cast("int"))


def utc_month(seconds: Column) -> Column:
    """Convert epoch seconds to the first day of the UTC month."""
    return trunc(utc_date(seconds), "month")


def utc_weekday(seconds: Column) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(utc_date(seconds)) + 1


def utc_hour(seconds: Column) -> Column:
    """Return the hour of the day, from 0 to 23."""
    return pmod(floor_div(seconds, SECONDS_PER_HOUR), lit(24)).cast("int")


def utc_hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the UTC hour."""
    hours = floor_div(unix_micros(timestamp), SECONDS_PER_HOUR * MICROS_PER_SECOND)
    return timestamp_seconds(hours * SECONDS_PER_HOUR)


def utc_text(seconds: Column) -> Column:
    """Format epoch seconds as a UTC string, e.g. ``2024-03-09 16:00:05``."""
    minute = pmod(floor_div(seconds, 60), lit(60))
    time_parts = [utc_hour(seconds), minute, pmod(seconds, lit(60))]
    padded = [lpad(part.cast("string"), 2, "0") for part in time_parts]
    return concat(utc_date(seconds).cast("string"), lit(" "), concat_ws(":", *padded))
