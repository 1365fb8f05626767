"""Timestamp parsing and calendar expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Group 1 captures the date and optional time; a zone offset is only allowed after a time.
_TIMESTAMP_PATTERN = (
    r"\A((?!0000)\d{4}-\d\d-\d\d(?:\z|[ T]\d\d:\d\d:\d\d(?:\.\d+)?))"
    r"(?:Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?)?\z"
)

# Regex replacements that normalise other common timestamp formats to ISO.
_FORMAT_REWRITES = {
    r"\A(\d{4})/(\d\d)/(\d\d)": "$1-$2-$3",
    r"\A(\d\d)/(\d\d)/(\d{4})": "$3-$1-$2",
    r"\A(.{11}\d\d:\d\d)(?![:.\d])": "$1:00",
}


def parse_clock_time(text: Column) -> Column:
    """Parse an ISO string as a wall-clock ``timestamp_ntz``, or return null if it is invalid.

    A ``Z`` or offset is dropped rather than applied, because the behaviour score uses the
    customer's local hour. A date without a time is parsed as midnight.
    """
    return F.regexp_extract(text, _TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")


def parse_everyday_time(text: Column) -> Column:
    """Parse like ``parse_clock_time``, also accepting yyyy/MM/dd or MM/dd/yyyy dates and HH:mm times."""
    iso_text = text
    for pattern, replacement in _FORMAT_REWRITES.items():
        iso_text = F.regexp_replace(iso_text, pattern, replacement)
    return F.coalesce(parse_clock_time(text), parse_clock_time(iso_text))


def elapsed_days(start: Column, end: Column) -> Column:
    """Count elapsed 24-hour periods, rounded down: 23:00 to 01:00 the next day is 0, and the reverse is -1."""
    elapsed = end - start
    days = F.extract(F.lit("DAY"), elapsed)
    return days.cast("bigint") - (elapsed < F.make_dt_interval(days)).cast("int")


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.hour(timestamp)
    )


def next_month_start(timestamp: Column) -> Column:
    """Return the first day of the following month."""
    return F.date_add(F.last_day(timestamp.cast("date")), 1)


def calendar_features(timestamp: Column) -> dict[str, Column]:
    """Return calendar features keyed by column name. Day of week runs from 0 (Monday) to 6 (Sunday)."""
    weekday = F.weekday(timestamp)
    return {
        "transaction_hour": F.hour(timestamp),
        "transaction_day": F.dayofmonth(timestamp),
        "transaction_month": F.month(timestamp),
        "transaction_year": F.year(timestamp),
        "transaction_dayofweek": weekday,
        "transaction_weekend": F.when(weekday >= 5, 1).otherwise(0),
    }
