"""Expressions on dates and ``timestamp_ntz`` columns. Results are independent of the session time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
SECONDS_PER_AVERAGE_MONTH = 2_629_746


def timestamp_literal(iso_string: str) -> Column:
    """Create a ``timestamp_ntz`` literal from an ISO 8601 string."""
    return F.lit(iso_string).cast("timestamp_ntz")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert integer Unix epoch seconds to a ``timestamp_ntz`` in UTC."""
    return timestamp_literal("1970-01-01") + F.expr("INTERVAL 1 SECOND") * seconds


def from_epoch_millis(millis: Column) -> Column:
    """Convert integer Unix epoch milliseconds to a ``timestamp_ntz`` in UTC."""
    return timestamp_literal("1970-01-01") + F.expr("INTERVAL 1 MILLISECOND") * millis


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a timestamp, interpreted as UTC, to Unix epoch seconds as an exact decimal."""
    return (timestamp - timestamp_literal("1970-01-01")).cast("decimal(20,6)")


def epoch_millis(timestamp: Column) -> Column:
    """Convert a timestamp, interpreted as UTC, to Unix epoch milliseconds, rounding down."""
    return F.floor(epoch_seconds(timestamp) * 1000).cast("long")


def epoch_range(first_day: str, last_day: str) -> tuple[int, int]:
    """Return the half-open range of epoch seconds covering the UTC days ``first_day`` to ``last_day`` inclusive."""
    start, end = (
        (dt.date.fromisoformat(day) - dt.date(1970, 1, 1)).days
        for day in (first_day, last_day)
    )
    if end < start:
        raise ValueError(f"last day {last_day} lies before first day {first_day}")
    return start * SECONDS_PER_DAY, (end + 1) * SECONDS_PER_DAY


def whole_months_between(start: Column, end: Column) -> Column:
    """Return the number of full months between two timestamps, using the average month length."""
    return F.floor(
        (epoch_seconds(end) - epoch_seconds(start)) / SECONDS_PER_AVERAGE_MONTH
    ).cast("long")


def week_end(timestamp: Column) -> Column:
    """Return the last date of the Monday-to-Sunday week containing the timestamp."""
    day = timestamp.cast("date")
    return F.date_add(day, 6 - F.weekday(day))


def is_before_day(timestamp: Column, day: str) -> Column:
    """Check whether the timestamp is before the start of ``day``."""
    return timestamp < timestamp_literal(day)


def is_after_day(timestamp: Column, day: str) -> Column:
    """Check whether the timestamp falls on a date later than ``day``."""
    return timestamp >= timestamp_literal(day) + F.expr("INTERVAL 1 DAY")


def calendar_fields(timestamp: Column, prefix: str) -> dict[str, Column]:
    """Extract the date, time of day, hour, day of month, month and year as columns named with ``prefix``."""
    return {
        f"{prefix}_date": timestamp.cast("date"),
        f"{prefix}_time": F.substring(
            F.substring_index(timestamp.cast("string"), " ", -1), 1, 8
        ),
        f"{prefix}_hour": F.hour(timestamp),
        f"{prefix}_day": F.dayofmonth(timestamp),
        f"{prefix}_month": F.month(timestamp),
        f"{prefix}_year": F.year(timestamp),
    }
