"""Strict date and time parsing. Malformed input returns null instead of raising an error."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashcast.schedule import DATE_PATTERN

# Feed timestamp format: a date, T, a time of day and mandatory fractional seconds.
_FEED_TIMESTAMP_PATTERN = (
    rf"\A({DATE_PATTERN})T(?:[01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d\.\d{{1,6}}\z"
)
_CLOCK_TIME_PATTERN = r"\A(?:[01]?\d|2[0-3]):[0-5]\d\z"


def parse_date(text: Column) -> Column:
    """Parse a date such as 2025-06-01 or 2025-6-1, allowing no leading or trailing characters."""
    return F.when(text.rlike(rf"\A{DATE_PATTERN}\z"), text.try_cast("date"))


def parse_feed_date(text: Column) -> Column:
    """The date in a feed timestamp such as 2025-06-01T00:00:00.000."""
    return F.regexp_extract(text, _FEED_TIMESTAMP_PATTERN, 1).try_cast("date")


def is_clock_time(text: Column) -> Column:
    """Check whether the text is a time of day in H:MM or HH:MM format; never null."""
    return text.isNotNull() & text.rlike(_CLOCK_TIME_PATTERN)


def minute_of_day(text: Column) -> Column:
    """Convert an H:MM or HH:MM time to minutes since midnight."""
    hour, minute = (
        F.substring_index(text, ":", side).try_cast("int") for side in (1, -1)
    )
    return F.when(is_clock_time(text), hour * 60 + minute)


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp_ntz to the hour. Unlike date_trunc, this ignores the session time zone."""
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )


def day_range(start: Column, end: Column) -> Column:
    """Return the array of dates from start to end; null for a reversed range, where sequence would count down."""
    return F.when(
        start <= end,
        F.transform(
            F.sequence(F.unix_date(start), F.unix_date(end)), F.date_from_unix_date
        ),
    )


def is_on_days(column: str, days: Iterable[date]) -> Column:
    """Check whether a date or timestamp column falls on one of `days`. The range bounds allow predicate pushdown."""
    sorted_days = sorted(days)
    date_sql = f"CAST(`{column}` AS DATE)"
    if not sorted_days:
        return F.lit(False)
    first = f"DATE '{sorted_days[0]}'"
    last = f"DATE '{sorted_days[-1]}'"
    offsets = ", ".join(str((day - sorted_days[0]).days) for day in sorted_days)
    return F.expr(
        f"{date_sql} >= {first} AND {date_sql} <= {last} AND datediff({date_sql}, {first}) IN ({offsets})"
    )
