"""Load, training and reporting lags relative to the run date, and date argument validation."""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta

# The source takes six days to publish most of a day's records, and about two months to finalize them.
LOAD_LAG_DAYS = 6
REPORT_LAG_DAYS = 61

# Four-digit year, then month and day with optional leading zeros. Year 0000 is invalid.
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"

DayLike = date | str


def as_day(value: DayLike) -> date:
    """Parse a date argument, raising ValueError unless it is a date or a valid year-month-day string."""
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    if isinstance(value, str) and re.fullmatch(DATE_PATTERN, value):
        try:
            return date(*map(int, value.split("-")))
        except ValueError as error:
            raise ValueError(f"{value!r} is not a day of the calendar") from error
    raise ValueError(f"expected a date as YYYY-MM-DD, got {value!r}")


def load_day(run_date: DayLike) -> date:
    """Return the latest date eligible for loading."""
    return as_day(run_date) - timedelta(days=LOAD_LAG_DAYS)


def cutoff_day(run_date: DayLike) -> date:
    """Return the latest date eligible for training and reporting."""
    return as_day(run_date) - timedelta(days=REPORT_LAG_DAYS)


def days_between(start: DayLike, end: DayLike) -> list[date]:
    """Return all dates from `start` to `end` inclusive, or an empty list if the range is reversed."""
    start_date, end_date = as_day(start), as_day(end)
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]
