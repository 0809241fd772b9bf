"""Date helpers for month labels, partition keys and trailing periods."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_from_unix_date,
    floor,
    last_day,
    lit,
    month,
    pmod,
    timestamp_seconds,
    unix_seconds,
    when,
    year,
)

YEAR_MONTH_PATTERN = r"\A(?!0000)[0-9]{4}-(?:0?[1-9]|1[0-2])\z"
MONTHS_PER_UNIT = {"mo": 1, "y": 12}
SECONDS_PER_HOUR = 3600


def month_end(year_month: Column) -> Column:
    """Return the last day of a ``YYYY-MM`` or ``YYYY-M`` month, or null for any other string."""
    return when(
        year_month.rlike(YEAR_MONTH_PATTERN), last_day(year_month.try_cast("date"))
    )


def month_key(date_col: Column) -> Column:
    """Return the month as a YYYYMM integer, the partition key of stored tables."""
    return year(date_col) * 100 + month(date_col)


def format_iso_date(date_col: Column) -> Column:
    """Format a date as a ``YYYY-MM-DD`` string."""
    return date_col.cast("string")


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the UTC hour, regardless of the session time zone."""
    seconds = unix_seconds(timestamp)
    return timestamp_seconds(seconds - pmod(seconds, SECONDS_PER_HOUR))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    days = floor(unix_seconds(timestamp) / (24 * SECONDS_PER_HOUR))
    return date_from_unix_date(days.cast("int"))


def period_months(period: str) -> int:
    """Convert a period such as ``6mo`` or ``5y`` to a number of months."""
    match = re.fullmatch(r"([1-9][0-9]*)(mo|y)", period)
    if match is None:
        raise ValueError(f"Expected a period such as '6mo' or '5y', got {period!r}")
    return int(match[1]) * MONTHS_PER_UNIT[match[2]]


def period_start(end: date, period: str) -> Column:
    """Return the first day of the trailing period that ends on ``end``."""
    return add_months(lit(end), -period_months(period))


def in_date_range(
    date_col: Column, start: date | Column | None, end: date | Column | None
) -> Column:
    """Check that a date is between ``start`` and ``end`` inclusive; ``None`` means unbounded."""
    condition = lit(True)
    if start is not None:
        condition &= date_col >= lit(start)
    if end is not None:
        condition &= date_col <= lit(end)
    return condition
