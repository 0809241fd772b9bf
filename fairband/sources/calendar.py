"""The trading calendar.

It has at most one row per day (366 a year) regardless of the number of tickers, so it is safe to
collect to the driver for date arithmetic and to broadcast without a size check.
"""

from __future__ import annotations

import logging
from bisect import bisect_left, bisect_right
from datetime import date, timedelta
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_add,
    explode,
    least,
    lit,
    sequence,
)

log = logging.getLogger(__name__)

REPORT_DAYS = 14


class TradingCalendar:
    """An exchange's trading sessions, numbered from 0 so windows can be measured in sessions."""

    def __init__(self, trading_sessions: DataFrame):
        self._feed = trading_sessions.select("session_date")

    @cached_property
    def dates(self) -> list[date]:
        """The sorted session dates; a session's index is its ``session_no``."""
        return sorted(row.session_date for row in self._feed.collect())

    @cached_property
    def sessions(self) -> DataFrame:
        """A lookup table of each session's ``date``, ``session_no`` and ``previous_session``."""
        columns = {
            "date": pa.array(self.dates, pa.date32()),
            "session_no": pa.array(range(len(self.dates)), pa.int32()),
            "previous_session": pa.array([None, *self.dates][:-1], pa.date32()),
        }
        return self._feed.sparkSession.createDataFrame(pa.table(columns))

    def on_sessions(self, df: DataFrame) -> DataFrame:
        """Keep the rows whose ``date`` is a trading session."""
        return df.join(broadcast(self.sessions), "date", "semi").select(*df.columns)

    def with_session_flag(self, df: DataFrame) -> DataFrame:
        """Add an ``is_session`` flag indicating whether ``date`` is a trading session."""
        flags_df = broadcast(
            self.sessions.select("date", lit(True).alias("is_session"))
        )
        return df.join(flags_df, "date", "left").fillna({"is_session": False})

    def with_session_no(self, df: DataFrame) -> DataFrame:
        """Add the ``session_no`` for each row's ``date``, dropping rows on non-trading days."""
        return df.join(broadcast(self.sessions.drop("previous_session")), "date")

    def with_dates(self, df: DataFrame) -> DataFrame:
        """Add ``date`` and ``previous_session`` by ``session_no``, dropping unmatched rows."""
        return df.join(broadcast(self.sessions), "session_no")

    def with_next_session_no(self, df: DataFrame) -> DataFrame:
        """Add the number of the first session on or after ``date``.

        Rows dated before the calendar's first session or after its last are dropped.
        """
        return df.join(broadcast(self._every_day().drop("is_session")), "date")

    def with_last_session_no(self, df: DataFrame) -> DataFrame:
        """Add the number of the last session on or before ``date``, or null if there is none."""
        days_df = self._every_day().select(
            col("date").alias("_day"),
            (col("session_no") - (~col("is_session")).cast("int")).alias("session_no"),
        )
        final_session = lit(max(self.dates, default=None))
        clamped_df = df.withColumn("_day", least("date", final_session))
        return clamped_df.join(broadcast(days_df), "_day", "left").drop("_day")

    def _every_day(self) -> DataFrame:
        """Build a date spine mapping each calendar day to the first session on or after it."""
        first_day = coalesce(date_add("previous_session", 1), "date")
        days_df = self.sessions.withColumn("day", explode(sequence(first_day, "date")))
        return days_df.select(
            col("day").alias("date"),
            "session_no",
            (col("day") == col("date")).alias("is_session"),
        )

    def next_session_no(self, day: date) -> int:
        """Return the number of the first session on or after ``day``."""
        return bisect_left(self.dates, day)

    def last_session_no(self, day: date) -> int:
        """Return the number of the last session on or before ``day``."""
        return bisect_right(self.dates, day) - 1

    def session_after(self, day: date) -> date:
        """Return the first session after ``day``.

        Past the end of the calendar, fall back to the next day, for which no ticker has data.
        """
        index = self.last_session_no(day) + 1
        if index == len(self.dates):
            log.warning("The trading calendar has no session after %s", day)
            return day + timedelta(days=1)
        return self.dates[index]

    def sessions_before(self, day: date, count: int) -> date:
        """Return the earliest of the ``count`` sessions before ``day``, or ``day`` if none exist."""
        index = self.next_session_no(day)
        return min(self.dates[max(index - count, 0) : index], default=day)

    def report_range(
        self, run_date: date, days: int = REPORT_DAYS
    ) -> tuple[date, date]:
        """Return the first and last session of the report generated on ``run_date``.

        The range ends at the next session, so a Friday run covers Monday, and starts at the last
        session at least ``days`` days before that.
        """
        end = self.session_after(run_date)
        return self.sessions_before(end - timedelta(days=days - 1), 1), end
