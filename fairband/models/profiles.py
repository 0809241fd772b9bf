"""Build per-ticker profiles of recent daily returns."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    max_by,
    sort_array,
    stddev_samp,
    struct,
)

from fairband.functions.numbers import FLOAT_TOLERANCE
from fairband.sources.feeds import Feeds
from fairband.technical import factors
from fairband.technical.factor_table import factor_table

PROFILE_SESSIONS = 60


def build_return_profiles(
    feeds: Feeds, session: date, length: int = PROFILE_SESSIONS
) -> DataFrame:
    """Build each ticker's return profile over the ``length`` sessions ending at ``session``.

    Each row holds the ``returns`` in session order, their ``volatility``, and the ``dollar_volume``
    and ``close`` of the last session. Tickers with a missing return or zero volatility are dropped.
    """
    factor_specs = {
        "daily_return": factors.returns(),
        "dollar_volume": factors.average_dollar_volume(),
        "close": factors.latest_close(),
    }
    start = feeds.calendar.sessions_before(session, length - 1)
    sorted_returns = sort_array(collect_list(struct("session_no", "daily_return")))
    return (
        factor_table(feeds, factor_specs, start, session)
        .dropna(subset="daily_return")
        .groupBy("ticker")
        .agg(
            sorted_returns["daily_return"].alias("returns"),
            count("*").alias("sessions"),
            stddev_samp("daily_return").alias("volatility"),
            max_by("dollar_volume", "session_no").alias("dollar_volume"),
            max_by("close", "session_no").alias("close"),
        )
        .filter((col("sessions") == length) & (col("volatility") >= FLOAT_TOLERANCE))
    )
