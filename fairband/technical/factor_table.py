"""Compute a set of factors for every ticker directly from the feeds."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fairband.functions.dates import in_date_range
from fairband.sources.bars import (
    estimate_grid_tasks,
    scan_actions,
    scan_bars,
    scan_bars_with_warm_up,
)
from fairband.sources.feeds import Feeds
from fairband.technical.custom import RollingFactor, with_rolling_factors
from fairband.technical.factors import Factor, compute_session_factors, with_factors
from fairband.technical.grid import session_grid

Factors = Mapping[str, Factor | RollingFactor]

ROW_KEY = ("ticker", "date", "session_no")


def get_warm_up_sessions(factors: Factors) -> int:
    """Return the warm-up length, assuming each rolling factor depends on all preceding factors."""
    built_in_lookbacks = [f.sessions for f in factors.values() if isinstance(f, Factor)]
    rolling_lookbacks = [
        f.window_length - 1 for f in factors.values() if isinstance(f, RollingFactor)
    ]
    return max(built_in_lookbacks, default=1) + sum(rolling_lookbacks)


def factor_table(
    feeds: Feeds, factors: Factors, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return one row per ticker and session from ``start`` through ``end``, one column per factor.

    Only the lookback that the factors need is processed before ``start``, so the cost of a daily
    run does not grow with the history, and values never depend on where the range starts.
    """
    built_in_factors = {name: f for name, f in factors.items() if isinstance(f, Factor)}
    rolling_factors = {
        name: f for name, f in factors.items() if isinstance(f, RollingFactor)
    }
    factor_columns = [
        c for name in factors for c in _get_factor_columns(name, factors[name])
    ]
    df = with_factors(_build_grid(feeds, factors, start, end), built_in_factors)
    df = with_rolling_factors(
        df,
        rolling_factors,
        [c for c in (*ROW_KEY, *factor_columns) if c not in rolling_factors],
    )
    return df.filter(in_date_range(col("date"), start, None)).select(
        *ROW_KEY, *factor_columns
    )


def factors_on_session(
    feeds: Feeds, factors: Mapping[str, Factor], session: date
) -> DataFrame:
    """Return one session's rows of :func:`factor_table` without evaluating the warm-up rows."""
    return compute_session_factors(
        _build_grid(feeds, factors, session, session), factors, session
    )


def _build_grid(
    feeds: Feeds, factors: Factors, start: date | None, end: date | None
) -> DataFrame:
    if start is None:
        bars_df = scan_bars(feeds)
        grid_start = None
        num_tasks = estimate_grid_tasks(feeds)
    else:
        warm_up = get_warm_up_sessions(factors)
        bars_df = scan_bars_with_warm_up(feeds, start, end, warm_up)
        grid_start = feeds.calendar.sessions_before(start, warm_up - 1)
        num_tasks = estimate_grid_tasks(
            feeds, feeds.calendar.sessions_before(start, warm_up), end
        )
    return session_grid(
        bars_df, scan_actions(feeds), feeds.calendar, grid_start, end, num_tasks
    )


def _get_factor_columns(name: str, factor: Factor | RollingFactor) -> list[str]:
    return factor.columns(name) if isinstance(factor, Factor) else [name]
