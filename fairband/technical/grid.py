"""The session grid: point-in-time data for each ticker as of just before each session's open.

Each session's row holds the previous session's bar, which prevents look-ahead bias in factors.
A ticker has a row for every session after its first bar through the one after its last. Missing
bars stay null, so a window of n rows always covers n sessions.

Prices are adjusted as of each row's own date. To avoid restating the history once per session,
each row stores ``price_scale``, the cumulative product of corporate action ratios. The close
divided by it, ``base_close``, is a continuous series; factors are computed on that series, and
price-valued results are multiplied by the row's scale. ``share_scale`` does the same for volumes.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    product,
    sequence,
    try_divide,
    when,
)

from fairband.runtime import spread
from fairband.sources.calendar import TradingCalendar


def adjust_bars(
    bars: DataFrame, actions: DataFrame, as_of_date: date, tasks: int = 1
) -> DataFrame:
    """Back-adjust bars through ``as_of_date`` for later corporate actions effective by then."""
    timeline = spread(
        bars.unionByName(actions, allowMissingColumns=True), tasks, "ticker"
    )
    is_bar = col("close").isNotNull()
    # In descending date order, a bar sorts before same-day actions as it already reflects them.
    later_actions_window = (
        Window.partitionBy("ticker")
        .orderBy(desc("date"), is_bar.desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    factors = {
        "price_factor": coalesce(
            product("price_ratio").over(later_actions_window), lit(1.0)
        ),
        "share_factor": coalesce(
            product("share_ratio").over(later_actions_window), lit(1.0)
        ),
    }
    return (
        timeline.filter(col("date") <= lit(as_of_date))
        .withColumns(factors)
        .filter(is_bar)
        .select(
            "ticker",
            "date",
            (col("close") * col("price_factor")).alias("close"),
            try_divide("volume", "share_factor").alias("volume"),
            "price_factor",
        )
    )


def session_grid(
    bars: DataFrame,
    actions: DataFrame,
    calendar: TradingCalendar,
    start: date | None = None,
    end: date | None = None,
    tasks: int = 1,
    with_day_close: bool = False,
) -> DataFrame:
    """Align valid bars to the sessions from ``start`` through ``end``, using one shuffle.

    A ticker has at most one row per session, so its window stays small regardless of duplicate
    deliveries. Rows are split by ticker into ``tasks`` partitions, which the factors reuse.

    ``with_day_close`` adds the session's own unadjusted ``day_close``, which factors must not use.
    """
    events = _build_scaled_events(bars, actions, calendar, tasks)
    first_session = col("session_no")
    last_session = col("holds_through")
    if start is not None:
        first_session = greatest(first_session, lit(calendar.next_session_no(start)))
    if end is not None:
        last_session = least(last_session, lit(calendar.last_session_no(end)))

    is_event_session = col("row_session_no") == col("session_no")
    day_close = when(col("row_session_no") == col("holds_through"), col("next_close"))
    grid = (
        events.filter(col("is_listed") & (first_session <= last_session))
        .withColumn("row_session_no", explode(sequence(first_session, last_session)))
        .select(
            "ticker",
            col("row_session_no").alias("session_no"),
            when(is_event_session, col("close")).alias("close"),
            when(is_event_session, col("volume")).alias("volume"),
            "price_scale",
            "share_scale",
            *([day_close.alias("day_close")] if with_day_close else []),
        )
        .withColumn("base_close", try_divide("close", "price_scale"))
    )
    return calendar.with_dates(grid)


def _build_scaled_events(
    bars: DataFrame, actions: DataFrame, calendar: TradingCalendar, tasks: int
) -> DataFrame:
    """Map bars and actions to the first session they are known in, valid until the next event."""
    lagged_bars = calendar.with_session_no(bars).select(
        "ticker", (col("session_no") + 1).alias("session_no"), "close", "volume"
    )
    action_ratios = (
        calendar.with_next_session_no(actions)
        .groupBy("ticker", "session_no")
        .agg(*[product(ratio).alias(ratio) for ratio in ("price_ratio", "share_ratio")])
    )
    events = spread(
        lagged_bars.unionByName(action_ratios, allowMissingColumns=True),
        tasks,
        "ticker",
    )

    # Within a session, the action (null close) sorts before the bar it adjusts.
    event_window = Window.partitionBy("ticker").orderBy("session_no", "close")
    cumulative_window = event_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    unbounded_window = event_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    follows_action = lag("session_no").over(event_window) == col("session_no")
    price_adjustment, share_adjustment = (
        when(follows_action, lag(ratio).over(event_window)).otherwise(1.0)
        for ratio in ("price_ratio", "share_ratio")
    )
    last_bar_session = F.max(when(col("close").isNotNull(), col("session_no"))).over(
        unbounded_window
    )
    next_has_action_and_bar = lead("session_no", 2).over(event_window) == lead(
        "session_no"
    ).over(event_window)
    close_after_action = when(
        next_has_action_and_bar, lead("close", 2).over(event_window)
    )
    return events.select(
        "ticker",
        "session_no",
        (col("close") * price_adjustment).alias("close"),
        try_divide("volume", share_adjustment).alias("volume"),
        coalesce(product("price_ratio").over(cumulative_window), lit(1.0)).alias(
            "price_scale"
        ),
        coalesce(product("share_ratio").over(cumulative_window), lit(1.0)).alias(
            "share_scale"
        ),
        (count("close").over(cumulative_window) > 0).alias("is_listed"),
        least(lead("session_no").over(event_window) - 1, last_bar_session).alias(
            "holds_through"
        ),
        coalesce(lead("close").over(event_window), close_after_action).alias(
            "next_close"
        ),
    )
