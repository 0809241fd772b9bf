"""Exchange rates for conversion to the reporting currency."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    regexp_extract,
    sequence,
    struct,
    substring,
    try_divide,
    when,
)

from fairband.functions.dates import in_date_range
from fairband.functions.numbers import is_finite
from fairband.functions.text import FX_PAIR_SUFFIX
from fairband.functions.valuation import DEFAULT_CURRENCY
from fairband.operators.lookup import lookup_join
from fairband.operators.versions import deduplicate_latest
from fairband.runtime import materialize
from fairband.sources.calendar import TradingCalendar
from fairband.sources.feeds import Feeds

# Number of sessions for which a close stays valid, including its own.
MAX_QUOTE_AGE_SESSIONS = 5


def get_latest_fx_closes(
    fx_quotes: DataFrame,
    calendar: TradingCalendar,
    max_age_sessions: int = MAX_QUOTE_AGE_SESSIONS,
) -> DataFrame:
    """Return the latest finite ``close`` per pair and ``session_no``, forward-filled until stale."""
    latest_quotes = deduplicate_latest(fx_quotes, ["pair_symbol", "rate_date"]).filter(
        is_finite(col("close_rate"))
    )
    session_quotes = calendar.with_session_no(
        latest_quotes.withColumnRenamed("rate_date", "date")
    )
    valid_sessions = sequence("session_no", col("session_no") + (max_age_sessions - 1))
    candidates = session_quotes.select(
        "pair_symbol",
        explode(valid_sessions).alias("session_no"),
        col("date").alias("rate_date"),
        col("close_rate").alias("close"),
    )
    return deduplicate_latest(
        candidates, ["pair_symbol", "session_no"], version=["rate_date"]
    )


def scan_fx_closes(
    feeds: Feeds, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Read the valid FX closes needed for conversions dated from ``start`` through ``end``."""
    lookback_start = start and feeds.calendar.sessions_before(
        start, MAX_QUOTE_AGE_SESSIONS
    )
    quotes = feeds.read("fx_quotes").filter(
        in_date_range(col("rate_date"), lookback_start, end)
    )
    return get_latest_fx_closes(quotes, feeds.calendar)


def get_quoted_rates(closes: DataFrame, to: str = DEFAULT_CURRENCY) -> DataFrame:
    """Return rates into ``to`` per currency and session, preferring direct over inverse quotes."""
    target = re.escape(to)
    suffix = re.escape(FX_PAIR_SUFFIX)
    base_currency = regexp_extract("pair_symbol", rf"(?s)\A(.+){target}{suffix}\z", 1)
    quote_currency = regexp_extract("pair_symbol", rf"(?s)\A{target}(.+){suffix}\z", 1)
    is_direct = base_currency != ""
    candidates = closes.select(
        when(is_direct, base_currency).otherwise(quote_currency).alias("currency"),
        "session_no",
        when(is_direct, col("close"))
        .otherwise(try_divide(lit(1), "close"))
        .alias("rate"),
        is_direct.alias("is_direct"),
    ).filter((col("currency") != "") & col("rate").isNotNull())
    return deduplicate_latest(
        candidates, ["currency", "session_no"], version=["is_direct"]
    )


def with_fx_rate(
    df: DataFrame,
    closes: DataFrame,
    calendar: TradingCalendar,
    to: str = DEFAULT_CURRENCY,
) -> DataFrame:
    """Add the ``rate`` of each row's ``currency`` on its ``date``, and its ``rate_source``.

    A currency with a missing or stale quote defaults to a rate of 1, leaving its amounts
    unconverted. The only indication of this is a ``rate_source`` of ``default``.
    """
    joined = lookup_join(
        calendar.with_last_session_no(df),
        get_quoted_rates(closes, to),
        ["currency", "session_no"],
        "left",
    )
    is_target_currency = col("currency") == to
    rate = when(is_target_currency, 1.0).otherwise(coalesce("rate", lit(1.0)))
    source = (
        when(is_target_currency, "same")
        .when(col("is_direct"), "direct")
        .when(~col("is_direct"), "inverse")
        .otherwise("default")
    )
    return joined.select(*df.columns, rate.alias("rate"), source.alias("rate_source"))


def _build_conversion_edges(closes: DataFrame) -> DataFrame:
    """Build each session's graph edges from ``currency`` to ``via``, preferring direct quotes."""
    is_pair = col("pair_symbol").rlike(rf"\A[A-Z]{{6}}{re.escape(FX_PAIR_SUFFIX)}\z")
    base = substring("pair_symbol", 1, 3)
    quote = substring("pair_symbol", 4, 3)
    is_direct = col("is_direct")
    close = col("close")
    edges = (
        closes.filter(is_pair & (close > 0))
        .withColumn("is_direct", explode(lit([True, False])))
        .select(
            "session_no",
            when(is_direct, base).otherwise(quote).alias("currency"),
            when(is_direct, quote).otherwise(base).alias("via"),
            when(is_direct, close).otherwise(1 / close).alias("step_rate"),
            "is_direct",
        )
    )
    return deduplicate_latest(
        edges, ["session_no", "currency", "via"], version=["is_direct"]
    )


def compute_cross_rates(
    closes: DataFrame, calendar: TradingCalendar, to: str = DEFAULT_CURRENCY
) -> DataFrame:
    """Compute each session's cross rates along the shortest path, breaking ties lexicographically.

    Runs a breadth-first search from ``to`` for all sessions at once. Every suffix of an optimal
    path is itself optimal, so each iteration expands only the previous frontier.
    """
    edges = materialize(_build_conversion_edges(closes).filter(col("currency") != to))
    node_key = ["session_no", "currency"]
    frontier = visited = edges.filter(col("via") == to).select(
        *node_key,
        concat_ws(">", "currency", "via").alias("path"),
        lit(1).alias("hops"),
        col("step_rate").alias("rate"),
    )
    while not frontier.isEmpty():
        candidate_path = struct(
            concat_ws(">", "currency", "path").alias("path"),
            (col("hops") + 1).alias("hops"),
            (col("step_rate") * col("rate")).alias("rate"),
        )
        frontier = materialize(
            edges.join(
                frontier.withColumnRenamed("currency", "via"), ["session_no", "via"]
            )
            .groupBy(*node_key)
            .agg(F.min(candidate_path).alias("chain"))
            .join(visited, node_key, "anti")
            .select(*node_key, "chain.*")
        )
        visited = visited.unionByName(frontier)
    return calendar.with_dates(visited).select(
        "date", "currency", "path", "hops", "rate"
    )


def resolve_defaulted_rates(
    df: DataFrame, closes: DataFrame, calendar: TradingCalendar
) -> DataFrame:
    """Return the rows :func:`with_fx_rate` leaves unconverted, with a cross ``rate`` and ``path``.

    Both are null if there is no conversion path to the reporting currency.
    """
    closes = materialize(closes)
    defaulted = with_fx_rate(df, closes, calendar).filter(
        col("rate_source") == "default"
    )
    cross_rates = calendar.with_session_no(compute_cross_rates(closes, calendar)).drop(
        "date", "hops"
    )
    defaulted_with_session = calendar.with_last_session_no(
        defaulted.select(*df.columns)
    )
    return lookup_join(
        defaulted_with_session, cross_rates, ["currency", "session_no"], "left"
    ).select(*df.columns, "path", "rate")
