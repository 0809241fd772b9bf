"""Daily bars and the corporate actions used to adjust them.

The latest version of a bar is the current one. If it is invalid, the bar is treated as missing.
There is no fallback to an older version, because vendors retract a bar by sending an invalid one.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    ceil,
    col,
    count_distinct,
    count_if,
    datediff,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from fairband.functions.dates import month_key, period_start, in_date_range
from fairband.functions.numbers import is_finite, is_positive
from fairband.operators.key_filter import KeyFilter
from fairband.operators.point_in_time import first_available_date
from fairband.operators.versions import (
    deduplicate_latest,
    deduplicate_latest_partitioned,
)
from fairband.runtime import round_up_to_core_multiple, materialize, estimate_task_count
from fairband.sources.calendar import TradingCalendar
from fairband.sources.feeds import Feeds

BAR_KEY = ("ticker", "date")
BAR_COLUMNS = (*BAR_KEY, "close", "volume")
ONE_DAY = timedelta(days=1)

# Lookback windows tried in order for a latest price before scanning the remaining history.
PRICE_LOOKBACKS = (timedelta(days=7), timedelta(days=200))


def normalize_bars(raw_df: DataFrame) -> DataFrame:
    """Rename raw bar columns to the library's standard names and set negative volumes to null."""
    return raw_df.select(
        "ticker",
        col("bar_date").alias("date"),
        col("close_price").alias("close"),
        when(col("volume") >= 0, col("volume")).alias("volume"),
        "ingest_seq",
    )


def deduplicate_bars(raw_df: DataFrame) -> DataFrame:
    """Return the latest version of each bar, whether valid or not.

    Partitioning by ticker and month lets downstream aggregations by ticker reduce map-side.
    """
    bars = normalize_bars(raw_df).withColumn("yyyymm", month_key(col("date")))
    return deduplicate_latest_partitioned(
        bars, [*BAR_KEY, "yyyymm"], by=["ticker", "yyyymm"]
    ).drop("yyyymm")


def deduplicate_bars_with_version_count(raw_df: DataFrame) -> DataFrame:
    """Deduplicate like :func:`deduplicate_bars` and add the count of distinct ``versions``.

    The distinct count gains nothing from map-side aggregation, so the raw rows are shuffled once,
    range-partitioned by month and ticker to match the layout of the price store.
    """
    spark = raw_df.sparkSession
    num_tasks = round_up_to_core_multiple(
        spark, estimate_task_count(spark, raw_df.count())
    )
    return (
        normalize_bars(raw_df)
        .withColumn("yyyymm", month_key(col("date")))
        .repartitionByRange(num_tasks, "yyyymm", *BAR_KEY)
        .groupBy("yyyymm", *BAR_KEY)
        .agg(
            max_by("close", "ingest_seq").alias("close"),
            max_by("volume", "ingest_seq").alias("volume"),
            F.max("ingest_seq").alias("ingest_seq"),
            count_distinct("ingest_seq").alias("versions"),
        )
        .drop("yyyymm")
    )


def filter_valid_bars(bars: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Keep bars that fall on a trading session and have a finite, positive close."""
    return calendar.on_sessions(bars).filter(is_positive(col("close")))


def with_rejection_reason(bars: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Add a rejection ``reason`` column, which is null for valid bars."""
    close = col("close")
    reason = (
        when(~col("is_session"), "not_a_session")
        .when(close.isNull(), "missing_close")
        .when(~is_finite(close), "close_not_finite")
        .when(close <= 0, "close_not_positive")
    )
    return calendar.with_session_flag(bars).select(
        *bars.columns, reason.alias("reason")
    )


def clean_bars(raw_df: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Deduplicate raw bars and keep the valid ones. Prices are unadjusted."""
    return filter_valid_bars(deduplicate_bars(raw_df), calendar).drop("ingest_seq")


def listing_ends(bars: DataFrame) -> DataFrame:
    """Return the first and last bar of each ticker."""
    # Aggregating each column separately avoids sorting the bars.
    first_bar, last_bar = (
        struct(
            *[
                agg_func(name, "date").alias(name)
                for name in ("date", "close", "volume")
            ]
        )
        for agg_func in (min_by, max_by)
    )
    endpoints_df = bars.groupBy("ticker").agg(array(first_bar, last_bar).alias("ends"))
    return endpoints_df.select("ticker", inline(array_distinct("ends")))


def scan_bars(
    feeds: Feeds,
    start: date | Column | None = None,
    end: date | None = None,
    tickers: KeyFilter | None = None,
) -> DataFrame:
    """Read clean bars from ``start`` through ``end``, optionally filtered to ``tickers``."""

    def prefilter_tickers(df: DataFrame) -> DataFrame:
        return tickers.roughly(df) if tickers else df

    if feeds.price_store is None:
        raw_df = feeds.read("daily_bars").filter(
            in_date_range(col("bar_date"), start, end)
        )
        bars = clean_bars(prefilter_tickers(raw_df), feeds.calendar)
    else:
        month_bounds = [
            None if day is None else month_key(lit(day)) for day in (start, end)
        ]
        in_range = in_date_range(col("yyyymm"), *month_bounds) & in_date_range(
            col("date"), start, end
        )
        bars = prefilter_tickers(feeds.price_store.bars.filter(in_range)).select(
            *BAR_COLUMNS
        )
    return tickers.finish(bars) if tickers else bars


def estimate_bar_tasks(
    feeds: Feeds,
    start: date | None = None,
    end: date | None = None,
    tickers: KeyFilter | None = None,
) -> int:
    """Estimate the task count for the output of :func:`scan_bars` from its input row count."""
    keys_df = (
        _scan_raw_bar_keys(feeds)
        if feeds.price_store is None
        else feeds.price_store.bars
    )
    keys_df = tickers.roughly(keys_df) if tickers else keys_df
    return estimate_task_count(
        feeds.spark, keys_df.filter(in_date_range(col("date"), start, end)).count()
    )


def estimate_grid_tasks(
    feeds: Feeds,
    start: date | None = None,
    end: date | None = None,
    tickers: KeyFilter | None = None,
) -> int:
    """Like :func:`estimate_bar_tasks`, for a dense grid that includes sessions without a bar.

    Bars before ``start`` are not read, so any ticker that trades later is assumed listed by then.
    """
    sessions = [
        day for day in feeds.calendar.dates if (start or day) <= day <= (end or day)
    ]
    if not sessions:
        return 1
    first_date = (
        lit(sessions[0]) if start else greatest(F.min("date"), lit(sessions[0]))
    )
    last_date = least(F.max("date"), lit(sessions[-1]))
    sessions_per_day = len(sessions) / (sessions[-1] - sessions[0] + ONE_DAY).days
    session_count = ceil((datediff(last_date, first_date) + 1) * sessions_per_day)
    row_count = greatest(
        session_count, count_if(in_date_range(col("date"), None, end))
    ).alias("rows")

    keys_df = (
        _scan_raw_bar_keys(feeds)
        if feeds.price_store is None
        else feeds.price_store.listing_ends
    )
    keys_df = tickers.roughly(keys_df) if tickers else keys_df
    counts_df = (
        keys_df.filter(in_date_range(col("date"), start, None))
        .groupBy("ticker")
        .agg(row_count)
    )
    return estimate_task_count(
        feeds.spark, counts_df.agg(F.sum("rows")).first()[0] or 0
    )


def _scan_raw_bar_keys(feeds: Feeds) -> DataFrame:
    return feeds.read("daily_bars").select("ticker", col("bar_date").alias("date"))


def scan_point_in_time_bars(feeds: Feeds) -> DataFrame:
    """Read each bar as it was known before the next session, when a trader would have acted on it."""
    sessions = broadcast(feeds.calendar.sessions)
    is_next_session = col("previous_session") == col("bar_date")
    raw_df = feeds.read("daily_bars").withColumn("known_from", first_available_date())
    on_time_df = raw_df.join(
        sessions, is_next_session & (col("known_from") <= col("date")), "semi"
    )
    return clean_bars(on_time_df, feeds.calendar)


def scan_price_history(feeds: Feeds, as_of: date, period: str = "5y") -> DataFrame:
    """Read closing prices for the trailing ``period``, inclusive of both bounds."""
    return scan_bars(feeds, period_start(as_of, period), as_of).drop("volume")


def scan_bars_with_warm_up(
    feeds: Feeds, start: date, end: date | None, warm_up: int
) -> DataFrame:
    """Read the clean bars needed to compute the sessions from ``start`` through ``end``.

    This covers each session's lookback window of ``warm_up`` sessions. Bars outside that range only
    distinguish a data gap from the start or end of a listing, so at most two are added per ticker
    on each side. The price store precomputes them; without it, the raw feed is scanned only for
    the ambiguous tickers, if any.
    """
    first_day = feeds.calendar.sessions_before(start, warm_up)
    last_day = end and end - ONE_DAY
    in_range_df = scan_bars(feeds, first_day, last_day)
    if feeds.price_store is not None:
        is_out_of_range = ~in_date_range(col("date"), first_day, last_day)
        return in_range_df.unionByName(
            feeds.price_store.listing_ends.filter(is_out_of_range)
        )

    bars = materialize(in_range_df)
    if end is not None:
        last_session_bars = bars.filter(
            col("date") == lit(feeds.calendar.sessions_before(end, 1))
        )
        later_tickers = (
            feeds.read("daily_bars")
            .filter(col("bar_date") >= lit(end))
            .select("ticker")
        )
        resumption_candidates = KeyFilter(
            later_tickers.distinct().join(last_session_bars, "ticker", "anti")
        )
        resumed_bars = listing_ends(scan_bars(feeds, end, None, resumption_candidates))
        bars = bars.unionByName(materialize(resumed_bars))
    first_bars = bars.groupBy("ticker").agg(F.min("date").alias("date"))
    new_listing_candidates = KeyFilter(
        first_bars.filter(col("date") >= lit(start)).select("ticker")
    )
    return bars.unionByName(
        listing_ends(
            scan_bars(feeds, None, first_day - ONE_DAY, new_listing_candidates)
        )
    )


def scan_current_prices(feeds: Feeds, as_of: date, tickers: DataFrame) -> DataFrame:
    """Return each ticker's latest valid close on or before ``as_of`` as ``current_price``.

    Scans progressively longer lookback windows, each only for the tickers still missing a price,
    and stops early once all are priced.
    """

    def get_latest_prices(
        start: date | None, end: date, ticker_filter: KeyFilter
    ) -> DataFrame:
        bars = scan_bars(feeds, start, end, ticker_filter).groupBy("ticker")
        return bars.agg(max_by("close", "date").alias("current_price"))

    unpriced, end, price_dfs = KeyFilter(tickers.select("ticker").distinct()), as_of, []
    for lookback in PRICE_LOOKBACKS:
        price_dfs.append(
            materialize(get_latest_prices(as_of - lookback, end, unpriced))
        )
        unpriced = KeyFilter(unpriced.keys.join(price_dfs[-1], "ticker", "anti"))
        end = as_of - lookback - ONE_DAY
        if not unpriced.count:
            break
    return reduce(DataFrame.union, price_dfs, get_latest_prices(None, end, unpriced))


def scan_actions(feeds: Feeds, as_announced: bool = False) -> DataFrame:
    """Read the latest valid corporate actions, with the effective date as ``date``.

    Earlier prices are multiplied by ``price_ratio``. Earlier volumes are divided by
    ``share_ratio``, which differs from 1 only for splits. With ``as_announced``, each action is
    read as it was known before it took effect.
    """
    raw_df = feeds.read("corporate_actions")
    if as_announced:
        raw_df = raw_df.filter(first_available_date() <= col("effective_date"))
    latest_df = deduplicate_latest(raw_df, ["ticker", "effective_date", "kind"])
    return latest_df.filter(is_positive(col("ratio"))).select(
        "ticker",
        col("effective_date").alias("date"),
        col("ratio").alias("price_ratio"),
        when(col("kind") == "split", col("ratio")).otherwise(1.0).alias("share_ratio"),
    )
