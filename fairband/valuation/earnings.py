"""Earnings per share (EPS) from financial statements, and P/E ratios from daily closes.

Earnings take effect on the last day of their quarter, although they are published weeks later.
This suits historical analysis; backtests need :func:`compute_point_in_time_pe` to avoid
look-ahead bias.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    date_add,
    explode,
    inline,
    lit,
    percentile_approx,
    struct,
    trunc,
    try_divide,
    when,
)

from fairband.functions.dates import (
    month_key,
    period_months,
    period_start,
    in_date_range,
)
from fairband.functions.numbers import FLOAT_TOLERANCE, finite_or_null, round_off_noise
from fairband.operators.asof import asof_join
from fairband.operators.point_in_time import first_available_date, build_asof_states
from fairband.operators.trailing import compute_trailing_range
from fairband.runtime import spread
from fairband.sources.calendar import TradingCalendar
from fairband.sources.statements import (
    NET_INCOME,
    SHARES_ISSUED,
    extract_statement_item,
)

QUARTERS_PER_YEAR = 4
QUARTER_KEY = ["ticker", "period_end"]


def align_statements(statements: DataFrame) -> DataFrame:
    """Join net income to shares issued, keeping the quarters that report both."""
    income = extract_statement_item(statements, NET_INCOME)
    return income.join(extract_statement_item(statements, SHARES_ISSUED), QUARTER_KEY)


def compute_quarterly_eps(statements: DataFrame) -> DataFrame:
    """Compute ``eps`` per aligned quarter; null if an amount is missing or shares are zero."""
    eps = try_divide("net_income", "shares").alias("eps")
    return align_statements(statements).select(*QUARTER_KEY, eps)


def compute_statement_coverage(statements: DataFrame) -> DataFrame:
    """Count each ticker's quarters with income, shares and both; ``enough`` needs four with both."""
    quarters = statements.groupBy(*QUARTER_KEY).agg(
        bool_or(NET_INCOME.matches()).alias("has_income"),
        bool_or(SHARES_ISSUED.matches()).alias("has_shares"),
    )
    common_period_end = when(col("has_income") & col("has_shares"), col("period_end"))
    return quarters.groupBy("ticker").agg(
        count_if("has_income").alias("income_quarters"),
        count_if("has_shares").alias("share_quarters"),
        count(common_period_end).alias("common_quarters"),
        F.min(common_period_end).alias("first_common"),
        F.max(common_period_end).alias("last_common"),
        (count(common_period_end) >= QUARTERS_PER_YEAR).alias("enough"),
    )


def ttm_eps(eps: DataFrame, num_quarters: int = QUARTERS_PER_YEAR) -> DataFrame:
    """Add ``ttm_eps``, the rolling sum of quarterly EPS, and drop rows with an incomplete window.

    The window is row-based, not date-based, so an unreported quarter is not detected.
    """
    ttm_window = (
        Window.partitionBy("ticker")
        .orderBy("period_end")
        .rowsBetween(1 - num_quarters, 0)
    )
    ttm_eps = when(
        count("eps").over(ttm_window) == num_quarters, F.sum("eps").over(ttm_window)
    )
    return eps.withColumn("ttm_eps", ttm_eps).dropna(subset="ttm_eps")


def asof_join_ttm_eps(bars: DataFrame, ttm: DataFrame, num_tasks: int = 1) -> DataFrame:
    """As-of join each close to the latest TTM EPS, and compute ``pe`` where EPS is positive."""
    joined = asof_join(
        bars.select("ticker", "date", "close"),
        ttm.select(*QUARTER_KEY, "ttm_eps"),
        left_on="date",
        right_on="period_end",
        tasks=num_tasks,
    )
    return joined.withColumn(
        "pe", when(col("ttm_eps") > 0, try_divide("close", "ttm_eps"))
    )


def compute_daily_pe(bars: DataFrame, ttm: DataFrame, num_tasks: int = 1) -> DataFrame:
    """Compute the P/E for days with positive TTM EPS, with no fallback to an older positive EPS."""
    return asof_join_ttm_eps(bars, ttm, num_tasks).filter(col("ttm_eps") > 0)


def compute_point_in_time_pe(
    bars: DataFrame, statements: DataFrame, num_tasks: int = 1
) -> DataFrame:
    """Compute the daily P/E using only the data available on each day.

    Each day uses the latest version of every amount fetched before it, so a report or a correction
    takes effect the day after ingestion. ``known_from`` is the latest such date among the eight
    amounts that make up the TTM EPS. The bars are distributed across ``num_tasks`` tasks.
    """
    line_items = statements.filter(
        NET_INCOME.matches() | SHARES_ISSUED.matches()
    ).select(
        *QUARTER_KEY,
        "statement_kind",
        "line_item",
        "amount",
        "ingest_seq",
        first_available_date(),
    )
    income, shares = (
        F.max(when(item.matches(), finite_or_null(col("amount"))))
        for item in (NET_INCOME, SHARES_ISSUED)
    )
    quarter_window = Window.partitionBy("ticker", "as_of").orderBy("period_end")
    ttm_window = quarter_window.rowsBetween(1 - QUARTERS_PER_YEAR, Window.currentRow)
    ttm_struct = struct(
        "period_end",
        F.max("known_from").over(ttm_window).alias("known_from"),
        F.sum("eps").over(ttm_window).alias("ttm_eps"),
    )
    effective_ttm = (
        build_asof_states(line_items, ["period_end", "line_item"])
        .groupBy(*QUARTER_KEY, "as_of")
        .agg(
            try_divide(income, shares).alias("eps"),
            F.max("known_from").alias("known_from"),
            (count("*") == 2).alias("has_both_items"),
        )
        .filter("has_both_items")
        .withColumn(
            "year", when(count("eps").over(ttm_window) == QUARTERS_PER_YEAR, ttm_struct)
        )
        .groupBy("ticker", "as_of")
        .agg(F.max("year").alias("latest"))
        .select("ticker", "as_of", "latest.*")
    )
    closes = bars.select("ticker", "date", "close")
    joined = asof_join(closes, effective_ttm, "date", "as_of", tasks=num_tasks)
    profitable = joined.filter(col("ttm_eps") > 0).drop("as_of")
    return profitable.withColumn("pe", try_divide("close", "ttm_eps"))


def compute_pe_range(
    pe: DataFrame, as_of: date, periods: Sequence[str] = ("5y",)
) -> DataFrame:
    """Compute the min and max daily P/E per trailing period, and the date each first occurred."""

    def aggregate_period(period: str):
        in_period = in_date_range(col("date"), period_start(as_of, period), as_of)
        rounded_pe = round_off_noise(col("pe"))
        return struct(
            lit(period).alias("period"),
            F.min(when(in_period, col("pe"))).alias("pe_low"),
            F.max(when(in_period, col("pe"))).alias("pe_high"),
            F.min(when(in_period, struct(rounded_pe, "date")))["date"].alias(
                "low_date"
            ),
            F.min(when(in_period, struct(-rounded_pe, "date")))["date"].alias(
                "high_date"
            ),
            count_if(in_period).alias("days"),
        )

    per_ticker = pe.groupBy("ticker").agg(
        array(*map(aggregate_period, periods)).alias("periods")
    )
    return per_ticker.select("ticker", inline("periods")).filter(col("days") > 0)


def downsample_to_extreme_closes(
    bars: DataFrame, boundaries: DataFrame, calendar: TradingCalendar
) -> DataFrame:
    """Downsample bars to the min and max close of each interval, dated on its first bar.

    A new interval starts with each month and on each date in the ``cut`` column of ``boundaries``.
    """
    intervals = asof_join(
        calendar.sessions.select("date", trunc("date", "month").alias("month")),
        boundaries.distinct().withColumn("month", trunc("cut", "month")),
        left_on="date",
        right_on="cut",
        by="month",
    )
    return (
        bars.join(broadcast(intervals), "date")
        .groupBy("ticker", "month", "cut")
        .agg(
            F.min("date").alias("date"),
            array(F.min("close"), F.max("close")).alias("closes"),
        )
        .select("ticker", "date", explode("closes").alias("close"))
    )


def compute_pe_range_for_dates(
    target_dates: DataFrame,
    bars: DataFrame,
    ttm: DataFrame,
    calendar: TradingCalendar,
    period: str,
    num_tasks: int = 1,
) -> DataFrame:
    """Compute the trailing P/E range for each ``ticker`` and ``date`` in ``target_dates``.

    Between earnings changes and period boundaries, only the min and max close affect the result,
    so only about a tenth of the bars need sorting. The bars are first partitioned by ticker across
    ``num_tasks`` tasks, since a task can downsample only the intervals it holds in full.
    """
    months = period_months(period)
    period_bounds = explode(array(add_months("date", -months), date_add("date", 1)))
    boundaries = target_dates.select(period_bounds.alias("cut")).union(
        ttm.select("period_end")
    )
    # Union the target dates as bars with a null close, so both share one shuffle by ticker.
    timeline = downsample_to_extreme_closes(
        spread(bars, num_tasks, "ticker"), boundaries, calendar
    ).unionByName(target_dates.select("ticker", "date"), allowMissingColumns=True)
    pe = asof_join_ttm_eps(timeline, ttm, num_tasks)
    ranges = compute_trailing_range(pe, "pe", months, col("close").isNull())
    return ranges.select(
        "ticker", "date", col("low").alias("pe_low"), col("high").alias("pe_high")
    )


def compute_rolling_pe_range(pe: DataFrame, period: str = "5y") -> DataFrame:
    """Compute each day's trailing P/E range and the position of its P/E within it, from 0 to 1."""
    ranges = compute_trailing_range(pe, "pe", period_months(period), wanted=lit(True))
    width = col("high") - col("low")
    position = when(width >= FLOAT_TOLERANCE, try_divide(col("pe") - col("low"), width))
    return ranges.withColumn("range_position", position).withColumnsRenamed(
        {"low": "pe_low", "high": "pe_high"}
    )


def estimate_market_pe_quartiles(pe: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the quartiles of all daily P/E values of each month from mergeable sketches."""
    quartiles = percentile_approx("pe", [0.25, 0.5, 0.75], round(1 / rank_error))
    return pe.groupBy(month_key(col("date")).alias("yyyymm")).agg(
        count("*").alias("value_count"),
        quartiles[0].alias("pe_perc_25"),
        quartiles[1].alias("pe_perc_50"),
        quartiles[2].alias("pe_perc_75"),
    )
