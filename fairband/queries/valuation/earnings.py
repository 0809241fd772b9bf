"""Queries for earnings per share (EPS) and the P/E ratios derived from it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fairband.plans.snapshots import scan_ttm_eps
from fairband.queries import RUN_DATE
from fairband.sources import bars
from fairband.sources.feeds import Feeds
from fairband.sources.quotes import extract_quote_info
from fairband.sources.statements import NET_INCOME, LineItem, extract_statement_item
from fairband.valuation import earnings, fx, share_basis


def scan_statement_item(
    spark: SparkSession, data_dir: str, item: LineItem = NET_INCOME
) -> DataFrame:
    """Return the latest value of a line item (net income by default) per ticker and quarter."""
    return extract_statement_item(
        Feeds(spark, data_dir).read("quarterly_statements"), item
    )


def align_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net income and shares issued for the quarters present in both statements."""
    return earnings.align_statements(
        Feeds(spark, data_dir).read("quarterly_statements")
    )


def quarterly_eps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly EPS. A null EPS invalidates any trailing sum that includes the quarter."""
    return earnings.compute_quarterly_eps(
        Feeds(spark, data_dir).read("quarterly_statements")
    )


def statement_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each ticker's quarters present in both statements and flag if they cover a year."""
    return earnings.compute_statement_coverage(
        Feeds(spark, data_dir).read("quarterly_statements")
    )


def ttm_eps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly EPS and its trailing twelve-month (TTM) sum."""
    return scan_ttm_eps(Feeds(spark, data_dir))


def asof_ttm_eps(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join daily closes to TTM EPS, keeping days with negative or missing earnings."""
    feeds = Feeds(spark, data_dir)
    return earnings.asof_join_ttm_eps(
        bars.scan_bars(feeds), scan_ttm_eps(feeds), bars.estimate_bar_tasks(feeds)
    )


def daily_pe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily P/E as close divided by the latest TTM EPS, where that EPS is positive."""
    feeds = Feeds(spark, data_dir)
    return earnings.compute_daily_pe(
        bars.scan_bars(feeds), scan_ttm_eps(feeds), bars.estimate_bar_tasks(feeds)
    )


def point_in_time_pe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily P/E for backtests, using only the statements received by each date."""
    feeds = Feeds(spark, data_dir)
    statements = feeds.read("quarterly_statements")
    return earnings.compute_point_in_time_pe(
        bars.scan_bars(feeds), statements, bars.estimate_bar_tasks(feeds)
    )


def pe_range(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute each ticker's minimum and maximum daily P/E over the last one, two and five years."""
    feeds = Feeds(spark, data_dir)
    closes = bars.scan_price_history(feeds, run_date, "5y")
    pe = earnings.compute_daily_pe(
        closes, scan_ttm_eps(feeds), bars.estimate_bar_tasks(feeds)
    )
    return earnings.compute_pe_range(pe, run_date, ["1y", "2y", "5y"])


def split_adjusted_pe_range(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute the five-year P/E range, split-adjusted to avoid false lows and highs."""
    feeds = Feeds(spark, data_dir)
    closes = bars.scan_price_history(feeds, run_date, "5y")
    eps = quarterly_eps(spark, data_dir)
    pe = share_basis.compute_split_adjusted_pe(
        closes, eps, bars.scan_actions(feeds), run_date
    )
    return earnings.compute_pe_range(pe, run_date, ["5y"]).drop("period")


def trailing_eps_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each quote's trailing EPS with the statements, as reported or converted to USD."""
    feeds = Feeds(spark, data_dir)
    quotes = extract_quote_info(feeds.read("quote_payloads"))
    eps = quarterly_eps(spark, data_dir)
    quotes_with_fx = fx.with_fx_rate(quotes, fx.scan_fx_closes(feeds), feeds.calendar)
    return share_basis.reconcile_trailing_eps(
        quotes_with_fx, eps, bars.scan_actions(feeds)
    )


def rolling_pe_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling five-year P/E range and each day's position within it."""
    return earnings.compute_rolling_pe_range(daily_pe(spark, data_dir))


def approx_market_pe_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate market-wide P/E quartiles per month to benchmark individual tickers."""
    return earnings.estimate_market_pe_quartiles(daily_pe(spark, data_dir))
