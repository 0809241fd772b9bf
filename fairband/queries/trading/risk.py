"""Queries for order flow, exposure, value at risk, value and RSI screening, and backtests."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fairband.functions.numbers import round_float_columns
from fairband.plans import simulations
from fairband.plans.signals import session_factors
from fairband.queries import RUN_DATE
from fairband.queries.valuation.reports import price_position
from fairband.queries.valuation.snapshots import latest_snapshot
from fairband.runtime import materialize
from fairband.sinks.warehouse import Warehouse
from fairband.sources.bars import scan_current_prices
from fairband.sources.broker import scan_held_tickers, scan_accounts, scan_positions
from fairband.sources.feeds import Feeds
from fairband.technical.factor_table import factors_on_session
from fairband.technical.factors import rsi
from fairband.technical.signals import watchlist_signals
from fairband.trading import risk
from fairband.trading.orders import watchlist_orders
from fairband.valuation.report import price_report


def order_flow_by_symbol(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare each symbol's total watchlist orders to its average volume to find crowded trades."""
    feeds = Feeds(spark, data_dir)
    factors_df = materialize(
        session_factors(feeds, feeds.calendar.session_after(run_date))
    )
    signals = watchlist_signals(factors_df, feeds.read("watchlists"))
    orders = watchlist_orders(signals, scan_accounts(feeds), scan_positions(feeds))
    return risk.aggregate_order_flow(orders, factors_df)


def portfolio_band_exposure(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Break down each account's market value by price band position (below, within or above)."""
    feeds = Feeds(spark, data_dir)
    prices = materialize(scan_current_prices(feeds, run_date, scan_held_tickers(feeds)))
    report = price_report(latest_snapshot(spark, data_dir, run_date), prices)
    return risk.compute_band_exposure(
        scan_accounts(feeds), scan_positions(feeds), prices, report
    )


def value_and_rsi_screen(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Screen for stocks that are undervalued and oversold, or overvalued and overbought."""
    feeds = Feeds(spark, data_dir)
    session = feeds.calendar.session_after(run_date)
    rounded_rsi = round_float_columns(
        factors_on_session(feeds, {"rsi": rsi()}, session)
    )
    return risk.screen_by_value_and_rsi(
        price_position(spark, data_dir, run_date), rounded_rsi
    )


def portfolio_value_at_risk(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Store and return each account's one-day 95% historical VaR over the last 250 sessions."""
    warehouse = Warehouse(spark)
    simulations.store_value_at_risk(Feeds(spark, data_dir), warehouse, run_date)
    return warehouse.account_risk.read_day(run_date).drop("date")


def watchlist_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each watchlist over all history from 100,000 in cash and return monthly results."""
    warehouse = Warehouse(spark)
    simulations.backtest_watchlists(Feeds(spark, data_dir), warehouse)
    return warehouse.backtest_months.read()
