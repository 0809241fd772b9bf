"""Queries that propose limit orders for the next trading session."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fairband.plans import orders as jobs
from fairband.plans.nightly import run_watchlist_chain
from fairband.plans.signals import store_signals
from fairband.queries import RUN_DATE
from fairband.queries.technical.signals import watchlist_signals
from fairband.sinks.warehouse import Warehouse
from fairband.sources.broker import scan_accounts, scan_positions
from fairband.sources.feeds import Feeds
from fairband.trading import orders

CANDIDATE_COLUMNS = ("list_id", "ticker", "date", "rsi", "rsi_rank")


def daily_orders(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Generate up to five sell and five buy orders per account from stored market-wide signals."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse(spark)
    session = store_signals(feeds, warehouse, run_date)
    jobs.place_orders(feeds, warehouse, session)
    return warehouse.open_orders.read().select(*orders.ORDER_COLUMNS)


def watchlist_orders(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the pipeline from bars to orders, restricting each account to its watchlist."""
    warehouse = Warehouse(spark)
    run_watchlist_chain(Feeds(spark, data_dir), warehouse, run_date)
    return warehouse.open_orders.read().select(*orders.ORDER_COLUMNS)


def replace_open_orders(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Replace the broker's open orders with a new batch and return the cancel and place actions."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse(spark)
    jobs.import_open_orders(feeds, warehouse)
    session = store_signals(feeds, warehouse, run_date)
    jobs.replace_open_orders(feeds, warehouse, session)
    return warehouse.order_actions.read_day(session).drop("date")


def buy_candidates(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each watchlist's five most oversold tickers, before applying the RSI threshold."""
    signals_df = watchlist_signals(spark, data_dir, run_date)
    return orders.select_buy_candidates(signals_df, ["list_id"]).select(
        *CANDIDATE_COLUMNS
    )


def sell_candidates(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each watchlist's last five tickers by RSI rank, before RSI and position filters."""
    signals_df = watchlist_signals(spark, data_dir, run_date)
    return orders.select_sell_candidates(signals_df, ["list_id"]).select(
        *CANDIDATE_COLUMNS
    )


def held_candidates(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return positions flagged as overbought on the account's watchlist, regardless of P&L."""
    feeds = Feeds(spark, data_dir)
    signals_df = watchlist_signals(spark, data_dir, run_date)
    candidates_df = orders.build_account_candidates(
        signals_df, scan_accounts(feeds), orders.OrderRules()
    )
    return orders.filter_held_candidates(candidates_df, scan_positions(feeds)).select(
        "account_id", "symbol", "qty", "unrealized_plpc", "limit_price"
    )
