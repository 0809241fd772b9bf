"""Queries over the text feeds: quote payloads, watchlists and broker records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fairband.plans.loads import load_broker, load_quotes
from fairband.sinks.warehouse import Warehouse
from fairband.sources import broker, watchlists
from fairband.sources.feeds import Feeds
from fairband.sources.quotes import extract_quote_info


def scan_quote_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed metrics and currency per ticker and quote date; quarantine malformed payloads."""
    return load_quotes(Feeds(spark, data_dir), Warehouse(spark))


def watchlist_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct tickers of each watchlist in order of first occurrence."""
    return watchlists.get_tickers_by_watchlist(
        Feeds(spark, data_dir).read("watchlists")
    )


def restrict_to_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter quotes to tickers on at least one watchlist, as only those are included in valuation."""
    feeds = Feeds(spark, data_dir)
    quotes = extract_quote_info(feeds.read("quote_payloads"))
    return watchlists.restrict_to_watchlists(quotes, feeds.read("watchlists"))


def scan_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's cash and positions as numeric columns.

    Unparseable values are recorded and returned as null.
    """
    accounts, positions = load_broker(Feeds(spark, data_dir), Warehouse(spark))
    portfolio = broker.build_portfolio(accounts, positions)
    return portfolio.select("account_id", "symbol", "cash", "qty", "unrealized_plpc")
