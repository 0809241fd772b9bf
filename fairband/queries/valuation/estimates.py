"""Queries for FX rates and analyst estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fairband.sources.feeds import Feeds
from fairband.sources.quotes import extract_quote_info
from fairband.sources.watchlists import restrict_to_watchlists
from fairband.valuation import estimates, fx
from fairband.valuation.earnings import compute_quarterly_eps


def fx_rates_to_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the USD rate and its source for each reporting currency and quote date."""
    feeds = Feeds(spark, data_dir)
    currency_dates = (
        extract_quote_info(feeds.read("quote_payloads"))
        .select("currency", "date")
        .distinct()
    )
    return fx.with_fx_rate(currency_dates, fx.scan_fx_closes(feeds), feeds.calendar)


def fx_cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive USD cross rates via intermediate pairs for currencies with no direct USD quote."""
    feeds = Feeds(spark, data_dir)
    return fx.compute_cross_rates(fx.scan_fx_closes(feeds), feeds.calendar)


def _load_quotes_with_fx_rate(feeds: Feeds) -> DataFrame:
    quotes = extract_quote_info(feeds.read("quote_payloads")).select(
        "ticker", "date", "currency"
    )
    return fx.with_fx_rate(quotes, fx.scan_fx_closes(feeds), feeds.calendar).drop(
        "rate_source"
    )


def scan_earnings_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest low, high and average estimate per ticker, date and period, as reported."""
    return estimates.get_latest_estimates(
        Feeds(spark, data_dir).read("earnings_estimates")
    )


def pivot_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot daily estimates to columns in the reporting currency, including dates with no quote."""
    return estimates.pivot_estimates(Feeds(spark, data_dir).read("earnings_estimates"))


def normalize_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert estimates to USD in long format, with one row per period."""
    quotes_with_fx = _load_quotes_with_fx_rate(Feeds(spark, data_dir))
    return estimates.normalize_currency(
        scan_earnings_estimates(spark, data_dir), quotes_with_fx
    )


def analyst_estimates_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return USD estimates per quote date in wide format (four periods by three statistics)."""
    feeds = Feeds(spark, data_dir)
    pivoted_df = estimates.pivot_estimates(feeds.read("earnings_estimates"))
    return estimates.with_converted_estimates(
        _load_quotes_with_fx_rate(feeds), pivoted_df
    )


def unconverted_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return next-year estimates whose snapshot FX rate defaulted to 1, with their USD values."""
    feeds = Feeds(spark, data_dir)
    quotes = extract_quote_info(feeds.read("quote_payloads")).select(
        "ticker", "date", "currency"
    )
    watchlist_quotes = restrict_to_watchlists(quotes, feeds.read("watchlists"))
    resolved_rates = fx.resolve_defaulted_rates(
        watchlist_quotes, fx.scan_fx_closes(feeds), feeds.calendar
    )
    return estimates.with_next_year_estimate(
        scan_earnings_estimates(spark, data_dir), resolved_rates
    )


def estimate_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changes in the average analyst estimate between consecutive quote dates."""
    return estimates.compute_estimate_revisions(
        scan_earnings_estimates(spark, data_dir)
    )


def earnings_surprises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reported EPS to the last estimate to evaluate the estimates used in price bands."""
    eps = compute_quarterly_eps(Feeds(spark, data_dir).read("quarterly_statements"))
    return estimates.compute_earnings_surprises(
        eps, scan_earnings_estimates(spark, data_dir)
    )
