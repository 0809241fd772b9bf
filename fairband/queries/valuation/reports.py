"""Queries for the forward price report and its supporting data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fairband.plans import price_report
from fairband.plans.snapshots import backfill_snapshots
from fairband.queries import RUN_DATE
from fairband.queries.valuation.snapshots import latest_snapshot
from fairband.sinks.warehouse import Warehouse
from fairband.sources.bars import scan_bars
from fairband.sources.feeds import Feeds
from fairband.sources.quotes import extract_quote_info
from fairband.sources.watchlists import get_tickers_by_watchlist
from fairband.valuation import report
from fairband.valuation.forward_pe import QUARTILES, build_history_from_log
from fairband.valuation.snapshot import with_forward_price_band


def forward_price_report(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report whether each stock trades below, within or above its estimated price band.

    Backfills snapshots through the run date, publishes the report from them, and returns it.
    """
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse(spark)
    backfill_snapshots(feeds, warehouse, through=run_date)
    price_report.publish_price_report(feeds, warehouse, run_date)
    return price_report.read_price_report(warehouse, run_date)


def price_position(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the price report rows directly from the feeds, without numbering or storing them."""
    snapshot_df = latest_snapshot(spark, data_dir, run_date)
    return price_report.build_priced_report(
        Feeds(spark, data_dir), snapshot_df, run_date
    )


def price_report_documents(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Write each watchlist's price report to the outbox as HTML and return the documents."""
    warehouse = Warehouse(spark)
    report_df = report.with_date_and_row_number(
        price_position(spark, data_dir, run_date), run_date
    )
    price_report.publish_watchlist_price_reports(
        Feeds(spark, data_dir), warehouse, run_date, report_df
    )
    return warehouse.watchlist_price_outbox.read_day(run_date).drop("date")


def complete_estimates(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the unrounded price report inputs: profitable tickers with no missing metrics."""
    return report.filter_complete_estimates(latest_snapshot(spark, data_dir, run_date))


def report_exclusions(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the exclusion reason for each watchlist ticker missing from the price report."""
    watchlist_tickers = get_tickers_by_watchlist(
        Feeds(spark, data_dir).read("watchlists")
    )
    return report.get_report_exclusions(
        latest_snapshot(spark, data_dir, run_date), watchlist_tickers
    )


def _load_quotes_with_price_band(feeds: Feeds) -> DataFrame:
    history = build_history_from_log(feeds.read("forward_pe_log"))
    return with_forward_price_band(
        extract_quote_info(feeds.read("quote_payloads")), history
    )


def forward_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each quote's price band from forward EPS and forward P/E quartiles as of its date."""
    quotes_with_band = _load_quotes_with_price_band(Feeds(spark, data_dir))
    return quotes_with_band.select(
        "ticker", "date", "forward_eps", *QUARTILES, *report.BAND_BOUND_COLUMNS
    )


def peg_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote's expected EPS growth and forward PEG, with the vendor's trailing PEG."""
    quotes = extract_quote_info(Feeds(spark, data_dir).read("quote_payloads"))
    return report.with_peg_ratio(quotes).select(
        "ticker", "date", "eps_growth", "peg_ratio", "trailing_peg_ratio"
    )


def price_band_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each close to the price band in effect on that date and flag band crossings."""
    feeds = Feeds(spark, data_dir)
    return report.build_price_band_history(
        scan_bars(feeds), _load_quotes_with_price_band(feeds)
    )
