"""Load the price feed and run data quality checks on it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fairband.plans.loads import load_bars
from fairband.queries import RUN_DATE
from fairband.sinks.warehouse import Warehouse
from fairband.sources import bars
from fairband.sources.feeds import Feeds
from fairband.technical import quality
from fairband.technical.factor_table import get_warm_up_sessions
from fairband.technical.signals import get_report_factors


def load_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the clean price store, with one valid bar per ticker and session."""
    warehouse = Warehouse(spark)
    load_bars(Feeds(spark, data_dir), warehouse)
    return warehouse.bars.read()


def scan_bars(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the clean bars for the two-week technical report, including the warm-up period."""
    feeds = Feeds(spark, data_dir)
    report_start, _ = feeds.calendar.report_range(run_date)
    warm_up_start = feeds.calendar.sessions_before(
        report_start, get_warm_up_sessions(get_report_factors())
    )
    return bars.scan_bars(feeds, warm_up_start, run_date)


def scan_price_history(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the five years of clean closes used to compute the P/E range."""
    return bars.scan_price_history(Feeds(spark, data_dir), run_date)


def bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive sessions with no valid bar, which make a ticker's indicators null."""
    feeds = Feeds(spark, data_dir)
    return quality.find_bar_gaps(
        bars.deduplicate_bars(feeds.read("daily_bars")), feeds.calendar
    )


def unexplained_price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price moves of 25% or more with no matching corporate action, e.g. unreported splits."""
    feeds = Feeds(spark, data_dir)
    return quality.find_unexplained_jumps(
        bars.scan_bars(feeds), bars.scan_actions(feeds)
    )


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare raw row counts with approximate distinct ticker and bar counts.

    Used to monitor feed coverage and refetching.
    """
    return quality.estimate_feed_coverage(Feeds(spark, data_dir).read("daily_bars"))
