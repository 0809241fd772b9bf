"""Streaming queries. Each processes the available files, stops, restarts once and reads its sink."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from fairband.plans.forward_pe import read_history_entries
from fairband.queries import RUN_DATE
from fairband.queries.valuation.snapshots import assemble_snapshot
from fairband.sinks.warehouse import Warehouse
from fairband.sources.feeds import Feeds
from fairband.streaming import bars, pages, quotes
from fairband.streaming.runner import catch_up


def stream_forward_pe_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all pages and return the forward P/E history with each value's source page, if any."""
    warehouse = Warehouse(spark)
    catch_up(pages.forward_pe_ingest(Feeds(spark, data_dir), warehouse))
    page_seq = when(col("from_page"), col("ingest_seq")).alias("page_seq")
    return read_history_entries(warehouse).select(
        "ticker", "date", "forward_pe", page_seq
    )


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly crawl metrics, with an alert when the fetch failure rate exceeds 25%."""
    warehouse = Warehouse(spark)
    catch_up(pages.fetch_health(Feeds(spark, data_dir), warehouse))
    return warehouse.live_fetch_health.read().drop("date")


def stream_bar_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all provisional, final, late and corrected bars and return the clean price store."""
    warehouse = Warehouse(spark)
    catch_up(bars.bar_upserts(Feeds(spark, data_dir), warehouse))
    return bars.read_stored_bars(warehouse)


def stream_rsi_and_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's close, RSI and Bollinger bands for the session after its last bar."""
    warehouse = Warehouse(spark)
    catch_up(bars.rsi_and_bands(Feeds(spark, data_dir), warehouse))
    return warehouse.live_indicators.read().drop("bucket")


def stream_price_band_position(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare each ticker's latest price with its estimated price band as of the run date."""
    warehouse = Warehouse(spark)
    snapshots = assemble_snapshot(spark, data_dir, through=run_date)
    catch_up(bars.band_positions(Feeds(spark, data_dir), warehouse, snapshots))
    return warehouse.live_positions.read().drop("bucket")


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest known EPS, P/E and PEG values."""
    warehouse = Warehouse(spark)
    catch_up(quotes.latest_quotes(Feeds(spark, data_dir), warehouse))
    return warehouse.live_measures.read().drop("bucket")


def stream_estimates_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the estimates that have a matching same-day quote, converted to USD."""
    warehouse = Warehouse(spark)
    catch_up(quotes.estimates_in_dollars(Feeds(spark, data_dir), warehouse))
    return warehouse.live_estimates_usd.read()
