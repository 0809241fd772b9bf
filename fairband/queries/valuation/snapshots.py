"""Queries for fundamentals snapshots and the tables that store them."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fairband.plans import snapshots
from fairband.queries import RUN_DATE
from fairband.sinks import catalog
from fairband.sinks.warehouse import Warehouse
from fairband.sources.feeds import Feeds
from fairband.sources.quotes import extract_quote_info
from fairband.valuation import report
from fairband.valuation.forward_pe import build_history_from_log
from fairband.valuation.snapshot import SNAPSHOT_COLUMNS, SNAPSHOT_COLUMN_RENAMES


def create_valuation_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a database, load quotes and history, rerun the setup, and return monthly counts."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse(spark)
    database = f"valuation_{uuid.uuid4().hex}"
    quotes = extract_quote_info(feeds.read("quote_payloads")).withColumnsRenamed(
        SNAPSHOT_COLUMN_RENAMES
    )
    history = build_history_from_log(feeds.read("forward_pe_log"))

    catalog.create_tables(warehouse, database)
    catalog.append_rows(quotes, database, catalog.SNAPSHOT_TABLE)
    catalog.append_rows(history, database, catalog.HISTORY_TABLE)
    catalog.create_tables(warehouse, database)
    return catalog.count_rows_by_month(spark, database)


def fundamentals_snapshot(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Store and return the 26-column snapshot of all watchlist tickers for the run date."""
    warehouse = Warehouse(spark)
    snapshots.store_snapshot(Feeds(spark, data_dir), warehouse, run_date)
    return warehouse.snapshots.read_partitions([run_date]).select(*SNAPSHOT_COLUMNS)


def snapshot_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill snapshots for all quote dates and return the table."""
    warehouse = Warehouse(spark)
    snapshots.backfill_snapshots(Feeds(spark, data_dir), warehouse)
    return warehouse.snapshots.read().select(*SNAPSHOT_COLUMNS)


def assemble_snapshot(
    spark: SparkSession, data_dir: str, through: date | None = None
) -> DataFrame:
    """Build a snapshot for each quote date directly from the feeds, without storing it."""
    feeds = Feeds(spark, data_dir)
    history = build_history_from_log(feeds.read("forward_pe_log"))
    return snapshots.build_snapshots(feeds, history, end=through)


def latest_snapshot(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each ticker's latest known value for every metric required by the price report."""
    return report.get_latest_snapshot(
        assemble_snapshot(spark, data_dir, through=run_date)
    )
