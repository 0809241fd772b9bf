"""Queries that ingest, compact and analyze the forward P/E history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fairband.plans import forward_pe as jobs
from fairband.sinks.warehouse import Warehouse
from fairband.sources.feeds import Feeds
from fairband.valuation import forward_pe


def ingest_forward_pe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert values from watchlist tickers' pages into the history table and return the table."""
    warehouse = Warehouse(spark)
    jobs.ingest_forward_pe(Feeds(spark, data_dir), warehouse)
    return warehouse.forward_pe_history.read().select(
        "ticker", "date", "forward_pe", "yyyymm"
    )


def ingest_forward_pe_one_ticker(
    spark: SparkSession, data_dir: str, ticker: str = "zzvq"
) -> DataFrame:
    """Refresh one ticker from its pages and return the full history, flagging refreshed rows."""
    warehouse = Warehouse(spark)
    jobs.ingest_forward_pe(Feeds(spark, data_dir), warehouse, ticker)
    history = warehouse.forward_pe_history.read()
    return history.select(
        "ticker", "date", "forward_pe", col("from_page").alias("refreshed")
    )


def append_forward_pe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append watchlist tickers' page values to a working copy of the log; return it uncompacted."""
    warehouse = Warehouse(spark)
    jobs.append_forward_pe(Feeds(spark, data_dir), warehouse)
    return warehouse.forward_pe_log.read()


def compact_forward_pe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the log to the latest finite value per ticker and quarter; store and return it."""
    warehouse = Warehouse(spark)
    jobs.compact_forward_pe(Feeds(spark, data_dir), warehouse)
    return warehouse.forward_pe_history.read().drop("from_page", "position")


def scan_forward_pe_history(
    spark: SparkSession, data_dir: str, ticker: str | None = "ZZVQ"
) -> DataFrame:
    """Store the compacted history and return the rows for ``ticker``, or all rows if it is None."""
    warehouse = Warehouse(spark)
    jobs.compact_forward_pe(Feeds(spark, data_dir), warehouse)
    return jobs.read_stored_history(warehouse, ticker)


def forward_pe_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact forward P/E quartiles over each ticker's full history."""
    log_df = Feeds(spark, data_dir).read("forward_pe_log")
    return forward_pe.compute_forward_pe_quartiles(
        forward_pe.build_history_from_log(log_df)
    )


def forward_pe_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each quarter's value, which compaction discards."""
    return forward_pe.build_version_history(
        Feeds(spark, data_dir).read("forward_pe_log")
    )
