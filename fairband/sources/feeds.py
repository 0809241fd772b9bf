"""Locations and schemas of the raw input tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fairband.sources.calendar import TradingCalendar

# ``ingest_seq`` is a table's ingestion order: a higher value marks a newer version of the same key,
# and rows with the same value are duplicates.
SCHEMAS = {
    "trading_sessions": "session_date date, closes_at timestamp",
    "daily_bars": """
        ingest_seq bigint, ticker string, bar_date date, close_price double, volume bigint,
        fetched_at timestamp""",
    "corporate_actions": """
        ingest_seq bigint, ticker string, effective_date date, kind string, ratio double,
        fetched_at timestamp""",
    "quarterly_statements": """
        ingest_seq bigint, ticker string, statement_kind string, period_end date,
        line_item string, amount double, fetched_at timestamp""",
    "quote_payloads": """
        ingest_seq bigint, ticker string, quote_date date, payload string, fetched_at timestamp""",
    "earnings_estimates": """
        ingest_seq bigint, ticker string, quote_date date, period_code string, eps_low double,
        eps_high double, eps_avg double, analysts int, fetched_at timestamp""",
    "fx_quotes": """
        ingest_seq bigint, pair_symbol string, rate_date date, close_rate double,
        fetched_at timestamp""",
    "forward_pe_pages": "ingest_seq bigint, url string, html string, fetched_at timestamp",
    "forward_pe_log": """
        ingest_seq bigint, ticker string, period_end date, forward_pe double,
        inserted_at timestamp""",
    "watchlists": "list_id bigint, custom_asset_list string",
    "broker_accounts": """
        account_id bigint, list_id bigint, cash string,
        open_orders array<struct<
            order_ref: string, symbol: string, side: string, qty: bigint, limit_price: double>>""",
    "broker_positions": "account_id bigint, symbol string, qty string, unrealized_plpc string",
}


@dataclass(frozen=True)
class PriceStore:
    """The clean ``bars``, plus each ticker's first and last bar in ``listing_ends``."""

    bars: DataFrame
    listing_ends: DataFrame


@dataclass(frozen=True)
class Feeds:
    """The input tables under ``root``, each a Parquet file or directory named ``<table>.parquet``.

    ``files_per_batch`` limits the number of files a stream reads per micro-batch. If a
    ``price_store`` written by the bar load is provided, batch jobs read bars from it, avoiding the
    deduplication shuffle and the scan for each ticker's first and last bar.
    """

    spark: SparkSession
    root: str
    files_per_batch: int = 10_000
    price_store: PriceStore | None = None

    def read(self, table: str) -> DataFrame:
        """Read a table in batch mode with its declared schema."""
        return self.spark.read.schema(SCHEMAS[table]).parquet(
            f"{self.root}/{table}.parquet"
        )

    def stream(self, table: str) -> DataFrame:
        """Read a table as a streaming file source."""
        reader = self.spark.readStream.schema(SCHEMAS[table])
        # A plain path must be a directory, whereas a glob pattern can also match a single file.
        pattern = f"{self.root}/{{{table}.parquet}}"
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            pattern
        )

    @cached_property
    def calendar(self) -> TradingCalendar:
        """The exchange's trading calendar."""
        return TradingCalendar(self.read("trading_sessions"))
