"""Warehouse table definitions: schemas, keys and partitioning."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import cached_property

from pyspark.sql import SparkSession

from fairband.runtime import new_scratch_path
from fairband.sinks.files import HadoopPath
from fairband.sinks.table import Table
from fairband.sources.quotes import MEASURE_KEYS
from fairband.technical.signals import BAND_COLUMNS, SIGNAL_MEASURES
from fairband.trading.backtest import FILL_SCHEMA
from fairband.valuation.report import BAND_BOUND_COLUMNS, ONE_YEAR_BAND_BOUND_COLUMNS
from fairband.valuation.snapshot import SNAPSHOT_MEASURES

BY_DAY = ("date",)
BY_MONTH = ("yyyymm",)
BY_MONTH_AND_DAY = ("yyyymm", "date")
BY_BUCKET = ("bucket",)

TICKER_KEY = ("ticker",)
TICKER_DATE_KEY = ("ticker", "date")
INGEST_KEY = ("ingest_seq",)


def _double_columns_ddl(names: Iterable[str]) -> str:
    return ", ".join(f"{name} double" for name in names)


TICKER_DATE_SCHEMA = "ticker string, date date"
BAR_SCHEMA = f"{TICKER_DATE_SCHEMA}, close double, volume bigint"
REJECTED_BAR_SCHEMA = f"{BAR_SCHEMA}, ingest_seq bigint, reason string"
FORWARD_PE_SCHEMA = f"{TICKER_DATE_SCHEMA}, forward_pe double, from_page boolean, ingest_seq bigint, position int"
SIGNAL_SCHEMA = f"{TICKER_DATE_SCHEMA}, {_double_columns_ddl(SIGNAL_MEASURES)}, shorts boolean, rsi_rank bigint"


def _define_table(
    name: str, columns: str, key: tuple[str, ...], partition_by: tuple[str, ...] = ()
) -> cached_property[Table]:
    return cached_property(
        lambda warehouse: Table(warehouse.root / name, columns, key, partition_by)
    )


def _define_ticker_table(name: str, columns: str) -> cached_property[Table]:
    return _define_table(
        name, f"ticker string, {columns}, bucket int", TICKER_KEY, BY_BUCKET
    )


def _define_outbox_table(name: str, id_column: str) -> cached_property[Table]:
    columns = f"""{id_column} bigint, date date, subject string, heading string, row_count bigint,
        tickers string, html string"""
    return _define_table(f"outbox/{name}", columns, (id_column, "date"), BY_DAY)


class RunLedger:
    """Tracks the completed stages of each daily run, using one marker file per stage."""

    def __init__(self, folder: HadoopPath):
        self.folder = folder

    def is_done(self, run_date: date, stage: str) -> bool:
        """Return whether the stage has completed for ``run_date``."""
        return (self.folder / str(run_date) / stage).exists()

    def mark_done(self, run_date: date, stage: str) -> None:
        """Mark the stage as complete. Call this only after its output is written."""
        (self.folder / str(run_date)).mark(stage)


class Warehouse:
    """All job output under ``root``, which defaults to a new path in the shared scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.root = HadoopPath(spark, root or new_scratch_path(spark, "warehouse"))
        self.ledger = RunLedger(self.root / "runs")
        self.models = self.root / "models"
        self.stream_checkpoints = self.root / "stream_checkpoints"
        self.history_export = self.root / "forward_pe_json"

    # Price store and quarantine tables for rejected input.
    bars = _define_table(
        "bars", f"{BAR_SCHEMA}, versions bigint, yyyymm int", TICKER_DATE_KEY, BY_MONTH
    )
    listing_ends = _define_table("listing_ends", BAR_SCHEMA, TICKER_DATE_KEY)
    rejected_bars = _define_table("rejected_bars", REJECTED_BAR_SCHEMA, INGEST_KEY)
    rejected_quotes = _define_table(
        "rejected_quotes",
        f"ingest_seq bigint, {TICKER_DATE_SCHEMA}, problem string",
        INGEST_KEY,
    )
    skipped_pages = _define_table(
        "skipped_pages", "ingest_seq bigint, ticker string, reason string", INGEST_KEY
    )
    unreadable_broker_values = _define_table(
        "unreadable_broker_values",
        "account_id bigint, symbol string, field string, text string",
        ("account_id", "symbol", "field"),
    )

    # Valuation pipeline.
    parsed_pages = _define_table("parsed_pages", "ingest_seq bigint", INGEST_KEY)
    forward_pe_log = _define_table(
        "forward_pe_log", FORWARD_PE_SCHEMA, ("ingest_seq", "position", "from_page")
    )
    forward_pe_history = _define_table(
        "stock_forward_pe_history",
        f"{FORWARD_PE_SCHEMA}, yyyymm int",
        TICKER_DATE_KEY,
        BY_MONTH,
    )
    forward_pe_updates = _define_table(
        "stock_forward_pe_updates",
        f"{FORWARD_PE_SCHEMA}, generation int",
        TICKER_DATE_KEY,
        ("generation",),
    )
    snapshots = _define_table(
        "stock_financial_data",
        f"{TICKER_DATE_SCHEMA}, {_double_columns_ddl(SNAPSHOT_MEASURES)}, yyyymm int",
        TICKER_DATE_KEY,
        BY_MONTH_AND_DAY,
    )
    unquoted_tickers = _define_table(
        "unquoted_tickers", TICKER_DATE_SCHEMA, TICKER_DATE_KEY, BY_DAY
    )
    price_report = _define_table(
        "price_report",
        f"""{TICKER_DATE_SCHEMA}, current_price double, position string,
        {_double_columns_ddl([*BAND_BOUND_COLUMNS, *ONE_YEAR_BAND_BOUND_COLUMNS])},
        peg_ratio double, latest_date date, row_no bigint""",
        TICKER_DATE_KEY,
        BY_DAY,
    )
    price_report_outbox = _define_outbox_table("price_report", "fragment")
    watchlist_price_outbox = _define_outbox_table("watchlist_price_reports", "list_id")

    # Technical analysis pipeline.
    signals = _define_table(
        "signals",
        f"{SIGNAL_SCHEMA}, buy_candidate boolean, sell_candidate boolean",
        TICKER_DATE_KEY,
        BY_DAY,
    )
    watchlist_signals = _define_table(
        "watchlist_signals",
        f"list_id bigint, {SIGNAL_SCHEMA}",
        ("list_id", *TICKER_DATE_KEY),
        BY_DAY,
    )
    rsi_signals = _define_table(
        "rsi_signals",
        f"{TICKER_DATE_SCHEMA}, close double, rsi double, yyyymm int",
        TICKER_DATE_KEY,
        BY_MONTH,
    )
    signal_outbox = _define_outbox_table("signal_report", "fragment")
    watchlist_signal_outbox = _define_outbox_table(
        "watchlist_signal_reports", "list_id"
    )
    open_orders = _define_table(
        "open_orders",
        """account_id bigint, date date, seq int, symbol string, qty bigint, side string,
        type string, time_in_force string, limit_price double, extended_hours boolean,
        order_ref string""",
        ("account_id", "seq"),
    )
    order_actions = _define_table(
        "order_actions",
        """account_id bigint, action string, seq int, order_ref string, symbol string,
        side string, qty bigint, limit_price double, date date""",
        ("account_id", "action", "seq", "date"),
        BY_DAY,
    )

    # Backtest results and account risk metrics.
    backtest_fills = _define_table(
        "backtest/fills", FILL_SCHEMA, ("list_id", "date", "ticker")
    )
    backtest_months = _define_table(
        "backtest/months",
        "list_id bigint, yyyymm int, buys bigint, sells bigint, cash double, market_value double",
        ("list_id", "yyyymm"),
    )
    account_risk = _define_table(
        "account_risk",
        """account_id bigint, gross_value double, value_at_risk double, expected_shortfall double,
        coverage double, date date""",
        ("account_id", "date"),
        BY_DAY,
    )

    # Tables maintained by streaming jobs.
    live_bars = _define_table(
        "live/bars",
        f"{BAR_SCHEMA}, ingest_seq bigint, usable boolean",
        TICKER_DATE_KEY,
        BY_DAY,
    )
    live_rejected_bars = _define_table(
        "live/rejected_bars", REJECTED_BAR_SCHEMA, INGEST_KEY
    )
    live_indicators = _define_ticker_table(
        "live/indicators",
        f"date date, {_double_columns_ddl(['close', 'rsi', *BAND_COLUMNS])}",
    )
    live_positions = _define_ticker_table(
        "live/band_positions",
        f"price_date date, current_price double, {_double_columns_ddl(BAND_BOUND_COLUMNS)}, position string",
    )
    live_measures = _define_ticker_table(
        "live/latest_quotes", f"latest_date date, {_double_columns_ddl(MEASURE_KEYS)}"
    )
    live_currencies = _define_table(
        "live/quote_currencies",
        f"{TICKER_DATE_SCHEMA}, currency string, ingest_seq bigint",
        TICKER_DATE_KEY,
        BY_DAY,
    )
    live_estimates = _define_table(
        "live/estimates",
        f"""{TICKER_DATE_SCHEMA}, period_code string, eps_low double, eps_high double, eps_avg double,
        ingest_seq bigint""",
        (*TICKER_DATE_KEY, "period_code"),
        BY_DAY,
    )
    live_estimates_usd = _define_table(
        "live/estimates_usd",
        f"""{TICKER_DATE_SCHEMA}, period_code string, currency string,
        low_usd double, high_usd double, avg_usd double""",
        (*TICKER_DATE_KEY, "period_code"),
        BY_DAY,
    )
    live_fetches = _define_table(
        "live/fetches",
        "ingest_seq bigint, hour_start timestamp, failed boolean, blocked boolean, date date",
        INGEST_KEY,
        BY_DAY,
    )
    live_fetch_health = _define_table(
        "live/fetch_health",
        """hour_start timestamp, pages bigint, failed bigint, blocked bigint, alert boolean,
        date date""",
        ("hour_start",),
        BY_DAY,
    )
