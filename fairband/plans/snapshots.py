"""Build and store fundamentals snapshots."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fairband.functions.dates import period_start, in_date_range
from fairband.operators.key_filter import KeyFilter
from fairband.plans.forward_pe import get_current_history
from fairband.runtime import materialize
from fairband.sinks.warehouse import Warehouse
from fairband.sources.bars import estimate_bar_tasks, scan_bars
from fairband.sources.feeds import Feeds
from fairband.sources.quotes import extract_quote_info
from fairband.sources.watchlists import get_watched_tickers
from fairband.valuation import earnings, fx
from fairband.valuation.estimates import pivot_estimates
from fairband.valuation.snapshot import assemble_snapshot

PE_PERIOD = "5y"


def scan_ttm_eps(feeds: Feeds) -> DataFrame:
    """Return trailing-twelve-month earnings per share for every ticker and quarter."""
    return earnings.ttm_eps(
        earnings.compute_quarterly_eps(feeds.read("quarterly_statements"))
    )


def build_snapshots(
    feeds: Feeds,
    history: DataFrame,
    start: date | None = None,
    end: date | None = None,
    skip: Collection[date] = (),
    pe_period: str = PE_PERIOD,
) -> DataFrame:
    """Build snapshots of the watched tickers for quote dates from ``start`` through ``end``.

    All dates are built in a single pass, each using only data dated on or before it. Tickers that
    get no snapshot are filtered out at scan time.
    """
    date_filter = in_date_range(col("quote_date"), start, end) & ~col(
        "quote_date"
    ).isin(*skip)
    quotes = extract_quote_info(feeds.read("quote_payloads").filter(date_filter))
    quotes = materialize(
        quotes.join(get_watched_tickers(feeds.read("watchlists")), "ticker", "semi")
    )
    ticker_filter = KeyFilter(quotes.select("ticker").distinct())
    bars_start = start and period_start(start, pe_period)
    bars = scan_bars(feeds, bars_start, end, ticker_filter)
    num_tasks = estimate_bar_tasks(feeds, bars_start, end)
    quarterly_eps = earnings.compute_quarterly_eps(
        ticker_filter.roughly(feeds.read("quarterly_statements"))
    )
    ttm_eps = earnings.ttm_eps(quarterly_eps)
    return assemble_snapshot(
        fx.with_fx_rate(quotes, fx.scan_fx_closes(feeds, start, end), feeds.calendar),
        ticker_filter.roughly(history),
        pivot_estimates(
            ticker_filter.roughly(feeds.read("earnings_estimates").filter(date_filter))
        ),
        earnings.compute_pe_range_for_dates(
            quotes, bars, ttm_eps, feeds.calendar, pe_period, num_tasks
        ),
    )


def store_snapshot(
    feeds: Feeds, warehouse: Warehouse, run_date: date, pe_period: str = PE_PERIOD
) -> None:
    """Overwrite the run date's snapshot partition and record watched tickers with no quote.

    The whole partition is replaced, so tickers no longer on any watchlist are removed from it. If
    there are no quotes at all, the existing partition is left unchanged.
    """
    history = get_current_history(feeds, warehouse)
    snapshot = materialize(
        build_snapshots(feeds, history, run_date, run_date, pe_period=pe_period)
    )
    unquoted_tickers = get_watched_tickers(feeds.read("watchlists")).join(
        snapshot, "ticker", "anti"
    )
    warehouse.unquoted_tickers.overwrite_partition(run_date, unquoted_tickers)
    warehouse.snapshots.create()
    warehouse.snapshots.replace_partitions(snapshot)


def backfill_snapshots(
    feeds: Feeds,
    warehouse: Warehouse,
    through: date | None = None,
    redo_from: date | None = None,
    pe_period: str = PE_PERIOD,
) -> None:
    """Backfill snapshots for every quote date missing from the table.

    Existing partitions are skipped unless they are dated on or after ``redo_from``.
    """
    table = warehouse.snapshots
    history = get_current_history(feeds, warehouse)
    existing_dates = table.stored_days(before=redo_from)
    table.create()
    table.replace_partitions(
        build_snapshots(
            feeds, history, end=through, skip=existing_dates, pe_period=pe_period
        )
    )
