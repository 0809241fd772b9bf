"""Publish the forward price report."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from fairband.operators.documents import render_document_fragments, render_documents
from fairband.runtime import materialize
from fairband.sinks.warehouse import Warehouse
from fairband.sources.bars import scan_current_prices
from fairband.sources.feeds import Feeds
from fairband.sources.watchlists import expand_by_watchlist
from fairband.valuation import report


def build_priced_report(
    feeds: Feeds, latest_snapshot: DataFrame, run_date: date
) -> DataFrame:
    """Build the report rows, looking up prices only for the tickers included in the report."""
    complete_estimates = materialize(report.filter_complete_estimates(latest_snapshot))
    return report.price_report(
        complete_estimates, scan_current_prices(feeds, run_date, complete_estimates)
    )


def publish_price_report(feeds: Feeds, warehouse: Warehouse, run_date: date) -> None:
    """Write the report and its HTML document, using the snapshots stored through the run date.

    An empty report produces no document.
    """
    snapshots = warehouse.snapshots.read().filter(col("date") <= lit(run_date))
    report_df = build_priced_report(
        feeds, report.get_latest_snapshot(snapshots), run_date
    )
    warehouse.price_report.overwrite_partition(
        run_date, report.with_date_and_row_number(report_df, run_date)
    )

    stored_report = warehouse.price_report.read_day(run_date)
    documents = render_document_fragments(stored_report, report.build_document_layout())
    warehouse.price_report_outbox.overwrite_partition(run_date, documents)


def read_price_report(warehouse: Warehouse, run_date: date) -> DataFrame:
    """Return the report published for the run date."""
    return warehouse.price_report.read_day(run_date).drop("date")


def publish_watchlist_price_reports(
    feeds: Feeds, warehouse: Warehouse, run_date: date, rows: DataFrame | None = None
) -> None:
    """Overwrite the run date's outbox partition with one document per watchlist.

    Watchlists with no ticker in the report are skipped. ``rows`` is the report with its date and
    row number columns, and defaults to the report stored for the run date.
    """
    rows = warehouse.price_report.read_day(run_date) if rows is None else rows
    watchlist_rows = expand_by_watchlist(rows, feeds.read("watchlists"))
    documents = render_documents(
        watchlist_rows, ["list_id", "date"], report.build_document_layout()
    )
    warehouse.watchlist_price_outbox.overwrite_partition(run_date, documents)
