"""Tests for storing, restating and trading signals, including reruns and failure recovery."""

from datetime import date, timedelta

import pytest

from fairband.plans import nightly, restatement
from fairband.queries import RUN_DATE
from fairband.technical.signals import SIGNAL_MEASURES
from tests.support.compare import assert_tables_equal
from tests.support.documents import ParsedReport
from tests.support.failures import stops_at
from tests.support.landing import RUN_DATE_EVENING, NEXT_SESSION, collect_sorted_rows

MIDNIGHT = RUN_DATE_EVENING + timedelta(hours=2)
LATE = RUN_DATE_EVENING + timedelta(days=5)
COLUMN_HEADERS = (
    "ticker,Dollar Volume,daily return,RSI,MACD,macdhist,close,Bollinger,shorts".split(
        ","
    )
)


@pytest.fixture
def market(landing):
    old_order = {
        "order_ref": "old",
        "symbol": "UP",
        "side": "buy",
        "qty": 1,
        "limit_price": 9.0,
    }
    landing.closes("UP", [10, 11, 12, 13])
    landing.closes("DOWN", [13, 12, 11, 10])
    landing.land("watchlists", [(7, "DOWN")])
    landing.land("broker_accounts", [(1, 7, "1000", [None, old_order])])
    landing.land("broker_positions", [(1, "UP", "5", "0.3")])
    return landing


def test_restarted_chain_places_orders_from_stored_signals(market, warehouse):
    with stops_at(nightly, "place_watchlist_orders"):
        nightly.run_watchlist_chain(market.feeds, warehouse, RUN_DATE)
    market.closes("DOWN", [5])
    assert nightly.run_watchlist_chain(market.feeds, warehouse, RUN_DATE) == [
        "watchlist_orders"
    ]
    assert collect_sorted_rows(
        warehouse.open_orders.read(), "side", "symbol", "qty"
    ) == [("buy", "DOWN", 10)]


def test_late_bars_are_merged_as_inserts_updates_and_deletes(market, warehouse):
    market.closes("WITHDRAWN", [5], last=date(2020, 3, 2))
    market.closes("RESUMED", [5], last=date(2024, 6, 20))
    market.closes("WITHDRAWN", [0], last=date(2020, 3, 2), at=LATE)
    market.closes("RESUMED", [6], last=date(2024, 6, 26), at=LATE)
    market.closes("UP", [13, 14], last=NEXT_SESSION, at=LATE)
    market.closes("DOWN", [13], at=MIDNIGHT)

    feeds = market.feeds
    restatement.publish_rsi_signals(feeds, warehouse, RUN_DATE, MIDNIGHT)
    assert collect_sorted_rows(
        restatement.restate_rsi_signals(feeds, warehouse, RUN_DATE, MIDNIGHT)
    ) == [
        ("DOWN", NEXT_SESSION, "changed", 10, 13, 0, 50),
        ("RESUMED", NEXT_SESSION, "added", None, None, None, None),
        ("WITHDRAWN", date(2020, 3, 3), "removed", 5, None, None, None),
    ]
    recomputed_df = restatement.rsi_signals(
        feeds, feeds.read("daily_bars"), NEXT_SESSION
    )
    assert_tables_equal(warehouse.rsi_signals.read().drop("yyyymm"), recomputed_df)
    assert restatement.restate_rsi_signals(
        feeds, warehouse, RUN_DATE, MIDNIGHT
    ).isEmpty()


def assert_report_matches_rows(report, rows):
    parsed = ParsedReport(report.html)
    assert report.subject == "Holdings Daily Report"
    assert report.heading == parsed.heading == f"Daily Summary for {report.date}"
    assert (report.row_count, report.tickers) == (
        len(rows),
        ",".join(r["ticker"] for r in rows),
    )
    assert (parsed.tables, parsed.titles) == (1, COLUMN_HEADERS)
    for cells, row in zip(parsed.rows, rows, strict=True):
        measure_texts = [*cells[1:7], *cells[7].strip("()").split(", ")]
        measures = [None if text == "n/a" else float(text) for text in measure_texts]
        assert measures == [row[name] for name in SIGNAL_MEASURES]
        assert (cells[0], cells[8]) == (row["ticker"], str(row["shorts"]))
