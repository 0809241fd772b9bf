"""Test snapshots, the price report and the nightly pipeline, including reruns and recovery."""

from datetime import date

import pytest

from fairband.plans import nightly, price_report, snapshots
from fairband.queries import RUN_DATE
from fairband.queries.valuation.reports import price_report_documents
from fairband.sinks.warehouse import RunLedger, Warehouse
from fairband.valuation.forward_pe import build_history_from_log
from tests.support.compare import assert_tables_equal
from tests.support.documents import ParsedReport, assemble_documents
from tests.support.failures import stops_at
from tests.support.landing import (
    make_forward_pe_page,
    collect_sorted_rows,
    get_trailing_sessions,
)

PREVIOUS_SESSION = date(2024, 6, 20)
QUARTER_ENDS = [
    date(2023, 6, 30),
    date(2023, 9, 30),
    date(2023, 12, 31),
    date(2024, 3, 31),
]


@pytest.fixture
def market(landing):
    """Seed a stock with a constant logged forward P/E of 10 and scraped values 10, 20, 30, 50."""
    landing.land("watchlists", [(1, "A&B, UNQUOTED")])
    landing.land("forward_pe_log", [("A&B", day, 10.0) for day in QUARTER_ENDS])
    landing.page(
        "A&B",
        make_forward_pe_page(
            [f"{day:%Y-%m}" for day in QUARTER_ENDS], [10, 20, 30, 50]
        ),
    )
    landing.earnings("A&B", dict.fromkeys(QUARTER_ENDS, 1))
    landing.closes("A&B", [40], last=date(2024, 4, 2))
    landing.closes("A&B", [100, 69.996])
    landing.quote("A&B", PREVIOUS_SESSION, trailingEps=3.2, forwardEps=9, forwardPE=20)
    landing.quote("A&B", forwardEps=4, financialCurrency="EUR")
    landing.quote("UNWATCHED", forwardEps=1)
    landing.land("earnings_estimates", [("A&B", RUN_DATE, "+1y", 1.0, 5.0, 3.0, 9)])
    landing.land("fx_quotes", [("EURUSD=X", PREVIOUS_SESSION, 2.0)])
    return landing


def test_pipeline_resumes_after_failure_and_matches_uninterrupted_run(
    spark, market, warehouse
):
    feeds = market.feeds
    baseline_warehouse = Warehouse(spark)
    for target in (warehouse, baseline_warehouse):
        snapshots.backfill_snapshots(feeds, target, through=PREVIOUS_SESSION)
    assert len(nightly.run_valuation_chain(feeds, baseline_warehouse, RUN_DATE)) == 3

    with stops_at(
        RunLedger, "mark_done", when=lambda _ledger, _day, stage: stage == "snapshot"
    ):
        nightly.run_valuation_chain(feeds, warehouse, RUN_DATE)
    assert nightly.run_valuation_chain(feeds, warehouse, RUN_DATE) == [
        "snapshot",
        "price_report",
    ]
    assert nightly.run_valuation_chain(feeds, warehouse, RUN_DATE) == []

    for table in (
        "forward_pe_log",
        "forward_pe_history",
        "snapshots",
        "price_report_outbox",
    ):
        assert_tables_equal(
            getattr(warehouse, table).read(), getattr(baseline_warehouse, table).read()
        )
    medians = collect_sorted_rows(
        warehouse.snapshots.read(), "date", "forward_pe_perc_50"
    )
    assert medians == [(PREVIOUS_SESSION, 10), (RUN_DATE, 25)]
    assert collect_sorted_rows(price_report.read_price_report(warehouse, RUN_DATE)) == [
        ("A&B", 70, "Below", 70, 140, 105, 150, 0.8, RUN_DATE, 1)
    ]
    (document,) = assemble_documents(warehouse.price_report_outbox.read())
    assert ParsedReport(document.html).rows == [
        [
            "A&B",
            "70.00",
            "Below",
            "70.00",
            "140.00",
            "105.00",
            "150.00",
            "0.80",
            "2024-06-21",
        ]
    ]


def test_rerun_overwrites_run_date_and_records_unquoted_tickers(market, warehouse):
    for period, lowest_pe in {"5y": 10, "1mo": 17.499}.items():
        snapshots.store_snapshot(market.feeds, warehouse, RUN_DATE, pe_period=period)
        stored_rows = collect_sorted_rows(
            warehouse.snapshots.read(), "pe_range_low_5y", "pe_range_high_5y"
        )
        assert stored_rows == [(lowest_pe, 25)]
        assert collect_sorted_rows(warehouse.unquoted_tickers.read()) == [
            ("UNQUOTED", RUN_DATE)
        ]


def test_backfill_adds_missing_dates_and_preserves_existing_snapshots(
    market, warehouse
):
    snapshots.backfill_snapshots(market.feeds, warehouse, through=PREVIOUS_SESSION)
    market.quote("A&B", PREVIOUS_SESSION, forwardEps=77)
    snapshots.backfill_snapshots(market.feeds, warehouse)
    stored_rows = collect_sorted_rows(warehouse.snapshots.read(), "date", "forward_eps")
    assert stored_rows == [(PREVIOUS_SESSION, 9), (RUN_DATE, 4)]

    snapshots.backfill_snapshots(market.feeds, warehouse, redo_from=PREVIOUS_SESSION)
    assert collect_sorted_rows(warehouse.snapshots.read(), "forward_eps") == [
        (4,),
        (77,),
    ]


def test_pe_range_is_exact_for_mid_month_eps_changes_and_window_boundaries(landing):
    landing.land("watchlists", [(1, "A")])
    landing.earnings("A", dict.fromkeys(QUARTER_ENDS, 0.25) | {date(2024, 6, 12): 1.25})
    landing.closes("A", range(101, 161), last=date(2024, 6, 28))
    for day in (date(2024, 6, 6), RUN_DATE):
        landing.quote("A", day)
    close_by_date = dict(
        zip(get_trailing_sessions(date(2024, 6, 28), 60), range(101, 161))
    )

    history_df = build_history_from_log(landing.feeds.read("forward_pe_log"))
    snapshots_df = snapshots.build_snapshots(landing.feeds, history_df, pe_period="1mo")
    assert collect_sorted_rows(
        snapshots_df, "date", "pe_range_low_5y", "pe_range_high_5y"
    ) == [
        (
            date(2024, 6, 6),
            close_by_date[date(2024, 5, 6)],
            close_by_date[date(2024, 6, 6)],
        ),
        (
            RUN_DATE,
            close_by_date[date(2024, 6, 12)] / 2,
            close_by_date[date(2024, 6, 11)],
        ),
    ]


def test_empty_report_produces_no_document(market, warehouse):
    price_report.publish_price_report(market.feeds, warehouse, RUN_DATE)
    price_report.publish_watchlist_price_reports(market.feeds, warehouse, RUN_DATE)
    assert warehouse.price_report.read().isEmpty()
    assert warehouse.price_report_outbox.read().isEmpty()
    assert warehouse.watchlist_price_outbox.read().isEmpty()
