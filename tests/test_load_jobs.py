"""Tests for load quarantining and forward P/E history maintenance. Invalid values are synthetic."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import udf

from fairband.plans import forward_pe, loads
from fairband.queries import RUN_DATE
from fairband.queries.feeds.bars import approx_feed_coverage
from fairband.sinks.table import Table
from fairband.sources import pages
from tests.support.failures import stops_at
from tests.support.landing import INF, NAN, make_forward_pe_page, collect_sorted_rows

NOVEMBER = date(2023, 11, 30)
FEBRUARY = date(2024, 2, 29)


def test_invalid_latest_bars_are_quarantined_with_reason(landing, warehouse):
    closes = {"FIXED": NAN, "NULL": None, "INF": INF, "ZERO": 0.0}
    landing.land(
        "daily_bars", [(ticker, RUN_DATE, close, 1) for ticker, close in closes.items()]
    )
    landing.land(
        "daily_bars", [("FIXED", RUN_DATE, 5.0, -1), ("SAT", date(2024, 6, 22), 5.0, 1)]
    )
    for _ in range(2):
        loads.load_bars(landing.feeds, warehouse)
        assert collect_sorted_rows(warehouse.bars.read()) == [
            ("FIXED", RUN_DATE, 5, None, 2, 202406)
        ]
        assert collect_sorted_rows(
            warehouse.rejected_bars.read(), "ticker", "reason"
        ) == [
            ("INF", "close_not_finite"),
            ("NULL", "missing_close"),
            ("SAT", "not_a_session"),
            ("ZERO", "close_not_positive"),
        ]


def test_malformed_payloads_are_quarantined_without_duplicates(landing, warehouse):
    payloads = [("A", RUN_DATE, text) for text in (None, "[]", "{}")]
    for _ in range(2):
        landing.land("quote_payloads", payloads, seq=1)
    assert loads.load_quotes(landing.feeds, warehouse).count() == 1
    rejected = collect_sorted_rows(
        warehouse.rejected_quotes.read(), "ingest_seq", "problem"
    )
    assert rejected == [(1, "missing_payload"), (2, "not_a_json_object")]


def test_unparseable_broker_values_are_recorded(landing, warehouse):
    landing.land(
        "broker_accounts", [(1, None, "1,200.00", None), (2, None, None, None)]
    )
    landing.land(
        "broker_positions", [(1, "A", "2.5", " 1e-2 "), (2, "A", "3", "NaN")] * 2
    )
    loads.load_broker(landing.feeds, warehouse)
    assert collect_sorted_rows(warehouse.unreadable_broker_values.read()) == [
        (1, None, "cash", "1,200.00"),
        (1, "A", "qty", "2.5"),
        (2, "A", "unrealized_plpc", "NaN"),
    ]


@pytest.fixture
def crawl(landing):
    landing.land("watchlists", [(1, "A, B"), (2, "A")])
    landing.land(
        "forward_pe_log", [("A", NOVEMBER, 1.0), ("C", NOVEMBER, 2.0)], seq=900
    )
    landing.page(
        "A",
        make_forward_pe_page(["2023-11", "TTM", "2024-02", "2024-2"], [3, 4, 5, 6]),
        seq=1,
    )
    landing.page("B", None, seq=2)
    landing.page("C", make_forward_pe_page(["2023-11"], [7]), seq=3)
    return landing


def read_history(warehouse):
    return collect_sorted_rows(
        warehouse.forward_pe_history.read(), "ticker", "date", "forward_pe"
    )


EXPECTED_HISTORY = [("A", NOVEMBER, 3), ("A", FEBRUARY, 6), ("C", NOVEMBER, 2)]


def test_rerun_completes_load_that_failed_after_append(crawl, warehouse):
    with stops_at(Table, "replace_partitions"):
        forward_pe.ingest_forward_pe(crawl.feeds, warehouse)
    forward_pe.ingest_forward_pe(crawl.feeds, warehouse)
    assert read_history(warehouse) == EXPECTED_HISTORY
    assert warehouse.forward_pe_log.read().count() == 5
    assert collect_sorted_rows(warehouse.skipped_pages.read()) == [
        (2, "B", "failed"),
        (3, "C", "not_watched"),
    ]


def test_single_ticker_load_and_compaction_preserve_existing_history(crawl, warehouse):
    forward_pe.ingest_forward_pe(crawl.feeds, warehouse)
    crawl.page("A", make_forward_pe_page(["2023-11"], [99]), seq=4)
    forward_pe.ingest_forward_pe(crawl.feeds, warehouse, ticker="c")
    assert read_history(warehouse) == [*EXPECTED_HISTORY[:2], ("C", NOVEMBER, 7)]
    assert collect_sorted_rows(warehouse.skipped_pages.read()) == [(2, "B", "failed")]
    forward_pe.compact_forward_pe(crawl.feeds, warehouse)
    assert read_history(warehouse) == [*EXPECTED_HISTORY[:2], ("C", NOVEMBER, 7)]


@pytest.mark.parametrize("limits", [None, "tight_limits"])
def test_only_new_pages_for_watchlist_tickers_are_parsed(
    spark, crawl, warehouse, monkeypatch, request, limits
):
    if limits:
        request.getfixturevalue(limits)
    parse_count = spark.sparkContext.accumulator(0)
    original_table_cells = pages.table_cells

    @udf("string")
    def count_page(html):
        parse_count.add(1)
        return html

    def ingest_and_count_pages() -> int:
        count_before = parse_count.value
        forward_pe.ingest_forward_pe(crawl.feeds, warehouse)
        return parse_count.value - count_before

    monkeypatch.setattr(
        pages,
        "table_cells",
        lambda html, head: original_table_cells(count_page(html), head),
    )
    assert [ingest_and_count_pages(), ingest_and_count_pages()] == [2, 0]
    assert read_history(warehouse) == EXPECTED_HISTORY

    crawl.land("watchlists", [(3, "C")])
    assert ingest_and_count_pages() == 1
    assert read_history(warehouse) == [*EXPECTED_HISTORY[:2], ("C", NOVEMBER, 7)]
    assert collect_sorted_rows(warehouse.skipped_pages.read()) == [(2, "B", "failed")]


def test_landed_log_is_copied_incrementally(crawl, warehouse):
    forward_pe.append_forward_pe(crawl.feeds, warehouse)
    crawl.land("forward_pe_log", [("D", NOVEMBER, 8.0)], seq=950)
    assert collect_sorted_rows(
        forward_pe.get_uncopied_entries(crawl.feeds, warehouse), "ticker"
    ) == [("D",)]
    crawl.land("forward_pe_log", [("E", NOVEMBER, 9.0)], seq=10)
    forward_pe.ingest_forward_pe(crawl.feeds, warehouse)
    assert read_history(warehouse) == [
        *EXPECTED_HISTORY,
        ("D", NOVEMBER, 8),
        ("E", NOVEMBER, 9),
    ]
    assert warehouse.forward_pe_log.read().count() == 7


def test_history_lookup_treats_ticker_as_literal(crawl, warehouse):
    forward_pe.compact_forward_pe(crawl.feeds, warehouse)
    assert collect_sorted_rows(forward_pe.read_stored_history(warehouse, "C")) == [
        ("C", NOVEMBER, 2)
    ]
    assert forward_pe.read_stored_history(warehouse).count() == 2
    for unmatched_ticker in ("c", "C ", "%", "", "C' OR '1' = '1"):
        assert forward_pe.read_stored_history(warehouse, unmatched_ticker).isEmpty()


def test_export_uses_latest_page_with_values(crawl, warehouse):
    crawl.page(
        "A", make_forward_pe_page(["2020-01"], [1], title="Attention Required!"), seq=4
    )
    crawl.page("C", make_forward_pe_page(['"é"'], ["1e2"]), seq=5)
    exported_df = forward_pe.export_history_json(crawl.feeds, warehouse)
    assert collect_sorted_rows(exported_df.drop("history")) == [
        ("A", 1, 4),
        ("C", 5, 1),
    ]

    files = Path(warehouse.history_export.path).glob("*.json")
    records = [
        json.loads(line)
        for file in files
        for line in file.read_text("utf-8").splitlines()
    ]
    labels = ["2023-11", "TTM", "2024-02", "2024-2"]
    assert {record["ticker"]: json.loads(record["history"]) for record in records} == {
        "A": [
            {"date": label, "forward_pe": pe} for label, pe in zip(labels, [3, 4, 5, 6])
        ],
        "C": [{"date": '"é"', "forward_pe": 100}],
    }
