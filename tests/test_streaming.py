"""Tests that streaming jobs converge to the batch result despite out-of-order data and failures."""

import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fairband.plans.forward_pe import compact_forward_pe, read_stored_history
from fairband.sinks.table import Table
from fairband.sources.feeds import SCHEMAS, Feeds
from fairband.streaming import bars, pages
from fairband.streaming.runner import run_available_now
from tests.support.failures import stops_at
from tests.support.landing import (
    NAN,
    NEXT_SESSION,
    LandingZone,
    make_forward_pe_page,
    collect_sorted_rows,
)

NUM_DELIVERIES = 3


@pytest.fixture
def replay(spark, awkward_dir, tmp_path, warehouse):
    """Land the streamed feeds in random order over several deliveries, running a job after each.

    A failure is injected during the second delivery to force the job to replay that batch.
    """

    def replay_feeds(job, *streamed_feeds):
        landing = LandingZone(spark, tmp_path / "feeds")
        tables = {
            name: pq.read_table(Path(awkward_dir) / f"{name}.parquet")
            for name in SCHEMAS
        }
        for name in set(tables) - set(streamed_feeds):
            landing.land_table(name, tables[name])
        for delivery in range(NUM_DELIVERIES):
            for name in streamed_feeds:
                row_indices = random.Random(name).sample(
                    range(len(tables[name])), len(tables[name])
                )
                landing.land_table(
                    name, tables[name].take(row_indices[delivery::NUM_DELIVERIES])
                )
            if delivery == 1:
                with stops_at(Table, "_write_over"):
                    run_available_now(job(landing.feeds, warehouse))
            else:
                run_available_now(job(landing.feeds, warehouse))

    return replay_feeds


def test_older_version_does_not_restore_retracted_bar(spark, landing, warehouse):
    landing.closes("A", [NAN], seq=2)
    landing.closes("A", [9, 10], seq=0)
    run_available_now(
        bars.bar_upserts(Feeds(spark, landing.path, files_per_batch=1), warehouse)
    )
    assert collect_sorted_rows(
        bars.read_stored_bars(warehouse), "close", "ingest_seq"
    ) == [(9, 0)]
    assert collect_sorted_rows(warehouse.live_rejected_bars.read(), "reason") == [
        ("close_not_finite",)
    ]


def test_retractions_roll_back_or_delete_indicators(landing, warehouse):
    landing.closes("BACK", [10, 9], last=date(2020, 3, 3))
    landing.closes("BACK", [50])
    landing.closes("GONE", [5])
    landing.closes("QUIET", [7])
    run_available_now(bars.rsi_and_bands(landing.feeds, warehouse))
    landing.closes("BACK", [0])
    landing.closes("GONE", [0])
    run_available_now(bars.rsi_and_bands(landing.feeds, warehouse))
    assert collect_sorted_rows(
        warehouse.live_indicators.read(), "ticker", "date", "close", "rsi"
    ) == [
        ("BACK", date(2020, 3, 4), 9, 0),
        ("QUIET", NEXT_SESSION, 7, None),
    ]


def test_late_bar_rewrites_only_its_date_and_bucket_partitions(landing, warehouse):
    for ticker in "ABCDEF":
        landing.closes(ticker, range(1, 21))
    run_available_now(bars.rsi_and_bands(landing.feeds, warehouse))
    live_dir = Path(warehouse.root.path) / "live"
    files_before = set(live_dir.rglob("*.parquet"))

    landing.closes("A", [1], last=date(2024, 6, 20))
    run_available_now(bars.rsi_and_bands(landing.feeds, warehouse))
    changed_partitions = {
        str(f.parent.relative_to(live_dir))
        for f in files_before ^ set(live_dir.rglob("*.parquet"))
    }
    assert changed_partitions == {"bars/date=2024-06-20", "indicators/bucket=11"}
    assert collect_sorted_rows(
        warehouse.live_indicators.read().filter("rsi < 100"), "ticker"
    ) == [("A",)]


def test_small_page_batches_are_visible_without_rewriting_month_partitions(
    landing, warehouse
):
    tickers = [f"T{index}" for index in range(40)]
    landing.land("watchlists", [(1, ",".join(tickers))])
    landing.land(
        "forward_pe_log", [(ticker, date(2024, 3, 31), 5.0) for ticker in tickers]
    )
    run_available_now(pages.forward_pe_ingest(landing.feeds, warehouse))
    files_before = warehouse.forward_pe_history.read().inputFiles()

    for seq, value in ((2, 8), (1, 7)):
        landing.page("T0", make_forward_pe_page(["2024-03"], [value]), seq=seq)
        run_available_now(pages.forward_pe_ingest(landing.feeds, warehouse))
        assert collect_sorted_rows(
            read_stored_history(warehouse, "T0"), "forward_pe"
        ) == [(8,)]
    assert warehouse.forward_pe_history.read().inputFiles() == files_before

    merged_rows = collect_sorted_rows(read_stored_history(warehouse))
    compact_forward_pe(landing.feeds, warehouse)
    assert (
        collect_sorted_rows(
            warehouse.forward_pe_history.read(), "ticker", "date", "forward_pe"
        )
        == merged_rows
    )
    assert not any(
        "updates" in file for file in read_stored_history(warehouse).inputFiles()
    )


def test_history_is_bootstrapped_from_log_before_any_page_lands(
    spark, tmp_path, warehouse
):
    (tmp_path / "forward_pe_pages.parquet").mkdir()
    log_rows = [
        (seq, "A", date(2024, 3, 31), pe, None)
        for seq, pe in enumerate([5.0, 6.0, NAN])
    ]
    log_df = spark.createDataFrame(log_rows, SCHEMAS["forward_pe_log"])
    log_df.write.parquet(str(tmp_path / "forward_pe_log.parquet"))
    for _ in range(2):
        run_available_now(
            pages.forward_pe_ingest(Feeds(spark, str(tmp_path)), warehouse)
        )
        assert collect_sorted_rows(
            warehouse.forward_pe_history.read(), "ticker", "forward_pe"
        ) == [("A", 6)]
        assert warehouse.forward_pe_log.read().count() == 2
