"""Streaming jobs for fetched web pages: forward P/E history and crawl health metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import DataStreamWriter

from fairband.functions.dates import utc_date, utc_hour
from fairband.plans.forward_pe import (
    compact_forward_pe,
    record_parsed_pages,
    get_uncopied_entries,
    upsert_history,
)
from fairband.runtime import materialize
from fairband.sinks.warehouse import Warehouse
from fairband.sources.feeds import Feeds
from fairband.sources.pages import is_blocked, get_page_arrivals, parse_watched_pages
from fairband.streaming.runner import build_checkpointed_writer
from fairband.valuation.forward_pe import extract_page_entries

ALERT_FAILURE_RATE = 0.25


def forward_pe_ingest(feeds: Feeds, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert the values parsed from watched tickers' pages into the stored history.

    The history is backfilled from the landed log before the stream starts, even if no pages have
    arrived.
    """
    backfill_df = materialize(get_uncopied_entries(feeds, warehouse))
    if warehouse.forward_pe_history.has_partitions():
        upsert_history(warehouse, backfill_df)
    else:
        compact_forward_pe(feeds, warehouse)
    warehouse.forward_pe_log.append_new(backfill_df)

    def process_batch(pages_df: DataFrame, _batch_id: int) -> None:
        watchlists_df = feeds.read("watchlists")
        parsed_df = materialize(
            parse_watched_pages(pages_df, get_page_arrivals(pages_df), watchlists_df)
        )
        upsert_history(warehouse, extract_page_entries(parsed_df))
        record_parsed_pages(warehouse, parsed_df)

    return build_checkpointed_writer(
        feeds.stream("forward_pe_pages"), warehouse, "forward_pe_history", process_batch
    )


def aggregate_hourly_health(
    fetches_df: DataFrame, alert_share: float = ALERT_FAILURE_RATE
) -> DataFrame:
    """Count fetches per hour; set ``alert`` if more than ``alert_share`` failed or were blocked."""
    page_count = count("*")
    failed_count = count_if("failed")
    blocked_count = count_if("blocked")
    return fetches_df.groupBy("date", "hour_start").agg(
        page_count.alias("pages"),
        failed_count.alias("failed"),
        blocked_count.alias("blocked"),
        (failed_count + blocked_count > alert_share * page_count).alias("alert"),
    )


def fetch_health(
    feeds: Feeds, warehouse: Warehouse, alert_share: float = ALERT_FAILURE_RATE
) -> DataStreamWriter:
    """Maintain hourly counts of fetched, failed and blocked pages.

    Duplicate pages can arrive at any time. Instead of tracking every page in streaming state, the
    job stores a narrow row per page and reaggregates the date partitions affected by each batch.
    """
    fetches_df = feeds.stream("forward_pe_pages").select(
        "ingest_seq",
        utc_date(col("fetched_at")).alias("date"),
        utc_hour(col("fetched_at")).alias("hour_start"),
        col("html").isNull().alias("failed"),
        is_blocked(col("html")).alias("blocked"),
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        affected_days = warehouse.live_fetches.upsert(materialize(batch_df))
        counts_df = aggregate_hourly_health(
            warehouse.live_fetches.read_partitions(affected_days), alert_share
        )
        warehouse.live_fetch_health.replace_partitions(counts_df)

    return build_checkpointed_writer(
        fetches_df, warehouse, "fetch_health", process_batch
    )
