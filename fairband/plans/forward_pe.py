"""Maintain the stored forward P/E history.

The history is derived from an append-only log, so an interrupted job loses no data and a rerun
produces the same table.

A page contains years of quarterly values, so merging it directly into the history would rewrite
all those monthly partitions for every ticker. Small upserts are therefore buffered in an updates
table and merged on read until there are enough to justify compaction. Each compaction starts a new
generation in the updates table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from fairband.operators.key_filter import KeyFilter
from fairband.runtime import materialize
from fairband.sinks.table import Table
from fairband.sinks.warehouse import Warehouse
from fairband.sources.feeds import Feeds
from fairband.sources.pages import (
    NOT_WATCHED,
    get_page_arrivals,
    parse_pages,
    parse_watched_pages,
    get_skip_reasons,
)
from fairband.valuation import forward_pe

# Compact the history once pending updates exceed this fraction of its row count.
MAX_PENDING_RATIO = 0.1


def append_forward_pe(
    feeds: Feeds, warehouse: Warehouse, ticker: str | None = None
) -> None:
    """Append new entries from the source log and the stored pages to the warehouse log.

    Only pages for watched tickers are loaded or, if ``ticker`` is given, those matching its
    uppercase form. Each page is parsed at most once. A page that yields no values is recorded
    with a skip reason, which remains until a later run loads the page.
    """
    pages = feeds.read("forward_pe_pages")
    unparsed = get_page_arrivals(pages).join(
        warehouse.parsed_pages.read(), "ingest_seq", "anti"
    )
    if ticker is None:
        parsed = parse_watched_pages(pages, unparsed, feeds.read("watchlists"))
    else:
        page_keys = unparsed.filter(col("ticker") == ticker.upper()).select(
            "ingest_seq"
        )
        parsed = parse_pages(pages, KeyFilter(page_keys))
    warehouse.forward_pe_log.append_new(get_uncopied_entries(feeds, warehouse))
    record_parsed_pages(warehouse, materialize(parsed))


def get_uncopied_entries(feeds: Feeds, warehouse: Warehouse) -> DataFrame:
    """Return source log entries above the warehouse log's ``ingest_seq`` high-water mark.

    If the warehouse log has a gap, e.g. after an interrupted run or a late-arriving file, all
    source entries are returned.
    """
    source_log = forward_pe.extract_log_entries(feeds.read("forward_pe_log"))
    if not warehouse.forward_pe_log.folder.exists():
        return source_log
    copied = warehouse.forward_pe_log.read().filter("NOT from_page")
    copied_count, max_seq = copied.agg(count("*"), F.max("ingest_seq")).first()
    is_complete = (
        copied_count
        and source_log.filter(col("ingest_seq") <= max_seq).count() == copied_count
    )
    return source_log.filter(col("ingest_seq") > max_seq) if is_complete else source_log


def record_parsed_pages(warehouse: Warehouse, parsed: DataFrame) -> None:
    """Write each page's values or skip reason, and only then mark the page as parsed."""
    _record_skip_reasons(warehouse.skipped_pages, get_skip_reasons(parsed))
    warehouse.forward_pe_log.append_new(forward_pe.extract_page_entries(parsed))
    warehouse.parsed_pages.append_new(parsed.filter(col("outcome") != NOT_WATCHED))


def _record_skip_reasons(skipped_pages: Table, reasons: DataFrame) -> None:
    """Append new skip reasons, rewriting the table only if a previously unwatched page was parsed."""
    if skipped_pages.folder.exists():
        skipped_pages.finish_interrupted_rewrite()
        is_unwatched = col("reason").eqNullSafe(NOT_WATCHED)
        previously_unwatched = skipped_pages.read().filter(is_unwatched)
        newly_parsed = reasons.filter(~is_unwatched).join(
            previously_unwatched, "ingest_seq", "semi"
        )
        if not newly_parsed.isEmpty():
            skipped_pages.merge(newly_parsed, is_delete=col("reason").isNull())
    skipped_pages.append_new(reasons.dropna(subset="reason"))


def ingest_forward_pe(
    feeds: Feeds, warehouse: Warehouse, ticker: str | None = None
) -> None:
    """Load stored pages for all watched tickers, or for ``ticker``, then rewrite the history once."""
    append_forward_pe(feeds, warehouse, ticker)
    _rewrite_history(warehouse, warehouse.forward_pe_log.read())


def compact_forward_pe(feeds: Feeds, warehouse: Warehouse) -> None:
    """Rebuild the history from the source log and already loaded pages, leaving both logs unchanged."""
    source_log = forward_pe.extract_log_entries(feeds.read("forward_pe_log"))
    _rewrite_history(warehouse, source_log.unionByName(warehouse.forward_pe_log.read()))


def _rewrite_history(warehouse: Warehouse, entries: DataFrame) -> None:
    warehouse.forward_pe_history.create()
    warehouse.forward_pe_history.replace_partitions(
        forward_pe.dedup_forward_pe(entries)
    )
    if warehouse.forward_pe_updates.has_partitions():
        _start_new_generation(warehouse.forward_pe_updates)


def upsert_history(warehouse: Warehouse, entries: DataFrame) -> None:
    """Idempotently upsert log entries into the history, replacing lower-precedence values."""
    history = warehouse.forward_pe_history
    updates = warehouse.forward_pe_updates
    history.finish_interrupted_rewrite()
    updates.append(entries.withColumn("generation", lit(updates.last_partition())))
    pending = _read_pending_updates(updates)
    pending_count = pending.count()
    if pending_count and pending_count > MAX_PENDING_RATIO * history.read().count():
        history.upsert(pending, version=forward_pe.DEDUP_ORDER_COLUMNS)
        _start_new_generation(updates)


def read_history_entries(warehouse: Warehouse) -> DataFrame:
    """Return the highest-precedence log entry per ticker and quarter, including pending updates."""
    history = warehouse.forward_pe_history.read()
    updates = warehouse.forward_pe_updates
    if not updates.has_partitions() or _read_pending_updates(updates).isEmpty():
        return history.drop("yyyymm")
    return forward_pe.dedup_forward_pe(
        history.drop("yyyymm").unionByName(_read_pending_updates(updates))
    )


def _read_pending_updates(updates: Table) -> DataFrame:
    return updates.read_partitions([updates.last_partition()]).drop("generation")


def _start_new_generation(updates: Table) -> None:
    updates.overwrite_partition(
        updates.last_partition() + 1, _read_pending_updates(updates).limit(0)
    )


def read_stored_history(warehouse: Warehouse, ticker: str | None = None) -> DataFrame:
    """Return the stored history, optionally filtered to an exact match on ``ticker``.

    The filter is pushed down to the scan. Files are sorted by ticker, so most row groups can be
    skipped.
    """
    history = read_history_entries(warehouse).select("ticker", "date", "forward_pe")
    return history if ticker is None else history.filter(col("ticker") == ticker)


def get_current_history(feeds: Feeds, warehouse: Warehouse) -> DataFrame:
    """Return the stored history, falling back to the source log if none has been written yet."""
    if warehouse.forward_pe_history.has_partitions():
        return read_stored_history(warehouse)
    return forward_pe.build_history_from_log(feeds.read("forward_pe_log"))


def export_history_json(feeds: Feeds, warehouse: Warehouse) -> DataFrame:
    """Write each ticker's most recently parsed values as JSON Lines.

    Returns a DataFrame read from the exported files.
    """
    documents = forward_pe.build_history_json(
        parse_pages(feeds.read("forward_pe_pages"))
    )
    documents.write.mode("overwrite").json(warehouse.history_export.path)
    return feeds.spark.read.schema(documents.schema).json(warehouse.history_export.path)
