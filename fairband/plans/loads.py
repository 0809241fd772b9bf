"""Validate raw feeds. Invalid rows are quarantined with a reason rather than dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fairband.runtime import materialize
from fairband.sinks.warehouse import Warehouse
from fairband.sources import bars, broker, quotes
from fairband.sources.feeds import Feeds, PriceStore


def load_bars(feeds: Feeds, warehouse: Warehouse) -> None:
    """Rebuild the clean price store from all raw bars and quarantine the invalid ones."""
    latest_bars = bars.deduplicate_bars_with_version_count(feeds.read("daily_bars"))
    checked_bars = materialize(bars.with_rejection_reason(latest_bars, feeds.calendar))
    warehouse.rejected_bars.overwrite(checked_bars.filter(col("reason").isNotNull()))
    valid_bars = checked_bars.filter(col("reason").isNull())
    warehouse.listing_ends.overwrite(bars.listing_ends(valid_bars))
    warehouse.bars.overwrite(valid_bars, clustered=True)


def price_store(warehouse: Warehouse) -> PriceStore:
    """Return the loaded bars, which :class:`Feeds` can serve in place of the raw feed."""
    tables = (warehouse.bars, warehouse.listing_ends)
    if not all((table.folder / "_SUCCESS").exists() for table in tables):
        raise FileNotFoundError(
            f"No bar load has finished in {warehouse.bars.folder.path}"
        )
    return PriceStore(*(table.read() for table in tables))


def load_quotes(feeds: Feeds, warehouse: Warehouse) -> DataFrame:
    """Quarantine malformed payloads and return the latest valid quote per ticker and day."""
    parsed = materialize(quotes.parse_quotes(feeds.read("quote_payloads")))
    warehouse.rejected_quotes.overwrite(parsed.dropna(subset="problem").distinct())
    return quotes.get_latest_quotes(parsed).drop("ingest_seq")


def load_broker(feeds: Feeds, warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Record unparseable numeric values and return the broker's typed accounts and positions."""
    accounts = feeds.read("broker_accounts")
    positions = feeds.read("broker_positions")
    warehouse.unreadable_broker_values.overwrite(
        broker.find_unparseable_values(accounts, positions)
    )
    return broker.scan_accounts(feeds), broker.scan_positions(feeds)
