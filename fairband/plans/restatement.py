"""Restate published closes and RSI values when bars arrive late or are corrected."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from fairband.functions.numbers import round_float_columns
from fairband.operators.key_filter import KeyFilter
from fairband.runtime import materialize
from fairband.sinks.warehouse import Warehouse
from fairband.sources.bars import clean_bars, scan_actions
from fairband.sources.feeds import Feeds
from fairband.technical.factors import rsi, with_factors
from fairband.technical.grid import session_grid

COMPARED_COLUMNS = ("close", "rsi")
ADDED = "added"
REMOVED = "removed"
CHANGED = "changed"


def rsi_signals(feeds: Feeds, raw_bars: DataFrame, end_date: date) -> DataFrame:
    """Compute the rounded close and RSI from raw bars for every session through ``end_date``."""
    bars = clean_bars(raw_bars, feeds.calendar)
    grid = session_grid(bars, scan_actions(feeds), feeds.calendar, end=end_date)
    return round_float_columns(
        with_factors(grid, {"rsi": rsi()}).select("ticker", "date", *COMPARED_COLUMNS)
    )


def publish_rsi_signals(
    feeds: Feeds, warehouse: Warehouse, run_date: date, fetched_before: datetime
) -> None:
    """Write signals for all sessions through the next one, using bars fetched before the cutoff."""
    raw_bars = feeds.read("daily_bars").filter(col("fetched_at") < lit(fetched_before))
    session = feeds.calendar.session_after(run_date)
    warehouse.rsi_signals.overwrite(rsi_signals(feeds, raw_bars, session))


def restate_rsi_signals(
    feeds: Feeds, warehouse: Warehouse, run_date: date, fetched_since: datetime
) -> DataFrame:
    """Incrementally update the stored signals for late-arriving bars and return the changes.

    Only potentially affected tickers are recomputed, and only monthly partitions with changes are
    rewritten. The resulting table matches a full recomputation.
    """
    table = warehouse.rsi_signals
    session = feeds.calendar.session_after(run_date)
    table.finish_interrupted_rewrite()
    stored_signals = table.read()
    raw_bars = feeds.read("daily_bars")
    late_bars = raw_bars.filter(col("fetched_at") >= lit(fetched_since))

    # An approximate filter is safe: false positives are recomputed but produce no changes.
    ticker_filter = KeyFilter(
        _find_affected_tickers(late_bars, stored_signals, session)
    )
    stored_signals = ticker_filter.roughly(stored_signals)
    raw_bars = ticker_filter.roughly(raw_bars)
    changes = materialize(
        diff_signals(stored_signals, rsi_signals(feeds, raw_bars, session))
    )

    updates = changes.withColumnsRenamed(
        {f"new_{name}": name for name in COMPARED_COLUMNS}
    )
    table.merge(updates, is_delete=col("change") == REMOVED)
    return changes


def _find_affected_tickers(
    late_bars: DataFrame, stored_signals: DataFrame, session: date
) -> DataFrame:
    """Return the tickers whose signals through ``session`` may have changed.

    A bar dated on or after the session falls outside every window. It only affects a ticker with
    no close for the session, where it determines whether that is a data gap or a delisting.
    """
    is_past = col("bar_date") < lit(session)
    up_to_date = stored_signals.filter(col("date") == lit(session)).dropna(
        subset="close"
    )
    resumed = (
        late_bars.filter(~is_past)
        .select("ticker")
        .distinct()
        .join(up_to_date, "ticker", "anti")
    )
    return late_bars.filter(is_past).select("ticker").unionByName(resumed).distinct()


def diff_signals(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return added, removed and changed rows with their old and new values."""

    def pack_values(df: DataFrame, alias: str) -> DataFrame:
        return df.select("ticker", "date", struct(*COMPARED_COLUMNS).alias(alias))

    change_type = (
        when(col("old").isNull(), ADDED)
        .when(col("new").isNull(), REMOVED)
        .when(col("old") != col("new"), CHANGED)
    )
    value_cols = [
        col(side)[field].alias(f"{side}_{field}")
        for field in COMPARED_COLUMNS
        for side in ("old", "new")
    ]
    return (
        pack_values(old_df, "old")
        .join(pack_values(new_df, "new"), ["ticker", "date"], "full")
        .select("ticker", "date", change_type.alias("change"), *value_cols)
        .dropna(subset="change")
    )
