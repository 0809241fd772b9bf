"""Streaming jobs for daily bars: the price store, live indicators and band positions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct
from pyspark.sql.streaming import DataStreamWriter

from fairband.functions.numbers import round_off_noise
from fairband.functions.valuation import price_position
from fairband.operators.key_filter import KeyFilter
from fairband.operators.ranking import top_n_per_group
from fairband.runtime import materialize
from fairband.sinks.warehouse import Warehouse
from fairband.sources import bars
from fairband.sources.feeds import Feeds
from fairband.streaming.runner import build_checkpointed_writer
from fairband.technical.factors import bollinger_bands, rsi, with_factors
from fairband.technical.grid import session_grid
from fairband.valuation.report import BAND_BOUND_COLUMNS, get_latest_snapshot

INDICATOR_SESSIONS = 14
# Read one extra bar in case the latest bar has no following session in the calendar.
TAIL_BARS = INDICATOR_SESSIONS + 1
RECENT_DAYS = 3 * TAIL_BARS


def read_stored_bars(warehouse: Warehouse) -> DataFrame:
    """Read the valid bars from the live price store."""
    return warehouse.live_bars.read().filter("usable").drop("usable")


def upsert_bars(
    feeds: Feeds, warehouse: Warehouse, raw_bars_df: DataFrame
) -> DataFrame:
    """Upsert bars into the live store, quarantine invalid ones, and return both valid and invalid.

    An invalid latest version stays in the store as a tombstone, hidden from readers, so that a
    late-arriving older version cannot restore the bar.
    """
    # A batch's files are immutable, and rereading them is cheaper than checkpointing.
    validated_df = bars.with_rejection_reason(
        bars.normalize_bars(raw_bars_df), feeds.calendar
    )
    warehouse.live_rejected_bars.append_new(
        validated_df.dropna(subset="reason").distinct()
    )
    warehouse.live_bars.upsert(
        validated_df.withColumn("usable", col("reason").isNull())
    )
    return validated_df


def bar_upserts(feeds: Feeds, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert incoming bars into the live price store."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        upsert_bars(feeds, warehouse, batch_df)

    return build_checkpointed_writer(
        feeds.stream("daily_bars"), warehouse, "bars", process_batch
    )


def rsi_and_bands(feeds: Feeds, warehouse: Warehouse) -> DataStreamWriter:
    """Update the live price store and each ticker's next-session RSI and Bollinger bands.

    This job includes the work of :func:`bar_upserts`, so run only one of the two per warehouse.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        validated_df = upsert_bars(feeds, warehouse, batch_df)
        affected_tickers = KeyFilter(validated_df.select("ticker").distinct())
        if not affected_tickers.count:
            return
        latest_bars_df = _read_latest_bars(warehouse, affected_tickers)
        # A ticker with no valid bars left has no indicators, so its row is deleted.
        indicators_df = _compute_next_session_indicators(
            feeds, latest_bars_df, affected_tickers
        )
        changes_df = affected_tickers.keys.join(indicators_df, "ticker", "left")
        warehouse.live_indicators.merge(changes_df, is_delete=col("date").isNull())

    return build_checkpointed_writer(
        feeds.stream("daily_bars"), warehouse, "indicators", process_batch
    )


def _read_latest_bars(warehouse: Warehouse, tickers: KeyFilter) -> DataFrame:
    """Read each ticker's latest bars, scanning older partitions only for tickers with too few."""

    def read_tail(days: list[date], ticker_filter: KeyFilter) -> DataFrame:
        stored_df = (
            warehouse.live_bars.read_partitions(days)
            .filter("usable")
            .select(*bars.BAR_COLUMNS)
        )
        return top_n_per_group(
            ticker_filter.exactly(stored_df),
            ["ticker"],
            [desc("date")],
            TAIL_BARS,
            "age",
        )

    days_desc = sorted(warehouse.live_bars.stored_days(), reverse=True)
    recent_df = materialize(read_tail(days_desc[:RECENT_DAYS], tickers))
    incomplete_tickers = KeyFilter(
        tickers.keys.join(recent_df.filter(col("age") == TAIL_BARS), "ticker", "anti")
    )
    return (
        recent_df.unionByName(read_tail(days_desc[RECENT_DAYS:], incomplete_tickers))
        if incomplete_tickers.count
        else recent_df
    )


def _compute_next_session_indicators(
    feeds: Feeds, latest_bars_df: DataFrame, tickers: KeyFilter
) -> DataFrame:
    grid_df = session_grid(
        latest_bars_df, tickers.roughly(bars.scan_actions(feeds)), feeds.calendar
    )
    factors = {
        "rsi": rsi(INDICATOR_SESSIONS),
        "bollinger": bollinger_bands(INDICATOR_SESSIONS),
    }
    return top_n_per_group(
        with_factors(grid_df, factors), ["ticker"], [desc("session_no")], 1
    )


def band_positions(
    feeds: Feeds, warehouse: Warehouse, snapshots: DataFrame | None = None
) -> DataStreamWriter:
    """Maintain each ticker's latest price and its position relative to its latest band.

    Bands are loaded once at startup from ``snapshots``, which defaults to the stored snapshots. The
    streaming state is one price per ticker. Invalid bars are ignored and never retract a price.
    """
    snapshots = warehouse.snapshots.read() if snapshots is None else snapshots
    bands_df = materialize(
        get_latest_snapshot(snapshots).select("ticker", *BAND_BOUND_COLUMNS).dropna()
    )
    position = price_position(
        *[round_off_noise(col(name)) for name in ("current_price", *BAND_BOUND_COLUMNS)]
    )
    valid_bars_df = bars.filter_valid_bars(
        bars.normalize_bars(feeds.stream("daily_bars")), feeds.calendar
    )
    prices_df = (
        valid_bars_df.groupBy("ticker")
        .agg(F.max(struct("date", "ingest_seq", "close")).alias("bar"))
        .select(
            "ticker",
            col("bar.date").alias("price_date"),
            col("bar.close").alias("current_price"),
        )
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # Materialize first so that every partition commits its state, even if the join skips it.
        positions_df = (
            materialize(batch_df)
            .join(bands_df, "ticker")
            .withColumn("position", position)
        )
        warehouse.live_positions.merge(positions_df)

    return build_checkpointed_writer(
        prices_df, warehouse, "band_positions", process_batch
    )
