"""Streaming jobs for quote payloads and analyst estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import DataStreamWriter

from fairband.operators.versions import latest_non_null
from fairband.runtime import materialize
from fairband.sinks.warehouse import Warehouse
from fairband.sources.feeds import Feeds
from fairband.sources.quotes import MEASURE_KEYS, parse_quotes, filter_valid_quotes
from fairband.streaming.runner import build_checkpointed_writer
from fairband.valuation import fx
from fairband.valuation.estimates import normalize_currency, normalize_estimates


def _read_quote_stream(feeds: Feeds) -> DataFrame:
    return filter_valid_quotes(parse_quotes(feeds.stream("quote_payloads")))


def latest_quotes(feeds: Feeds, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain each ticker's latest non-null value of every measure, with one state row per ticker.

    A missing value never overwrites an existing one, and a late payload for an earlier date never
    replaces a value from a later date.
    """
    measure_aggs = [
        latest_non_null(name, struct("date", "ingest_seq")) for name in MEASURE_KEYS
    ]
    latest_df = (
        _read_quote_stream(feeds)
        .groupBy("ticker")
        .agg(F.max("date").alias("latest_date"), *measure_aggs)
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        warehouse.live_measures.merge(batch_df)

    return build_checkpointed_writer(
        latest_df, warehouse, "latest_quotes", process_batch
    )


def estimates_in_dollars(feeds: Feeds, warehouse: Warehouse) -> DataStreamWriter:
    """Convert estimates to USD using the same day's quote currency, regardless of arrival order.

    A stream-stream join is append-only, but a newer quote must restate that day's estimates. Both
    sides are therefore stored by date, and the join is recomputed for each date a batch affects.
    """
    quotes_df = _read_quote_stream(feeds).select(
        "ticker", "date", "currency", "ingest_seq"
    )
    estimates_df = normalize_estimates(feeds.stream("earnings_estimates"))
    is_quote = col("currency").isNotNull()

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        materialized_df = materialize(batch_df)
        affected_days = [
            *warehouse.live_currencies.upsert(materialized_df.filter(is_quote)),
            *warehouse.live_estimates.upsert(materialized_df.filter(~is_quote)),
        ]
        if not affected_days:
            return
        fx_rates_df = fx.with_fx_rate(
            warehouse.live_currencies.read_partitions(affected_days),
            fx.scan_fx_closes(feeds, min(affected_days), max(affected_days)),
            feeds.calendar,
        )
        converted_df = normalize_currency(
            warehouse.live_estimates.read_partitions(affected_days), fx_rates_df
        )
        warehouse.live_estimates_usd.replace_partitions(converted_df)

    combined_df = quotes_df.unionByName(estimates_df, allowMissingColumns=True)
    return build_checkpointed_writer(
        combined_df, warehouse, "estimates_usd", process_batch
    )
