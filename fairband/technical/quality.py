"""Data quality checks for price feed errors that would otherwise only distort indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    product,
    row_number,
    trunc,
    try_divide,
    xxhash64,
)

from fairband.functions.numbers import is_positive, round_off_noise
from fairband.sources.calendar import TradingCalendar

LARGE_MOVE_THRESHOLD = 0.25
# 2**14 HyperLogLog registers keep the distinct count error near 1% and each sketch within 16 KB.
SKETCH_BITS = 14


def find_bar_gaps(deduplicated_bars: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Find runs of sessions with no valid bar between two valid bars of the same ticker.

    ``sessions_rejected`` counts the sessions for which the vendor delivered an invalid bar.
    """
    ticker_window = Window.partitionBy("ticker").orderBy("session_no")

    def count_skipped(sequence_col: str):
        return (col(sequence_col) - lag(sequence_col).over(ticker_window) - 1).cast(
            "bigint"
        )

    gaps = (
        deduplicated_bars.join(broadcast(calendar.sessions), "date")
        .withColumn("delivered_no", row_number().over(ticker_window))
        .filter(is_positive(col("close")))
        .select(
            "ticker",
            (lag("session_no").over(ticker_window) + 1).alias("session_no"),
            col("previous_session").alias("last_missing"),
            count_skipped("session_no").alias("sessions_missing"),
            count_skipped("delivered_no").alias("sessions_rejected"),
        )
        .filter(col("sessions_missing") > 0)
    )
    return calendar.with_dates(gaps).select(
        "ticker",
        col("date").alias("first_missing"),
        "last_missing",
        "sessions_missing",
        "sessions_rejected",
    )


def find_unexplained_jumps(
    bars: DataFrame, actions: DataFrame, threshold: float = LARGE_MOVE_THRESHOLD
) -> DataFrame:
    """Find large price moves between consecutive bars after adjusting for corporate actions."""
    # An action has a null close, so it sorts before the bar with the same date.
    ticker_window = Window.partitionBy("ticker").orderBy("date", "close")
    cumulative_window = ticker_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    expected_close = col("previous_close") * col("action_ratio")
    return (
        bars.unionByName(actions, allowMissingColumns=True)
        .withColumn(
            "scale", coalesce(product("price_ratio").over(cumulative_window), lit(1.0))
        )
        .filter(col("close").isNotNull())
        .select(
            "ticker",
            "date",
            lag("date").over(ticker_window).alias("previous_date"),
            "close",
            lag("close").over(ticker_window).alias("previous_close"),
            try_divide("scale", lag("scale").over(ticker_window)).alias("action_ratio"),
        )
        .withColumn("move", try_divide("close", expected_close) - 1)
        .filter(round_off_noise(F.abs("move")) >= threshold)
    )


def estimate_feed_coverage(deliveries: DataFrame) -> DataFrame:
    """Count deliveries, and estimate distinct tickers and bars, per month, per year and overall.

    The feed is scanned once into monthly sketches, which are merged for yearly and overall counts.
    """
    monthly_sketches = deliveries.groupBy(
        trunc("bar_date", "month").alias("month")
    ).agg(
        count("*").alias("deliveries"),
        hll_sketch_agg(xxhash64("ticker"), SKETCH_BITS).alias("tickers"),
        hll_sketch_agg(xxhash64("ticker", "bar_date"), SKETCH_BITS).alias("bars"),
    )
    periods = array(
        date_format("month", "yyyy-MM"), date_format("month", "yyyy"), lit("all")
    )
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            hll_sketch_estimate(hll_union_agg("tickers")).alias("tickers"),
            hll_sketch_estimate(hll_union_agg("bars")).alias("bars"),
        )
    )
