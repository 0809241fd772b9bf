"""Factors, scaling and cross-sectional ranks for the daily technical report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    broadcast,
    col,
    concat,
    format_string,
    lag,
    lit,
    rint,
    row_number,
    when,
)

from fairband.functions.dates import format_iso_date
from fairband.functions.numbers import round_half_even, round_off_noise
from fairband.operators.documents import ReportLayout, number_cell
from fairband.operators.ranking import with_group_position, top_n_per_group
from fairband.runtime import materialize
from fairband.sources.watchlists import expand_by_watchlist
from fairband.technical import factors
from fairband.technical.macd import macd_signal, macd_signal_seeded

BAND_COLUMNS = ("bollinger_lower", "bollinger_middle", "bollinger_upper")
SIGNAL_MEASURES = (
    "dollar_volume",
    "daily_return",
    "rsi",
    "macd",
    "macdhist",
    "close",
    *BAND_COLUMNS,
)
SIGNAL_COLUMNS = ("ticker", "date", *SIGNAL_MEASURES, "shorts", "rsi_rank")

NUM_SHORTS = 2
NUM_CANDIDATES = 5
LIQUIDITY_UNIVERSE_SIZE = 10

# The email subject, and the document heading to which the session date is appended.
REPORT_SUBJECT = "Holdings Daily Report"
REPORT_HEADING = "Daily Summary for "


def get_report_factors() -> dict[str, factors.Factor]:
    """Return the report's factors. ``macdhist`` keeps its customary name but is a signal line.

    ``score`` comes first, so that its two sorts do not have to carry the other factor columns.
    """
    return {
        "score": factors.mean_reversion(),
        "dollar_volume": factors.average_dollar_volume(),
        "daily_return": factors.returns(),
        "rsi": factors.rsi(),
        "macd": macd_signal(),
        "macdhist": macd_signal_seeded(),
        "close": factors.latest_close(),
        "bollinger": factors.bollinger_bands(),
    }


def to_report_units(df: DataFrame) -> DataFrame:
    """Convert dollar volume to billions and the daily return to a percentage."""
    return df.withColumns(
        {
            "dollar_volume": col("dollar_volume") / 1e9,
            "daily_return": col("daily_return") * 100,
        }
    )


def scale_and_round_measures(df: DataFrame) -> DataFrame:
    """Scale and round the measures, so ranks and order rules use the values shown in the report."""
    rounded_cols = {name: round_half_even(col(name)) for name in SIGNAL_MEASURES}
    return to_report_units(df).withColumns(rounded_cols)


def rsi_sort_order() -> list[Column]:
    """Return sort keys for most oversold first. Null RSIs sort last, at the overbought end."""
    return [asc_nulls_last("rsi"), asc("ticker")]


def _descending_order(factor_col: str) -> list[Column]:
    return [round_off_noise(col(factor_col)).desc_nulls_last(), asc("ticker")]


def with_top_n_flag(
    df: DataFrame, flag_col: str, factor_col: str, count: int
) -> DataFrame:
    """Flag each session's ``count`` highest values of a factor; a missing value is never flagged.

    The top rows, at most ``count`` per trading session, are broadcast-joined back to the input.
    """
    df = materialize(df)
    top_rows = top_n_per_group(
        df.dropna(subset=factor_col), ["date"], _descending_order(factor_col), count
    )
    flags = broadcast(top_rows.select("ticker", "date", lit(True).alias(flag_col)))
    return df.join(flags, ["ticker", "date"], "left").fillna({flag_col: False})


def with_shorts_flag(df: DataFrame, count: int = NUM_SHORTS) -> DataFrame:
    """Flag each session's tickers with the highest mean-reversion ``score`` as ``shorts``."""
    return with_top_n_flag(df, "shorts", "score", count)


def build_market_signals(
    factors_df: DataFrame, num_candidates: int = NUM_CANDIDATES
) -> DataFrame:
    """Rank each session's tickers by RSI, and flag the lowest and highest as order candidates."""
    ranked = with_group_position(
        scale_and_round_measures(with_shorts_flag(factors_df)),
        ["date"],
        rsi_sort_order(),
    )
    rank = col("rsi_rank")
    return ranked.withColumnRenamed("place", "rsi_rank").select(
        *SIGNAL_COLUMNS,
        (rank <= num_candidates).alias("buy_candidate"),
        (rank > col("group_size") - num_candidates).alias("sell_candidate"),
    )


def watchlist_signals(factors_df: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Build one session's signals per watchlist, computing ranks and shorts within each list.

    Each watchlist comes from a single input row, which bounds the size of its window partition.
    """
    watchlist_window = Window.partitionBy("list_id")
    score_rank = row_number().over(
        watchlist_window.orderBy(*_descending_order("score"))
    )
    rank_cols = {
        "shorts": col("score").isNotNull() & (score_rank <= NUM_SHORTS),
        "rsi_rank": row_number()
        .over(watchlist_window.orderBy(*rsi_sort_order()))
        .cast("bigint"),
    }
    watchlist_factors = expand_by_watchlist(
        scale_and_round_measures(factors_df), watchlists
    )
    return watchlist_factors.withColumns(rank_cols).select("list_id", *SIGNAL_COLUMNS)


def select_liquidity_universe(
    factors_df: DataFrame, size: int = LIQUIDITY_UNIVERSE_SIZE
) -> DataFrame:
    """Select each session's most traded tickers; ``entered`` flags those new since the last one."""
    liquidity_order = [rint("dollar_volume").desc(), "ticker"]
    members = top_n_per_group(
        factors_df, ["date"], liquidity_order, size, "liquidity_rank"
    )
    previous_member_session = lag("session_no").over(factors.ticker_window())
    was_member = previous_member_session.eqNullSafe(col("session_no") - 1)
    return members.select(
        "date",
        "liquidity_rank",
        "ticker",
        "dollar_volume",
        (~was_member).alias("entered"),
    )


def build_document_layout() -> ReportLayout:
    """Build the report layout for ranked signals, using the established column headers."""
    bands = format_string("(%s, %s, %s)", *map(number_cell, BAND_COLUMNS))
    return ReportLayout(
        subject=lit(REPORT_SUBJECT),
        heading=concat(lit(REPORT_HEADING), format_iso_date(col("date"))),
        cells={
            "ticker": col("ticker"),
            "Dollar Volume": number_cell("dollar_volume"),
            "daily return": number_cell("daily_return"),
            "RSI": number_cell("rsi"),
            "MACD": number_cell("macd"),
            "macdhist": number_cell("macdhist"),
            "close": number_cell("close"),
            "Bollinger": bands,
            "shorts": when(col("shorts"), "True").otherwise("False"),
        },
        rank="rsi_rank",
    )
