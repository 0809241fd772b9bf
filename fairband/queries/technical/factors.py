"""Queries for adjusted prices and individual factors per ticker and trading session."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fairband.queries import VIEW_DATE
from fairband.sources.bars import (
    estimate_bar_tasks,
    estimate_grid_tasks,
    scan_actions,
    scan_bars,
)
from fairband.sources.feeds import Feeds
from fairband.technical import custom, factors, grid, macd, signals
from fairband.technical.factor_table import Factors, factor_table


def _build_factor_history(
    spark: SparkSession, data_dir: str, factor_specs: Factors
) -> DataFrame:
    return factor_table(Feeds(spark, data_dir), factor_specs).drop("session_no")


def adjusted_bars(
    spark: SparkSession, data_dir: str, as_of_date: date = VIEW_DATE
) -> DataFrame:
    """Return prices and volumes adjusted for splits, dividends and mergers as of a given date."""
    feeds = Feeds(spark, data_dir)
    return grid.adjust_bars(
        scan_bars(feeds), scan_actions(feeds), as_of_date, estimate_bar_tasks(feeds)
    )


def session_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the adjusted close and volume known before each session opens, leaving gaps null."""
    feeds = Feeds(spark, data_dir)
    bars = scan_bars(feeds)
    actions = scan_actions(feeds)
    grid_df = grid.session_grid(
        bars, actions, feeds.calendar, tasks=estimate_grid_tasks(feeds)
    )
    return grid_df.select("ticker", "date", "previous_session", "close", "volume")


def returns_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns over rolling windows of 2 and 10 closes."""
    factor_specs = {
        "daily_return": factors.returns(2),
        "return_10": factors.returns(10),
    }
    return _build_factor_history(spark, data_dir, factor_specs)


def average_dollar_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average dollar volume over the last five sessions."""
    return _build_factor_history(
        spark, data_dir, {"dollar_volume": factors.average_dollar_volume()}
    )


def rsi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative strength index (RSI) over the last 14 closes."""
    return _build_factor_history(spark, data_dir, {"rsi": factors.rsi()})


def macd_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MACD signal line from exponential moving averages truncated to 34 closes."""
    return _build_factor_history(spark, data_dir, {"macd": macd.macd_signal()})


def macd_signal_seeded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recursive MACD signal line, reseeded for each 120-session window."""
    return _build_factor_history(
        spark, data_dir, {"macdhist": macd.macd_signal_seeded()}
    )


def macd_full_history(
    spark: SparkSession, data_dir: str, as_of_date: date = VIEW_DATE
) -> DataFrame:
    """Compute the recursive MACD line, signal and histogram over each ticker's adjusted history."""
    return macd.compute_macd_history(adjusted_bars(spark, data_dir, as_of_date))


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands at 1.8 standard deviations around the 14-close moving average."""
    return _build_factor_history(
        spark, data_dir, {"bollinger": factors.bollinger_bands()}
    )


def mean_reversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score 10-close returns for mean reversion and flag each session's top two as shorts."""
    return signals.with_shorts_flag(
        _build_factor_history(spark, data_dir, {"score": factors.mean_reversion()})
    )


def rolling_custom_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute two custom NumPy factors: max drawdown of closes and the median of another factor."""
    factor_specs = {
        "return_10": factors.returns(10),
        "max_drawdown": custom.RollingFactor(custom.max_drawdown, ["close"], 60),
        "median_return": custom.RollingFactor(custom.window_median, ["return_10"], 20),
    }
    return _build_factor_history(spark, data_dir, factor_specs).drop("return_10")


def liquidity_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's top 10 tickers by dollar volume, flagging new entrants."""
    factor_specs = {"dollar_volume": factors.average_dollar_volume()}
    return signals.select_liquidity_universe(
        factor_table(Feeds(spark, data_dir), factor_specs)
    )
