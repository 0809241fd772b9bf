"""Analyze signals and their forward returns over the full history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fairband.models.regressions import fit_per_ticker
from fairband.queries.valuation.reports import forward_price_band
from fairband.sources.feeds import Feeds
from fairband.technical import studies
from fairband.technical.factor_table import factor_table
from fairband.technical.factors import latest_close, mean_reversion, rsi
from fairband.technical.macd import macd_signal
from fairband.technical.studies import future_return
from fairband.valuation import report


def rsi_extreme_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run of consecutive sessions in which a ticker was oversold or overbought."""
    return studies.rsi_episodes(factor_table(Feeds(spark, data_dir), {"rsi": rsi()}))


def rsi_threshold_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize 1- and 9-session forward returns for the RSI trading thresholds and nearby values."""
    factors = {"rsi": rsi(), "after_1": future_return(1), "after_9": future_return(9)}
    factor_df = factor_table(Feeds(spark, data_dir), factors)
    return studies.threshold_study(factor_df, outcomes={1: "after_1", 9: "after_9"})


def band_position_study(
    spark: SparkSession, data_dir: str, horizon: int = 20
) -> DataFrame:
    """Compare forward returns of stocks below their price band with those above it, by month."""
    factors = {"close": latest_close(), "outcome": future_return(horizon)}
    factor_df = factor_table(Feeds(spark, data_dir), factors)
    return report.summarize_outcomes_by_band_position(
        factor_df, forward_price_band(spark, data_dir), "outcome"
    )


def factor_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each factor's cross-sectional rank correlation with next-session returns, per session."""
    factors = {"rsi": rsi(), "macd": macd_signal(), "mean_reversion": mean_reversion()}
    factor_df = factor_table(
        Feeds(spark, data_dir), {"outcome": future_return(1), **factors}
    )
    return studies.rank_correlations(factor_df, list(factors), "outcome")


def mean_reversion_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each ticker's forward return on its score; a negative slope indicates mean reversion."""
    factors = {"outcome": future_return(9), "score": mean_reversion()}
    return fit_per_ticker(
        factor_table(Feeds(spark, data_dir), factors), x="score", y="outcome"
    )
