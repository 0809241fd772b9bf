"""Split adjustment for prices and earnings per share.

A two-for-one split halves the price immediately, but trailing EPS only over the next four
quarters. Closes and quarterly EPS are therefore first adjusted to the share basis of one date.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from fairband.functions.numbers import FLOAT_TOLERANCE, round_off_noise
from fairband.operators.asof import asof_join
from fairband.valuation import earnings

# Maximum difference, relative to the vendor's trailing EPS, that still counts as a match.
EPS_MATCH_TOLERANCE = 0.2


def compute_split_adjusted_pe(
    bars: DataFrame, eps: DataFrame, actions: DataFrame, as_of: date
) -> DataFrame:
    """Compute the daily P/E from closes and quarterly ``eps``, both split-adjusted to ``as_of``."""
    splits = _collect_splits(actions)

    def adjust_for_splits(df: DataFrame, value_col: str, date_col: str) -> DataFrame:
        adjusted = col(value_col) * _cumulative_split_ratio(col(date_col), lit(as_of))
        return df.join(splits, "ticker", "left").select(
            "ticker", date_col, adjusted.alias(value_col)
        )

    ttm = earnings.ttm_eps(adjust_for_splits(eps, "eps", "period_end"))
    return earnings.compute_daily_pe(
        adjust_for_splits(bars, "close", "date"), ttm
    ).filter(col("ttm_eps") >= FLOAT_TOLERANCE)


def reconcile_trailing_eps(
    quotes_with_fx: DataFrame, eps: DataFrame, actions: DataFrame
) -> DataFrame:
    """Reconcile each quote's trailing EPS with the last four quarters, split-adjusted to its date.

    The ``status`` is ``missing`` if either value is null, ``agrees`` if they match, ``currency`` if
    they match only after converting the statements at the quote's ``rate``, otherwise ``differs``.
    """
    ttm_window = Window.partitionBy("ticker").orderBy("period_end")
    ttm_window = ttm_window.rowsBetween(
        1 - earnings.QUARTERS_PER_YEAR, Window.currentRow
    )
    with_quarters = eps.withColumn(
        "year", collect_list(struct("period_end", "eps")).over(ttm_window)
    )
    ttm_quarters = earnings.ttm_eps(with_quarters).select(
        "ticker", "period_end", "year"
    )

    def add_quarter(acc: Column, quarter: Column) -> Column:
        return acc + quarter.eps * _cumulative_split_ratio(
            quarter.period_end, col("date")
        )

    def matches_vendor_eps(eps_col: str) -> Column:
        return (
            round_off_noise(
                F.abs(col(eps_col) - col("vendor_eps"))
                - EPS_MATCH_TOLERANCE * F.abs("vendor_eps")
            )
            <= 0
        )

    status = (
        when(isnull("vendor_eps") | isnull("statement_eps"), "missing")
        .when(matches_vendor_eps("statement_eps"), "agrees")
        .when(matches_vendor_eps("statement_eps_usd"), "currency")
        .otherwise("differs")
    )
    vendor_eps = col("trailing_eps").alias("vendor_eps")
    quotes = quotes_with_fx.select("ticker", "date", "currency", vendor_eps, "rate")
    return (
        asof_join(quotes, ttm_quarters, left_on="date", right_on="period_end")
        .join(_collect_splits(actions), "ticker", "left")
        .withColumn("statement_eps", aggregate("year", lit(0.0), add_quarter))
        .withColumn("statement_eps_usd", col("statement_eps") * col("rate"))
        .withColumn("status", status)
        .drop("rate", "year", "splits")
    )


def _collect_splits(actions: DataFrame) -> DataFrame:
    """Collect each ticker's ``splits`` into a sorted array, which has at most one entry per day."""
    sorted_splits = sort_array(collect_list(struct("date", "share_ratio")))
    return (
        actions.filter(col("share_ratio") != 1)
        .groupBy("ticker")
        .agg(sorted_splits.alias("splits"))
    )


def _cumulative_split_ratio(start_exclusive: Column, end_inclusive: Column) -> Column:
    splits_in_range = F.filter(
        "splits",
        lambda split: (split.date > start_exclusive) & (split.date <= end_inclusive),
    )
    product = aggregate(
        splits_in_range, lit(1.0), lambda acc, split: acc * split.share_ratio
    )
    return coalesce(product, lit(1.0))
