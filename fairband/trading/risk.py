"""Pre-trade risk reports across accounts and across the valuation and technical pipelines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    struct,
    try_divide,
    try_sum,
    when,
)

from fairband.functions.valuation import ABOVE, BELOW, WITHIN
from fairband.operators.lookup import lookup_join
from fairband.operators.ranking import with_rank
from fairband.runtime import materialize
from fairband.trading.orders import OrderRules


def aggregate_order_flow(orders: DataFrame, dollar_volumes: DataFrame) -> DataFrame:
    """Aggregate orders by symbol and side; ``participation`` is notional / average dollar volume."""
    order_flow = orders.groupBy("symbol", "side").agg(
        count("*").alias("order_count"),
        try_sum("qty").alias("shares"),
        F.sum(col("qty") * col("limit_price")).alias("notional"),
        F.min(struct(-col("qty"), "account_id"))["account_id"].alias(
            "largest_account_id"
        ),
    )
    average_volumes = dollar_volumes.select(
        col("ticker").alias("symbol"), "dollar_volume"
    )
    return order_flow.join(average_volumes, "symbol", "left").select(
        "symbol",
        "side",
        "order_count",
        "shares",
        "notional",
        "dollar_volume",
        try_divide("notional", "dollar_volume").alias("participation"),
        "largest_account_id",
    )


def compute_band_exposure(
    accounts: DataFrame,
    positions: DataFrame,
    current_prices: DataFrame,
    report: DataFrame,
) -> DataFrame:
    """Value each account's holdings, broken down by each stock's band position in the price report.

    A holding without a quantity or a price is counted as ``unvalued`` and excluded from the sums.
    """
    stocks = current_prices.join(report.select("ticker", "position"), "ticker", "left")
    market_value = col("qty") * col("current_price")
    band_position = col("position")

    def sum_value_if(condition: Column) -> Column:
        return F.sum(when(condition, market_value))

    aggregations = {
        "holdings": count("*"),
        "unvalued": count_if(market_value.isNull()),
        "market_value": F.sum(market_value),
        "value_below": sum_value_if(band_position == BELOW),
        "value_within": sum_value_if(band_position == WITHIN),
        "value_above": sum_value_if(band_position == ABOVE),
        "value_unrated": sum_value_if(band_position.isNull()),
    }
    account_totals = (
        lookup_join(
            positions, stocks.withColumnRenamed("ticker", "symbol"), ["symbol"], "left"
        )
        .groupBy("account_id")
        .agg(*[column.alias(name) for name, column in aggregations.items()])
    )
    exposure = accounts.select("account_id", "cash").join(
        account_totals, "account_id", "left"
    )
    return exposure.fillna(0, subset=list(aggregations))


def screen_by_value_and_rsi(
    report: DataFrame, signals: DataFrame, rules: OrderRules = OrderRules()
) -> DataFrame:
    """Classify stocks by whether valuation and RSI agree, and rank by PEG within each verdict."""
    band_position = col("position")
    rsi = col("rsi")
    verdict = (
        when((band_position == BELOW) & (rsi < rules.buy_below), "cheap_oversold")
        .when((band_position == ABOVE) & (rsi > rules.sell_above), "dear_overbought")
        .otherwise("neutral")
    )
    classified = report.join(signals, "ticker").select(
        "ticker",
        "current_price",
        "position",
        "peg_ratio",
        "rsi",
        verdict.alias("verdict"),
    )
    peg_sort_order = [asc_nulls_last("peg_ratio"), "ticker"]
    return with_rank(materialize(classified), "peg_rank", ["verdict"], peg_sort_order)
