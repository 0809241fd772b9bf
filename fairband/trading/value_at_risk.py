"""One-day value at risk (VaR) per account, by historical simulation on its current positions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    expr,
    greatest,
    lit,
    map_from_entries,
    map_keys,
    sort_array,
    struct,
    transform,
)

from fairband.functions.arrays import array_sum
from fairband.operators.blocks import join_in_blocks
from fairband.runtime import materialize, estimate_task_count

NUM_SCENARIOS = 250
TAIL_PERCENT = 5

# Task size is measured in narrow rows, each equivalent to about this many numeric values.
NUMBERS_PER_ROW = 8


def compute_value_at_risk(
    positions: DataFrame,
    current_prices: DataFrame,
    returns: DataFrame,
    sessions: Sequence[date],
    num_scenarios: int = NUM_SCENARIOS,
) -> DataFrame:
    """Compute each account's 95% VaR and expected shortfall (the mean loss in the worst 5%).

    A scenario is one of the ``sessions`` with its ``daily_return`` per ticker. A missing return, or
    a session missing from the calendar, counts as a zero return and lowers ``coverage``. Positions
    without a quantity or a price are excluded, and short positions have a negative value.

    Each ticker's returns are packed into an array, so a position stays one row until aggregation.
    Each account holds one sum per scenario, so the task count reflects both sums and positions.
    """
    scenario_dates = lit(list(sessions)).cast("array<date>")
    returns_by_date = map_from_entries(
        collect_list(struct("date", "daily_return"))
    ).alias("on")
    ticker_returns = (
        returns.dropna(subset="daily_return").groupBy("ticker").agg(returns_by_date)
    )
    market_data = current_prices.join(ticker_returns, "ticker", "left").select(
        col("ticker").alias("symbol"),
        "current_price",
        coalesce(array_size(map_keys("on")), lit(0)).alias("covered"),
        transform(scenario_dates, lambda day: col("on")[day]).alias("moves"),
    )
    valid_positions = materialize(
        positions.select("account_id", "symbol", "qty").dropna()
    )
    num_positions, num_accounts = valid_positions.agg(
        count("*"), approx_count_distinct("account_id")
    ).first()
    num_tasks = estimate_task_count(
        valid_positions.sparkSession,
        num_positions + num_accounts * (1 + num_scenarios // NUMBERS_PER_ROW),
    )
    priced_positions = join_in_blocks(
        valid_positions, market_data, "symbol", "account_id", num_tasks
    )
    loss_exprs = [
        f"coalesce(-sum(value * get(moves, {index})), 0)"
        for index in range(num_scenarios)
    ]
    tail_size = math.ceil(num_scenarios * TAIL_PERCENT / 100)
    tail_losses = F.slice(
        sort_array(expr(f"array({', '.join(loss_exprs)})"), asc=False), 1, tail_size
    )
    return (
        priced_positions.withColumn("value", col("qty") * col("current_price"))
        .groupBy("block", "account_id")
        .agg(
            F.sum(F.abs("value")).alias("gross_value"),
            tail_losses.alias("worst"),
            (avg("covered") / num_scenarios).alias("coverage"),
        )
        .select(
            "account_id",
            "gross_value",
            (element_at("worst", -1) + 0.0).alias("value_at_risk"),
            greatest(array_sum(col("worst")) / tail_size, "value_at_risk").alias(
                "expected_shortfall"
            ),
            "coverage",
        )
    )
