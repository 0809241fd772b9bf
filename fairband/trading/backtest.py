"""Backtest the order rules over the full history, with one simulated account per watchlist.

Whether an order could fill depends only on market data, so Spark finds these *fill candidates* for
all watchlists at once. Cash and holdings are the only state carried between days. A short loop per
watchlist updates them over its fill candidates, of which there are at most ten per session.

Holdings are tracked in *base shares*, the share count before any corporate action. The cumulative
product of action ratios, ``price_scale``, converts them, so actions need no separate step.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lag,
    lead,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    trunc,
    try_divide,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fairband.functions.dates import month_key
from fairband.functions.numbers import NOISE_DECIMALS, round_half_even
from fairband.operators.blocks import join_in_blocks
from fairband.operators.ranking import top_n_per_group
from fairband.runtime import materialize, spread, estimate_task_count
from fairband.technical import factors
from fairband.trading.orders import BUY, SELL, OrderRules

STARTING_CASH = 100_000.0

FILL_SCHEMA = """list_id bigint, date date, ticker string, side string, qty double, price double,
    base_shares_after double"""


def build_daily_market_data(grid: DataFrame, rules: OrderRules) -> DataFrame:
    """Return the published signals with the grid's ``day_close``, which orders are filled against.

    A row is kept only if its RSI can trigger an order or displace another candidate, or if it may
    hold the ticker's last close of the month.
    """
    required_factors = {"rsi": factors.rsi(), "bollinger": factors.bollinger_bands()}
    published_cols = ("close", "rsi", "bollinger_lower", "bollinger_upper")
    month = trunc("date", "month")
    next_close_month = lead(when(col("day_close").isNotNull(), month)).over(
        factors.ticker_window()
    )
    market_data = factors.with_factors(grid, required_factors).select(
        "ticker",
        "date",
        "price_scale",
        "day_close",
        (~month.eqNullSafe(next_close_month)).alias("may_end_month"),
        *(round_half_even(col(name)).alias(name) for name in published_cols),
    )
    is_relevant = (
        _is_oversold(rules) | _is_overbought_or_null(rules) | col("may_end_month")
    )
    return market_data.where(is_relevant).drop("may_end_month")


def find_fill_candidates(
    market_data: DataFrame, members: DataFrame, rules: OrderRules
) -> DataFrame:
    """Find each watchlist's candidates whose limit ``price`` was reached by the day's close.

    Only oversold, overbought or null-RSI tickers can displace a candidate from its end of the
    ranking, so the rest are filtered out before the watchlist join. All fill candidates of a
    watchlist are in the same ``block``.
    """
    rsi = col("rsi")
    price = col("price")
    is_buy = col("side") == BUY
    sides = array(
        when(_is_oversold(rules), BUY), when(_is_overbought_or_null(rules), SELL)
    )
    is_limit_reached = when(is_buy, col("day_close") <= price).otherwise(
        col("day_close") >= price
    )
    eligible_signals = (
        market_data.withColumn("side", explode(array_compact(sides)))
        .withColumn(
            "price", expr(f"if(side = '{BUY}', bollinger_lower, bollinger_upper)")
        )
        .withColumn(
            "fills",
            rsi.isNotNull() & (col("close") > 0) & (price > 0) & is_limit_reached,
        )
        .select(
            "ticker", "date", "side", "rsi", "close", "price", "price_scale", "fills"
        )
    )
    side_sort_order = [
        when(is_buy, rsi).otherwise(-rsi).asc_nulls_first(),
        when(is_buy, col("ticker")),
        desc("ticker"),
    ]
    watchlist_signals = _expand_by_watchlist(eligible_signals, members)
    group_cols = ["list_id", "date", "side", "block"]
    candidates = top_n_per_group(
        watchlist_signals, group_cols, side_sort_order, rules.candidates
    )
    return candidates.where("fills").drop("fills", "rsi")


def simulate_fills(
    fill_candidates: DataFrame, starting_cash: float, rules: OrderRules
) -> DataFrame:
    """Return the fill log. Buys are sized on the day's opening cash; sells close the position."""
    schema = StructType.fromDDL(FILL_SCHEMA)
    cash_slices = rules.cash_slices
    min_gain = rules.min_gain
    arrow_schema = to_arrow_schema(schema)
    watchlist_window = Window.partitionBy("list_id", "block").orderBy("date", "ticker")
    flag_cols = {
        "opens_list": lag("date").over(watchlist_window).isNull(),
        "opens_day": ~lag("date").over(watchlist_window).eqNullSafe(col("date")),
        "is_buy": col("side") == BUY,
    }
    input_cols = [*flag_cols, "ticker", "close", "price", "price_scale"]

    def simulate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [
                batch[name].to_numpy(zero_copy_only=False).tolist()
                for name in input_cols
            ]
            quantities, shares_after = [], []
            for is_new_list, is_new_day, is_buy, ticker, close, price, scale in zip(
                *columns
            ):
                if is_new_list:
                    cash, holdings = starting_cash, {}
                if is_new_day:
                    budget = cash / cash_slices
                base_shares, cost_basis = holdings.get(ticker, (0.0, 0.0))
                if is_buy:
                    qty = float(math.floor(round(budget / close, NOISE_DECIMALS)))
                    new_position = (base_shares + qty * scale, cost_basis + qty * price)
                    cash_outflow = qty * price
                else:
                    held_qty = base_shares / scale
                    meets_min_gain = (
                        cost_basis
                        and round(held_qty * close / cost_basis - 1, NOISE_DECIMALS)
                        >= min_gain
                    )
                    qty = held_qty if meets_min_gain else 0.0
                    new_position = (0.0, 0.0)
                    cash_outflow = -qty * price
                if qty > 0:
                    cash, holdings[ticker] = cash - cash_outflow, new_position
                quantities.append(qty)
                shares_after.append(new_position[0])
            order_data = {name: batch[name] for name in batch.schema.names}
            order_data |= {"qty": quantities, "base_shares_after": shares_after}
            orders = pa.RecordBatch.from_pydict(order_data, arrow_schema)
            yield orders.filter(pc.greater(orders["qty"], 0))

    sorted_candidates = fill_candidates.withColumns(flag_cols).sortWithinPartitions(
        "list_id", "block", "date", "ticker"
    )
    return sorted_candidates.mapInArrow(simulate_partition, schema)


def compute_monthly_results(
    fills: DataFrame,
    market_data: DataFrame,
    watchlists: DataFrame,
    starting_cash: float,
) -> DataFrame:
    """Compute each watchlist's fill counts, ending cash and market value per market data month."""
    month = month_key(col("date")).alias("yyyymm")
    is_buy = col("side") == BUY
    # Safe to collect: one row per calendar month.
    months = sorted(
        row.yyyymm for row in market_data.select(month).distinct().collect()
    )
    tasks = estimate_task_count(
        fills.sparkSession, fills.count() + watchlists.count() * len(months)
    )
    market_values = _compute_market_values(fills, market_data, months, tasks)

    month_spine = watchlists.select(
        "list_id", explode(_month_array(months)).alias("yyyymm")
    )
    proceeds = F.sum(when(is_buy, -1).otherwise(1) * col("qty") * col("price"))
    cumulative_proceeds = F.sum(proceeds).over(
        Window.partitionBy("list_id").orderBy("yyyymm")
    )
    return (
        month_spine.unionByName(market_values, allowMissingColumns=True)
        .unionByName(fills.withColumn("yyyymm", month), allowMissingColumns=True)
        .transform(spread, tasks, "list_id")
        .groupBy("list_id", "yyyymm")
        .agg(
            count_if(is_buy).alias("buys"),
            count_if(~is_buy).alias("sells"),
            (starting_cash + coalesce(cumulative_proceeds, lit(0.0))).alias("cash"),
            coalesce(F.sum("value"), lit(0.0)).alias("market_value"),
        )
    )


def _is_oversold(rules: OrderRules) -> Column:
    return col("rsi") < rules.buy_below


def _is_overbought_or_null(rules: OrderRules) -> Column:
    return col("rsi").isNull() | (col("rsi") > rules.sell_above)


def _expand_by_watchlist(df: DataFrame, members: DataFrame) -> DataFrame:
    """Replicate each ticker's rows for every watchlist that contains it.

    Rows are shuffled as one array per ticker, bounded by the calendar length, and exploded only in
    the task that ranks and simulates the watchlist. Tasks are sized by the exploded row count.
    """
    history = collect_list(struct(*df.columns[1:])).alias("rows")
    ticker_histories = materialize(df.groupBy("ticker").agg(history))
    members = materialize(members.select("list_id", "ticker"))
    history_lengths = ticker_histories.select("ticker", size("rows").alias("length"))
    fan_out = members.groupBy("ticker").count().join(history_lengths, "ticker")
    (exploded_row_count,) = fan_out.agg(F.sum(col("count") * col("length"))).first()
    tasks = estimate_task_count(df.sparkSession, exploded_row_count or 0)
    joined = join_in_blocks(members, ticker_histories, "ticker", "list_id", tasks)
    return joined.select("block", "list_id", "ticker", inline("rows"))


def _compute_market_values(
    fills: DataFrame, market_data: DataFrame, months: Sequence[int], tasks: int
) -> DataFrame:
    """Compute each watchlist's holdings ``value`` at every month end with open positions."""
    month = month_key(col("date"))
    base_close = max_by(try_divide("day_close", "price_scale"), "date").alias(
        "base_close"
    )
    closes_by_month = market_data.dropna(subset="day_close").groupBy(
        "ticker", month.alias("yyyymm")
    )
    sorted_closes = sort_array(collect_list(struct("yyyymm", "base_close"))).alias(
        "closes"
    )
    close_series = (
        _forward_fill_months(closes_by_month.agg(base_close), ["ticker"], months)
        .groupBy("ticker")
        .agg(sorted_closes)
    )

    # Every series ends with the last month, so use negative indexes: the last month is -1.
    start = (array_position(_month_array(months), month) - len(months) - 1).cast("int")
    next_start = lead("start", 1, 0).over(
        Window.partitionBy("list_id", "ticker").orderBy("date")
    )
    holding_periods = (
        spread(fills, tasks, "list_id")
        .withColumn("start", start)
        .withColumn("length", next_start - col("start"))
        .where((col("base_shares_after") > 0) & (col("length") > 0))
        .select("list_id", "ticker", "base_shares_after", "start", "length")
    )
    holding_period_closes = inline(F.slice("closes", "start", "length"))
    return (
        join_in_blocks(holding_periods, close_series, "ticker", "list_id", tasks)
        .select("block", "list_id", "base_shares_after", holding_period_closes)
        .groupBy("block", "list_id", "yyyymm")
        .agg(F.sum(col("base_shares_after") * col("base_close")).alias("value"))
        .drop("block")
    )


def _month_array(months: Sequence[int]) -> Column:
    return lit(list(months)).cast("array<int>")


def _forward_fill_months(
    df: DataFrame, key_cols: Sequence[str], months: Sequence[int]
) -> DataFrame:
    """Forward-fill each row across ``months`` until the next row with the same key."""
    next_row_month = lead("yyyymm").over(
        Window.partitionBy(*key_cols).orderBy("yyyymm")
    )

    def is_in_fill_range(month: Column) -> Column:
        return (month >= col("yyyymm")) & coalesce(month < col("until"), lit(True))

    filled_month = explode(F.filter(_month_array(months), is_in_fill_range))
    return (
        df.withColumn("until", next_row_month)
        .withColumn("yyyymm", filled_month)
        .drop("until")
    )
