"""Limit orders from ranked signals: take profits in overbought holdings, bid for oversold stocks.

Orders are returned as rows. Downstream consumers are responsible for submitting them to a broker.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_contains,
    asc,
    col,
    collect_list,
    desc,
    inline,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from fairband.operators.lookup import lookup_join
from fairband.operators.ranking import top_n_per_group
from fairband.technical.signals import NUM_CANDIDATES
from fairband.technical.studies import OVERBOUGHT_ABOVE, OVERSOLD_BELOW

BUY, SELL = "buy", "sell"

# Terms applied to every order.
DEFAULT_ORDER_TERMS = {"type": "limit", "time_in_force": "day", "extended_hours": True}

ORDER_COLUMNS = (
    "account_id",
    "date",
    "seq",
    "symbol",
    "qty",
    "side",
    "type",
    "time_in_force",
    "limit_price",
    "extended_hours",
)


@dataclass(frozen=True)
class OrderRules:
    """The parameters of the strategy.

    ``candidates`` tickers are taken from each end of the RSI ranking before any threshold is
    applied. A holding is sold only if its gain is at least ``min_gain``. Each buy spends one of
    ``cash_slices`` equal parts of the account's cash.
    """

    candidates: int = NUM_CANDIDATES
    buy_below: float = OVERSOLD_BELOW
    sell_above: float = OVERBOUGHT_ABOVE
    min_gain: float = 0.05
    cash_slices: int = 10


def select_buy_candidates(
    signals: DataFrame, group_cols: Sequence[str], count: int = NUM_CANDIDATES
) -> DataFrame:
    """Select the first ``count`` rows per group by RSI rank."""
    return top_n_per_group(signals, group_cols, [asc("rsi_rank")], count)


def select_sell_candidates(
    signals: DataFrame, group_cols: Sequence[str], count: int = NUM_CANDIDATES
) -> DataFrame:
    """Select the last ``count`` rows per group by RSI rank. Null RSIs count toward the limit."""
    return top_n_per_group(signals, group_cols, [desc("rsi_rank")], count)


def select_trade_candidates(
    signals: DataFrame, group_cols: Sequence[str], rules: OrderRules
) -> DataFrame:
    """Select candidates past their RSI threshold: buys at the lower band, sells at the upper."""

    def build_priced_candidates(
        candidates: DataFrame, side: str, band_col: str
    ) -> DataFrame:
        candidate_struct = struct(
            "date",
            col("ticker").alias("symbol"),
            lit(side).alias("side"),
            "rsi_rank",
            "close",
            col(band_col).alias("limit_price"),
        )
        return candidates.select(*group_cols, candidate_struct.alias("idea"))

    oversold = select_buy_candidates(signals, group_cols, rules.candidates).filter(
        col("rsi") < rules.buy_below
    )
    overbought = select_sell_candidates(signals, group_cols, rules.candidates).filter(
        col("rsi") > rules.sell_above
    )
    return build_priced_candidates(oversold, BUY, "bollinger_lower").unionByName(
        build_priced_candidates(overbought, SELL, "bollinger_upper")
    )


def filter_held_candidates(
    account_candidates: DataFrame, positions: DataFrame
) -> DataFrame:
    """Keep the sell candidates that match a held position, and add its quantity and gain.

    The join key (account, symbol) is unique, so a widely held stock causes no skew.
    """
    return account_candidates.filter(col("side") == SELL).join(
        positions, ["account_id", "symbol"]
    )


def build_sell_orders(
    account_candidates: DataFrame, positions: DataFrame, rules: OrderRules
) -> DataFrame:
    """Build orders to sell held candidates in full once their gain reaches ``rules.min_gain``."""
    held_candidates = filter_held_candidates(account_candidates, positions)
    return held_candidates.filter(col("unrealized_plpc") >= rules.min_gain).drop(
        "unrealized_plpc"
    )


def build_buy_orders(account_candidates: DataFrame, rules: OrderRules) -> DataFrame:
    """Build buy orders for as many whole shares as one cash slice covers at the last close.

    Every buy is sized from the full cash balance, regardless of existing positions.
    """
    shares = try_divide(col("cash") / rules.cash_slices, "close")
    qty = when(shares < 2.0**63, shares.try_cast("bigint"))
    return account_candidates.filter(col("side") == BUY).withColumn("qty", qty)


def build_order_batch(sells: DataFrame, buys: DataFrame) -> DataFrame:
    """Sequence each account's executable orders: sells first to free up cash, then buys."""
    account_window = Window.partitionBy("account_id").orderBy(
        col("side") == BUY, "rsi_rank"
    )
    is_executable = (col("qty") > 0) & col("limit_price").isNotNull()
    return (
        sells.unionByName(buys)
        .filter(is_executable)
        .withColumn("seq", row_number().over(account_window))
    )


def with_order_terms(batch: DataFrame) -> DataFrame:
    """Add the default terms to each order."""
    terms = {name: lit(value) for name, value in DEFAULT_ORDER_TERMS.items()}
    return batch.withColumns(terms).select(*ORDER_COLUMNS)


def build_market_wide_orders(
    signals: DataFrame,
    accounts: DataFrame,
    positions: DataFrame,
    rules: OrderRules = OrderRules(),
) -> DataFrame:
    """Build orders for all accounts from one session's market-wide ranking.

    There are at most ``2 * rules.candidates`` candidates, added to accounts as a scalar subquery.
    """
    candidates = (
        select_trade_candidates(signals, ["date"], rules)
        .agg(collect_list("idea"))
        .scalar()
    )
    account_candidates = accounts.withColumn("ideas", candidates).select(
        "account_id", "cash", inline("ideas")
    )
    candidate_positions = positions.filter(
        array_contains(candidates["symbol"], col("symbol"))
    )
    return _build_orders(account_candidates, candidate_positions, rules)


def build_account_candidates(
    signals: DataFrame, accounts: DataFrame, rules: OrderRules
) -> DataFrame:
    """Join each watchlist's few trade candidates to every account that follows it."""
    by_watchlist = select_trade_candidates(signals, ["list_id"], rules).groupBy(
        "list_id"
    )
    candidates = by_watchlist.agg(collect_list("idea").alias("ideas"))
    return lookup_join(accounts, candidates, ["list_id"]).select(
        "account_id", "cash", inline("ideas")
    )


def watchlist_orders(
    signals: DataFrame,
    accounts: DataFrame,
    positions: DataFrame,
    rules: OrderRules = OrderRules(),
) -> DataFrame:
    """Build each account's orders from one session's ranking of the watchlist it follows."""
    return _build_orders(
        build_account_candidates(signals, accounts, rules), positions, rules
    )


def _build_orders(
    account_candidates: DataFrame, positions: DataFrame, rules: OrderRules
) -> DataFrame:
    batch = build_order_batch(
        build_sell_orders(account_candidates, positions, rules),
        build_buy_orders(account_candidates, rules),
    )
    return with_order_terms(batch)


def order_actions(previous_orders: DataFrame, new_orders: DataFrame) -> DataFrame:
    """Return the broker actions: ``cancel`` every previous order and ``place`` every new one."""
    return previous_orders.withColumn("action", lit("cancel")).unionByName(
        new_orders.withColumn("action", lit("place")), allowMissingColumns=True
    )
