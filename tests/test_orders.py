"""Tests for the order rules using cases with known results."""

import pytest

from fairband.trading.orders import OrderRules, build_market_wide_orders
from tests.support.landing import NEXT_SESSION, collect_sorted_rows


@pytest.fixture
def orders(spark):
    """Return an order builder for RSI values in rank order, with a close of 30 and bands of 28.5 and 33."""

    def build_orders(rsi_by_ticker, cash_by_account, positions=(), rules=OrderRules()):
        signals_df = spark.createDataFrame(
            [
                (ticker, NEXT_SESSION, rsi, rank, 30.0, 28.5, 33.0)
                for rank, (ticker, rsi) in enumerate(rsi_by_ticker.items(), 1)
            ],
            """ticker string, date date, rsi double, rsi_rank long, close double,
            bollinger_lower double, bollinger_upper double""",
        )
        accounts_df = spark.createDataFrame(
            cash_by_account.items(), "account_id long, cash double"
        )
        positions_df = spark.createDataFrame(
            list(positions),
            "account_id long, symbol string, qty long, unrealized_plpc double",
        )
        orders_df = build_market_wide_orders(
            signals_df, accounts_df, positions_df, rules
        )
        return collect_sorted_rows(
            orders_df, "account_id", "seq", "side", "symbol", "qty", "limit_price"
        )

    return build_orders


def test_sell_requires_high_rsi_minimum_gain_and_long_position(orders):
    rsi = {
        "AT": 80.0,
        "SOLD": 80.01,
        "SMALL_GAIN": 90.0,
        "SHORT": 91.0,
        "NOT_HELD": 92.0,
    }
    positions = [(1, "AT", 5, 0.05), (1, "SOLD", 7, 0.05), (1, "SMALL_GAIN", 5, 0.049)]
    positions += [(1, "SHORT", -5, 0.5), (99, "SOLD", 1, 1.0)]
    assert orders(rsi, {1: None}, positions) == [(1, 1, "sell", "SOLD", 7, 33)]


def test_buy_allocates_ten_percent_of_cash_with_limit_at_lower_band(orders):
    cash = {1: 10_000.0, 2: 100.0, 3: -9000.0, 4: None, 5: 1e30, 6: 300 * 2.0**63}
    assert orders({"LOW": 19.99, "AT": 20.0}, cash) == [(1, 1, "buy", "LOW", 33, 28.5)]


def test_sells_precede_buys_and_buys_are_sized_from_initial_cash(orders):
    rsi = {f"B{n}": float(n) for n in range(7)} | {"S": 99.0}
    batch = orders(rsi, {1: 600.0}, [(1, "S", 4, 0.5), (1, "B0", 9, 0.5)])
    assert batch[0] == (1, 1, "sell", "S", 4, 33)
    assert batch[1:] == [(1, n + 2, "buy", f"B{n}", 2, 28.5) for n in range(5)]


def test_null_rsi_tickers_count_toward_sell_candidate_limit(orders):
    rsi = {"HOT": 95.0} | dict.fromkeys("ABCDE")
    positions = [(1, "HOT", 3, 0.5)]
    assert orders(rsi, {1: 0.0}, positions) == []
    assert orders(rsi, {1: 0.0}, positions, OrderRules(candidates=6)) == [
        (1, 1, "sell", "HOT", 3, 33)
    ]
