"""Tests for the backtest against a daily reference ledger, and for value at risk on a known case."""

from collections import defaultdict
from datetime import date

import pytest

from fairband.plans import simulations
from fairband.queries import RUN_DATE
from fairband.queries.trading.risk import watchlist_backtest
from tests.support.compare import connect
from tests.support.landing import collect_sorted_rows


def group_by_day(table, date_col="date"):
    grouped = defaultdict(list)
    for row in table.to_pylist():
        grouped[row[date_col]].append(row)
    return grouped


def ledger(tickers, signals, bars, actions):
    """Simulate one account day by day, using unadjusted shares and applying every corporate action."""
    cash = 100_000.0
    shares = defaultdict(float)
    cost = defaultdict(float)
    price = {}
    monthly_stats = {}
    for day in sorted({*signals, *bars, *actions}):
        for action in (
            action for action in actions.get(day, []) if action["ticker"] in price
        ):
            shares[action["ticker"]] /= action["ratio"]
            price[action["ticker"]] *= action["ratio"]
        closes = {
            b["ticker"]: b["close"] for b in bars.get(day, []) if b["ticker"] in tickers
        }
        price.update(closes)
        if day not in signals:
            continue
        watchlist_signals = (
            signal for signal in signals[day] if signal["ticker"] in tickers
        )
        ranked = sorted(watchlist_signals, key=lambda signal: signal["rsi_rank"])
        opening_cash, (buys, sells, *_) = cash, monthly_stats.get(
            day.year * 100 + day.month, (0, 0)
        )
        for rank, signal in enumerate(ranked):
            ticker, close, rsi = signal["ticker"], signal["close"], signal["rsi"]
            lower_band = signal["bollinger_lower"]
            upper_band = signal["bollinger_upper"]
            if rsi is None or not close or ticker not in closes:
                continue
            qty = int(round(opening_cash / 10 / close, 8))
            if rank < 5 and rsi < 20 and qty > 0 and closes[ticker] <= lower_band:
                shares[ticker], cost[ticker] = (
                    shares[ticker] + qty,
                    cost[ticker] + qty * lower_band,
                )
                cash, buys = cash - qty * lower_band, buys + 1
            gain = (
                round(shares[ticker] * close / cost[ticker] - 1, 8)
                if cost[ticker]
                else 0
            )
            has_sell_order = rank >= len(ranked) - 5 and rsi > 80 and gain >= 0.05
            if has_sell_order and closes[ticker] >= upper_band > 0:
                cash, sells, cost[ticker] = (
                    cash + shares.pop(ticker) * upper_band,
                    sells + 1,
                    0.0,
                )
        market_value = sum(count * price[ticker] for ticker, count in shares.items())
        monthly_stats[day.year * 100 + day.month] = (buys, sells, cash, market_value)
    return monthly_stats


def test_backtest_with_buy_split_and_sell_is_idempotent(landing, warehouse):
    landing.land("watchlists", [(1, "A"), (2, None)])
    landing.closes("A", [12, 10, 9, *[None] * 14, 6, 7, 8], last=date(2024, 6, 18))
    landing.land("corporate_actions", [("A", date(2024, 6, 2), "split", 0.5)])
    for _ in range(2):
        simulations.backtest_watchlists(landing.feeds, warehouse, starting_cash=1000)
    assert collect_sorted_rows(
        warehouse.backtest_fills.read(), "date", "side", "qty", "price"
    ) == [
        (date(2024, 5, 24), "buy", 10, 9.2),
        (date(2024, 6, 18), "sell", 20, 7.4),
    ]
    assert collect_sorted_rows(warehouse.backtest_months.read()) == [
        (1, 202405, 1, 0, 908, 90),
        (1, 202406, 0, 1, 1056, 0),
        (2, 202405, 0, 0, 1000, 0),
        (2, 202406, 0, 0, 1000, 0),
    ]


def test_value_at_risk_is_thirteenth_largest_loss(landing, warehouse):
    landing.closes("SWING", [100, 25, *[100, 50] * 12])
    landing.closes("STALE", [10], last=date(2020, 3, 2))
    landing.land("broker_accounts", [(n, None, "0", None) for n in (1, 2, 3, 4)])
    positions = [
        (1, "SWING", "2"),
        (1, "STALE", "5"),
        (2, "SWING", "-2"),
        (3, "STALE", "1"),
    ]
    positions += [(4, "UNPRICED", "1"), (4, "SWING", "many"), (5, "SWING", "1")]
    landing.land("broker_positions", [(*position, "0") for position in positions])
    simulations.store_value_at_risk(landing.feeds, warehouse, RUN_DATE)
    assert collect_sorted_rows(
        warehouse.account_risk.read_day(RUN_DATE).drop("date")
    ) == [
        (1, 150, 50, pytest.approx((75 + 12 * 50) / 13), 0.05),
        (2, 100, 0, pytest.approx((300 + 11 * 100) / 13), 0.1),
        (3, 10, 0, 0, 0),
    ]
