"""Compute and store order rule backtests and per-account value at risk."""

from __future__ import annotations

from datetime import date

from fairband.operators.lookup import lookup_join
from fairband.runtime import materialize
from fairband.sinks.warehouse import Warehouse
from fairband.sources.bars import (
    estimate_grid_tasks,
    scan_actions,
    scan_bars,
    scan_current_prices,
)
from fairband.sources.broker import scan_held_tickers, scan_accounts, scan_positions
from fairband.sources.feeds import Feeds
from fairband.sources.watchlists import get_tickers_by_watchlist
from fairband.technical import factors
from fairband.technical.factor_table import factor_table
from fairband.technical.grid import session_grid
from fairband.trading import backtest
from fairband.trading.orders import OrderRules
from fairband.trading.value_at_risk import NUM_SCENARIOS, compute_value_at_risk


def backtest_watchlists(
    feeds: Feeds,
    warehouse: Warehouse,
    starting_cash: float = backtest.STARTING_CASH,
    rules: OrderRules = OrderRules(),
) -> None:
    """Backtest every watchlist over the full history and overwrite the fills and monthly results."""
    bars = scan_bars(feeds)
    actions = scan_actions(feeds)
    grid = session_grid(
        bars,
        actions,
        feeds.calendar,
        tasks=estimate_grid_tasks(feeds),
        with_day_close=True,
    )
    market_data = materialize(backtest.build_daily_market_data(grid, rules))
    watchlists = feeds.read("watchlists")
    fill_candidates = backtest.find_fill_candidates(
        market_data, get_tickers_by_watchlist(watchlists), rules
    )
    warehouse.backtest_fills.overwrite(
        backtest.simulate_fills(fill_candidates, starting_cash, rules)
    )

    fills = warehouse.backtest_fills.read()
    warehouse.backtest_months.overwrite(
        backtest.compute_monthly_results(fills, market_data, watchlists, starting_cash)
    )


def store_value_at_risk(feeds: Feeds, warehouse: Warehouse, run_date: date) -> None:
    """Overwrite the run date's risk metrics for every account with a priced position."""
    last_session = feeds.calendar.session_after(run_date)
    first_session = feeds.calendar.sessions_before(last_session, NUM_SCENARIOS - 1)
    accounts = scan_accounts(feeds).select("account_id")
    risk_metrics = compute_value_at_risk(
        lookup_join(scan_positions(feeds), accounts, ["account_id"], "semi"),
        scan_current_prices(feeds, run_date, scan_held_tickers(feeds)),
        factor_table(
            feeds, {"daily_return": factors.returns()}, first_session, last_session
        ),
        [day for day in feeds.calendar.dates if first_session <= day <= last_session],
    )
    warehouse.account_risk.overwrite_partition(run_date, risk_metrics)
