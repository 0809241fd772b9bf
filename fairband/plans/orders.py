"""Build the open orders table from stored signals.

Every run overwrites the whole table, so the previous day's orders are cleared even if there are no
new ones, and reruns create no duplicates. Requesting a session with no stored signals raises an
error, so that a mistyped date cannot cancel every order.
"""

from __future__ import annotations

from datetime import date

from fairband.plans.loads import load_broker
from fairband.sinks.warehouse import Warehouse
from fairband.sources.broker import open_orders
from fairband.sources.feeds import Feeds
from fairband.trading import orders
from fairband.trading.orders import OrderRules


def place_orders(
    feeds: Feeds, warehouse: Warehouse, session: date, rules: OrderRules = OrderRules()
) -> None:
    """Generate orders for each account from the market-wide signals stored for the session."""
    signals = warehouse.signals.read_day(session)
    accounts, positions = load_broker(feeds, warehouse)
    warehouse.open_orders.overwrite(
        orders.build_market_wide_orders(signals, accounts, positions, rules)
    )


def place_watchlist_orders(
    feeds: Feeds, warehouse: Warehouse, session: date, rules: OrderRules = OrderRules()
) -> None:
    """Generate orders for each account from the stored signals of the watchlist it follows."""
    signals = warehouse.watchlist_signals.read_day(session)
    accounts, positions = load_broker(feeds, warehouse)
    warehouse.open_orders.overwrite(
        orders.watchlist_orders(signals, accounts, positions, rules)
    )


def import_open_orders(feeds: Feeds, warehouse: Warehouse) -> None:
    """Overwrite the open orders table with the open orders reported by the broker."""
    warehouse.open_orders.overwrite(open_orders(feeds.read("broker_accounts")))


def replace_open_orders(
    feeds: Feeds, warehouse: Warehouse, session: date, rules: OrderRules = OrderRules()
) -> None:
    """Place the session's orders and log them along with cancellations of all previous orders.

    Previous orders are read from the broker feed rather than from the table being overwritten, so
    a rerun writes the same log.
    """
    place_orders(feeds, warehouse, session, rules)
    previous_orders = open_orders(feeds.read("broker_accounts"))
    actions = orders.order_actions(previous_orders, warehouse.open_orders.read())
    warehouse.order_actions.overwrite_partition(session, actions)
