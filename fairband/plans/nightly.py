"""The two nightly pipelines.

Restarting an interrupted pipeline skips its completed stages. Each pipeline returns the names of
the stages it ran.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from datetime import date

from fairband.plans.forward_pe import ingest_forward_pe
from fairband.plans.orders import place_watchlist_orders
from fairband.plans.price_report import publish_price_report
from fairband.plans.signals import store_watchlist_signals
from fairband.plans.snapshots import store_snapshot
from fairband.sinks.warehouse import RunLedger, Warehouse
from fairband.sources.feeds import Feeds
from fairband.trading.orders import OrderRules

log = logging.getLogger(__name__)


def run_valuation_chain(
    feeds: Feeds, warehouse: Warehouse, run_date: date
) -> list[str]:
    """Ingest pages into the forward P/E history, store the snapshot and publish the price report."""
    stages = {
        "forward_pe_history": lambda: ingest_forward_pe(feeds, warehouse),
        "snapshot": lambda: store_snapshot(feeds, warehouse, run_date),
        "price_report": lambda: publish_price_report(feeds, warehouse, run_date),
    }
    return _run_stages(warehouse.ledger, run_date, stages)


def run_watchlist_chain(
    feeds: Feeds, warehouse: Warehouse, run_date: date, rules: OrderRules = OrderRules()
) -> list[str]:
    """Compute each watchlist's signals from bars, then generate orders for accounts following it."""
    session = feeds.calendar.session_after(run_date)
    stages = {
        "watchlist_signals": lambda: store_watchlist_signals(
            feeds, warehouse, run_date
        ),
        "watchlist_orders": lambda: place_watchlist_orders(
            feeds, warehouse, session, rules
        ),
    }
    return _run_stages(warehouse.ledger, run_date, stages)


def _run_stages(
    ledger: RunLedger, run_date: date, stages: Mapping[str, Callable[[], object]]
) -> list[str]:
    """Run stages not yet marked done. Jobs are idempotent, so an interrupted stage is safe to rerun."""
    executed = []
    for name, run_stage in stages.items():
        if ledger.is_done(run_date, name):
            log.info("Skipping %s, which is done for %s", name, run_date)
            continue
        log.info("Running %s for %s", name, run_date)
        run_stage()
        ledger.mark_done(run_date, name)
        executed.append(name)
    return executed
