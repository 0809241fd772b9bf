"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import SparkSession

from fairband.plans import (
    forward_pe,
    loads,
    nightly,
    orders,
    price_report,
    restatement,
    signals,
    simulations,
    snapshots,
)
from fairband.runtime import build_session
from fairband.sinks import catalog
from fairband.sinks.warehouse import Warehouse
from fairband.sources.feeds import Feeds
from fairband.streaming import bars, pages, quotes
from fairband.streaming.runner import run_available_now
from fairband.trading.backtest import STARTING_CASH

STREAMS = {
    "bars": bars.bar_upserts,
    "indicators": bars.rsi_and_bands,
    "band-positions": bars.band_positions,
    "latest-quotes": quotes.latest_quotes,
    "estimates": quotes.estimates_in_dollars,
    "forward-pe": pages.forward_pe_ingest,
    "fetch-health": pages.fetch_health,
}


def create_tables(_feeds: Feeds, warehouse: Warehouse, database: str) -> None:
    """Create the database and the two valuation tables in the catalog if they do not exist."""
    catalog.create_tables(warehouse, database)


def run_stream(
    feeds: Feeds, warehouse: Warehouse, stream: str, every: str | None
) -> None:
    """Run a streaming job from its checkpoint, once or at an interval."""
    writer = STREAMS[stream](feeds, warehouse)
    if every is None:
        run_available_now(writer)
    else:
        writer.trigger(processingTime=every).start().awaitTermination()


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


DATE_ARG = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
TIMESTAMP_ARG = {"type": _instant, "required": True, "metavar": "TIME"}

# Except for COMMON_OPTIONS, each option is passed to the job parameter of the same name.
OPTIONS = {
    "--run-date": {
        **DATE_ARG,
        "required": True,
        "help": "the day on whose evening the job runs",
    },
    "--session": {
        **DATE_ARG,
        "required": True,
        "help": "the session whose stored signals to trade",
    },
    "--through": {**DATE_ARG, "help": "the last day to fill (default: all)"},
    "--redo-from": {
        **DATE_ARG,
        "help": "recompute the stored days from this one on as well",
    },
    "--ticker": {"help": "load only this ticker, whether or not it is watched"},
    "--pe-period": {
        "default": snapshots.PE_PERIOD,
        "help": "span of the P/E range, such as 18mo",
    },
    "--database": {
        "default": "valuation",
        "help": "catalog database (default: %(default)s)",
    },
    "--fetched-before": {
        **TIMESTAMP_ARG,
        "help": "use the bars known at this time (UTC by default)",
    },
    "--fetched-since": {
        **TIMESTAMP_ARG,
        "help": "merge the bars that arrived from this time on",
    },
    "--starting-cash": {
        "type": float,
        "default": STARTING_CASH,
        "help": "dollars per watchlist",
    },
    "stream": {"choices": sorted(STREAMS)},
    "--every": {"help": "keep running at this interval, such as '5 minutes'"},
    "--price-store": {
        "action": "store_true",
        "help": "take bars from what load-bars has stored",
    },
    "--conf": {
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
        "help": "Spark setting",
    },
}
COMMON_OPTIONS = ("--price-store", "--conf")

COMMANDS: dict[str, tuple[Callable[..., object], Sequence[str]]] = {
    "create-tables": (create_tables, ["--database"]),
    "load-bars": (loads.load_bars, []),
    "ingest-forward-pe": (forward_pe.ingest_forward_pe, ["--ticker"]),
    "compact-forward-pe": (forward_pe.compact_forward_pe, []),
    "export-forward-pe": (forward_pe.export_history_json, []),
    "snapshot": (snapshots.store_snapshot, ["--run-date", "--pe-period"]),
    "backfill-snapshots": (
        snapshots.backfill_snapshots,
        ["--through", "--redo-from", "--pe-period"],
    ),
    "price-report": (price_report.publish_price_report, ["--run-date"]),
    "watchlist-price-reports": (
        price_report.publish_watchlist_price_reports,
        ["--run-date"],
    ),
    "valuation-chain": (nightly.run_valuation_chain, ["--run-date"]),
    "signals": (signals.publish_signals, ["--run-date"]),
    "watchlist-signals": (signals.publish_watchlist_signals, ["--run-date"]),
    "backfill-signals": (signals.backfill_signals, ["--redo-from"]),
    "publish-rsi": (
        restatement.publish_rsi_signals,
        ["--run-date", "--fetched-before"],
    ),
    "restate-rsi": (restatement.restate_rsi_signals, ["--run-date", "--fetched-since"]),
    "orders": (orders.replace_open_orders, ["--session"]),
    "watchlist-chain": (nightly.run_watchlist_chain, ["--run-date"]),
    "value-at-risk": (simulations.store_value_at_risk, ["--run-date"]),
    "backtest": (simulations.backtest_watchlists, ["--starting-cash"]),
    "stream": (run_stream, ["stream", "--every"]),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using the first line of each job's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="fairband", description="Value, screen and trade stocks."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, (job, options) in COMMANDS.items():
        summary = job.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--feeds", required=job is not create_tables, help="input folder"
        )
        subparser.add_argument("--warehouse", required=True, help="output folder")
        for option in [*options, *COMMON_OPTIONS]:
            subparser.add_argument(option, **OPTIONS[option])
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("fairband").setLevel(logging.INFO)

    job = options.pop("job")
    spark_conf = dict(pair.split("=", 1) for pair in options.pop("conf"))
    spark = spark or build_session(f"fairband {job.__name__}", spark_conf)
    warehouse = Warehouse(spark, options.pop("warehouse"))
    price_store = loads.price_store(warehouse) if options.pop("price_store") else None
    job(
        Feeds(spark, options.pop("feeds"), price_store=price_store),
        warehouse,
        **options,
    )
