"""Broker accounts and positions, whose numeric fields arrive as strings."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, posexplode, when

from fairband.functions.numbers import parse_integer, parse_number
from fairband.operators.lookup import lookup_join
from fairband.sources.feeds import Feeds

Parsers = Mapping[str, Callable[[Column], Column]]

ACCOUNT_PARSERS: Parsers = {"cash": parse_number}
POSITION_PARSERS: Parsers = {"qty": parse_integer, "unrealized_plpc": parse_number}


def _parse_columns(df: DataFrame, parsers: Parsers) -> DataFrame:
    return df.withColumns({name: parse(col(name)) for name, parse in parsers.items()})


def scan_accounts(feeds: Feeds) -> DataFrame:
    """Read each account's watchlist ID and cash balance. Unparseable cash becomes null."""
    accounts = _parse_columns(feeds.read("broker_accounts"), ACCOUNT_PARSERS)
    return accounts.select("account_id", "list_id", "cash")


def scan_positions(feeds: Feeds) -> DataFrame:
    """Read deduplicated positions. An unparseable quantity or unrealized gain becomes null."""
    positions = _parse_columns(feeds.read("broker_positions"), POSITION_PARSERS)
    return positions.dropDuplicates(["account_id", "symbol"])


def scan_held_tickers(feeds: Feeds) -> DataFrame:
    """Read the ``ticker`` of every position."""
    return feeds.read("broker_positions").select(col("symbol").alias("ticker"))


def build_portfolio(accounts: DataFrame, positions: DataFrame) -> DataFrame:
    """Join parsed positions with the cash balance of their parsed accounts.

    An account without positions gets one row with a null symbol. Positions with no matching
    account are dropped.
    """
    cash_df = accounts.select("account_id", "cash")
    cash_only_df = cash_df.join(
        positions.select("account_id").distinct(), "account_id", "anti"
    )
    holdings_df = lookup_join(positions, cash_df, ["account_id"])
    return holdings_df.unionByName(cash_only_df, allowMissingColumns=True)


def find_unparseable_values(accounts: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the ``field`` and ``text`` of every non-null raw value that fails numeric parsing."""

    def find_parse_errors(df: DataFrame, key: list[str], parsers: Parsers) -> DataFrame:
        error_columns = [
            when(parse(col(name)).isNull(), col(name)).alias(name)
            for name, parse in parsers.items()
        ]
        return df.unpivot(key, error_columns, "field", "text").dropna(subset="text")

    position_errors = find_parse_errors(
        positions, ["account_id", "symbol"], POSITION_PARSERS
    ).distinct()
    account_errors = find_parse_errors(accounts, ["account_id"], ACCOUNT_PARSERS)
    return position_errors.unionByName(account_errors, allowMissingColumns=True)


def open_orders(accounts: DataFrame) -> DataFrame:
    """Explode each account's open orders into rows, with the 1-based array position as ``seq``."""
    exploded_df = accounts.select(
        "account_id", posexplode("open_orders").alias("index", "order")
    )
    return exploded_df.filter(col("order").isNotNull()).select(
        "account_id", (col("index") + 1).alias("seq"), "order.*"
    )
