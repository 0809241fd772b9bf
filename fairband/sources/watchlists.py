"""Parse comma-separated watchlists and join them to ticker data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, col, posexplode, split, transform

from fairband.functions.text import strip
from fairband.operators.lookup import lookup_join


def _explode_entries(watchlists_df: DataFrame) -> DataFrame:
    entries = array_remove(transform(split("custom_asset_list", ","), strip), "")
    exploded_df = watchlists_df.select(
        "list_id", posexplode(entries).alias("index", "ticker")
    )
    return exploded_df.select("list_id", "ticker", (col("index") + 1).alias("position"))


def get_tickers_by_watchlist(watchlists_df: DataFrame) -> DataFrame:
    """Return each watchlist's distinct tickers with the ``position`` of their first occurrence.

    Entries are trimmed and blank ones are dropped. Case is preserved.
    """
    grouped_entries = _explode_entries(watchlists_df).groupBy("list_id", "ticker")
    return grouped_entries.agg(F.min("position").alias("position"))


def get_watched_tickers(watchlists_df: DataFrame) -> DataFrame:
    """Return the distinct tickers across all watchlists."""
    return _explode_entries(watchlists_df).select("ticker").distinct()


def restrict_to_watchlists(df: DataFrame, watchlists_df: DataFrame) -> DataFrame:
    """Keep the rows of watched tickers, without duplicating those on multiple watchlists."""
    return lookup_join(df, get_watched_tickers(watchlists_df), ["ticker"], "semi")


def expand_by_watchlist(df: DataFrame, watchlists_df: DataFrame) -> DataFrame:
    """Repeat each ticker's single row for every watchlist that contains it, adding ``list_id``."""
    return lookup_join(
        get_tickers_by_watchlist(watchlists_df).drop("position"), df, ["ticker"]
    )
