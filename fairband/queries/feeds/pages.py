"""Extract values from the stored web pages and identify pages that need refetching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fairband.plans.forward_pe import export_history_json
from fairband.sinks.warehouse import Warehouse
from fairband.sources import pages
from fairband.sources.feeds import Feeds


def extract_forward_pe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's quarterly forward P/E values with their labels and table positions."""
    return pages.explode_page_values(
        pages.parse_pages(Feeds(spark, data_dir).read("forward_pe_pages"))
    )


def page_fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's outcome (success or failure reason) and flag the tickers to refetch."""
    return pages.get_fetch_outcomes(Feeds(spark, data_dir).read("forward_pe_pages"))


def history_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each ticker's most recently parsed history as JSON Lines and return the export."""
    return export_history_json(Feeds(spark, data_dir), Warehouse(spark))
