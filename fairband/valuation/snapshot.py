"""Daily fundamentals snapshot with all valuation measures for each stock."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fairband.valuation.estimates import (
    AVERAGE_COLUMNS,
    RANGE_COLUMNS,
    with_converted_estimates,
)
from fairband.valuation.forward_pe import QUARTILES, with_quartiles

BAND_LOW = "estimated_forward_price_low"
BAND_HIGH = "estimated_forward_price_high"

SNAPSHOT_MEASURES = (
    "trailing_eps",
    "forward_eps",
    "trailing_pe",
    "forward_pe",
    "pe_range_low_5y",
    "pe_range_high_5y",
    *RANGE_COLUMNS,
    *QUARTILES,
    BAND_LOW,
    BAND_HIGH,
    "peg_ratio",
    *AVERAGE_COLUMNS,
)
SNAPSHOT_COLUMNS = ("ticker", "date", *SNAPSHOT_MEASURES)

SNAPSHOT_COLUMN_RENAMES = {
    "trailing_peg_ratio": "peg_ratio",
    "pe_low": "pe_range_low_5y",
    "pe_high": "pe_range_high_5y",
}


def with_forward_price_band(quotes: DataFrame, history: DataFrame) -> DataFrame:
    """Add the price band: forward EPS times the lower and upper quartiles of past forward P/E."""
    return with_quartiles(quotes, history).withColumns(
        {
            BAND_LOW: col("forward_eps") * col("forward_pe_perc_25"),
            BAND_HIGH: col("forward_eps") * col("forward_pe_perc_75"),
        }
    )


def assemble_snapshot(
    quotes_with_fx: DataFrame,
    history: DataFrame,
    pivoted_estimates: DataFrame,
    pe_ranges: DataFrame,
) -> DataFrame:
    """Build one snapshot row per quote. Missing inputs produce nulls and never drop the row.

    Only analyst estimates are converted to USD; the quote's own values are left unchanged.
    """
    quotes_with_bands = with_forward_price_band(quotes_with_fx, history)
    return (
        with_converted_estimates(quotes_with_bands, pivoted_estimates)
        .join(pe_ranges, ["ticker", "date"], "left")
        .withColumnsRenamed(SNAPSHOT_COLUMN_RENAMES)
        .select(*SNAPSHOT_COLUMNS)
    )
