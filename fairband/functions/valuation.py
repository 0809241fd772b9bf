"""Column expressions for per-stock valuation metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide, when

DEFAULT_CURRENCY = "USD"

# Position of a value relative to a band.
BELOW, WITHIN, ABOVE = "Below", "Within", "Above"


def resolve_currency(
    reporting: Column, trading: Column, default: str = DEFAULT_CURRENCY
) -> Column:
    """Return the reporting currency, falling back to trading, then default, if null or empty."""
    return (
        when(reporting != "", reporting).when(trading != "", trading).otherwise(default)
    )


def relative_change(new: Column, old: Column) -> Column:
    """Return the change as a fraction of ``abs(old)``, or null if ``old`` is zero."""
    return try_divide(new - old, F.abs(old))


def eps_growth(forward_eps: Column, trailing_eps: Column) -> Column:
    """Return expected EPS growth as a fraction; null (undefined) unless trailing EPS is positive."""
    return when(trailing_eps > 0, relative_change(forward_eps, trailing_eps))


def peg_ratio(forward_pe: Column, growth: Column) -> Column:
    """Return forward P/E per percentage point of growth, or null unless growth is positive."""
    return when(growth > 0, try_divide(forward_pe, growth * 100))


def price_position(price: Column, low: Column, high: Column) -> Column:
    """Classify a price as below, within or above an inclusive band; null if any input is null.

    Negative earnings invert the band. ``low`` is checked first, so a price between the bounds of
    an inverted band is classified as below.
    """
    position = when(price < low, BELOW).when(price > high, ABOVE).otherwise(WITHIN)
    return when(price.isNotNull() & low.isNotNull() & high.isNotNull(), position)
