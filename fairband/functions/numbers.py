"""Numeric parsing, cleaning and rounding. Missing values are always null, never NaN."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_extract, rint, when

from fairband.functions.text import WHITESPACE_PATTERN

# Spreads and changes smaller than this are treated as floating-point error.
FLOAT_TOLERANCE = 1e-9

DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
INTEGER_PATTERN = r"[+-]?[0-9]+"

NOISE_DECIMALS = 8
# Doubles of this magnitude or greater have no fractional part to round.
INTEGRAL_DOUBLE_THRESHOLD = 2.0**52


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def is_positive(value: Column) -> Column:
    """Check that a value is finite and positive; ``> 0`` alone would accept NaN."""
    return (value > 0) & is_finite(value)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def parse_number(text: Column) -> Column:
    """Parse a finite ASCII decimal, or return null. A plain cast accepts ``1.5d`` and ``NaN``."""
    return finite_or_null(_extract_trimmed(text, DECIMAL_PATTERN).try_cast("double"))


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer, or return null if it is malformed or out of range."""
    return _extract_trimmed(text, INTEGER_PATTERN).try_cast("bigint")


def _extract_trimmed(text: Column, pattern: str) -> Column:
    return regexp_extract(
        text, rf"\A{WHITESPACE_PATTERN}*({pattern}){WHITESPACE_PATTERN}*\z", 1
    )


def round_half_even(value: Column, decimals: int = 2) -> Column:
    """Round half to even, first to eight decimal places and then to ``decimals``.

    The first step removes accumulated floating-point error, so a half-cent value rounds the same
    way regardless of how it was computed. Adding 0.0 normalizes negative zero.
    """
    scaled = rint(value * 10.0**NOISE_DECIMALS)
    rounded = rint(scaled / 10.0 ** (NOISE_DECIMALS - decimals)) / 10.0**decimals + 0.0
    return when(F.abs(value) < INTEGRAL_DOUBLE_THRESHOLD, rounded).otherwise(value)


def round_off_noise(value: Column) -> Column:
    """Round to eight decimal places so that floating-point error does not affect comparisons."""
    return round_half_even(value, NOISE_DECIMALS)


def round_float_columns(df: DataFrame, decimals: int = 2) -> DataFrame:
    """Round every double column for reporting."""
    double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.withColumns(
        {name: round_half_even(col(name), decimals) for name in double_cols}
    )
