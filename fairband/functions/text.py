"""String cleaning and helpers for the symbols used as keys in raw data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, replace, substring_index

# Unlike ``trim``, this character class covers tabs, line breaks and non-breaking spaces.
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"

# Vendor FX symbols are base currency + quote currency + this suffix: EURUSD=X is USD per EUR.
FX_PAIR_SUFFIX = "=X"

# The ampersand must come first to avoid double-escaping the other two entities.
HTML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return regexp_replace(
        text,
        rf"\A{WHITESPACE_PATTERN}+|(?<!{WHITESPACE_PATTERN}){WHITESPACE_PATTERN}+\z",
        "",
    )


def escape_html(text: Column) -> Column:
    """Escape text for use as HTML element content."""
    for character, entity in HTML_ESCAPES.items():
        text = replace(text, lit(character), lit(entity))
    return text


def extract_ticker_from_url(url: Column) -> Column:
    """Extract the ticker from a page URL, taking everything after the last slash."""
    return substring_index(url, "/", -1)


def period_suffix(period_code: str) -> str:
    """Convert an estimate period code to a column name suffix: ``+1q`` becomes ``p1q``."""
    return period_code.replace("+", "p")
