"""Extract line items from quarterly financial statements."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from fairband.functions.numbers import finite_or_null
from fairband.operators.versions import deduplicate_latest


class LineItem(NamedTuple):
    """A statement line item as named by the vendor, and the output column for its amount."""

    statement_kind: str
    line_item: str
    column: str

    def matches(self) -> Column:
        """Return a predicate that selects the statement rows for this line item."""
        matches_kind = col("statement_kind") == self.statement_kind
        return matches_kind & (col("line_item") == self.line_item)


# The two line items used to derive earnings per share.
NET_INCOME = LineItem("income", "Net Income", "net_income")
SHARES_ISSUED = LineItem("balance", "Share Issued", "shares")


def extract_statement_item(statements_df: DataFrame, item: LineItem) -> DataFrame:
    """Return the item's latest amount per ticker and quarter, or null if it is not finite."""
    latest_df = deduplicate_latest(
        statements_df.filter(item.matches()), ["ticker", "period_end"]
    )
    return latest_df.select(
        "ticker", "period_end", finite_or_null(col("amount")).alias(item.column)
    )
