"""Analyst EPS estimates: USD conversion, revisions and earnings surprises."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, datediff, lag, max_by, when

from fairband.functions.numbers import finite_or_null
from fairband.functions.text import period_suffix
from fairband.functions.valuation import price_position, relative_change
from fairband.operators.asof import asof_join
from fairband.operators.versions import deduplicate_latest

# Vendor period codes: current quarter, next quarter, current year and next year.
PERIODS = ("0q", "+1q", "0y", "+1y")
CURRENT_QUARTER = "0q"
CURRENT_YEAR = "0y"
NEXT_YEAR = "+1y"
STATISTICS = ("low", "high", "avg")


def estimate_column_name(statistic: str, period: str) -> str:
    """Return the snapshot column name for a statistic and period."""
    return f"analyst_eps_range_{statistic}_{period_suffix(period)}"


RANGE_COLUMNS = tuple(
    estimate_column_name(bound, p) for p in PERIODS for bound in ("low", "high")
)
AVERAGE_COLUMNS = tuple(estimate_column_name("avg", period) for period in PERIODS)


def normalize_estimates(raw_estimates: DataFrame) -> DataFrame:
    """Map raw estimates to the library's column names and replace non-finite values with null."""
    eps_columns = [
        finite_or_null(col(f"eps_{name}")).alias(f"eps_{name}") for name in STATISTICS
    ]
    return raw_estimates.select(
        "ticker",
        col("quote_date").alias("date"),
        "period_code",
        *eps_columns,
        "ingest_seq",
    )


def get_latest_estimates(raw_estimates: DataFrame) -> DataFrame:
    """Return the latest estimate per ticker, date and period, even if its values are null."""
    return deduplicate_latest(
        normalize_estimates(raw_estimates), ["ticker", "date", "period_code"]
    ).drop("ingest_seq")


def pivot_estimates(raw_estimates: DataFrame) -> DataFrame:
    """Pivot the latest estimates per ticker and date into twelve columns in one aggregation."""

    def get_latest_value(statistic: str, period: str):
        period_ingest_seq = when(col("period_code") == period, col("ingest_seq"))
        return max_by(f"eps_{statistic}", period_ingest_seq).alias(
            estimate_column_name(statistic, period)
        )

    return (
        normalize_estimates(raw_estimates)
        .filter(col("period_code").isin(*PERIODS))
        .groupBy("ticker", "date")
        .agg(
            *[
                get_latest_value(statistic, period)
                for statistic in STATISTICS
                for period in PERIODS
            ]
        )
        .select("ticker", "date", *RANGE_COLUMNS, *AVERAGE_COLUMNS)
    )


def with_converted_estimates(
    quotes_with_fx: DataFrame, pivoted_estimates: DataFrame
) -> DataFrame:
    """Add the same day's twelve estimates to each quote, multiplied by the quote's ``rate``."""
    converted_columns = {
        name: col(name) * col("rate") for name in (*RANGE_COLUMNS, *AVERAGE_COLUMNS)
    }
    return quotes_with_fx.join(
        pivoted_estimates, ["ticker", "date"], "left"
    ).withColumns(converted_columns)


def normalize_currency(estimates: DataFrame, quotes_with_fx: DataFrame) -> DataFrame:
    """Convert the latest estimates that have a same-day quote to USD, one row per period."""
    usd_columns = [
        (col(f"eps_{name}") * col("rate")).alias(f"{name}_usd") for name in STATISTICS
    ]
    return estimates.join(quotes_with_fx, ["ticker", "date"]).select(
        "ticker", "date", "period_code", "currency", *usd_columns
    )


def with_next_year_estimate(
    estimates: DataFrame, quotes_with_fx: DataFrame
) -> DataFrame:
    """Join quotes to the estimate used for the one-year band, both as reported and in USD."""
    next_year = estimates.filter(col("period_code") == NEXT_YEAR).dropna(
        subset="eps_avg"
    )
    return quotes_with_fx.join(next_year, ["ticker", "date"]).select(
        *quotes_with_fx.columns,
        "eps_avg",
        (col("eps_avg") * col("rate")).alias("avg_usd"),
    )


def compute_estimate_revisions(estimates: DataFrame) -> DataFrame:
    """Return each change in a period's average estimate from its previous non-null value."""
    date_window = Window.partitionBy("ticker", "period_code").orderBy("date")
    current = col("eps_avg")
    previous = col("previous_eps_avg")
    return (
        estimates.filter(col("period_code").isin(*PERIODS) & current.isNotNull())
        .select(
            "ticker",
            "period_code",
            "date",
            lag("date").over(date_window).alias("previous_date"),
            "eps_avg",
            lag("eps_avg").over(date_window).alias("previous_eps_avg"),
        )
        .filter(current != previous)
        .withColumn("change", relative_change(current, previous))
        .withColumn("direction", when(current > previous, "up").otherwise("down"))
    )


def compute_earnings_surprises(
    eps: DataFrame, estimates: DataFrame, max_age_days: int = 60
) -> DataFrame:
    """Compare reported EPS with the latest current-quarter estimate as of each quarter end."""
    quarter_estimates = estimates.filter(
        (col("period_code") == CURRENT_QUARTER) & col("eps_avg").isNotNull()
    ).withColumnRenamed("date", "estimate_date")
    return (
        asof_join(
            eps.dropna(subset="eps"),
            quarter_estimates,
            left_on="period_end",
            right_on="estimate_date",
        )
        .filter(datediff("period_end", "estimate_date") <= max_age_days)
        .select(
            "ticker",
            "period_end",
            "estimate_date",
            "eps",
            "eps_avg",
            relative_change(col("eps"), col("eps_avg")).alias("surprise"),
            price_position(col("eps"), col("eps_low"), col("eps_high")).alias(
                "position"
            ),
        )
    )
