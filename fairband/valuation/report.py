"""Price report showing whether each stock trades below, within or above its estimated band."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    date_add,
    lag,
    lit,
    when,
)

from fairband.functions.dates import format_iso_date, month_key
from fairband.functions.numbers import (
    FLOAT_TOLERANCE,
    round_float_columns,
    round_off_noise,
)
from fairband.functions.valuation import eps_growth, peg_ratio, price_position
from fairband.operators.asof import asof_join
from fairband.operators.documents import ReportLayout, number_cell
from fairband.operators.ranking import with_rank
from fairband.operators.versions import latest_non_null
from fairband.runtime import materialize
from fairband.valuation.snapshot import BAND_HIGH, BAND_LOW

BAND_BOUND_COLUMNS = (BAND_LOW, BAND_HIGH)
ONE_YEAR_BAND_BOUND_COLUMNS = (
    "estimated_1yr_forward_price_low",
    "estimated_1yr_forward_price_high",
)

REQUIRED_MEASURES = (
    *BAND_BOUND_COLUMNS,
    "forward_pe",
    "forward_eps",
    "trailing_eps",
    "forward_pe_perc_25",
    "forward_pe_perc_50",
    "analyst_eps_range_avg_p1y",
)

# The email subject and the document heading, each followed by the run date.
SUBJECT_PREFIX = "Forward Price Estimate Report (with 1yr High) - "
HEADING_PREFIX = "Estimated Forward Price Report for "


def get_latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return each ticker's latest non-null value of every required measure.

    Measures are selected independently, so a null on one day does not leave a gap in the report.
    A row may therefore combine values from different dates.
    """
    return snapshots.groupBy("ticker").agg(
        *[latest_non_null(name, col("date")) for name in REQUIRED_MEASURES],
        F.max("date").alias("latest_date"),
    )


def _missing_measures() -> Column:
    missing_names = [
        when(col(name).isNull(), name) for name in sorted(REQUIRED_MEASURES)
    ]
    return concat_ws(",", *missing_names)


def _exclusion_reason() -> Column:
    return (
        when(col("latest_date").isNull(), "no_snapshot")
        .when(_missing_measures() != "", "missing_measure")
        .when(col("trailing_eps") <= 0, "non_positive_eps")
    )


def filter_complete_estimates(latest_snapshot: DataFrame) -> DataFrame:
    """Keep the tickers that have positive trailing EPS and every required measure."""
    return latest_snapshot.filter(_exclusion_reason().isNull())


def get_report_exclusions(
    latest_snapshot: DataFrame, watchlist_tickers: DataFrame
) -> DataFrame:
    """Return the watchlist tickers excluded from the report, with the reason for each."""
    watchlist_counts = watchlist_tickers.groupBy("ticker").agg(
        count("*").alias("lists")
    )
    missing = when(col("reason") == "missing_measure", _missing_measures())
    return (
        watchlist_counts.join(latest_snapshot, "ticker", "left")
        .withColumn("reason", _exclusion_reason())
        .dropna(subset="reason")
        .select("ticker", "lists", "reason", missing.alias("missing"))
    )


def with_peg_ratio(df: DataFrame) -> DataFrame:
    """Add the expected ``eps_growth`` and the forward ``peg_ratio`` derived from it."""
    with_growth = df.withColumn(
        "eps_growth", eps_growth(col("forward_eps"), col("trailing_eps"))
    )
    return with_growth.withColumn(
        "peg_ratio", peg_ratio(col("forward_pe"), col("eps_growth"))
    )


def one_year_price_band_columns() -> list[Column]:
    """Return next year's band, conservatively capped at the median P/E, not the upper quartile."""
    low, high = ONE_YEAR_BAND_BOUND_COLUMNS
    next_year_eps = col("analyst_eps_range_avg_p1y")
    return [
        (next_year_eps * col("forward_pe_perc_25")).alias(low),
        (next_year_eps * col("forward_pe_perc_50")).alias(high),
    ]


def price_report(latest_snapshot: DataFrame, current_prices: DataFrame) -> DataFrame:
    """Build the rounded report rows. ``position`` uses unrounded values and requires a price."""
    position = price_position(col("current_price"), col(BAND_LOW), col(BAND_HIGH))
    with_prices = with_peg_ratio(filter_complete_estimates(latest_snapshot)).join(
        current_prices, "ticker", "left"
    )
    return round_float_columns(
        with_prices.select(
            "ticker",
            "current_price",
            position.alias("position"),
            *BAND_BOUND_COLUMNS,
            *one_year_price_band_columns(),
            "peg_ratio",
            "latest_date",
        )
    )


def with_date_and_row_number(report: DataFrame, run_date: date) -> DataFrame:
    """Add the report's ``date``, plus ``row_no`` because storage does not preserve row order."""
    dated_report = materialize(report.withColumn("date", lit(run_date)))
    return with_rank(dated_report, "row_no", by=["date"], order=["ticker"])


def build_document_layout() -> ReportLayout:
    """Build the layout for rendering report rows, which must include the run ``date``."""
    numeric_columns = (*BAND_BOUND_COLUMNS, *ONE_YEAR_BAND_BOUND_COLUMNS, "peg_ratio")
    return ReportLayout(
        subject=concat(lit(SUBJECT_PREFIX), format_iso_date(col("date"))),
        heading=concat(lit(HEADING_PREFIX), format_iso_date(col("date"))),
        cells={
            "ticker": col("ticker"),
            "current_price": number_cell("current_price"),
            "position": col("position"),
            **{name: number_cell(name) for name in numeric_columns},
            "latest_date": format_iso_date(col("latest_date")),
        },
        rank="row_no",
    )


def build_price_band_history(
    bars: DataFrame, quotes_with_bands: DataFrame
) -> DataFrame:
    """Classify each close against the latest band, and flag the days the position changed."""
    bands = quotes_with_bands.dropna(subset=list(BAND_BOUND_COLUMNS)).select(
        "ticker",
        col("date").alias("band_date"),
        col(BAND_LOW).alias("band_low"),
        col(BAND_HIGH).alias("band_high"),
    )
    position = price_position(
        *[round_off_noise(col(name)) for name in ("close", "band_low", "band_high")]
    )
    previous_position = lag("position").over(
        Window.partitionBy("ticker").orderBy("date")
    )
    return (
        asof_join(bars.select("ticker", "date", "close"), bands, "date", "band_date")
        .dropna(subset="band_date")
        .withColumn("position", position)
        .withColumn(
            "crossed", coalesce(col("position") != previous_position, lit(False))
        )
    )


def summarize_outcomes_by_band_position(
    sessions: DataFrame, quotes_with_bands: DataFrame, outcome_col: str
) -> DataFrame:
    """Aggregate ``outcome_col`` by month and band position of each session's last known ``close``.

    A band is estimated after the close, so it takes effect the following day.
    """
    bands = quotes_with_bands.dropna(subset=list(BAND_BOUND_COLUMNS)).select(
        "ticker", date_add("date", 1).alias("known_from"), *BAND_BOUND_COLUMNS
    )
    position = price_position(
        *[round_off_noise(col(name)) for name in ("close", *BAND_BOUND_COLUMNS)]
    )
    return (
        asof_join(sessions.dropna(subset=outcome_col), bands, "date", "known_from")
        .dropna(subset="known_from")
        .groupBy(month_key(col("date")).alias("yyyymm"), position.alias("position"))
        .agg(
            count("*").alias("samples"),
            count_distinct("ticker").alias("tickers"),
            avg(outcome_col).alias("mean_return"),
            avg((col(outcome_col) > FLOAT_TOLERANCE).cast("double")).alias("up_share"),
        )
    )
