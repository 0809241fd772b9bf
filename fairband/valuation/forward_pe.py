"""Quarterly forward P/E history: log extraction, deduplication and quartiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    percentile,
    size,
    struct,
    to_json,
    transform,
    when,
)

from fairband.functions.numbers import is_finite
from fairband.operators.asof import asof_join
from fairband.operators.ranking import with_group_position
from fairband.operators.versions import deduplicate_latest
from fairband.runtime import materialize
from fairband.sources.pages import OK, explode_page_values

QUARTILES = {
    "forward_pe_perc_25": 0.25,
    "forward_pe_perc_50": 0.5,
    "forward_pe_perc_75": 0.75,
}
MIN_QUARTERS = 4

# Precedence among a quarter's entries. Pages and the raw log have independent sequence numbers, so
# pages always take priority, then the latest ingest, then the later column within a page.
DEDUP_ORDER_COLUMNS = ("from_page", "ingest_seq", "position")


def extract_log_entries(log: DataFrame) -> DataFrame:
    """Extract finite values from the raw log, so a later NaN never overwrites an earlier value."""
    return log.filter(is_finite(col("forward_pe"))).select(
        "ticker",
        col("period_end").alias("date"),
        "forward_pe",
        lit(False).alias("from_page"),
        "ingest_seq",
        lit(0).alias("position"),
    )


def extract_page_entries(parsed_pages: DataFrame) -> DataFrame:
    """Extract log entries from valid pages. An invalid date label drops only its own value."""
    page_values = explode_page_values(parsed_pages.filter(col("outcome") == OK))
    entries = page_values.dropna(subset="date").withColumn("from_page", lit(True))
    return entries.select("ticker", "date", "forward_pe", *DEDUP_ORDER_COLUMNS)


def dedup_forward_pe(entries: DataFrame) -> DataFrame:
    """Keep the highest-precedence entry for each ticker and quarter."""
    return deduplicate_latest(entries, ["ticker", "date"], DEDUP_ORDER_COLUMNS)


def build_history_from_log(log: DataFrame) -> DataFrame:
    """Build the deduplicated history from the raw log alone, ignoring pages."""
    return deduplicate_latest(extract_log_entries(log), ["ticker", "date"])


def _quartile_columns(
    percentiles: Column, num_quarters: Column, min_quarters: int
) -> list[Column]:
    return [
        when(num_quarters >= min_quarters, percentiles[index]).alias(name)
        for index, name in enumerate(QUARTILES)
    ]


def compute_forward_pe_quartiles(
    history: DataFrame, min_quarters: int = MIN_QUARTERS
) -> DataFrame:
    """Compute each ticker's exact, interpolated quartiles; null if it has too few quarters.

    The deduplicated history has one value per quarter, so exact percentiles need little memory.
    """
    percentiles = percentile("forward_pe", list(QUARTILES.values()))
    num_quarters = count("*")
    return history.groupBy("ticker").agg(
        num_quarters.alias("quarters"),
        *_quartile_columns(percentiles, num_quarters, min_quarters),
    )


def with_quartiles(
    df: DataFrame, history: DataFrame, min_quarters: int = MIN_QUARTERS
) -> DataFrame:
    """Add the quartiles of the ticker's history up to each row's ``date``."""
    expanding_window = Window.partitionBy("ticker").orderBy("date")
    percentiles = percentile("forward_pe", list(QUARTILES.values())).over(
        expanding_window
    )
    running_quartiles = history.select(
        "ticker",
        col("date").alias("quarter_end"),
        percentiles.alias("values"),
        count("*").over(expanding_window).alias("quarters"),
    )
    joined = asof_join(df, running_quartiles, left_on="date", right_on="quarter_end")
    quartiles = _quartile_columns(col("values"), col("quarters"), min_quarters)
    return joined.select(*df.columns, *quartiles)


def build_version_history(log: DataFrame) -> DataFrame:
    """Collapse consecutive inserts of the same value into SCD Type 2 versions."""
    quarter_key = ["ticker", "period_end"]
    inserts = with_group_position(
        log.filter(is_finite(col("forward_pe"))),
        quarter_key,
        ["ingest_seq"],
        ["forward_pe"],
    )
    is_new_value = ~col("forward_pe").eqNullSafe(col("previous.forward_pe"))
    first_inserts = inserts.filter(is_new_value).select(
        *log.columns,
        col("previous.forward_pe").alias("previous_forward_pe"),
        col("place").alias("insert_no"),
        col("group_size").alias("all_inserts"),
    )
    versions = with_group_position(
        materialize(first_inserts),
        quarter_key,
        ["ingest_seq"],
        ["insert_no", "inserted_at"],
    )
    next_insert_no = coalesce("following.insert_no", col("all_inserts") + 1)
    return versions.select(
        "ticker",
        col("period_end").alias("date"),
        col("place").cast("int").alias("version"),
        "forward_pe",
        "previous_forward_pe",
        (next_insert_no - col("insert_no")).alias("inserts"),
        col("ingest_seq").alias("from_seq"),
        col("inserted_at").alias("valid_from"),
        col("following.inserted_at").alias("valid_to"),
    )


def build_history_json(parsed_pages: DataFrame) -> DataFrame:
    """Serialize each ticker's latest non-empty page as a JSON array of date labels and values."""
    records = transform(
        "values",
        lambda value: struct(
            value.date_text.alias("date"), value.forward_pe.alias("forward_pe")
        ),
    )
    return deduplicate_latest(
        parsed_pages.filter(size("values") > 0), ["ticker"]
    ).select(
        "ticker",
        "ingest_seq",
        size("values").cast("bigint").alias("value_count"),
        to_json(records).alias("history"),
    )
