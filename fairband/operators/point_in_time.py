"""Point-in-time views of ingested data, to avoid look-ahead bias in backtests.

A record is available from the day after it arrived, ``known_from``. Records are first deduplicated
to one per key and day, so window sizes are bounded by the number of days regardless of how often a
ticker was fetched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_distinct,
    date_add,
    explode,
    lead,
    lit,
    struct,
)

from fairband.functions.dates import utc_date
from fairband.runtime import materialize, spread, estimate_task_count


def first_available_date(timestamp_col: str = "fetched_at") -> Column:
    """Return the first date on which a record is usable: the day after its UTC arrival date."""
    return date_add(utc_date(col(timestamp_col)), 1).alias("known_from")


def get_latest_known_versions(
    df: DataFrame,
    key_cols: Sequence[str],
    version_cols: Sequence[str] = ("ingest_seq",),
) -> DataFrame:
    """For each key and ``known_from`` date, return the highest-version record known by that date."""
    value_cols = [
        name
        for name in df.columns
        if name not in (*key_cols, *version_cols, "known_from")
    ]
    running_window = Window.partitionBy(*key_cols).orderBy("known_from")
    latest = (
        F.max(F.max(struct(*version_cols, *value_cols)))
        .over(running_window)
        .alias("newest")
    )
    return (
        df.groupBy(*key_cols, "known_from")
        .agg(latest)
        .select(*key_cols, "known_from", "newest.*")
    )


def build_asof_states(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Snapshot each ticker's latest record per key, ``as_of`` each of its ``known_from`` dates.

    A ticker yields up to its key count times its date count in rows, so tasks are sized by that
    product.
    """
    versions = materialize(get_latest_known_versions(df, ["ticker", *key_cols]))
    max_states = count_distinct(struct(*key_cols)) * count_distinct("known_from")
    (estimated_rows,) = (
        versions.groupBy("ticker")
        .agg(max_states.alias("rows"))
        .agg(F.sum("rows"))
        .first()
    )
    versions = spread(
        versions, estimate_task_count(df.sparkSession, estimated_rows or 0), "ticker"
    )
    version_window = Window.partitionBy("ticker", *key_cols).orderBy("known_from")
    replaced_on = lead("known_from").over(version_window)
    snapshot_dates = collect_set("known_from").over(Window.partitionBy("ticker"))

    def is_valid_on(day: Column) -> Column:
        return (day >= col("known_from")) & coalesce(
            day < col("_replaced_on"), lit(True)
        )

    intervals = versions.withColumns(
        {"_replaced_on": replaced_on, "_days": snapshot_dates}
    )
    return intervals.select(
        *versions.columns, explode(F.filter("_days", is_valid_on)).alias("as_of")
    )
