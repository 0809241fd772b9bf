"""Many-to-one joins that stay balanced when the join key is skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from fairband.runtime import get_broadcast_row_limit, materialize, get_max_rows_per_task


def fits_broadcast(df: DataFrame, row_weight: int = 1) -> bool:
    """Return whether a materialized DataFrame fits the broadcast limit; narrow rows weigh 1."""
    return df.count() * row_weight <= get_broadcast_row_limit(df.sparkSession)


def find_hot_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the keys that exceed the per-task row limit, and the number of ``_tasks`` each needs.

    There is at most one hot key per :func:`get_max_rows_per_task` input rows (a million by
    default), so the result is safe to broadcast.
    """
    max_rows = get_max_rows_per_task(df.sparkSession)
    num_tasks = ceil(count("*") / max_rows).alias("_tasks")
    return df.groupBy(*key_cols).agg(num_tasks).filter(col("_tasks") > 1)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    row_weight: int = 1,
) -> DataFrame:
    """Join a DataFrame of distinct rows to a lookup table with at most a few rows per key.

    The lookup table is counted, and broadcast if it is small. Otherwise each hot key is salted
    across as many tasks as it needs. ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.
    """
    lookup_df = materialize(lookup_df)
    if fits_broadcast(lookup_df, row_weight):
        return df.join(broadcast(lookup_df), list(on), how)
    return _salted_join(materialize(df), lookup_df, list(on), how)


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, on: list[str], how: str
) -> DataFrame:
    hot_keys = broadcast(materialize(find_hot_keys(df, on)))
    num_salts = coalesce("_tasks", lit(1))
    # Derive the salt from the row's values so that partitioning is deterministic on task retry.
    row_salt = pmod(xxhash64(*df.columns), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    salted = df.join(hot_keys, on, "left").select(*df.columns, row_salt.alias("_salt"))
    replicated = lookup_df.join(hot_keys, on, "left").select(
        *lookup_df.columns, all_salts.alias("_salt")
    )
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")
