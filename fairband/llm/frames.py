"""DataFrame helpers that prevent name collisions between internal and input columns."""

from __future__ import annotations

import string
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, size, struct, translate

from fairband.runtime import get_broadcast_row_limit, materialize

# The broadcast limit assumes narrow rows; roughly this many array elements count as one row.
ENTRIES_PER_ROW = 4


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, so the result is independent of locale and Unicode version."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct so that internal columns cannot collide with them."""
    return struct("*").alias("row")


def unpack_row(df: DataFrame, result_cols: Mapping[str, Column]) -> DataFrame:
    """Reverse :func:`pack_row` and add ``result_cols``, replacing columns with the same names."""
    result_names = {name.lower() for name in result_cols}
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_names
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in passthrough_cols),
        *(value.alias(name) for name, value in result_cols.items()),
    )


def filter_by_annotation(
    df: DataFrame, annotate: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter on columns added by ``annotate``, preserving the original schema and values."""
    packed_df = df.withColumn("row", struct("*"))
    return unpack_row(annotate(packed_df).filter(condition), {})


def is_broadcastable(df: DataFrame, *array_cols: str) -> bool:
    """Check if a materialized DataFrame fits the broadcast limit, counting ``array_cols`` sizes."""
    element_count = sum((size(name) for name in array_cols), lit(0))
    (weighted_row_count,) = df.agg(F.sum(1 + element_count / ENTRIES_PER_ROW)).first()
    return (weighted_row_count or 0) <= get_broadcast_row_limit(df.sparkSession)


def broadcast_if_small(df: DataFrame, *array_cols: str) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if :func:`is_broadcastable`.

    Larger inputs fall back to a shuffle join, where AQE splits skewed partitions.
    """
    df = materialize(df)
    return broadcast(df) if is_broadcastable(df, *array_cols) else df
