"""Statistics over long trailing windows, with a per-row cost independent of the window length.

Spark recomputes a sliding frame's aggregate for every row. This module instead splits time into
blocks of the window's length, so each window is the tail of one block plus the head of the next.
Both parts are running aggregates, and values outside the window never affect its result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc,
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    floor,
    lag,
    lit,
    month,
    struct,
    var_pop,
    when,
    year,
)


def compute_trailing_range(
    df: DataFrame, value_col: str, months: int, wanted: Column
) -> DataFrame:
    """Aggregate ``value_col`` per ticker over the trailing ``months`` for rows matching ``wanted``.

    Returns ``ticker``, ``date``, the row's own value, and the ``low``, ``high`` and ``days``
    (non-null count) of its window, which includes the row's own date.
    """
    is_tail = col("_is_tail")
    tail_flags = when(wanted, lit([False, True])).otherwise(lit([False]))
    anchor_date = when(is_tail, add_months("date", -months)).otherwise(col("date"))
    exploded = df.select(
        "ticker",
        "date",
        value_col,
        wanted.alias("_wanted"),
        explode(tail_flags).alias("_is_tail"),
    ).withColumns({"_day": anchor_date, value_col: when(~is_tail, col(value_col))})

    block_id = floor((year("_day") * 12 + month("_day")) / months)
    block_window = Window.partitionBy("ticker", "_block")
    head = block_window.orderBy("_day")
    tail = block_window.orderBy(desc("_day"))

    def partial_agg(agg_fn: Callable[[str], Column]) -> Column:
        return when(is_tail, agg_fn(value_col).over(tail)).otherwise(
            agg_fn(value_col).over(head)
        )

    return (
        exploded.withColumn("_block", block_id)
        .withColumns(
            {
                "low": partial_agg(F.min),
                "high": partial_agg(F.max),
                "days": partial_agg(count),
            }
        )
        .filter("_wanted")
        .groupBy("ticker", "date")
        .agg(
            F.max(value_col).alias(value_col),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            F.sum("days").alias("days"),
        )
    )


def with_trailing_moments(
    df: DataFrame,
    value_col: str,
    length: int,
    derive: Callable[[WindowSpec], Column] | None = None,
) -> DataFrame:
    """Add the rolling ``_mean`` and sample standard deviation (``_deviation``) of ``value_col``.

    The window covers each ticker's last ``length`` rows, which must have consecutive
    ``session_no`` values. Nulls are ignored. If given, ``derive`` first computes ``value_col``
    over a per-ticker window ordered newest first, which requires no extra sort.
    """

    def running_moments(block_col: str, sort_order: Column) -> Column:
        block_window = Window.partitionBy("ticker", block_col).orderBy(sort_order)
        cumulative = block_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return struct(
            col("_block").alias("block"),
            count(value_col).over(cumulative).alias("n"),
            coalesce(avg(value_col).over(cumulative), lit(0.0)).alias("mean"),
            coalesce(var_pop(value_col).over(cumulative), lit(0.0)).alias("variance"),
        )

    desc_window = Window.partitionBy("ticker").orderBy("_block_age", desc("session_no"))
    asc_window = Window.partitionBy("ticker").orderBy("_block", "session_no")
    full_window = asc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Clamp the window start to the ticker's first row.
    start_tail = coalesce(
        lag("_tail", length - 1).over(asc_window), first("_tail").over(full_window)
    )
    # Sum of squared deviations from the combined mean: within-group plus between-group terms.
    sum_squares = """_head.n * _head.variance + _tail_n * _tail.variance
        + _head.n * _tail_share * pow(_tail.mean - _head.mean, 2)"""
    return (
        df.withColumn("_block", floor(col("session_no") / length))
        .withColumn("_block_age", -col("_block"))
        .withColumn(value_col, derive(desc_window) if derive else col(value_col))
        .withColumn("_tail", running_moments("_block_age", desc("session_no")))
        .withColumns(
            {"_head": running_moments("_block", asc("session_no")), "_tail": start_tail}
        )
        .withColumn(
            "_tail_n", expr("CASE WHEN _tail.block < _block THEN _tail.n ELSE 0 END")
        )
        .withColumn("_tail_share", expr("try_divide(_tail_n, _head.n + _tail_n)"))
        .withColumns(
            {
                "_mean": expr("_head.mean + _tail_share * (_tail.mean - _head.mean)"),
                "_deviation": expr(
                    f"sqrt(try_divide({sum_squares}, _head.n + _tail_n - 1))"
                ),
            }
        )
    )
