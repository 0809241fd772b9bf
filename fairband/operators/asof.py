"""Backward as-of join of two time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, last, lit, struct

from fairband.runtime import spread


def asof_join(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    by: str = "ticker",
    tasks: int = 1,
) -> DataFrame:
    """Join each left row to the latest right row dated on or before it, or nulls if there is none.

    Both sides are unioned, sorted by date and forward-filled with the right values, which costs
    one shuffle and one sort instead of an inequality join. Each side should have at most one row
    per key and day, which also bounds a window partition by the number of days. The sides must
    share no column name other than ``by``. Keys are distributed over ``tasks`` tasks.
    """
    value_cols = [name for name in right.columns if name != by]
    return _forward_fill(left, [(right, value_cols)], left_on, right_on, by, tasks)


def asof_join_all(
    left: DataFrame,
    right_dfs: Sequence[DataFrame],
    left_on: str,
    right_on: str,
    by: str = "ticker",
    tasks: int = 1,
) -> DataFrame:
    """Like :func:`asof_join` for several right sides in one shuffle; their dates are dropped."""
    right_sides = [
        (right, [c for c in right.columns if c not in (by, right_on)])
        for right in right_dfs
    ]
    return _forward_fill(left, right_sides, left_on, right_on, by, tasks)


def _forward_fill(
    left: DataFrame,
    right_sides: Sequence[tuple[DataFrame, Sequence[str]]],
    left_on: str,
    right_on: str,
    by: str,
    tasks: int,
) -> DataFrame:
    timeline = left.withColumns({"_day": col(left_on), "_is_left": lit(True)})
    match_cols = [f"_match_{i}" for i in range(len(right_sides))]
    for match_col, (right, value_cols) in zip(match_cols, right_sides):
        updates = right.select(
            by,
            col(right_on).alias("_day"),
            lit(False).alias("_is_left"),
            struct(*value_cols).alias(match_col),
        )
        timeline = timeline.unionByName(updates, allowMissingColumns=True)
    running_window = (
        Window.partitionBy(by)
        .orderBy("_day", "_is_left")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled_cols = {
        name: last(name, ignorenulls=True).over(running_window) for name in match_cols
    }
    matched = spread(timeline, tasks, by).withColumns(filled_cols).filter("_is_left")
    return matched.select(*left.columns, *(f"{name}.*" for name in match_cols))
