"""Exact ranking within groups of any size.

A window function processes each group in a single task. That is the cheapest plan for small groups,
but a market-wide session or a frequently reloaded key can be too large for one task. These
operators measure group sizes first and range-partition the oversized groups.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from fairband.operators.lookup import find_hot_keys, lookup_join
from fairband.runtime import (
    materialize,
    get_max_rows_per_task,
    spread,
    estimate_task_count,
)

Order = Sequence[Column | str]
Transform = Callable[[DataFrame], DataFrame]


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order: Order, n: int, rank: str | None = None
) -> DataFrame:
    """Keep the first ``n`` rows of each group, numbered in the column named by ``rank`` if given.

    Spark also applies the limit before the shuffle, so a task emits at most ``n`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    top_df = df.withColumn("_place", row_number).filter(col("_place") <= n)
    return top_df.withColumnRenamed("_place", rank) if rank else top_df.drop("_place")


def with_group_position(
    df: DataFrame, by: Sequence[str], order: Order, neighbours: Sequence[str] = ()
) -> DataFrame:
    """Add each row's 1-based position in its group as ``place``, along with the ``group_size``.

    If ``neighbours`` lists columns, the structs ``previous`` and ``following`` hold their lag and
    lead values. ``order`` must have no ties and the ``by`` columns no nulls. The input is read
    more than once, so materialize it if it is expensive to compute.
    """
    return _dispatch_by_group_size(
        df,
        by,
        small=lambda subset: _rank_with_window(subset, by, order, neighbours),
        large=lambda subset: _rank_with_range_partitions(subset, by, order, neighbours),
    )


def with_rank(
    df: DataFrame, output_col: str, by: Sequence[str], order: Order
) -> DataFrame:
    """Add a 1-based row number per group as ``output_col``; see :func:`with_group_position`."""
    return with_group_position(df, by, order).select(
        *df.columns, col("place").alias(output_col)
    )


def with_average_ranks(
    df: DataFrame, by: Sequence[str], value_cols: Sequence[str], id_col: str
) -> DataFrame:
    """Add ``<column>_rank`` for each non-null value column; tied values share their mean rank.

    ``id_col`` uniquely identifies a row within its group, so that even a very large set of tied
    rows can be split across partitions.
    """

    def rank_small_groups(subset: DataFrame) -> DataFrame:
        for value_col in value_cols:
            window = Window.partitionBy(*by).orderBy(value_col)
            min_rank = F.rank().over(window)
            max_rank = count("*").over(window)
            subset = subset.withColumn(f"{value_col}_rank", (min_rank + max_rank) / 2)
        return subset

    def rank_large_groups(subset: DataFrame) -> DataFrame:
        for value_col in value_cols:
            ranked = _rank_with_range_partitions(subset, by, [value_col, id_col], ())
            avg_ranks = ranked.groupBy(*by, value_col).agg(
                avg("place").alias(f"{value_col}_rank")
            )
            subset = lookup_join(
                ranked.select(*subset.columns), avg_ranks, [*by, value_col]
            )
        return subset

    return _dispatch_by_group_size(df, by, rank_small_groups, rank_large_groups)


def _dispatch_by_group_size(
    df: DataFrame, by: Sequence[str], small: Transform, large: Transform
) -> DataFrame:
    group_sizes = df.groupBy(*by).agg(count("*").alias("_size"))
    total_rows, max_size = (
        size or 0 for size in group_sizes.agg(F.sum("_size"), F.max("_size")).first()
    )
    num_tasks = estimate_task_count(df.sparkSession, total_rows)
    if max_size <= get_max_rows_per_task(df.sparkSession):
        return small(spread(df, num_tasks, *by))
    hot_keys = broadcast(materialize(find_hot_keys(df, by).select(*by)))
    small_groups = spread(
        df.join(hot_keys, list(by), "anti").select(*df.columns), num_tasks, *by
    )
    return small(small_groups).unionByName(large(df.join(hot_keys, list(by), "semi")))


def _rank_with_window(
    df: DataFrame, by: Sequence[str], order: Order, neighbours: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*by).orderBy(*order)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    new_cols = {
        "place": F.row_number().over(window).cast("bigint"),
        "group_size": count("*").over(unbounded_window),
    }
    if neighbours:
        new_cols["previous"] = lag(struct(*neighbours)).over(window)
        new_cols["following"] = lead(struct(*neighbours)).over(window)
    return df.withColumns(new_cols)


def _rank_with_range_partitions(
    df: DataFrame, by: Sequence[str], order: Order, neighbours: Sequence[str]
) -> DataFrame:
    """Range-partition and sort, then join in each partition's row offset and boundary values."""
    # Range bounds are sampled, so materialize to fix the partitioning before it is read twice.
    partitioned = materialize(
        df.repartitionByRange(*by, *order)
        .sortWithinPartitions(*by, *order)
        .withColumns(
            {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    partition_key = [*by, "_slice"]
    group_window = Window.partitionBy(*by).orderBy("_slice")
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_count = count("*")
    agg_exprs = [
        (F.sum(row_count).over(group_window) - row_count - F.min("_row") + 1).alias(
            "_shift"
        ),
        F.sum(row_count).over(unbounded_window).alias("group_size"),
    ]
    new_cols = [(col("_row") + col("_shift")).alias("place"), col("group_size")]
    if neighbours:
        row_values = struct(*neighbours)
        partition_window = Window.partitionBy(*partition_key).orderBy("_row")
        agg_exprs += [
            lag(max_by(row_values, "_row")).over(group_window).alias("_before"),
            lead(min_by(row_values, "_row")).over(group_window).alias("_after"),
        ]
        new_cols += [
            coalesce(lag(row_values).over(partition_window), "_before").alias(
                "previous"
            ),
            coalesce(lead(row_values).over(partition_window), "_after").alias(
                "following"
            ),
        ]
    # Safe to broadcast: at most one row per partition plus one per oversized group.
    partition_stats = broadcast(partitioned.groupBy(*partition_key).agg(*agg_exprs))
    return partitioned.join(partition_stats, partition_key).select(
        *df.columns, *new_cols
    )
