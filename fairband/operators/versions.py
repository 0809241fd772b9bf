"""Deduplicate records, keeping the latest version of each key.

These operators use aggregations rather than ranking windows to benefit from map-side partial
aggregation: a key with millions of duplicates is shuffled only once per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, max_by, pmod, when, xxhash64

from fairband.operators.lookup import find_hot_keys
from fairband.runtime import get_max_rows_per_task, spread, estimate_task_count

# Hot keys are detected from hash bucket counts. Use enough buckets that few other rows collide.
BUCKETS_PER_TASK = 32


def deduplicate_latest(
    df: DataFrame, key_cols: Sequence[str], version: Sequence[str] = ("ingest_seq",)
) -> DataFrame:
    """Keep the row with the highest ``version`` per key, including any null values it has.

    Rows with the same key and version must be exact duplicates.
    """
    version_expr = f"({', '.join(version)})"
    agg_exprs = [
        expr(f"max_by(`{c}`, {version_expr}) AS `{c}`")
        for c in df.columns
        if c not in key_cols
    ]
    return df.groupBy(*key_cols).agg(*agg_exprs).select(*df.columns)


def deduplicate_latest_partitioned(
    df: DataFrame, key_cols: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Like :func:`deduplicate_latest`, with bounded task sizes, for feeds with mostly unique keys.

    Map-side aggregation removes few rows from such a feed and holds every key of a file split in
    memory. The rows are therefore counted and repartitioned first on ``by``, a subset of the key
    columns. Only groups too large for a single task are pre-aggregated before that shuffle.
    """
    spark, row_count = df.sparkSession, df.count()
    num_tasks = estimate_task_count(spark, row_count)
    if num_tasks > 1 and row_count > get_max_rows_per_task(spark):
        bucket = pmod(xxhash64(*by), lit(num_tasks * BUCKETS_PER_TASK))
        if hot_buckets := find_hot_keys(
            df.select(bucket.alias("bucket")), ["bucket"]
        ).collect():
            is_hot = bucket.isin([row.bucket for row in hot_buckets])
            df = df.filter(~is_hot).unionByName(
                deduplicate_latest(df.filter(is_hot), key_cols)
            )
    return deduplicate_latest(spread(df, num_tasks, *by), key_cols)


def latest_non_null(col_name: str, version: Column) -> Column:
    """Return an aggregate that selects the column's non-null value with the highest ``version``."""
    return max_by(col_name, when(col(col_name).isNotNull(), version)).alias(col_name)
