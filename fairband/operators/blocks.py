"""Join wide rows, such as a ticker's history, to the many lists or accounts that reference them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, inline, lit, pmod, struct, xxhash64

from fairband.runtime import round_up_to_core_multiple, spread


def join_in_blocks(
    df: DataFrame, wide_df: DataFrame, on: str, owner_col: str, num_tasks: int
) -> DataFrame:
    """Join a narrow ``df`` to a table with one wide row per key, using one task per owner block.

    Rows are hashed into blocks by ``owner_col``. A wide row is shuffled once per block, however
    many of the block's owners reference it, so hot keys need no salting. Windows and aggregations
    whose key includes the added ``block`` column need no further shuffle.
    """
    num_blocks = round_up_to_core_multiple(df.sparkSession, num_tasks)
    block = pmod(xxhash64(owner_col), lit(num_blocks)).cast("int").alias("block")
    collected_rows = collect_list(struct(*[name for name in df.columns if name != on]))
    grouped = df.groupBy(on, block).agg(collected_rows.alias("_asking"))
    joined = spread(grouped, num_tasks, on).join(
        spread(wide_df, num_tasks, on).hint("merge"), on
    )
    partitioned = joined.repartitionById(num_blocks, col("block"))
    return partitioned.select("block", *wide_df.columns, inline("_asking"))
