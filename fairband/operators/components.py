"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of edges
never grows, and long paths shrink geometrically instead of one edge at a time.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from fairband.operators.lookup import lookup_join
from fairband.runtime import materialize, get_shared_dir
from fairband.sinks.files import HadoopPath

EDGES_PER_TASK = 250_000


def find_connected_components(
    edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map every connected ``node`` to its ``root``, the minimum node of its component.

    Roots themselves are omitted from the result.
    """
    spark = edges.sparkSession
    step_counter = itertools.count()
    endpoints = greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias(
        "other"
    )
    with HadoopPath(spark, get_shared_dir(spark)).temporary_child() as temp_dir:
        # A checkpoint retains Spark's size estimate, which every join multiplies, so after a few
        # iterations the planner stalls on numbers with millions of digits. A Parquet round trip
        # resets the estimate to the actual file size.
        def write_and_reload(df: DataFrame) -> DataFrame:
            path = (temp_dir / str(next(step_counter))).path
            df.write.parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        current_edges = write_and_reload(
            edges.filter(col(src_col) != col(dst_col)).select(*endpoints).distinct()
        )
        # Size tasks by the edge count, which is often small relative to the source and never grows.
        num_tasks = max(
            spark.sparkContext.defaultParallelism,
            current_edges.count() // EDGES_PER_TASK,
        )
        while not _has_converged(current_edges, num_tasks):
            current_edges = write_and_reload(
                _small_star(_large_star(current_edges, num_tasks), num_tasks)
            )
        return materialize(current_edges.withColumnRenamed("other", "root"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select("node", "other").union(edges.select("other", "node"))


def _has_converged(edges: DataFrame, num_tasks: int) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    by_node = _symmetrize_edges(edges).groupBy("node")
    degrees = by_node.agg(
        F.min("other").alias("least"), count("*").alias("degree")
    ).coalesce(num_tasks)
    return degrees.filter((col("least") < col("node")) & (col("degree") > 1)).isEmpty()


def _min_neighbours(edges: DataFrame, num_tasks: int) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("least")).coalesce(num_tasks)


def _large_star(edges: DataFrame, num_tasks: int) -> DataFrame:
    """Replace each edge's smaller endpoint with its minimum neighbour, if that is smaller still."""
    min_neighbours = _min_neighbours(edges, num_tasks).withColumnRenamed(
        "node", "other"
    )
    joined = lookup_join(edges, min_neighbours, ["other"], "left")
    new_edges = joined.select("node", coalesce("least", "other").alias("other"))
    return new_edges.distinct().coalesce(num_tasks)


def _small_star(edges: DataFrame, num_tasks: int) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum among them."""
    child_node = when(col("other") == col("least"), col("node")).otherwise(col("other"))
    joined = lookup_join(edges, _min_neighbours(edges, num_tasks), ["node"])
    new_edges = joined.select(child_node.alias("node"), col("least").alias("other"))
    return new_edges.distinct().coalesce(num_tasks)
