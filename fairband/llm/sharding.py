"""Range partitioning of records into shards of nearly equal size, using sampled boundaries.

Keys are sampled in proportion to record size, and the sample's quantiles split the key space into
many more ranges than there are shards. Exact range sizes are then computed, and oversized ranges
are resampled and split again. Each shard consists of contiguous ranges, and large shards are
divided into *parts* of bounded size. Each part is sorted, numbered and written by a single task.
"""

from __future__ import annotations

import itertools
import math
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    greatest,
    lit,
    spark_partition_id,
    xxhash64,
)

from fairband.llm.frames import unpack_row, pack_row
from fairband.runtime import materialize

# A range is oversized when it exceeds this multiple of the target range size.
OVERSIZE_FACTOR = 2

SortKey = tuple[bool, object, float]


@dataclass(frozen=True)
class SamplingConfig:
    """Settings for the granularity of range partitioning.

    Each shard gets ``ranges_per_shard`` ranges, or more if they would exceed ``range_size``. The
    target number of ranges is capped at ``max_ranges``. Each sampling round collects about
    ``samples_per_range`` keys per range, so these settings bound the data collected to the driver.
    Small ranges within a shard are merged into parts of up to ``range_size``.
    """

    ranges_per_shard: int = 128
    range_size: int = 256 << 20
    max_ranges: int = 100_000
    samples_per_range: int = 8

    def aim(self, total_size: int, num_shards: int) -> float:
        """Return the target size of a range."""
        desired_ranges = max(
            num_shards * self.ranges_per_shard, total_size / self.range_size
        )
        return total_size / max(num_shards, min(desired_ranges, self.max_ranges))


def assign_shards(
    records: DataFrame,
    num_shards: int,
    key: Column,
    size: Column,
    record_id: Column,
    sampling: SamplingConfig = SamplingConfig(),
) -> DataFrame:
    """Add a zero-based ``shard`` and a consecutive ``slot`` within that shard, ordered by ``key``.

    The key must be an integer, string, binary value or date, and nulls sort first. Records with
    equal keys stay together unless their range is oversized, in which case ``record_id`` breaks
    the tie. Records with the same key and id share a shard, unless they alone make a range
    oversized. A ``size`` that is null or less than 1 counts as 1. Shard sizes differ by about one
    range or one record, whichever is larger, and shards are empty only if there are too few
    records. Input columns are preserved, except that ``shard`` and ``slot`` are overwritten.
    """
    keyed = records.select(
        pack_row(),
        key.alias("key"),
        xxhash64(record_id, key).alias("tie"),
        greatest(size.cast("long"), lit(1)).alias("size"),
    )
    sizes = _aggregate_duplicate_sizes(keyed)
    target_size = sampling.aim(sizes.agg(F.sum("size")).first()[0] or 0, num_shards)
    skewed_ties = sizes.filter(
        (col("records") > 1) & (col("size") > OVERSIZE_FACTOR * target_size)
    ).select("tie")
    if not skewed_ties.isEmpty():
        # Safe to broadcast: each group is larger than a range, so there are fewer groups than ranges.
        keyed = _salt_duplicates(keyed, broadcast(skewed_ties))
        sizes = _aggregate_duplicate_sizes(keyed)
    boundaries, range_stats = _compute_range_bounds(sizes, target_size, sampling)
    layout = _assign_ranges_to_shards(range_stats, num_shards, sampling.range_size)
    partitioned = (
        keyed.withColumn("range", _range_id(boundaries))
        .join(broadcast(records.sparkSession.createDataFrame(layout)), "range", "left")
        .repartitionById(max(len(layout["part"].unique()), 1), "part")
    )
    row_number = F.row_number().over(
        Window.partitionBy("part", "range").orderBy("key", "tie")
    )
    return unpack_row(
        partitioned, {"shard": col("shard"), "slot": col("first_slot") + row_number - 1}
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of :func:`assign_shards` to a new directory, partitioned by shard.

    Each part becomes one Parquet file. Reading a shard's files in part number order yields its
    records in slot order.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _aggregate_duplicate_sizes(keyed: DataFrame) -> DataFrame:
    """Sum the sizes of duplicate records, since sampling could otherwise miss even a large group."""
    aggregations = F.sum("size").alias("size"), count("*").alias("records")
    return materialize(keyed.groupBy("key", "tie").agg(*aggregations))


def _salt_duplicates(keyed: DataFrame, skewed_ties: DataFrame) -> DataFrame:
    """Salt the tiebreaker of each record in ``skewed_ties`` with its index among its duplicates.

    Duplicates are numbered per input partition, so no single task has to hold them all.
    """
    duplicates = keyed.join(skewed_ties, "tie", "semi").withColumn(
        "split", spark_partition_id()
    )
    duplicates = materialize(duplicates)
    running_count = F.sum("count").over(Window.partitionBy("tie").orderBy("split"))
    counts = (
        duplicates.groupBy("tie", "split").count().withColumn("so_far", running_count)
    )
    row_number = F.row_number().over(Window.partitionBy("tie", "split").orderBy("size"))
    salted_tie = xxhash64("tie", col("so_far") - row_number)
    salted = (
        duplicates.join(counts, ["tie", "split"])
        .withColumn("tie", salted_tie)
        .select(keyed.columns)
    )
    return keyed.join(skewed_ties, "tie", "anti").unionByName(materialize(salted))


def _sort_key(key: object, tie: float) -> SortKey:
    return key is not None, key, tie


def _range_id(boundaries: Sequence[SortKey]) -> Column:
    @arrow_udf("int")
    def find_range(keys: pa.Array, ties: pa.Array) -> pa.Array:
        sort_keys = map(_sort_key, keys.to_pylist(), ties.to_pylist())
        return pa.array(
            [bisect_right(boundaries, sort_key) for sort_key in sort_keys], pa.int32()
        )

    return find_range("key", "tie") if boundaries else lit(0)


def _compute_range_bounds(
    sizes: DataFrame, target_size: float, sampling: SamplingConfig
) -> tuple[list[SortKey], list[Row]]:
    """Split until no divisible range is oversized; return the boundaries and exact range sizes."""
    boundaries: list[SortKey] = []
    range_stats = _collect_range_sizes(sizes, boundaries)
    for attempt in itertools.count():
        oversized = [
            row.range
            for row in range_stats
            if row.divisible and row.size > OVERSIZE_FACTOR * target_size
        ]
        if not oversized:
            break
        samples = _sample_ranges(
            sizes,
            boundaries,
            set(oversized),
            target_size / sampling.samples_per_range,
            attempt,
        )
        split_points = {
            point
            for sample in samples
            for point in _weighted_quantiles(sample, target_size)
        }
        if attempt == 0:
            split_points = {_sort_key(key, -math.inf) for _, key, _ in split_points}
        boundaries = sorted(split_points.union(boundaries))
        range_stats = _collect_range_sizes(sizes, boundaries)
    return boundaries, range_stats


def _collect_range_sizes(sizes: DataFrame, boundaries: Sequence[SortKey]) -> list[Row]:
    by_range = sizes.withColumn("range", _range_id(boundaries)).groupBy("range")
    range_stats = by_range.agg(
        F.sum("size").alias("size"),
        F.sum("records").alias("records"),
        (F.min("tie") < F.max("tie")).alias("divisible"),
    )
    return sorted(range_stats.collect())


def _sample_ranges(
    sizes: DataFrame,
    boundaries: Sequence[SortKey],
    range_ids: set[int],
    interval: float,
    seed: int,
) -> list[list[tuple[SortKey, float]]]:
    """Sample about one record per ``interval`` of size; return weighted samples for ``range_ids``.

    Sampling is based on a hash of the record, so it is deterministic across task retries.
    """
    uniform_hash = xxhash64("tie", lit(seed)) / 2.0**64 + 0.5
    weights = greatest("size", lit(interval))
    sampled = sizes.filter(uniform_hash * interval < col("size")).select(
        "key", "tie", weights
    )
    sorted_sample = sorted(
        (_sort_key(key, tie), weight) for key, tie, weight in sampled.collect()
    )
    by_range = itertools.groupby(
        sorted_sample, lambda entry: bisect_right(boundaries, entry[0])
    )
    return [list(entries) for range_id, entries in by_range if range_id in range_ids]


def _weighted_quantiles(
    sample: Sequence[tuple[SortKey, float]], target_size: float
) -> list[SortKey]:
    """Return split points about ``target_size`` apart; a larger record gets its own range."""
    split_points, cumulative_weight = [], 0.0
    for sort_key, weight in sample:
        if cumulative_weight + weight > target_size:
            split_points.append(sort_key)
            cumulative_weight = 0.0
        cumulative_weight += weight
        if weight > target_size:
            split_points.append((*sort_key[:2], sort_key[2] + 1))
            cumulative_weight = 0.0
    return split_points


def _assign_ranges_to_shards(
    range_stats: Sequence[Row], num_shards: int, max_part_size: int
) -> pa.Table:
    """Assign ranges in order, ending each shard closest to an equal share of the remaining size."""
    remaining_size = sum(row.size for row in range_stats)
    layout, shard, shard_size, slot = [], 0, 0, 0
    part, part_size = -1, 0
    for i, row in enumerate(range_stats):
        remaining_shards = num_shards - shard - 1
        is_full = shard_size + row.size / 2 > remaining_size / (remaining_shards + 1)
        if (
            shard_size
            and remaining_shards
            and (is_full or len(range_stats) - i <= remaining_shards)
        ):
            shard = shard + 1
            remaining_size = remaining_size - shard_size
            shard_size = 0
            slot = 0
        if not shard_size or part_size + row.size > max_part_size:
            part, part_size = part + 1, 0
        layout.append(
            {"range": row.range, "shard": shard, "part": part, "first_slot": slot}
        )
        shard_size = shard_size + row.size
        part_size = part_size + row.size
        slot = slot + row.records
    int32_fields = dict.fromkeys(("range", "shard", "part"), pa.int32())
    return pa.Table.from_pylist(
        layout, pa.schema({**int32_fields, "first_slot": pa.int64()})
    )
