"""Fixity checks across replicas of a WARC collection, using Merkle trees.

Each replica is hashed into a tree whose levels, from the leaves up, are records, offset ranges,
spans, files, file hash buckets (``shelf``) and the root. If all roots match, the audit stops.
Otherwise it descends level by level into mismatched nodes only, down to the records that differ.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    floor,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    lpad,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from fairband.llm.frames import broadcast_if_small
from fairband.llm.warc import scan_warc
from fairband.runtime import materialize

# A node at depth d is keyed by the first d of these columns; the leaves are records.
TREE_LEVELS = ("shelf", "file", "span", "range", "offset")

RANGE_BYTES = 1 << 16
RANGES_PER_SPAN = 64
NUM_FILE_BUCKETS = 4096
OFFSET_DIGITS = 19


@dataclass(frozen=True)
class MerkleForest:
    """One Merkle tree per ``replica``. ``levels[d]`` has the ``digest`` of each node at depth d."""

    replicas: Sequence[str]
    levels: Sequence[DataFrame]

    def roots(self) -> dict[str, str | None]:
        """Return each replica's root hash, or ``None`` for an empty replica."""
        root_digests = dict(self.levels[0].select("replica", "digest").collect())
        return {replica: root_digests.get(replica) for replica in self.replicas}


def audit_replicas(
    spark: SparkSession, replica_dirs: Mapping[str, str], range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Compare the WARC directories of the named replicas and return one row per replica fault.

    Each row has the ``replica``, ``file``, ``offset`` and ``length``, the ``record_id`` and
    ``target_uri`` if any copy provides them, a replica to ``repair_from``, and the ``finding``:

    - ``damaged``: the bytes are not a valid record.
    - ``missing``: another replica has a record at this offset that this replica lacks entirely.
    - ``conflicting``: the record is valid, but at least as many replicas have a different one here.
    - ``moved``: all replicas have these bytes in this file, but not all at this offset.

    Identical replicas produce no rows, even if they are empty or identically corrupted. An empty
    file is treated as absent, and duplicate records are distinguished by offset.
    """
    forest = build_merkle_forest(spark, replica_dirs, range_bytes)
    return _classify_faults(find_mismatched_segments(forest), forest.replicas)


def build_merkle_forest(
    spark: SparkSession, replica_dirs: Mapping[str, str], range_bytes: int = RANGE_BYTES
) -> MerkleForest:
    """Scan each replica once and build its Merkle tree bottom-up."""
    replica_dfs = (
        scan_warc(spark, directory, with_blocks=False)
        .drop("block")
        .withColumn("replica", lit(name))
        for name, directory in replica_dirs.items()
    )
    level_cols = {
        "shelf": pmod(xxhash64("file"), lit(NUM_FILE_BUCKETS)),
        "span": floor(col("offset") / (range_bytes * RANGES_PER_SPAN)),
        "range": floor(col("offset") / range_bytes),
    }
    levels = [materialize(reduce(DataFrame.union, replica_dfs).withColumns(level_cols))]
    for depth in reversed(range(len(TREE_LEVELS))):
        # Zero-pad numeric keys so that child entries sort in offset order.
        child_key = (
            col("file")
            if TREE_LEVELS[depth] == "file"
            else lpad(TREE_LEVELS[depth], OFFSET_DIGITS, "0")
        )
        child_entries = sort_array(collect_list(concat_ws(" ", child_key, "digest")))
        digest = sha2(
            concat_ws("\n", lit(TREE_LEVELS[depth]), child_entries), 256
        ).alias("digest")
        levels.insert(
            0,
            materialize(levels[0].groupBy("replica", *TREE_LEVELS[:depth]).agg(digest)),
        )
    return MerkleForest(list(replica_dirs), levels)


def find_mismatched_segments(forest: MerkleForest) -> DataFrame:
    """Traverse the trees top-down and return segments not shared by all replicas at that offset."""
    if len(set(forest.roots().values())) == 1:
        return forest.levels[-1].limit(0)
    nodes_df = forest.levels[1]
    for depth in range(1, len(TREE_LEVELS) + 1):
        key_cols = list(TREE_LEVELS[:depth])
        digests_df = nodes_df.groupBy(*key_cols).agg(
            collect_list("digest").alias("digests")
        )
        expected_digests = array_repeat(col("digests")[0], len(forest.replicas))
        mismatched_df = broadcast_if_small(
            digests_df.filter(col("digests") != expected_digests).select(key_cols)
        )
        nodes_df = forest.levels[min(depth + 1, len(TREE_LEVELS))].join(
            mismatched_df, key_cols, "semi"
        )
    return nodes_df


def _classify_faults(segments_df: DataFrame, replicas: Sequence[str]) -> DataFrame:
    digest_window = Window.partitionBy("file", "digest")
    counted_df = segments_df.withColumn(
        "holders", size(collect_set("replica").over(digest_window))
    )
    # A descending sort puts the intact copy held by the most replicas first.
    copy_struct = struct(
        "intact", "holders", "digest", "replica", "length", "record_id", "target_uri"
    )
    copies_df = counted_df.groupBy("file", "offset").agg(
        sort_array(collect_list(copy_struct), asc=False).alias("copies")
    )

    def find_first_copy(predicate) -> Column:
        return get(F.filter("copies", predicate), 0)

    def is_under_replicated_record(copy: Column) -> Column:
        return copy.intact & (copy.holders < len(replicas))

    own_copy = col("own")
    best_copy = col("best")
    runner_up = col("rival")
    comparison_df = (
        copies_df.withColumn("replica", explode(lit(list(replicas))))
        .withColumn("own", find_first_copy(lambda copy: copy.replica == col("replica")))
        .withColumn("best", find_first_copy(is_under_replicated_record))
        .withColumn(
            "rival",
            find_first_copy(
                lambda copy: is_under_replicated_record(copy)
                & (copy.digest != best_copy.digest)
            ),
        )
    )
    has_plurality = isnull(runner_up) | (runner_up.holders < best_copy.holders)
    is_moved = coalesce(own_copy.holders == len(replicas), lit(False))
    repair_source = when(has_plurality, best_copy.replica)

    def build_finding(
        name: str,
        condition: Column,
        segment: Column,
        record: Column,
        repair_from: Column,
    ) -> Column:
        details = struct(
            segment.length.alias("length"),
            record.record_id.alias("record_id"),
            record.target_uri.alias("target_uri"),
            repair_from.alias("repair_from"),
            lit(name).alias("finding"),
        )
        return when(condition, details)

    is_conflicting = is_under_replicated_record(own_copy) & (
        (own_copy.digest != best_copy.digest) | ~has_plurality
    )
    findings = array(
        build_finding(
            "damaged", ~own_copy.intact & ~is_moved, own_copy, best_copy, repair_source
        ),
        build_finding(
            "missing",
            (isnull(own_copy) | is_moved) & isnotnull(best_copy),
            best_copy,
            best_copy,
            repair_source,
        ),
        build_finding("conflicting", is_conflicting, own_copy, own_copy, repair_source),
        build_finding("moved", is_moved, own_copy, own_copy, lit(None).cast("string")),
    )
    return comparison_df.select(
        "replica", "file", "offset", inline(array_compact(findings))
    )
