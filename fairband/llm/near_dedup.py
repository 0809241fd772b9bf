"""Cluster near-duplicate documents using MinHash LSH and connected components.

1. Compute a signature for each text. Texts with identical shingle sets collapse into one *node*.
2. Assign nodes with a matching signature band to the same *bucket*. Full shingle sets are
   materialized and shuffled only for nodes that share a bucket.
3. A quick pass groups these nodes by *anchor*, the minimum cluster label in any of their buckets,
   and compares nodes within each group. It does linear work and merges nearly all of a large group
   of duplicates.
4. A thorough pass handles buckets that still contain multiple clusters. Each node outside the
   largest cluster is compared with all other nodes there, so no edge between clusters is missed.

Both passes operate on *tiles* of bounded weight and emit spanning edges rather than all pairs.
Clusters are the connected components of those edges, computed by alternating large-star and
small-star steps.
"""

from __future__ import annotations

import itertools
import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from fairband.llm.frames import broadcast_if_small, unpack_row, pack_row
from fairband.llm.minhash import SKETCH_SCHEMA, MinHash, link_tile
from fairband.llm.words import map_texts
from fairband.operators.components import find_connected_components
from fairband.operators.lookup import lookup_join
from fairband.runtime import materialize

# Node weight is the shingle count plus a fixed overhead, capping a block at about 8 MB or 2,000 nodes.
BLOCK_WEIGHT = 1_000_000
NODE_WEIGHT = 500

# The quick pass replicates 1 in this many nodes to an earlier block, so clusters merge across blocks.
VISITOR_ODDS = 8


def cluster_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_weight: int = BLOCK_WEIGHT
) -> DataFrame:
    """Return each document's integer ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Texts are ASCII-lowercased and split on ASCII whitespace; a text shorter than the shingle size
    yields one shingle. ``component_id`` is the minimum id in the connected component, and that
    document is marked as kept.

    Null or blank texts have no shingles and never match. The output has one row per input row. Rows
    with the same id are treated as one document with the union of their edges. Rows with a null id
    never match and are kept, with a null ``component_id``. Other columns are ignored.
    """
    texts = docs.select(col("doc_id").cast("long").alias("node"), "text")
    sketches = materialize(
        _compute_sketches(texts, minhash, with_shingles=False).drop("shingles")
    )
    valid_sketches = sketches.filter(isnotnull("node") & (col("n_shingles") > 0))
    unique_sketches, exact_edges = _split_exact_duplicates(valid_sketches)
    members = materialize(_find_candidate_buckets(unique_sketches, minhash))
    candidates = texts.join(
        broadcast_if_small(members.select("node").distinct()), "node", "semi"
    )
    shingle_sets = materialize(
        _compute_sketches(candidates, minhash, with_shingles=True).drop("fingerprint")
    )
    edges = _find_verified_edges(
        members, shingle_sets, minhash, block_weight
    ).unionByName(exact_edges)
    roots = broadcast_if_small(find_connected_components(edges, "node", "other"))
    return sketches.join(roots, "node", "left").select(
        col("node").alias("doc_id"),
        "n_shingles",
        coalesce("root", "node").alias("component_id"),
        isnull("root").alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate cluster, preserving all columns.

    Among rows with the same id, the one whose text sorts first is kept. Rows with a null id are
    always kept.
    """
    by_id = (
        cluster_near_duplicates(docs, minhash)
        .dropna(subset="doc_id")
        .groupBy("doc_id", "kept")
    )
    duplicate_ids = broadcast_if_small(by_id.count().filter("NOT kept OR count > 1"))
    rows = docs.select(pack_row())
    join_condition = col("row.doc_id") == col("doc_id")
    deduplicated = rows.join(duplicate_ids, join_condition, "anti")
    repeated_ids = duplicate_ids.filter("kept")
    if not repeated_ids.isEmpty():
        repeated_rows = rows.join(repeated_ids, join_condition).groupBy("doc_id")
        first_row = min_by("row", coalesce("row.text", lit(""))).alias("row")
        deduplicated = deduplicated.union(repeated_rows.agg(first_row).select("row"))
    return unpack_row(deduplicated, {})


def _compute_sketches(
    texts: DataFrame, minhash: MinHash, with_shingles: bool
) -> DataFrame:
    sketch = map_texts(
        partial(minhash.sketch, with_shingles=with_shingles), SKETCH_SCHEMA, col("text")
    )
    return texts.select("node", sketch.alias("sketch")).select("node", "sketch.*")


def _split_exact_duplicates(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the minimum node for each distinct shingle set, and edges to it from its duplicates."""
    by_fingerprint = sketches.groupBy("fingerprint").agg(
        F.min("node").alias("other"), F.max("node")
    )
    duplicated = by_fingerprint.filter(col("other") < col("max(node)")).select(
        "fingerprint", "other"
    )
    joined = lookup_join(sketches, duplicated, ["fingerprint"], "left")
    is_duplicate = coalesce(col("other") < col("node"), lit(False))
    return joined.filter(~is_duplicate), joined.filter(is_duplicate).select(
        "node", "other"
    )


def _find_candidate_buckets(sketches: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the members of LSH buckets with multiple nodes, each labelled as a singleton cluster."""
    members = sketches.select(
        minhash.each_band().alias("bucket"),
        "node",
        (col("n_shingles") + NODE_WEIGHT).alias("weight"),
    )
    return _filter_mixed_buckets(members, "node").withColumn("label", col("node"))


def _filter_mixed_buckets(members: DataFrame, label: str) -> DataFrame:
    """Keep members of buckets with multiple clusters, adding the bucket's minimum label as ``anchor``."""
    buckets = members.groupBy("bucket").agg(
        F.min(label).alias("anchor"), F.max(label).alias("top")
    )
    mixed_buckets = buckets.filter(col("anchor") < col("top")).drop("top")
    return members.join(broadcast_if_small(mixed_buckets), "bucket")


def _find_verified_edges(
    members: DataFrame, shingle_sets: DataFrame, minhash: MinHash, block_weight: int
) -> DataFrame:
    """Return edges that connect all near duplicates sharing a bucket.

    The quick pass repeats as long as it halves the superlinear part of the thorough pass's cost.
    Typically none remains after the first iteration.
    """
    compare = partial(
        link_tile, percent=minhash.percent, least_agreement=minhash.least_agreement()
    )

    def find_tile_edges(tiles: DataFrame) -> DataFrame:
        by_tile = shingle_sets.join(tiles, "node").groupBy("anchor", "tile")
        return by_tile.applyInArrow(lambda tile: compare(tile), "node long, other long")

    edges = members.select("node", col("node").alias("other")).limit(0)
    prev_excess_cost = math.inf
    for iteration in itertools.count():
        new_edges = find_tile_edges(
            _build_quick_pass_tiles(members, block_weight, iteration)
        )
        roots = find_connected_components(edges.union(new_edges), "node", "other")
        edges = roots.withColumnRenamed("root", "other")
        labelled = members.join(broadcast_if_small(roots), "node", "left").select(
            "bucket", "node", "weight", coalesce("root", "node").alias("label")
        )
        members = materialize(_filter_mixed_buckets(labelled, "label"))
        neighbours = materialize(members.drop("bucket").distinct())
        plan = materialize(_plan_blocks(neighbours, block_weight))
        excess_cost = plan.agg(
            F.sum((col("outer_blocks") - 1) * col("blocks"))
        ).first()[0]
        if not excess_cost or excess_cost > prev_excess_cost / 2:
            return edges.union(find_tile_edges(_thorough_tiles(neighbours, plan)))
        prev_excess_cost = excess_cost


def _build_quick_pass_tiles(
    members: DataFrame, block_weight: int, seed: int
) -> DataFrame:
    """Hash each node into a block of its minimum anchor, replicating a sample to earlier blocks."""
    node_anchors = members.groupBy("node", "label", "weight").agg(
        F.min("anchor").alias("anchor")
    )
    sizes = node_anchors.groupBy("anchor").agg(
        _num_blocks(F.sum("weight"), block_weight).alias("blocks")
    )
    block = pmod(xxhash64("node", lit(seed)), coalesce("blocks", lit(1)))
    is_replicated = (block > 0) & (
        pmod(F.hash("node", lit(seed)), lit(VISITOR_ODDS)) == 0
    )
    tiles = when(is_replicated, array(block, shiftright(block, 1))).otherwise(
        array(block)
    )
    joined = lookup_join(node_anchors, sizes.filter("blocks > 1"), ["anchor"], "left")
    return joined.select("anchor", "node", "label", explode(tiles).alias("tile"))


def _plan_blocks(neighbours: DataFrame, block_weight: int) -> DataFrame:
    """Return each anchor's largest cluster (``main``) and block counts.

    ``blocks`` is the total, and ``outer_blocks`` is the number used by all other clusters.
    """
    clusters = neighbours.groupBy("anchor", "label").agg(
        F.sum("weight").alias("weight")
    )
    outer_blocks = _num_blocks(F.sum("weight") - F.max("weight"), block_weight)
    return clusters.groupBy("anchor").agg(
        max_by("label", "weight").alias("main"),
        outer_blocks.alias("outer_blocks"),
        (outer_blocks + _num_blocks(F.max("weight"), block_weight)).alias("blocks"),
    )


def _thorough_tiles(neighbours: DataFrame, plan: DataFrame) -> DataFrame:
    """Pair each outer block with every other block, skipping pairs within the main cluster."""
    n_outer = col("outer_blocks")
    n_blocks = col("blocks")
    node_hash = xxhash64("node")
    is_main = col("label") == col("main")
    block = when(is_main, n_outer + pmod(node_hash, n_blocks - n_outer)).otherwise(
        pmod(node_hash, n_outer)
    )
    partner_blocks = sequence(lit(0), when(is_main, n_outer).otherwise(n_blocks) - 1)
    tile = least("own", "partner") * n_blocks + greatest("own", "partner")
    return (
        lookup_join(neighbours, plan, ["anchor"])
        .withColumns({"own": block, "partner": explode(partner_blocks)})
        .filter("own != partner")
        .select("anchor", "node", "label", tile.alias("tile"))
    )


def _num_blocks(weight: Column, block_weight: int) -> Column:
    return ceil(weight / block_weight)
