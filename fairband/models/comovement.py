"""Find tickers whose returns are highly correlated.

The correlation of two return series is the dot product of their centred unit vectors. The vectors
are shuffled into tiles of bounded size, and each tile is scored by matrix multiplication. Candidate
pairs are never materialized as rows; only edges (pairs that meet the threshold) leave a task.

Grouping needs every edge, so it compares all pairs of blocks, at a cost quadratic in the number of
tickers. The approximate pair search avoids that with random-hyperplane locality-sensitive hashing
(Charikar, "Similarity Estimation Techniques from Rounding Algorithms", STOC 2002). A hash table
puts vectors in the same bucket if they lie on the same side of each of its hyperplanes, which
correlated vectors tend to do. The number of tables is chosen to meet a target false negative rate.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pandas_udf,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from fairband.operators.components import find_connected_components
from fairband.operators.lookup import lookup_join
from fairband.runtime import materialize

CORRELATION_THRESHOLD = 0.8
# Correlations are compared to eight decimal places.
CORRELATION_TOLERANCE = 0.5e-8

# Approximate tickers per block; a tile holds two blocks. The exact search pairs every block with
# every other, so larger blocks mean less replication. At 60 returns per ticker, one is 30 MB.
LSH_BLOCK_SIZE = 8192
EXACT_BLOCK_SIZE = 65_536
CELLS_PER_PRODUCT = 1 << 22

TILE_KEY = ("table", "bucket", "first_block", "second_block")


@dataclass(frozen=True)
class LshConfig:
    """LSH search parameters: ``tables`` hash tables of ``planes`` hyperplanes each."""

    threshold: float
    planes: int
    tables: int
    block_size: int = LSH_BLOCK_SIZE
    seed: int = 0

    @classmethod
    def hashed(
        cls, tickers: int, threshold: float, false_negative_rate: float
    ) -> LshConfig:
        """Build a config with buckets of about half a block.

        A pair at the threshold is missed with a probability of at most ``false_negative_rate``.
        """
        planes = max(3, math.ceil(math.log2(max(2 * tickers / LSH_BLOCK_SIZE, 1))))
        collision_prob = (
            1 - math.acos(threshold - CORRELATION_TOLERANCE) / math.pi
        ) ** planes
        return cls(
            threshold,
            planes,
            math.ceil(math.log(false_negative_rate) / math.log1p(-collision_prob)),
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's bucket ID in every hash table.

        Both matrices are rounded to integers, so the products are exact and hashing is
        deterministic across tasks.
        """
        shape = (vectors.shape[1], self.tables * self.planes)
        normals = np.rint(
            np.random.default_rng(self.seed).standard_normal(shape) * 2**16
        )
        bits = (np.rint(vectors * 2**20) @ normals > 0).reshape(
            len(vectors), self.tables, self.planes
        )
        return bits @ (1 << np.arange(self.planes))


def find_correlated_pairs(
    profiles: DataFrame,
    threshold: float = CORRELATION_THRESHOLD,
    false_negative_rate: float = 0.005,
) -> DataFrame:
    """Find pairs whose ``returns`` have a correlation of at least ``threshold``, using LSH.

    A few pairs may be missed, but the reported correlations are exact.
    """
    profiles = materialize(profiles.select("ticker", "returns"))
    return search_pairs(
        profiles, LshConfig.hashed(profiles.count(), threshold, false_negative_rate)
    )


def search_pairs(profiles: DataFrame, config: LshConfig) -> DataFrame:
    """Run an LSH search and return the distinct pairs found, with ``ticker_a`` < ``ticker_b``."""

    def find_tile_edges(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("ticker")
        tickers = tile["ticker"].to_numpy()
        empty_batch = (np.empty(0, int), np.empty(0, int), np.empty(0))
        idx_a, idx_b, correlation = map(
            np.concatenate, zip(empty_batch, *_iter_tile_edges(tile, config))
        )
        return pd.DataFrame(
            {
                "ticker_a": tickers[idx_a],
                "ticker_b": tickers[idx_b],
                "correlation": correlation,
            }
        )

    return _group_into_tiles(profiles, config).applyInPandas(
        find_tile_edges, "ticker_a string, ticker_b string, correlation double"
    )


def find_comovement_groups(
    profiles: DataFrame,
    threshold: float = CORRELATION_THRESHOLD,
    block_size: int = EXACT_BLOCK_SIZE,
) -> DataFrame:
    """Group tickers into the connected components of the correlation graph, exactly at any scale.

    Each row has the ticker's group (identified by its minimum ticker), the group size and the
    ticker's degree in ``links``. A tile emits one row per connected ticker rather than per edge,
    so its output is never larger than its input, even for a huge, fully connected group.
    """

    def summarize_edges(blocks: pa.Table) -> pa.Table:
        members = blocks["members"].combine_chunks()
        tickers, returns = members.flatten().flatten()
        vectors = _unit_vectors(returns.flatten().to_numpy().reshape(len(tickers), -1))
        indices = np.arange(len(tickers))
        degrees = np.zeros(len(tickers), int)
        leader, (left, right) = indices.copy(), np.split(indices, [len(members[0])])
        is_same_block = blocks["block"].equals(blocks["partner"])
        for a, b, _ in _iter_block_edges(
            vectors, left, left if is_same_block else right, threshold
        ):
            degrees += np.bincount(np.concatenate([a, b]), minlength=len(indices))
            leader = _union_components(leader, a, b)
        summary = pa.table(
            {"ticker": tickers, "leader": tickers.take(leader), "links": degrees}
        )
        return summary.filter(degrees > 0)

    profiles = materialize(profiles.select("ticker", "returns"))
    summaries = materialize(
        _group_block_pairs(profiles, block_size).applyInArrow(
            summarize_edges, "ticker string, leader string, links bigint"
        )
    )
    roots = find_connected_components(summaries, "ticker", "leader").withColumnRenamed(
        "node", "ticker"
    )
    group_sizes = roots.groupBy(col("root").alias("group_ticker")).agg(
        (count("*") + 1).alias("group_size")
    )
    members = (
        profiles.join(roots, "ticker", "left")
        .join(
            summaries.groupBy("ticker").agg(F.sum("links").alias("links")),
            "ticker",
            "left",
        )
        .select("ticker", coalesce("root", "ticker").alias("group_ticker"), "links")
    )
    return (
        lookup_join(members, group_sizes, ["group_ticker"], "left")
        .fillna({"group_size": 1, "links": 0})
        .select("ticker", "group_ticker", "group_size", "links")
    )


def _unit_vectors(returns: np.ndarray) -> np.ndarray:
    centred = returns - returns.mean(axis=1, keepdims=True)
    return centred / np.linalg.norm(centred, axis=1, keepdims=True)


def _group_block_pairs(profiles: DataFrame, block_size: int) -> GroupedData:
    """Collect the profiles into one row per block and group by block pair, including self-pairs."""
    num_blocks = max(math.ceil(profiles.count() / block_size), 1)
    return (
        profiles.groupBy(
            pmod(xxhash64("ticker"), lit(num_blocks)).cast("int").alias("block")
        )
        .agg(collect_list(struct("ticker", "returns")).alias("members"))
        .withColumn("partner", explode(sequence(lit(0), lit(num_blocks - 1))))
        .withColumn(
            "tile",
            least("block", "partner") * num_blocks + greatest("block", "partner"),
        )
        .groupBy("tile")
    )


def _group_into_tiles(profiles: DataFrame, config: LshConfig) -> GroupedData:
    """Group the profiles so that any two in a bucket share a tile, regardless of bucket size."""

    @pandas_udf("array<bigint>")
    def compute_buckets(returns: pd.Series) -> pd.Series:
        return pd.Series(
            list(config.buckets(_unit_vectors(np.stack(returns.to_numpy()))))
        )

    hashed = materialize(profiles.withColumn("buckets", compute_buckets("returns")))
    members = hashed.select(
        "ticker", "returns", posexplode("buckets").alias("table", "bucket")
    )
    block_counts = members.groupBy("table", "bucket").agg(
        ceil(count("*") / config.block_size).alias("blocks")
    )
    tiled = (
        lookup_join(members, block_counts, ["table", "bucket"])
        .withColumn("block", pmod(xxhash64("ticker"), col("blocks")))
        .withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {
                "first_block": least("block", "partner"),
                "second_block": greatest("block", "partner"),
            }
        )
    )
    return tiled.select(*TILE_KEY, "block", "ticker", "returns").groupBy(*TILE_KEY)


def _iter_tile_edges(
    tile: pd.DataFrame, config: LshConfig
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield a tile's edges in batches of (lower row index, higher row index, correlation)."""
    table, _, first_block, second_block = (tile[name].iloc[0] for name in TILE_KEY)
    vectors = _unit_vectors(np.stack(tile["returns"].to_numpy()))
    earlier_buckets = config.buckets(vectors)[:, :table]
    left, right = (
        np.flatnonzero(tile["block"] == block) for block in (first_block, second_block)
    )
    for a, b, correlation in _iter_block_edges(vectors, left, right, config.threshold):
        # Deduplicate across hash tables: emit a pair only from the first table where it collides.
        is_new = np.ones(len(a), bool)
        for bucket in earlier_buckets.T:
            is_new &= bucket[a] != bucket[b]
        yield np.minimum(a, b)[is_new], np.maximum(a, b)[is_new], correlation[is_new]


def _iter_block_edges(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each edge between two blocks once, batching the matrix product to bound memory."""
    right_matrix = vectors[right].T
    is_same_block = np.array_equal(left, right)
    batch_size = max(CELLS_PER_PRODUCT // max(len(right), 1), 1)
    for start in range(0, len(left), batch_size):
        batch = left[start : start + batch_size]
        correlations = vectors[batch] @ right_matrix
        row, column = np.nonzero(correlations >= threshold - CORRELATION_TOLERANCE)
        a, b = batch[row], right[column]
        mask = (a < b) | (not is_same_block)
        yield a[mask], b[mask], correlations[row, column][mask]


def _union_components(leader: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the components connected by the edges ``(a, b)`` using union-find.

    ``leader`` maps each row to the minimum row index in its component.
    """
    while (unmerged := leader[a] != leader[b]).any():
        a, b = leader[a[unmerged]], leader[b[unmerged]]
        np.minimum.at(leader, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(leader, leader[leader]):
            leader = leader[leader]
    return leader
