"""Word shingling, MinHash signatures, and near-duplicate matching within a tile of documents."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import array, explode, lit, substring, xxhash64

from fairband.llm.words import (
    split_at_offsets,
    extend_ngram_hashes,
    sorted_distinct,
    split_words,
)

SKETCH_SCHEMA = "n_shingles long, fingerprint binary, signature binary, shingles binary"

# Each MinHash value is truncated to 16 bits, so distinct values collide with probability 1/65,536.
BYTES_PER_MINHASH = 2

# Probability that the signature filter rejects a pair exactly at the similarity threshold.
SIGNATURE_FALSE_NEGATIVE_RATE = 1e-7

# Number of shingles hashed per batch, sized to fit in the CPU cache.
HASH_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Two texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``percent``. A signature has ``bands`` bands of ``rows`` MinHash values
    each. With the defaults, a pair at 80% similarity shares no band with probability 1 in 2 million,
    and a pair at 10% shares a band with probability 1 in 20,000.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 48
    rows: int = 6
    seed: int = 1

    def sketch(self, texts: pa.Array, with_shingles: bool = False) -> pa.StructArray:
        """Return each text's shingle count, set fingerprint, signature and, optionally, shingle set."""
        shingle_sets = self.shingle_sets(texts)
        signatures = self.signatures(shingle_sets)
        row_bytes = signatures.shape[1] * BYTES_PER_MINHASH
        fields = {
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "fingerprint": pa.array(
                map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
            ),
            "signature": split_at_offsets(
                signatures.tobytes(), np.arange(len(shingle_sets) + 1) * row_bytes
            ),
            "shingles": pa.array(
                [
                    shingles.tobytes() if with_shingles else b""
                    for shingles in shingle_sets
                ]
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles."""
        words = split_words(pc.ascii_lower(texts))
        word_counts = words.counts()
        pad_width = self.shingle_words - 1
        # Zero-pad each text so that one shorter than the shingle size still yields a single shingle.
        padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], pad_width), 0)
        ngram_hashes = padded[: len(padded) - pad_width]
        for offset in range(1, pad_width + 1):
            ngram_hashes = extend_ngram_hashes(
                ngram_hashes, padded[offset : offset + len(ngram_hashes)]
            )
        starts = words.bounds[:-1] + pad_width * np.arange(len(word_counts))
        stops = starts + np.maximum(word_counts - pad_width, word_counts > 0)
        return [
            sorted_distinct(ngram_hashes[start:stop])
            for start, stop in zip(starts, stops)
        ]

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one MinHash signature row per set, using multiply-add-shift universal hashing."""
        num_hashes = self.bands * self.rows
        multipliers, increments = np.random.PCG64(self.seed).random_raw((2, num_hashes))
        shingles = np.concatenate(shingle_sets) >> np.uint64(32)
        set_ids = np.repeat(np.arange(len(shingle_sets)), list(map(len, shingle_sets)))
        minima = np.full(
            (num_hashes, len(shingle_sets)), np.iinfo(np.uint64).max, np.uint64
        )
        for offset in range(0, len(shingles), HASH_BATCH_SIZE):
            keys, batch_ids = (
                values[offset : offset + HASH_BATCH_SIZE]
                for values in (shingles, set_ids)
            )
            starts = np.flatnonzero(np.diff(batch_ids, prepend=-1))
            hashed = np.empty_like(keys)
            batch_minima = np.empty((num_hashes, len(starts)), np.uint64)
            for multiplier, increment, row in zip(
                multipliers, increments, batch_minima
            ):
                np.multiply(keys, multiplier, out=hashed)
                hashed += increment
                np.minimum.reduceat(hashed, starts, out=row)
            minima[:, batch_ids[starts]] = np.minimum(
                minima[:, batch_ids[starts]], batch_minima
            )
        return (minima.T >> np.uint64(32)).astype(np.uint16, order="C")

    def each_band(self) -> Column:
        """Explode the ``signature`` column into one LSH bucket key per band."""
        band_bytes = self.rows * BYTES_PER_MINHASH
        bucket_keys = (
            xxhash64(
                lit(band), substring("signature", band * band_bytes + 1, band_bytes)
            )
            for band in range(self.bands)
        )
        return explode(array(*bucket_keys))

    def least_agreement(self) -> int:
        """Return the minimum number of matching MinHash values for a pair to be compared exactly."""
        n, p = self.bands * self.rows, self.percent / 100
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(
            cdf <= SIGNATURE_FALSE_NEGATIVE_RATE for cdf in accumulate(binomial_pmf)
        )


def link_tile(tile: pa.Table, percent: int, least_agreement: int) -> pa.Table:
    """Merge the clusters (``label``) in a tile of sketches that are connected by near-duplicate pairs.

    Pairs already in the same cluster are skipped. The rest are filtered by set size, then by
    signature, and finally by exact Jaccard similarity. Returns an edge from each merged label
    (``node``) to its cluster's minimum label (``other``), so the output has fewer rows than the tile
    regardless of how many pairs match.
    """
    labels, cluster_ids = np.unique(tile["label"].to_numpy(), return_inverse=True)
    sizes = tile["n_shingles"].to_numpy()
    signatures = np.frombuffer(b"".join(tile["signature"].to_pylist()), np.uint16)
    signatures = signatures.reshape(len(sizes), -1)
    shingle_sets = [
        np.frombuffer(value, np.uint64) for value in tile["shingles"].to_pylist()
    ]
    roots = np.arange(len(labels))
    for row, query in enumerate(shingle_sets[:-1]):
        candidates = (
            row
            + 1
            + np.flatnonzero(roots[cluster_ids[row + 1 :]] != roots[cluster_ids[row]])
        )
        smaller = np.minimum(sizes[candidates], len(query))
        larger = np.maximum(sizes[candidates], len(query))
        candidates = candidates[100 * smaller >= percent * larger]
        candidates = candidates[
            (signatures[candidates] == signatures[row]).sum(axis=1) >= least_agreement
        ]
        if not len(candidates):
            continue
        overlaps = _intersection_sizes(
            query, [shingle_sets[i] for i in candidates], sizes[candidates]
        )
        matches = candidates[
            100 * overlaps >= percent * (len(query) + sizes[candidates] - overlaps)
        ]
        roots_to_merge = roots[cluster_ids[np.append(matches, row)]]
        roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    is_relabelled = roots != np.arange(len(labels))
    return pa.table(
        {"node": labels[is_relabelled], "other": labels[roots[is_relabelled]]}
    )


def _intersection_sizes(
    query: np.ndarray, candidate_sets: list[np.ndarray], sizes: np.ndarray
) -> np.ndarray:
    candidate_shingles = np.concatenate(candidate_sets)
    in_query = (
        query.take(np.searchsorted(query, candidate_shingles), mode="clip")
        == candidate_shingles
    )
    return np.add.reduceat(in_query, np.cumsum(sizes) - sizes, dtype=np.int64)
