"""Shared text classifier utilities: bounded sampling, feature hashing and scoring."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from fairband.llm.frames import broadcast_if_small
from fairband.llm.minhash import SKETCH_SCHEMA, MinHash
from fairband.llm.words import (
    TokenizedTexts,
    extend_ngram_hashes,
    map_texts,
    sorted_distinct,
)
from fairband.runtime import materialize

# Width of a feature hash, which leaves room to pack the text index into the same 64-bit key.
FEATURE_BITS = 48
FEATURE_MASK = (1 << FEATURE_BITS) - 1

NEAR_DUPLICATE_MINHASH = MinHash(shingle_words=2, bands=12, rows=4)
SAMPLE_TASKS = 16

# Parallel arrays of text indices and features, with one entry per feature occurrence.
FeatureOccurrences = tuple[np.ndarray, np.ndarray]
Featurizer = Callable[[pa.Array], FeatureOccurrences]


@dataclass(frozen=True)
class SampleLimits:
    """Training sample limits: at most ``rows`` labelled texts and ``text_bytes`` bytes in total."""

    rows: int = 20_000
    text_bytes: int = 32 << 20


@dataclass(frozen=True)
class SparseExamples:
    """Labelled examples with binary features, in compressed sparse row (CSR) format.

    Example ``i`` has the vocabulary indices ``columns[bounds[i]:bounds[i + 1]]``.
    """

    columns: np.ndarray
    bounds: np.ndarray
    labels: np.ndarray

    def rows(self) -> list[np.ndarray]:
        """Return the vocabulary indices of each example."""
        return [
            self.columns[start:stop]
            for start, stop in zip(self.bounds, self.bounds[1:])
        ]


@dataclass(frozen=True)
class LinearModel:
    """A linear model over binary features, whose weights and bias sum to the log-odds."""

    featurize: Featurizer
    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text in a slice."""
        text_indices, columns = encode_binary_features(
            texts, self.featurize, self.vocabulary
        )
        return sigmoid(
            self.bias + np.bincount(text_indices, self.weights[columns], len(texts))
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``score`` column, from 0 to 1, computed over each full ``text``.

        A null or empty text has no features, so its score depends only on the bias. Identical texts
        get identical scores, and all rows and other columns are preserved.
        """
        scores = _map_valid_texts(
            lambda texts: pa.array(self.probabilities(texts)), "double"
        )
        return docs.withColumn("score", scores)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def hash_ngrams(
    words: TokenizedTexts, word_hashes: np.ndarray, length: int
) -> FeatureOccurrences:
    """Hash every n-gram of ``length`` words that does not cross a text boundary."""
    text_indices = words.owners()
    num_ngrams = max(len(word_hashes) - length + 1, 0)
    ngram_hashes = np.full(num_ngrams, length, np.uint64)
    for offset in range(length):
        ngram_hashes = extend_ngram_hashes(
            ngram_hashes, word_hashes[offset : offset + num_ngrams]
        )
    in_same_text = text_indices[:num_ngrams] == text_indices[length - 1 :]
    return (
        text_indices[:num_ngrams][in_same_text],
        ngram_hashes[in_same_text].view(np.int64) & FEATURE_MASK,
    )


def concat_features(*feature_sets: FeatureOccurrences) -> FeatureOccurrences:
    """Concatenate several sets of feature occurrences."""
    text_indices, features = zip(*feature_sets)
    return np.concatenate(text_indices), np.concatenate(features)


def encode_binary_features(
    texts: pa.Array, featurize: Featurizer, vocabulary: np.ndarray
) -> FeatureOccurrences:
    """Return the sorted, distinct (text index, vocabulary index) pairs found in the texts."""
    text_indices, features = featurize(texts)
    columns = (
        pc.index_in(pa.array(features), pa.array(vocabulary)).fill_null(-1).to_numpy()
    )
    in_vocabulary = columns >= 0
    keys = sorted_distinct(
        text_indices[in_vocabulary] << FEATURE_BITS | columns[in_vocabulary]
    )
    return keys >> FEATURE_BITS, keys & FEATURE_MASK


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> DataFrame:
    """Return a deterministic, hash-based sample of distinct, untruncated texts with a ``label``.

    ``labels`` has a ``doc_id`` and a ``label`` of 0 or 1. Other labels, null ids and documents with
    conflicting labels are dropped. Near-duplicates are removed too, since every rare word in a
    heavily duplicated text would otherwise look like strong evidence for its label.
    """
    valid_labels_df = (
        labels.select("doc_id", col("label").cast("int"))
        .filter("label IN (0, 1)")
        .dropna()
    )
    # The smallest hashes fall well below this threshold, so drop the rest before any shuffle.
    (num_labelled,) = valid_labels_df.agg(approx_count_distinct("doc_id")).first()
    is_candidate = (
        xxhash64("doc_id") / 2.0**64 + 0.5
    ) * num_labelled <= 2 * limits.rows + 100
    sampled_labels_df = (
        valid_labels_df.filter(is_candidate)
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .orderBy(xxhash64("doc_id"))
        .limit(limits.rows)
    )
    texts_df = docs.select(
        "doc_id", coalesce(col("text").cast("string"), lit("")).alias("text")
    )
    candidates_df = materialize(
        texts_df.join(broadcast(sampled_labels_df), "doc_id")
        .select(xxhash64("text", "label").alias("draw"), "text", "label")
        .filter(octet_length("text") <= limits.text_bytes)
        .distinct()
        .coalesce(SAMPLE_TASKS)
    )
    sample_df = candidates_df.join(
        broadcast_if_small(_find_near_duplicates(candidates_df)), "draw", "anti"
    )
    sizes_df = sample_df.select("draw", octet_length("text")).orderBy("draw")
    sizes = sizes_df.limit(limits.rows).collect()
    num_within_limit = np.searchsorted(
        np.cumsum([size for _, size in sizes]), limits.text_bytes, "right"
    )
    return (
        sample_df.filter(col("draw") <= sizes[num_within_limit - 1].draw)
        if sizes
        else sample_df
    )


def count_features(
    sample_df: DataFrame, featurize: Featurizer, max_per_text: int = 1
) -> DataFrame:
    """Count each ``feature`` in ``positive`` and ``negative`` texts, with a cap per text."""

    def extract_feature_lists(texts: pa.Array) -> pa.Array:
        text_indices, features = featurize(texts)
        keys = np.sort(text_indices << FEATURE_BITS | features)
        keys = np.append(
            keys[:max_per_text],
            keys[max_per_text:][keys[max_per_text:] != keys[:-max_per_text]],
        )
        return _to_list_array(keys >> FEATURE_BITS, keys & FEATURE_MASK, len(texts))

    feature = explode(_map_valid_texts(extract_feature_lists, "array<long>")).alias(
        "feature"
    )
    return (
        sample_df.select("label", feature)
        .groupBy("feature")
        .agg(
            F.sum("label").alias("positive"), F.sum(1 - col("label")).alias("negative")
        )
    )


def select_top_features(
    counts_df: DataFrame, score: Column, num_features: int
) -> pa.Table:
    """Return the top features by descending ``score`` (column ``merit``), with their counts."""
    ranked_df = counts_df.withColumn("merit", score).orderBy(desc("merit"), "feature")
    return ranked_df.limit(num_features).toArrow()


def collect_examples(
    sample_df: DataFrame, featurize: Featurizer, vocabulary: np.ndarray
) -> SparseExamples:
    """Collect the label and vocabulary indices of each sampled text to the driver."""

    def encode_index_lists(texts: pa.Array) -> pa.Array:
        text_indices, columns = encode_binary_features(texts, featurize, vocabulary)
        return _to_list_array(text_indices, columns.astype(np.int32), len(texts))

    columns = _map_valid_texts(encode_index_lists, "array<int>").alias("columns")
    table = sample_df.select("draw", "label", columns).toArrow().sort_by("draw")
    index_lists = table["columns"].combine_chunks()
    offsets = np.append(0, np.cumsum(index_lists.value_lengths().to_numpy()))
    return SparseExamples(
        index_lists.flatten().to_numpy(), offsets, table["label"].to_numpy()
    )


def _find_near_duplicates(candidates_df: DataFrame) -> DataFrame:
    """Return the ``draw`` keys that share a MinHash band and a label with a smaller key."""
    signature = map_texts(NEAR_DUPLICATE_MINHASH.sketch, SKETCH_SCHEMA, col("text"))[
        "signature"
    ].alias("signature")
    bands_df = candidates_df.select("draw", "label", signature).withColumn(
        "band", NEAR_DUPLICATE_MINHASH.each_band()
    )
    bucket_window = Window.partitionBy("band", "label")
    bucket_min_df = bands_df.select(
        "draw", F.min("draw").over(bucket_window).alias("first")
    )
    return bucket_min_df.filter("first < draw").select("draw").distinct()


def _map_valid_texts(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    return map_texts(func, return_type, make_valid_utf8(col("text").cast("string")))


def _to_list_array(
    text_indices: np.ndarray, values: np.ndarray, num_texts: int
) -> pa.ListArray:
    offsets = np.searchsorted(text_indices, np.arange(num_texts + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)
