"""Predefined queries that apply each operator to a whole corpus and return per-row results."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    xxhash64,
)

from fairband.llm import recipe
from fairband.llm.corpus import read_table
from fairband.llm.decontamination import find_benchmark_overlaps
from fairband.llm.html_text import extract_text
from fairband.llm.minhash import MinHash
from fairband.llm.near_dedup import cluster_near_duplicates
from fairband.llm.packing import chunk_documents, pack_pieces, compute_num_pools
from fairband.llm.quality_classifier import fit_quality_classifier
from fairband.llm.quality_rules import judge_quality
from fairband.llm.sharding import assign_shards
from fairband.llm.tokens import resolve_tokenizer_path
from fairband.llm.toxicity import fit_toxicity_classifier
from fairband.llm.training import LinearModel
from fairband.runtime import materialize

NUM_SHARDS = 40
RECORD_OVERHEAD = 16


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster, linking documents that share 80% of their two-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return cluster_near_duplicates(docs, MinHash(shingle_words=2))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards of nearly equal byte size.

    The shard key is a hash of the text, which shuffles the sources and keeps identical texts
    adjacent.
    """
    text = coalesce("text", lit(""))
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + RECORD_OVERHEAD).alias("size"),
        crc32(text.cast("binary")).alias("text_crc32"),
        xxhash64(text).alias("text_hash"),
    )
    sharded = assign_shards(
        materialize(records), NUM_SHARDS, col("text_hash"), col("size"), col("doc_id")
    )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each page."""
    return extract_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    return _fit_and_predict(
        spark, data_dir, recipe.TOXICITY_TARGET, fit_toxicity_classifier
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    return _fit_and_predict(
        spark, data_dir, recipe.QUALITY_TARGET, fit_quality_classifier
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count metrics, language profile distances and quality filter flags."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return judge_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "character_distance",
        "word_distance",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the 2048-token sequences and its token id checksum."""
    docs = read_table(spark, data_dir, "documents")
    chunks = chunk_documents(
        docs, resolve_tokenizer_path(recipe.TOKENIZER_FILENAME), recipe.EOD_TOKEN_ID
    )
    chunk_checksums = chunks.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "salt",
    )
    return pack_pieces(chunk_checksums, compute_num_pools(docs))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_benchmark_overlaps(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def _fit_and_predict(
    spark: SparkSession,
    data_dir: str,
    target: recipe.ClassifierTarget,
    fit_model: Callable[[DataFrame, DataFrame], LinearModel],
) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    model = fit_model(
        docs, target.training_labels(read_table(spark, data_dir, "labels"))
    )
    return model.score(docs).select(
        "doc_id",
        target.is_held_out().alias("held_out"),
        "score",
        (col("score") >= target.threshold).cast("int").alias("predicted"),
    )
