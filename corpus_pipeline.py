"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the directory of corpus tables. All but the last preserve the input columns and their
values, including extra columns of any name. No stage truncates long texts, and empty input produces
empty output.

Usage: ``spark-submit corpus_pipeline.py CORPUS OUTPUT``.
"""

from __future__ import annotations

import argparse
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from fairband.llm import recipe
from fairband.llm.corpus import read_table
from fairband.llm.decontamination import drop_contaminated
from fairband.llm.frames import filter_by_annotation
from fairband.llm.near_dedup import drop_near_duplicates
from fairband.llm.packing import pack_documents
from fairband.llm.quality_classifier import fit_quality_classifier
from fairband.llm.quality_rules import judge_quality
from fairband.llm.tokens import resolve_tokenizer_path
from fairband.runtime import build_session, new_scratch_path
from fairband.sinks.files import HadoopPath

SUCCESS_MARKER = "_FINISHED"


def pass_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the length, diversity and language heuristics.

    Null and empty texts are dropped. IDs are ignored, so duplicate rows get the same outcome.
    """
    return filter_by_annotation(docs, judge_quality, col("kept"))


def pass_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose classifier score is at or above the quality threshold.

    The model is trained on the unfiltered corpus, because the rules leave too few negative examples
    in ``docs``. Null and empty texts are scored by the model's bias alone, and duplicate rows get
    the same outcome. If there are no labels, all documents are kept.
    """
    labels = recipe.QUALITY_TARGET.training_labels(read_table(spark, sf_dir, "labels"))
    model = fit_quality_classifier(read_table(spark, sf_dir, "documents"), labels)
    return filter_by_annotation(
        docs, model.score, col("score") >= recipe.QUALITY_TARGET.threshold
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles.

    Each cluster keeps the row with the lowest ID, breaking ties by the minimum text. Null and blank
    texts are never clustered, and rows with a null ID are always kept.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with the benchmark.

    Shorter benchmark items must match in full. Null and empty texts are kept, duplicate rows get
    the same outcome, and an empty benchmark removes nothing.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with their token IDs and positions in the packed sequences.

    A null or empty text yields only the end-of-document token. Every row is packed, including those
    with null or duplicate IDs, and chunks of equal length are placed in ID order.
    """
    chunks_df = pack_documents(
        docs, resolve_tokenizer_path(recipe.TOKENIZER_FILENAME), recipe.EOD_TOKEN_ID
    )
    return chunks_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", pass_quality_rules),
    ("quality_classifier", pass_quality_classifier),
    ("near_dedup", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each to Parquet, and return the final result.

    Results are written under ``output``, which defaults to a new shared scratch path. Rerunning
    with the same output resumes after the last completed stage, so a changed corpus needs a new
    output. Each stage attempt writes to its own directory, and nothing is overwritten.
    """
    output_root = HadoopPath(spark, output or new_scratch_path(spark, "corpus"))
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if success_markers := output_root.matches(f"{name}/*/{SUCCESS_MARKER}"):
            attempt_dir = HadoopPath(spark, posixpath.dirname(success_markers[0].path))
        else:
            attempt_dir = output_root / name / uuid.uuid4().hex
            stage(spark, docs, sf_dir).write.parquet(attempt_dir.path)
            attempt_dir.mark(SUCCESS_MARKER)
        docs = spark.read.parquet(attempt_dir.path)
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run or resume the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a text corpus."
    )
    parser.add_argument(
        "corpus", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="the folder for the results; name it again to resume"
    )
    args = parser.parse_args(argv)
    run_pipeline(build_session("corpus pipeline"), args.corpus, args.output)


if __name__ == "__main__":
    main()
