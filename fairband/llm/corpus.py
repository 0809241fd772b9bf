"""Reader for the text corpus tables.

``documents`` (doc_id, text, lang, ...) holds the texts, ``labels`` (doc_id, quality, toxic) has
binary labels for a subset of them, ``benchmark`` (item_id, text) has the test items to exclude from
training, and ``pages`` (page_id, url, html) is the raw crawl.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the Parquet file or directory ``<table>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")
