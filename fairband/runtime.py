"""Spark session setup, partition sizing and the shared directory for intermediate results."""

from __future__ import annotations

import atexit
import math
import re
import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
BROADCAST_ROWS_KEY = "spark.fairband.broadcastRows"
ROWS_PER_TASK_KEY = "spark.fairband.rowsPerTask"
WORKING_ROWS_KEY = "spark.fairband.workingRows"

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Window stages and partitioned writes are expensive relative to their shuffle size.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # The factor stage generates more classes than fit in the default 100-entry codegen cache,
    # which would force every task to recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds classes to its session. With isolation enabled, tasks that compile generated code
    # would still make a remote lookup for every unresolved class name.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session with the library defaults, overridden by ``settings``."""
    options = {**SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def get_broadcast_row_limit(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a narrow table."""
    return int(spark.conf.get(BROADCAST_ROWS_KEY, "500000"))


def get_max_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum rows per key for one task, above which the key is split across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK_KEY, "1000000"))


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the task count to sort or aggregate ``row_count`` narrow rows in bounded memory."""
    return max(
        math.ceil(row_count / int(spark.conf.get(WORKING_ROWS_KEY, "500000"))), 1
    )


def round_up_to_core_multiple(spark: SparkSession, tasks: int) -> int:
    """Round ``tasks`` up to a multiple of the core count to avoid idle cores in the last wave."""
    cores = spark.sparkContext.defaultParallelism
    return math.ceil(tasks / cores) * cores


def spread(rows: DataFrame, tasks: int, *key: str) -> DataFrame:
    """Repartition ``rows`` by ``key`` into at least ``tasks`` partitions; no-op if ``tasks <= 1``.

    Spark sizes shuffle partitions by compressed bytes, which underestimates the cost of stages
    that sort their rows several times or increase the row count.
    """
    if tasks <= 1:
        return rows
    return rows.repartition(round_up_to_core_multiple(rows.sparkSession, tasks), *key)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the application's checkpoint directory, which all executors can access.

    On a cluster, ``spark.checkpoint.dir`` must be set. Only local sessions, where all tasks share
    one disk, fall back to a temporary directory that is deleted when the process exits.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not checkpoint_dir and not re.fullmatch(
            r"local(-cluster)?(\[.*\])?", sc.master
        ):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or _get_temp_dir())
    return sc.getCheckpointDir()


def _get_temp_dir() -> str:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="fairband-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def ensure_min_parallelism(raw_df: DataFrame) -> DataFrame:
    """Repartition a batch scan with fewer partitions than cores; larger scans skip the shuffle."""
    cores = raw_df.sparkSession.sparkContext.defaultParallelism
    if raw_df.isStreaming or raw_df.rdd.getNumPartitions() >= cores:
        return raw_df
    return raw_df.repartition(cores)
