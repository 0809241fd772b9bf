"""Helpers for checkpointing and running streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from fairband.sinks.warehouse import Warehouse


def build_checkpointed_writer(
    stream_df: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build an update-mode ``foreachBatch`` writer that stores its checkpoint in the warehouse."""
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", (warehouse.stream_checkpoints / job_name).path)
        .foreachBatch(process_batch)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Resume from the checkpoint, process all available files, and stop."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def catch_up(writer: DataStreamWriter) -> None:
    """Process the backlog, then run once more for files that arrived during the first run."""
    run_available_now(writer)
    run_available_now(writer)
