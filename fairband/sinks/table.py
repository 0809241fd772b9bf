"""A Parquet table with a declared schema and the write modes that jobs use.

Columns are always resolved by name. Every write except a plain append is idempotent, which makes
the jobs restartable. Plain Parquet has no locking, so a table supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from fairband.functions.dates import month_key
from fairband.operators.versions import deduplicate_latest
from fairband.runtime import materialize, spread, estimate_task_count
from fairband.sinks.files import HadoopPath

# Number of hash buckets for tables with one row per ticker. Updating a ticker rewrites one bucket.
TICKER_BUCKETS = 32


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform ``df`` to ``schema``, filling missing columns with null and dropping extra ones.

    The partition columns ``yyyymm`` and ``bucket`` are derived from ``date`` and ``ticker``.
    """
    if {"yyyymm", "date"} <= set(schema.names):
        df = df.withColumn("yyyymm", month_key(col("date")))
    if "bucket" in schema.names:
        df = df.withColumn(
            "bucket", crc32(col("ticker").cast("binary")) % TICKER_BUCKETS
        )
    return df.to(schema)


@dataclass(frozen=True)
class Table:
    """A Parquet table with one row per ``key``, sorted by key within each partition."""

    folder: HadoopPath
    columns: str
    key: tuple[str, ...]
    partition_by: tuple[str, ...] = ()

    @cached_property
    def schema(self) -> StructType:
        """The declared schema, including partition columns."""
        return StructType.fromDDL(self.columns)

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        self.folder.create()

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table has not been written yet."""
        return self._read([self.folder] if self.folder.exists() else [])

    def read_partitions(self, values: Sequence[date | int]) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        return self._read(self._folders_of(values))

    def read_day(self, day: date) -> DataFrame:
        """Read a date partition that an upstream job must have written, even if it is empty."""
        paths = self._folders_of([day])
        if not paths:
            raise FileNotFoundError(f"{day} has not been written to {self.folder.path}")
        return self._read(paths)

    def has_partitions(self) -> bool:
        """Return whether any partition has been written."""
        return bool(self._partitions())

    def last_partition(self) -> int:
        """Return the maximum value of a numeric partition column, or 0 if there are no partitions."""
        return max(map(int, self._partitions()), default=0)

    def stored_days(self, before: date | None = None) -> set[date]:
        """Return the dates of the fully written partitions in a date-partitioned table."""
        days = map(date.fromisoformat, self._partitions())
        return {day for day in days if before is None or day < before}

    def append(self, df: DataFrame) -> None:
        """Append rows to the table."""
        self._writer(df).mode("append").parquet(self.folder.path)

    def append_new(self, df: DataFrame) -> None:
        """Append only the rows whose key is not already in the table.

        The anti join reads only existing rows within the input's range of the first key column.
        Files are sorted by that column, so the scan skips loads outside the range.
        """
        self.finish_interrupted_rewrite()
        if self.folder.exists():
            df = materialize(df)
            leading_key = col(self.key[0])
            min_key, max_key = df.agg(F.min(leading_key), F.max(leading_key)).first()
            if min_key is None:
                return
            existing_df = self.read().filter(leading_key.between(min_key, max_key))
            df = df.join(existing_df, list(self.key), "anti")
        self.append(df)

    def overwrite(self, df: DataFrame, clustered: bool = False) -> None:
        """Overwrite the whole table. An empty input truncates it.

        Set ``clustered`` to skip the shuffle if ``df`` is already clustered by the partition columns.
        """
        self.finish_interrupted_rewrite()
        self._write_over(df, "static", clustered)

    def replace_partitions(self, df: DataFrame, clustered: bool = False) -> None:
        """Overwrite only the partitions present in ``df``. An empty input is a no-op.

        Set ``clustered`` to skip the shuffle if ``df`` is already clustered by the partition columns.
        """
        self.finish_interrupted_rewrite()
        self._write_over(df, "dynamic", clustered)

    def overwrite_partition(self, value: date | int, df: DataFrame) -> None:
        """Overwrite a single partition with ``df``. An empty input leaves the partition empty."""
        (column,) = self.partition_by
        sorted_df = (
            conform_to_schema(df, self.schema)
            .drop(column)
            .sortWithinPartitions(*self._sort_key)
        )
        sorted_df.write.mode("overwrite").parquet(
            (self.folder / f"{column}={value}").path
        )

    def upsert(
        self, df: DataFrame, version: Sequence[str] = ("ingest_seq",)
    ) -> list[date | int]:
        """Upsert rows, keeping the highest ``version`` per key, and return the affected partitions.

        If the key includes the partition columns, a single shuffle both deduplicates a large load
        and distributes it into output files.
        """
        self.finish_interrupted_rewrite()
        spark = self.folder.spark
        row_counts = self._partition_sizes(df)
        affected_partitions = list(row_counts)
        existing_df = self._stored_in(affected_partitions)
        combined_df = self._union(existing_df, df)
        num_tasks = 1
        if affected_partitions and set(self.partition_by) <= set(self.key):
            existing_count = existing_df.count()
            num_tasks = estimate_task_count(
                spark, sum(row_counts.values()) + existing_count
            )
        if num_tasks > 1:
            num_files = estimate_task_count(
                spark,
                max(row_counts.values()) + existing_count // len(affected_partitions),
            )
            combined_df = combined_df.withColumn(
                "_file", pmod(xxhash64(*self.key), lit(num_files))
            )
            clustered_df = spread(combined_df, num_tasks, *self.partition_by, "_file")
            merged_df = deduplicate_latest(
                clustered_df, [*self.key, "_file"], version
            ).drop("_file")
        else:
            merged_df = deduplicate_latest(combined_df, self.key, version)
        self._rewrite(
            affected_partitions, existing_df, merged_df, clustered=num_tasks > 1
        )
        return affected_partitions

    def merge(self, changes_df: DataFrame, is_delete: Column | None = None) -> None:
        """Apply changes by key: delete where ``is_delete`` is true, otherwise insert or update."""
        changes_df = materialize(changes_df)
        upserts_df = changes_df if is_delete is None else changes_df.filter(~is_delete)
        self.finish_interrupted_rewrite()
        affected_partitions = list(self._partition_sizes(changes_df))
        existing_df = self._stored_in(affected_partitions)
        unchanged_df = existing_df.join(changes_df, list(self.key), "anti")
        self._rewrite(
            affected_partitions, existing_df, self._union(unchanged_df, upserts_df)
        )

    def finish_interrupted_rewrite(self) -> None:
        """Republish the staged output of an interrupted upsert or merge.

        Overwrites call this first so that stale staged data can never replace newer rows.
        """
        for staging_dir in self._staging.matches("*"):
            if (
                staging_dir.matches("publishing/*")
                and not (staging_dir / "recovered").exists()
            ):
                self._publish(staging_dir)
                staging_dir.mark("recovered")

    def _rewrite(
        self,
        affected_partitions: Sequence[date | int],
        existing_df: DataFrame,
        df: DataFrame,
        clustered: bool = False,
    ) -> None:
        """Overwrite ``affected_partitions`` with ``df``, which is derived from ``existing_df``.

        The result is staged first: Spark cannot overwrite files that it is reading, and a failure
        during the overwrite must not lose the only copy of a row.
        """
        if not existing_df.inputFiles():
            self._write_over(df, "dynamic", clustered)
            return
        with self._staging.temporary_child() as staging_dir:
            df.write.parquet((staging_dir / "rows").path)
            with (staging_dir / "publishing").temporary_child():
                published_df = self._publish(staging_dir)
            for empty_partition in set(affected_partitions).difference(
                self._partition_sizes(published_df)
            ):
                self.overwrite_partition(empty_partition, published_df.limit(0))

    def _publish(self, staging_dir: HadoopPath) -> DataFrame:
        df = self.folder.spark.read.schema(self.schema).parquet(
            (staging_dir / "rows").path
        )
        self._write_over(df, "dynamic")
        return df

    @property
    def _staging(self) -> HadoopPath:
        return HadoopPath(self.folder.spark, f"{self.folder.path}.staging")

    @property
    def _sort_key(self) -> list[str]:
        return [name for name in self.key if name not in self.partition_by]

    def _union(self, existing_df: DataFrame, df: DataFrame) -> DataFrame:
        return existing_df.unionByName(conform_to_schema(df, self.schema))

    def _stored_in(self, partitions: Sequence[date | int]) -> DataFrame:
        return self.read_partitions(partitions) if self.partition_by else self.read()

    def _partition_sizes(self, df: DataFrame) -> dict[date | int, int]:
        """Count rows per day, month or bucket. The result is bounded, so it is safe to collect."""
        if not self.partition_by:
            return {}
        return dict(
            conform_to_schema(df, self.schema)
            .groupBy(self.partition_by[-1])
            .count()
            .collect()
        )

    def _partitions(self, value_glob: str = "*") -> dict[str, HadoopPath]:
        """Map partition values to directories, excluding those left by an interrupted write."""
        pattern = "=*/".join(self.partition_by) + f"={value_glob}"
        temporary_paths = {
            folder.path for folder in self.folder.matches(f"{pattern}/_temporary")
        }
        return {
            folder.name.partition("=")[2]: folder
            for folder in self.folder.matches(pattern)
            if (folder / "_temporary").path not in temporary_paths
        }

    def _folders_of(self, values: Sequence[date | int]) -> list[HadoopPath]:
        value_glob = "{" + ",".join(map(str, set(values))) + "}"
        return list(self._partitions(value_glob).values()) if values else []

    def _read(self, folders: Sequence[HadoopPath]) -> DataFrame:
        spark = self.folder.spark
        if not folders:
            return spark.createDataFrame([], self.schema).limit(0)
        reader = spark.read.schema(self.schema).option("basePath", self.folder.path)
        return reader.parquet(*[folder.path for folder in folders]).select(
            *self.schema.names
        )

    def _write_over(self, df: DataFrame, mode: str, clustered: bool = False) -> None:
        writer = self._writer(df, clustered).option("partitionOverwriteMode", mode)
        writer.mode("overwrite").parquet(self.folder.path)

    def _writer(self, df: DataFrame, clustered: bool = False) -> DataFrameWriter:
        """Build a writer that avoids small files; ``rebalance`` also splits large partitions."""
        df = conform_to_schema(df, self.schema)
        if self.partition_by and not clustered:
            df = df.hint("rebalance", *self.partition_by)
        sorted_df = df.sortWithinPartitions(*self.partition_by, *self._sort_key)
        return sorted_df.write.partitionBy(*self.partition_by)
