"""Register the two valuation tables in the Spark catalog so analysts can query them with SQL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from fairband.sinks.table import Table, conform_to_schema
from fairband.sinks.warehouse import Warehouse

SNAPSHOT_TABLE = "stock_financial_data"
HISTORY_TABLE = "stock_forward_pe_history"


def create_tables(warehouse: Warehouse, database: str) -> None:
    """Create the database and both month-partitioned tables if they do not exist.

    The tables are external and point to the warehouse. This is idempotent: rerunning it preserves
    existing data and registers any partitions written since the last run.
    """
    spark = warehouse.root.spark
    location = _quote_literal(warehouse.root.uri())
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {location}"
    )
    snapshots = warehouse.snapshots
    history = warehouse.forward_pe_history
    _create_table(
        snapshots, _quote_identifier(database, SNAPSHOT_TABLE), snapshots.schema.names
    )
    _create_table(
        history,
        _quote_identifier(database, HISTORY_TABLE),
        ["ticker", "date", "forward_pe", "yyyymm"],
    )


def append_rows(df: DataFrame, database: str, table: str) -> None:
    """Append to a catalog table by column name; ``insertInto`` alone matches by position."""
    qualified_name = _quote_identifier(database, table)
    conformed_df = conform_to_schema(df, df.sparkSession.table(qualified_name).schema)
    conformed_df.hint("rebalance", "yyyymm").write.insertInto(qualified_name)


def count_rows_by_month(spark: SparkSession, database: str) -> DataFrame:
    """Count rows, distinct tickers and non-null forward P/E values per table and month."""
    snapshots, history = (
        spark.table(_quote_identifier(database, table)).select(
            lit(table).alias("table_name"), "yyyymm", "ticker", "forward_pe"
        )
        for table in (SNAPSHOT_TABLE, HISTORY_TABLE)
    )
    return (
        snapshots.unionByName(history)
        .groupBy("table_name", "yyyymm")
        .agg(
            count("*").alias("row_count"),
            count_distinct("ticker").alias("tickers"),
            count("forward_pe").alias("forward_pe_values"),
        )
    )


def _create_table(table: Table, qualified_name: str, columns: Sequence[str]) -> None:
    spark = table.folder.spark
    table.create()
    columns_ddl = ", ".join(
        f"{c} {table.schema[c].dataType.simpleString()}" for c in columns
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified_name} ({columns_ddl}) USING parquet "
        f"PARTITIONED BY ({', '.join(table.partition_by)}) LOCATION {_quote_literal(table.folder.uri())}"
    )
    spark.catalog.recoverPartitions(qualified_name)


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
