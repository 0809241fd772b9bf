"""Shared pytest fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from fairband.runtime import (
    BROADCAST_ROWS_KEY,
    CHECKPOINT_DIR_KEY,
    ROWS_PER_TASK_KEY,
    build_session,
)
from fairband.sinks.warehouse import Warehouse
from tests.support.awkward_market import land_edge_case_feeds
from tests.support.landing import LandingZone

# Reduce fixed overhead that would dominate small local runs: large memory pages, checksum files,
# directory listing jobs, and formatting every query plan for listeners.
SMALL_DATA_SETTINGS = {
    "spark.buffer.pageSize": "2m",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "5000",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        **SMALL_DATA_SETTINGS,
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("fairband tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a sample market dataset of 160 tickers."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Write a small market dataset with many invalid records and return its path."""
    landing = LandingZone(spark, tmp_path_factory.mktemp("awkward"))
    land_edge_case_feeds(landing)
    return landing.path


@pytest.fixture
def landing(spark, tmp_path) -> LandingZone:
    """Return a landing zone whose feeds are empty except for a weekday calendar."""
    return LandingZone(spark, tmp_path / "feeds").with_weekday_calendar()


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def tight_limits(spark):
    """Lower the broadcast and task size thresholds to force salted and sliced plans on small data."""
    limits = {
        BROADCAST_ROWS_KEY: "0",
        ROWS_PER_TASK_KEY: "5",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in limits.items():
        spark.conf.set(name, value)
    yield
    for name in limits:
        spark.conf.unset(name)


@pytest.fixture
def many_partitions(spark):
    """Prevent AQE from coalescing small shuffles into one partition."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
