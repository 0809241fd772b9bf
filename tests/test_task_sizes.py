"""Task count scales with input size while task size stays bounded and results are unchanged."""

import re
from datetime import date

import pytest

from fairband.models.direction import build_direction_samples
from fairband.plans import loads
from fairband.runtime import WORKING_ROWS_KEY
from fairband.sinks.table import Table
from fairband.sources.bars import deduplicate_bars, estimate_grid_tasks
from fairband.sources.feeds import Feeds
from tests.support.compare import assert_tables_equal
from tests.support.landing import NEXT_SESSION, collect_sorted_rows

NUM_TASKS = 10


@pytest.fixture
def small_tasks(spark, awkward_dir):
    """Lower the rows-per-task limit so the test dataset's bars require ``NUM_TASKS`` tasks."""
    spark.conf.set(
        WORKING_ROWS_KEY,
        Feeds(spark, awkward_dir).read("daily_bars").count() // NUM_TASKS,
    )
    yield
    spark.conf.unset(WORKING_ROWS_KEY)


def get_physical_plan(df):
    return re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString())


@pytest.fixture
def checkpointed(spark, monkeypatch):
    """Capture the physical plan of every checkpointed DataFrame."""
    plans, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or original_checkpoint(df),
    )
    return plans


@pytest.fixture
def written(monkeypatch):
    """Capture the physical plan of the latest write to each table."""
    plans, original_writer = {}, Table._writer

    def record_write_plan(table, *args):
        writer = original_writer(table, *args)
        plans[table.folder.name] = get_physical_plan(writer._df)
        return writer

    monkeypatch.setattr(Table, "_writer", record_write_plan)
    return plans


def get_fixed_partition_counts(plan, key="ticker"):
    """Return the partition counts of shuffles on ``key`` that AQE cannot coalesce."""
    return [
        int(n)
        for n in re.findall(rf"partitioning\({key}, (\d+)\), REPARTITION_BY_NUM", plan)
    ]


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


def test_direction_sample_partitions_scale_with_row_count(
    spark, awkward_dir, small_tasks
):
    assert (
        min(
            get_fixed_partition_counts(
                get_physical_plan(build_direction_samples(Feeds(spark, awkward_dir)))
            )
        )
        >= NUM_TASKS
    )


def test_large_upsert_splits_date_partition_and_merges_with_existing_rows(
    spark, warehouse
):
    day = date(2024, 6, 21)
    table = warehouse.live_bars
    batches = [[("A", 1), ("B", 5), ("C", 2), ("C", 3)], [("A", 6), ("B", 4), ("D", 7)]]
    spark.conf.set(WORKING_ROWS_KEY, 2)
    try:
        for batch in batches:
            rows = [(ticker, day, float(seq), 1, seq, True) for ticker, seq in batch]
            assert table.upsert(spark.createDataFrame(rows, table.schema)) == [day]
    finally:
        spark.conf.unset(WORKING_ROWS_KEY)
    assert collect_sorted_rows(table.read(), "ticker", "close") == [
        ("A", 6),
        ("B", 5),
        ("C", 3),
        ("D", 7),
    ]


def get_dedup_task_counts(plan):
    """Return the task count of each bar deduplication step, or 0 if file splits determine it."""
    dedup_steps = plan.split("partial_max_by(close, ingest_seq)")[1:]
    input_plans = [step.partition("FileScan")[0] for step in dedup_steps]
    return [
        max(get_fixed_partition_counts(input_plan, "ticker, yyyymm"), default=0)
        for input_plan in input_plans
    ]


def count_session_sorts(plan):
    return plan.count("Sort [ticker ASC NULLS FIRST, session_no ASC NULLS FIRST]")


@pytest.fixture
def set_working_rows(spark):
    yield lambda num_rows: spark.conf.set(WORKING_ROWS_KEY, num_rows)
    spark.conf.unset(WORKING_ROWS_KEY)


def test_dedup_preaggregates_only_hot_keys_before_repartitioning(
    spark, set_working_rows, tight_limits
):
    set_working_rows(10)
    day = date(2024, 6, 21)
    rows = [(seq, "HOT", day, float(seq), 1) for seq in range(100)]
    rows += [
        (100, "A", day, 1.0, 1),
        (101, "A", day, None, 2),
        *[(102, "B", day, 3.0, 3)] * 2,
    ]
    columns = ["ingest_seq", "ticker", "bar_date", "close_price", "volume"]
    bars_df = deduplicate_bars(spark.createDataFrame(rows, columns))
    all_key_tasks, hot_key_tasks = get_dedup_task_counts(get_physical_plan(bars_df))
    assert all_key_tasks >= NUM_TASKS and hot_key_tasks == 0
    assert collect_sorted_rows(bars_df) == [
        ("A", day, None, 2, 101),
        ("B", day, 3, 3, 102),
        ("HOT", day, 99, 1, 99),
    ]


def test_direction_samples_deduplicate_bars_in_bounded_tasks(
    spark, awkward_dir, small_tasks
):
    samples_df = build_direction_samples(Feeds(spark, awkward_dir))
    assert min(get_dedup_task_counts(get_physical_plan(samples_df))) >= NUM_TASKS
    assert count_session_sorts(get_physical_plan(samples_df)) == 1
    spark.conf.unset(WORKING_ROWS_KEY)
    assert_tables_equal(samples_df, build_direction_samples(Feeds(spark, awkward_dir)))


def test_task_estimate_includes_ticker_halted_for_entire_date_range(
    spark, landing, warehouse, set_working_rows
):
    landing.closes("PAUSED", [5, *[None] * 60, 6], last=date(2024, 7, 1))
    landing.closes("DELISTED", [3, 4], last=date(2024, 5, 2))
    loads.load_bars(landing.feeds, warehouse)
    warehouse_feeds = Feeds(
        spark, landing.path, price_store=loads.price_store(warehouse)
    )
    set_working_rows(2)
    for feeds in (landing.feeds, warehouse_feeds):
        assert estimate_grid_tasks(feeds, date(2024, 6, 10), NEXT_SESSION) == 6
        assert estimate_grid_tasks(feeds, date(2025, 1, 2)) == 1
