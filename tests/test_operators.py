"""Tests for the generic operators against brute-force reference implementations."""

import random
from collections import Counter
from datetime import date, timedelta
from statistics import fmean, stdev

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    format_string,
    lit,
    spark_partition_id,
)

from fairband.operators import ranking
from fairband.operators.asof import asof_join
from fairband.operators.components import find_connected_components
from fairband.operators.documents import (
    ReportLayout,
    render_document_fragments,
    number_cell,
)
from fairband.operators.key_filter import KeyFilter
from fairband.operators.lookup import lookup_join
from fairband.operators.trailing import compute_trailing_range, with_trailing_moments
from fairband.operators.versions import latest_non_null, deduplicate_latest
from fairband.runtime import BROADCAST_ROWS_KEY
from tests.support.documents import ParsedReport, assemble_documents
from tests.support.landing import collect_sorted_rows

fast_settings = settings(max_examples=8, deadline=None, derandomize=True, database=None)
ticker_days = st.sets(st.tuples(st.sampled_from("AB"), st.integers(0, 12)), max_size=14)


def test_deduplication_keeps_latest_version_even_if_null(spark):
    rows = [
        ("A", 25.0, 1),
        ("A", 20.0, 2),
        ("A", 20.0, 2),
        ("B", 1.0, 3),
        ("B", None, 4),
    ]
    log_df = spark.createDataFrame(rows, "key string, value double, ingest_seq long")
    assert collect_sorted_rows(deduplicate_latest(log_df, ["key"])) == [
        ("A", 20.0, 2),
        ("B", None, 4),
    ]
    non_null_df = log_df.groupBy("key").agg(latest_non_null("value", col("ingest_seq")))
    assert collect_sorted_rows(non_null_df) == [("A", 20.0), ("B", 1.0)]


@fast_settings
@given(probes=ticker_days, updates=ticker_days)
def test_asof_join_matches_latest_row_on_or_before_date(spark, probes, updates):
    def get_value(day):
        return day if day and day % 3 else None

    left_df = spark.createDataFrame(list(probes), "ticker string, day int")
    right_rows = [(ticker, day, get_value(day)) for ticker, day in updates]
    right_df = spark.createDataFrame(right_rows, "ticker string, since int, value int")
    expected = []
    for ticker, day in sorted(probes):
        matched_day = max(
            (d for t, d in updates if t == ticker and d <= day), default=None
        )
        expected.append((ticker, day, matched_day, get_value(matched_day)))
    assert collect_sorted_rows(asof_join(left_df, right_df, "day", "since")) == expected


@pytest.fixture
def skewed(spark):
    rng = random.Random(1)
    keys = ["hot"] * 300 + ["warm"] * 9 + ["cold", "cool", "cool"]
    rows = [
        (key, rng.choice([None, 1, 1, 1, 2, 3]), id_) for id_, key in enumerate(keys)
    ]
    return spark.createDataFrame(rows, "key string, value int, id int")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, tight_limits, how):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("cold", 3)], "key string, extra int"
    )
    assert collect_sorted_rows(
        lookup_join(skewed, lookup_df, ["key"], how)
    ) == collect_sorted_rows(skewed.join(lookup_df, "key", how))


def test_salted_lookup_distributes_hot_key_across_partitions(
    spark, skewed, tight_limits, many_partitions
):
    joined_df = lookup_join(
        skewed, spark.createDataFrame([("hot",)], "key string"), ["key"]
    )
    partition_sizes = Counter(
        row[0] for row in joined_df.select(spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < 100


@pytest.mark.parametrize("groups", ["key", "'all in one'"])
def test_group_positions_are_consistent_across_partitions(
    skewed, tight_limits, many_partitions, groups
):
    skewed = skewed.withColumn("key", expr(groups))
    expected, rows = [], collect_sorted_rows(skewed)
    for key in {row[0] for row in rows}:
        group = [row for row in rows if row[0] == key]
        ids = [
            row[2] for row in sorted(group, key=lambda row: (-(row[1] or 0), row[2]))
        ]
        neighbours = zip([None, *ids], ids, [*ids[1:], None])
        expected += [
            (id_, position, len(ids), lag, lead)
            for position, (lag, id_, lead) in enumerate(neighbours, 1)
        ]

    ranked_df = ranking.with_group_position(
        skewed, ["key"], [desc("value"), "id"], neighbours=["id"]
    )
    columns = ("id", "place", "group_size", "previous.id", "following.id")
    assert collect_sorted_rows(ranked_df, *columns) == sorted(expected)


def test_ties_get_average_rank_across_partitions(skewed, tight_limits, many_partitions):
    ranked_pdf = ranking.with_average_ranks(
        skewed.dropna(), ["key"], ["value"], "id"
    ).toPandas()
    assert (
        ranked_pdf["value_rank"].tolist()
        == ranked_pdf.groupby("key")["value"].rank().tolist()
    )


def test_top_n_keeps_all_rows_of_small_groups(skewed):
    top_df = ranking.top_n_per_group(skewed, ["key"], [desc("id")], 2, rank="rank")
    assert collect_sorted_rows(
        top_df.where("key in ('hot', 'cold')"), "key", "rank", "id"
    ) == [
        ("cold", 1, 309),
        ("hot", 1, 299),
        ("hot", 2, 298),
    ]


@pytest.mark.parametrize("months", [1, 7, 60])
def test_trailing_range_covers_whole_calendar_months(spark, months):
    rng = random.Random(months)
    days = [date(2019, 1, 1) + timedelta(days=offset) for offset in range(2300)]
    series = {
        day: rng.choice([None, rng.random()]) for day in days if not 3 <= day.day <= 26
    }
    expected = []
    for day, value in series.items():
        start = (day - pd.DateOffset(months=months)).date()
        window = [v for d, v in series.items() if start <= d <= day and v is not None]
        low = min(window, default=None)
        high = max(window, default=None)
        expected.append(("A", day, value, low, high, len(window)))

    df = spark.createDataFrame(
        [row[:3] for row in expected], "ticker string, date date, x double"
    )
    assert (
        collect_sorted_rows(compute_trailing_range(df, "x", months, lit(True)))
        == expected
    )


def test_trailing_moments_stay_accurate_after_outlier_leaves_window(spark):
    rng = random.Random(2)
    values = [1e15, None, *(rng.random() for _ in range(20)), *[None] * 8, *[0.1] * 12]
    df = spark.createDataFrame(
        [("A", session_no, value) for session_no, value in enumerate(values, 3)],
        "ticker string, session_no int, x double",
    )
    moments = collect_sorted_rows(
        with_trailing_moments(df, "x", 7), "session_no", "_mean", "_deviation"
    )
    for index, (_, mean, stddev) in enumerate(moments):
        window = [
            value
            for value in values[max(index - 6, 0) : index + 1]
            if value is not None
        ]
        assert mean == (pytest.approx(fmean(window), rel=1e-12) if window else None)
        assert stddev == (
            pytest.approx(stdev(window), rel=1e-12) if window[1:] else None
        )


def test_connected_components_resolve_long_chains(spark):
    nodes = [f"n{index:03}" for index in range(200)]
    random.Random(3).shuffle(nodes)
    chain, star = nodes[:150], nodes[150:]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star),
        ("loop", "loop"),
    ]
    roots_df = find_connected_components(
        spark.createDataFrame(edges * 2, "a string, b string"), "a", "b"
    )
    expected = [
        (node, min(component))
        for component in (chain, star)
        for node in component
        if node != min(component)
    ]
    assert collect_sorted_rows(roots_df) == sorted(expected)


def test_large_report_renders_as_one_document_across_partitions(spark, many_partitions):
    report_df = spark.range(50_000, 0, -1).select(
        lit(date(2024, 6, 24)).alias("date"),
        format_string("<%d&>", "id").alias("ticker"),
        col("id").alias("rank"),
        (col("id") / 4).alias("x"),
    )
    columns = {"P&L": col("ticker"), "x": number_cell("x")}
    layout = ReportLayout(lit("subject"), lit("a < b"), columns, "rank")
    fragments_df = render_document_fragments(report_df, layout)
    assert (
        fragments_df.where("row_count > 0")
        .select(spark_partition_id())
        .distinct()
        .count()
        > 2
    )

    (document,) = assemble_documents(fragments_df)
    parsed = ParsedReport(document.html)
    assert [document.html.count(tag) for tag in ("<h2>", "<table", "</html>")] == [
        1,
        1,
        1,
    ]
    assert (parsed.heading, parsed.titles) == ("a < b", ["P&L", "x"])
    assert parsed.rows == [
        [f"<{rank}&>", f"{rank / 4:.2f}"] for rank in range(1, 50_001)
    ]
    assert assemble_documents(
        render_document_fragments(report_df, layout, rows_per_fragment=777)
    ) == [document]


def test_key_filter_prunes_rows_when_keys_exceed_broadcast_limit(spark, tight_limits):
    spark.conf.set(BROADCAST_ROWS_KEY, "500")
    df = spark.range(100_000)
    key_filter = KeyFilter(spark.range(0, 100_000, 100))
    assert 1000 < key_filter.roughly(df).count() < 5000
    assert collect_sorted_rows(key_filter.exactly(df)) == collect_sorted_rows(
        key_filter.keys
    )
    assert KeyFilter(spark.range(0)).exactly(df).isEmpty()
