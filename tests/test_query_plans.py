"""Tests for physical plan properties that affect scalability."""

import re
from datetime import date

import pytest

from fairband.plans import loads
from fairband.queries import RUN_DATE
from fairband.runtime import materialize
from fairband.sources import bars
from fairband.sources.bars import scan_current_prices, scan_price_history
from tests.support.landing import collect_sorted_rows

FACTOR_HISTORIES = [
    "session_grid",
    "returns_history",
    "average_dollar_volume",
    "rsi_history",
    "macd_signal",
    "macd_signal_seeded",
    "macd_full_history",
    "bollinger_bands",
    "rsi_extreme_episodes",
    "mean_reversion_fit",
]


@pytest.fixture
def plan(spark, capsys):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")

    def explain(df):
        capsys.readouterr()
        df.explain()
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    yield explain
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.fixture(params=["usual limits", "tight limits"])
def any_limits(request):
    if request.param == "tight limits":
        request.getfixturevalue("tight_limits")


@pytest.fixture
def checkpoints(monkeypatch):
    """Capture the DataFrames that the bar scans pass to ``materialize``."""
    captured_dfs = []
    monkeypatch.setattr(
        bars, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
    )
    return captured_dfs


def test_price_scan_stops_once_all_requested_tickers_are_priced(
    spark, landing, plan, checkpoints, any_limits
):
    landing.closes("FRESH", range(1, 300))
    landing.closes("PAUSED", [7], last=date(2024, 5, 2))
    landing.closes("UNNEEDED", [9], last=date(2020, 3, 2))
    for tickers in (["FRESH"], ["FRESH", "PAUSED"]):
        checkpoints.clear()
        tickers_df = spark.createDataFrame(zip(tickers), "ticker string")
        prices_df = scan_current_prices(landing.feeds, RUN_DATE, tickers_df)
        assert (
            collect_sorted_rows(prices_df)
            == [("FRESH", 299), ("PAUSED", 7)][: len(tickers)]
        )
        assert "daily_bars" not in plan(prices_df)
        assert len(checkpoints) == len(tickers)
        assert all("GreaterThanOrEqual(bar_date" in plan(df) for df in checkpoints)
