"""Tests comparing technical factors with pure-Python reference implementations and known values."""

import math
import random
from datetime import timedelta
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fairband.queries import RUN_DATE
from fairband.queries.technical.factors import (
    adjusted_bars,
    macd_full_history,
    session_grid,
)
from fairband.technical import custom, factors
from fairband.technical.factor_table import factor_table, factors_on_session
from fairband.technical.macd import MacdSpans, macd_signal, macd_signal_seeded
from fairband.technical.signals import get_report_factors
from tests.support import by_hand
from tests.support.compare import assert_tables_equal
from tests.support.landing import (
    NEXT_SESSION,
    SESSIONS,
    LandingZone,
    collect_sorted_rows,
    get_trailing_sessions,
)

ZIGZAG = [100, 102, 101, 103, 102, 104, 103, 105, 104, 106, 105, 107, 106, 108]


def random_walk(length, seed, gaps=()):
    rng, price, closes = random.Random(seed), 50.0, []
    for index in range(length):
        price *= math.exp(rng.gauss(0, 0.02))
        closes.append(None if index in gaps else round(price, 2))
    return closes


CLOSES_BY_TICKER = {
    "LONG": random_walk(1300, 1),
    "YOUNG": random_walk(40, 2),
    "HOLES": random_walk(330, 3, gaps={5, 150, 151, 205}),
    "RESUMED": random_walk(300, 4, gaps=range(50, 255)),
    "SILENT": random_walk(220, 5, gaps=range(20, 219)),
    "HALTED": [*random_walk(60, 6), *[42.42] * 140],
    "ONE": [7.0],
}
ACTIONS = [
    (NEXT_SESSION, 0.99),
    (RUN_DATE - timedelta(days=5), 0.5),
    (SESSIONS[-120], 2 / 3),
]


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory):
    landing = LandingZone(
        spark, tmp_path_factory.mktemp("market")
    ).with_weekday_calendar()
    for ticker, closes in CLOSES_BY_TICKER.items():
        landing.closes(ticker, closes)
    for ticker in set(CLOSES_BY_TICKER) - {"HALTED"}:
        landing.land(
            "corporate_actions",
            [(ticker, day, "split", ratio) for day, ratio in ACTIONS],
        )
    return landing


def get_adjusted_closes_as_of(ticker, session):
    actions = [] if ticker == "HALTED" else ACTIONS
    dated_closes = zip(
        get_trailing_sessions(RUN_DATE, len(CLOSES_BY_TICKER[ticker])),
        CLOSES_BY_TICKER[ticker],
    )
    return [
        close
        and close
        * math.prod(
            ratio
            for effective_date, ratio in actions
            if day < effective_date <= session
        )
        for day, close in dated_closes
        if day < session
    ]


def assert_matches_reference(rows, reference_fns):
    rows = rows.collect()
    assert {row.ticker for row in rows} == set(CLOSES_BY_TICKER)
    for row in rows:
        closes = get_adjusted_closes_as_of(row.ticker, row.date)[-130:]
        expected = {name: fn(closes) for name, fn in reference_fns.items()}
        assert {name: row[name] for name in reference_fns} == pytest.approx(
            expected, abs=1e-9
        ), row


DATE_RANGES = {
    "history": (None, None),
    "short range": (RUN_DATE - timedelta(days=11), NEXT_SESSION),
}
FACTOR_TABLE_BUILDERS = {
    name: partial(factor_table, start=start, end=end)
    for name, (start, end) in DATE_RANGES.items()
}
FACTOR_TABLE_BUILDERS["one session"] = partial(factors_on_session, session=NEXT_SESSION)


@pytest.mark.parametrize("way", FACTOR_TABLE_BUILDERS)
def test_report_factors_match_reference(market, way):
    reference_fns = {
        "close": lambda closes: closes[-1],
        "daily_return": partial(by_hand.window_return, length=2),
        "rsi": by_hand.rsi,
        "macd": by_hand.truncated_macd,
        "macdhist": by_hand.seeded_macd,
        "bollinger_upper": by_hand.upper_band,
        "score": by_hand.reversion_score,
    }
    assert_matches_reference(
        FACTOR_TABLE_BUILDERS[way](market.feeds, get_report_factors()), reference_fns
    )


@pytest.mark.parametrize("way", FACTOR_TABLE_BUILDERS)
def test_outlier_outside_window_does_not_affect_macd(landing, way):
    landing.closes("A", [1e30, *[10] * 125])
    df = FACTOR_TABLE_BUILDERS[way](landing.feeds, {"macdhist": macd_signal_seeded()})
    assert collect_sorted_rows(df.where(col("date") == NEXT_SESSION), "macdhist") == [
        (0,)
    ]


@pytest.mark.parametrize("way", FACTOR_TABLE_BUILDERS)
def test_custom_window_lengths_match_reference(market, way):
    factor_defs = {
        "rsi": factors.rsi(3),
        "band": factors.bollinger_bands(20, 2.0),
        "score": factors.mean_reversion(3, 17),
        "macd": macd_signal(MacdSpans(3, 10, 16)),
        "equal_spans": macd_signal_seeded(50, MacdSpans(5, 35, 5)),
        "shortest": macd_signal_seeded(25, MacdSpans(3, 10, 16)),
    }
    reference_fns = {
        "rsi": partial(by_hand.rsi, length=3),
        "band_upper": partial(by_hand.upper_band, length=20, k=2.0),
        "score": partial(by_hand.reversion_score, return_length=3, length=17),
        "macd": partial(by_hand.truncated_macd, fast=3, slow=10, signal=16),
        "equal_spans": partial(
            by_hand.seeded_macd, length=50, fast=5, slow=35, signal=5
        ),
        "shortest": partial(by_hand.seeded_macd, length=25, fast=3, slow=10, signal=16),
    }
    assert_matches_reference(
        FACTOR_TABLE_BUILDERS[way](market.feeds, factor_defs), reference_fns
    )


@pytest.mark.parametrize("span", DATE_RANGES)
def test_rolling_factors_accept_prices_and_other_factors_as_inputs(market, span):
    factor_defs = {
        "return_10": factors.returns(10),
        "drawdown": custom.RollingFactor(custom.max_drawdown, ["close"], 60),
        "typical": custom.RollingFactor(custom.window_median, ["return_10"], 20),
        "deepening": custom.RollingFactor(
            lambda d: d[:, -1] - d[:, 0], ["drawdown"], 6
        ),
    }

    def compute_drawdown_change(closes):
        current = by_hand.max_drawdown(closes)
        previous = by_hand.max_drawdown(closes[:-5])
        return None if None in (current, previous) else current - previous

    reference_fns = {
        "drawdown": by_hand.max_drawdown,
        "typical": by_hand.median_return,
        "deepening": compute_drawdown_change,
    }
    assert_matches_reference(
        factor_table(market.feeds, factor_defs, *DATE_RANGES[span]), reference_fns
    )


def test_rolling_factor_uses_adjusted_volumes(market):
    dollar_volume = custom.RollingFactor(
        lambda c, v: np.nansum(c * v, axis=1) / 5, ["close", "volume"], 5
    )
    df = factor_table(
        market.feeds,
        {"ours": dollar_volume, "built_in": factors.average_dollar_volume()},
    )
    assert df.agg(F.max(F.abs(df.ours - df.built_in))).first()[0] < 1e-9


def test_rolling_factor_must_return_one_value_per_window(market):
    df = factor_table(
        market.feeds, {"bad": custom.RollingFactor(np.nanmax, ["close"], 3)}
    )
    with pytest.raises(Exception, match="one value per window"):
        df.collect()


def test_full_history_macd_matches_reference(spark, market):
    history = macd_full_history(spark, market.path).orderBy("date").toPandas()
    assert set(history["ticker"]) == set(CLOSES_BY_TICKER) - {"ONE", "SILENT"}
    for ticker, group in history.groupby("ticker"):
        closes = by_hand.drop_nulls(get_adjusted_closes_as_of(ticker, NEXT_SESSION))
        macd_line, signal_line = by_hand.recursive_macd(closes)
        assert group["macd_line"].tolist() == pytest.approx(macd_line, abs=1e-10)
        assert group["signal_line"].tolist() == pytest.approx(signal_line, abs=1e-10)


@pytest.mark.parametrize("days", [0, 14, 50])
def test_factor_values_are_independent_of_start_date(market, days):
    end = RUN_DATE - timedelta(days=7)
    start = end - timedelta(days=days)
    factor_defs = get_report_factors()
    history_df = factor_table(market.feeds, factor_defs).where(
        col("date").between(start, end)
    )
    assert history_df.where("ticker = 'SILENT'").count() > 0
    assert_tables_equal(factor_table(market.feeds, factor_defs, start, end), history_df)


def test_factors_match_known_values(landing):
    series = {"ZIGZAG": ZIGZAG, "FLAT": [5] * 130, "DOWN": [3, 2, 1]}
    series |= {f"TO{last}": range(1, last + 1) for last in (33, 34, 120, 129)}
    for ticker, closes in series.items():
        landing.closes(ticker, closes)
    rows = factors_on_session(
        landing.feeds, get_report_factors(), NEXT_SESSION
    ).collect()
    actual = {row.ticker: row for row in rows}
    expected = {
        ("ZIGZAG", "daily_return"): 0.018868,
        ("ZIGZAG", "dollar_volume"): 106_400,
        ("ZIGZAG", "rsi"): 70,
        ("ZIGZAG", "bollinger_lower"): 99.975078,
        ("ZIGZAG", "bollinger_middle"): 104,
        ("DOWN", "rsi"): 0,
        ("DOWN", "dollar_volume"): 1200,
        ("FLAT", "rsi"): None,
        ("FLAT", "score"): None,
        ("FLAT", "macdhist"): 0,
        ("TO33", "rsi"): 100,
        ("TO33", "macd"): None,
        ("TO33", "macdhist"): None,
        ("TO34", "macd"): 4.803328,
        ("TO120", "macdhist"): 7,
        ("TO129", "score"): -0.336087,
    }
    assert {key: actual[key[0]][key[1]] for key in expected} == pytest.approx(
        expected, abs=1e-6
    )


def test_split_adjusts_prior_bars_only_once_effective(spark, landing):
    landing.closes("A", [100, 100, 50])
    landing.land("corporate_actions", [("A", RUN_DATE, "split", 0.5)])
    adjusted = collect_sorted_rows(
        adjusted_bars(spark, landing.path), "date", "close", "volume"
    )
    assert [row[1:] for row in adjusted] == [(50, 2000), (50, 2000), (50, 1000)]
    grid = collect_sorted_rows(
        session_grid(spark, landing.path), "date", "close", "volume"
    )
    assert [row[1:] for row in grid] == [(100, 1000), (50, 2000), (50, 1000)]


def test_rejects_invalid_macd_spans():
    with pytest.raises(ValueError, match="fast < slow"):
        MacdSpans(26, 12, 9)
    with pytest.raises(ValueError, match="too short"):
        macd_signal_seeded(33)
