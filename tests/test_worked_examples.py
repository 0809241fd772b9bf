"""Test queries on small synthetic datasets against hand-calculated results."""

from datetime import date, timedelta

import pytest

from fairband.queries import RUN_DATE
from fairband.queries.feeds import bars
from fairband.queries.research import studies
from fairband.queries.technical import factors
from fairband.queries.trading import risk
from fairband.queries.valuation import earnings, estimates, reports, snapshots
from tests.support.landing import (
    NAN,
    NEXT_SESSION,
    collect_sorted_rows,
    get_trailing_sessions,
)

MONDAY, TUESDAY, WEDNESDAY, THURSDAY, FRIDAY = get_trailing_sessions(RUN_DATE, 5)
QUARTER_ENDS = [
    date(2023, 6, 30),
    date(2023, 9, 30),
    date(2023, 12, 31),
    date(2024, 3, 31),
]


def collect_rounded_rows(df, *columns):
    """Collect sorted rows, rounding floats to nine decimal places."""
    rows = collect_sorted_rows(df, *columns)
    return [
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows
    ]


def land_estimate(landing, ticker, day, period, average, low=None, high=None):
    landing.land("earnings_estimates", [(ticker, day, period, low, high, average, 1)])


def value(landing, ticker, day=RUN_DATE, **quote_overrides):
    """Seed a ticker's valuation inputs for the price report, with a default band of 17.5 to 35."""
    landing.land(
        "forward_pe_log",
        [(ticker, *entry) for entry in zip(QUARTER_ENDS, [10, 20, 30, 50])],
    )
    landing.quote(
        ticker,
        day,
        **{"trailingEps": 0.5, "forwardEps": 1, "forwardPE": 20, **quote_overrides}
    )
    land_estimate(landing, ticker, day, "+1y", 2.0)


def test_bar_gaps(spark, landing):
    landing.closes("A", [NAN, 5, None, 0, 5, NAN, 5, 0])
    landing.land("daily_bars", [("A", date(2024, 6, 15), 5.0, 1)])
    assert collect_sorted_rows(bars.bar_gaps(spark, landing.path)) == [
        ("A", date(2024, 6, 14), MONDAY, 2, 1),
        ("A", WEDNESDAY, WEDNESDAY, 1, 1),
    ]


def test_unexplained_price_jumps(spark, landing):
    landing.closes("EDGE", [100, 125, 156.24, None, 117.18])
    landing.closes("SPLIT", [100, 50, 50])
    landing.land(
        "corporate_actions",
        [("SPLIT", day, "split", 0.5) for day in (THURSDAY, FRIDAY)],
    )
    assert collect_rounded_rows(bars.unexplained_price_jumps(spark, landing.path)) == [
        ("EDGE", TUESDAY, MONDAY, 125, 100, 1, 0.25),
        ("EDGE", FRIDAY, WEDNESDAY, 117.18, 156.24, 1, -0.25),
        ("SPLIT", FRIDAY, THURSDAY, 50, 50, 0.5, 1),
    ]


def test_statement_coverage(spark, landing):
    landing.earnings("FOUR", dict.fromkeys(QUARTER_ENDS))
    landing.earnings("THREE", dict.fromkeys(QUARTER_ENDS[1:], 1))
    income_only_rows = [("THREE", "income", QUARTER_ENDS[0], "Net Income", 1.0)] * 2
    landing.land(
        "quarterly_statements",
        [*income_only_rows, ("NONE", "income", QUARTER_ENDS[0], "Revenue", 1.0)],
    )
    assert collect_sorted_rows(earnings.statement_coverage(spark, landing.path)) == [
        ("FOUR", 4, 4, 4, QUARTER_ENDS[0], QUARTER_ENDS[3], True),
        ("NONE", 0, 0, 0, None, None, False),
        ("THREE", 4, 3, 3, QUARTER_ENDS[1], QUARTER_ENDS[3], False),
    ]


def test_estimate_revisions(spark, landing):
    for day, average in zip(
        get_trailing_sessions(FRIDAY, 5), [0.0, -2.0, -2.0, NAN, -1.0]
    ):
        land_estimate(landing, "A", day, "0y", average)
        land_estimate(landing, "A", day, "+5y", average)
    assert collect_sorted_rows(estimates.estimate_revisions(spark, landing.path)) == [
        ("A", "0y", TUESDAY, MONDAY, -2, 0, None, "down"),
        ("A", "0y", FRIDAY, WEDNESDAY, -1, -2, 0.5, "up"),
    ]


def test_earnings_surprises(spark, landing):
    quarter_end = QUARTER_ENDS[3]
    for ticker, age_days in {"FRESH": 60, "STALE": 61, "LATE": -1}.items():
        landing.earnings(ticker, {quarter_end: 3})
        land_estimate(
            landing,
            ticker,
            quarter_end - timedelta(days=age_days),
            "0q",
            2.0,
            low=1.0,
            high=3.0,
        )
    assert collect_sorted_rows(estimates.earnings_surprises(spark, landing.path)) == [
        ("FRESH", quarter_end, date(2024, 1, 31), 3, 2, 0.5, "Within")
    ]


def test_pivot_estimates(spark, landing):
    land_estimate(landing, "A", FRIDAY, "+1q", 2.0, low=1.0, high=3.0)
    land_estimate(landing, "A", FRIDAY, "0y", 7.0, low=6.0)
    land_estimate(landing, "A", FRIDAY, "0y", NAN, high=9.0)
    land_estimate(landing, "B", FRIDAY, "+5y", 4.0)
    (row,) = estimates.pivot_estimates(spark, landing.path).collect()
    assert {
        col_name: col_value
        for col_name, col_value in row.asDict().items()
        if col_value is not None
    } == {
        "ticker": "A",
        "date": FRIDAY,
        "analyst_eps_range_low_p1q": 1,
        "analyst_eps_range_avg_p1q": 2,
        "analyst_eps_range_high_p1q": 3,
        "analyst_eps_range_high_0y": 9,
    }


def test_normalize_currency(spark, landing):
    landing.land("fx_quotes", [("EURUSD=X", FRIDAY, 1.5), ("USDJPY=X", MONDAY, 100.0)])
    for currency in ("EUR", "JPY", "XTS"):
        landing.quote(currency, financialCurrency=currency)
    for ticker in ("EUR", "JPY", "XTS", "UNQUOTED"):
        land_estimate(landing, ticker, FRIDAY, "+5y", 4.0, low=-2.0, high=NAN)
    assert collect_rounded_rows(
        estimates.normalize_currency(spark, landing.path).drop("ticker", "date")
    ) == [
        ("+5y", "EUR", -3, None, 6),
        ("+5y", "JPY", -0.02, None, 0.04),
        ("+5y", "XTS", -2, None, 4),
    ]


def test_unconverted_estimates(spark, landing):
    landing.land("watchlists", [(1, "CHAINED, DIRECT, LOST")])
    landing.land("fx_quotes", [("EURUSD=X", FRIDAY, 2.0), ("EURSEK=X", FRIDAY, 8.0)])
    currencies = {"CHAINED": "SEK", "DIRECT": "EUR", "LOST": "XTS", "UNWATCHED": "SEK"}
    for ticker, currency in currencies.items():
        landing.quote(ticker, financialCurrency=currency)
        land_estimate(landing, ticker, FRIDAY, "+1y", 12.0)
    assert collect_sorted_rows(
        estimates.unconverted_estimates(spark, landing.path)
    ) == [
        ("CHAINED", FRIDAY, "SEK", "SEK>EUR>USD", 0.25, 12, 3),
        ("LOST", FRIDAY, "XTS", None, None, 12, None),
    ]


def test_latest_snapshot(spark, landing):
    landing.land("watchlists", [(1, "A")])
    value(landing, "A", THURSDAY)
    landing.quote("A", FRIDAY, forwardEps=2)
    landing.quote("A", NEXT_SESSION, forwardEps=99)
    assert collect_sorted_rows(snapshots.latest_snapshot(spark, landing.path)) == [
        ("A", 35, 70, 20, 2, 0.5, 17.5, 25, 2, FRIDAY)
    ]


def test_report_exclusions(spark, landing):
    landing.land("watchlists", [(1, "FINE, HOLES, ZERO, UNKNOWN, ZERO"), (2, "ZERO")])
    value(landing, "FINE")
    value(landing, "HOLES", forwardPE=None, trailingEps=None)
    value(landing, "ZERO", trailingEps=0)
    assert collect_sorted_rows(reports.report_exclusions(spark, landing.path)) == [
        ("HOLES", 1, "missing_measure", "forward_pe,trailing_eps"),
        ("UNKNOWN", 1, "no_snapshot", None),
        ("ZERO", 2, "non_positive_eps", None),
    ]


def test_price_band_history(spark, landing):
    value(landing, "A", TUESDAY)
    landing.quote("A", THURSDAY)
    landing.quote("A", FRIDAY, forwardEps=4)
    landing.closes("A", [1, 17.5, 35, 35.01, 35.01])
    assert collect_sorted_rows(
        reports.price_band_history(spark, landing.path).drop("ticker", "close")
    ) == [
        (TUESDAY, TUESDAY, 17.5, 35, "Within", False),
        (WEDNESDAY, TUESDAY, 17.5, 35, "Within", False),
        (THURSDAY, TUESDAY, 17.5, 35, "Above", True),
        (FRIDAY, FRIDAY, 70, 140, "Below", True),
    ]


def test_band_position_study(spark, landing):
    value(landing, "A", TUESDAY)
    landing.closes("A", [1, 10, 20, 25, 20])
    assert collect_rounded_rows(
        studies.band_position_study(spark, landing.path, horizon=1)
    ) == [
        (202406, "Below", 1, 1, 1, 1),
        (202406, "Within", 2, 1, 0.025, 0.5),
    ]


def test_liquidity_universe(spark, landing):
    for ticker in "ABCDEFGHIJ":
        landing.closes(ticker, [10, 10])
    landing.closes("K", [10, 11])
    result_df = factors.liquidity_universe(spark, landing.path)
    assert collect_sorted_rows(
        result_df.filter("liquidity_rank IN (1, 2) OR liquidity_rank >= 10")
    ) == [
        (FRIDAY, 1, "A", 2000, True),
        (FRIDAY, 2, "B", 2000, True),
        (FRIDAY, 10, "J", 2000, True),
        (NEXT_SESSION, 1, "K", 4200, True),
        (NEXT_SESSION, 2, "A", 4000, False),
        (NEXT_SESSION, 10, "I", 4000, False),
    ]


@pytest.fixture
def swings(landing):
    """Seed closes whose RSI from Wednesday is 0, 20, 10, 70 for LOW and 100, 80, 90, 95 for HIGH."""
    landing.closes("LOW", [54, 50, 51, 46, 66])
    landing.closes("HIGH", [36, 40, 39, 44, 54])
    return landing.path


def test_rsi_extreme_episodes(spark, swings):
    assert collect_sorted_rows(studies.rsi_extreme_episodes(spark, swings)) == [
        ("HIGH", WEDNESDAY, WEDNESDAY, "overbought", 1, 100, False),
        ("HIGH", FRIDAY, NEXT_SESSION, "overbought", 2, 95, True),
        ("LOW", WEDNESDAY, WEDNESDAY, "oversold", 1, 0, False),
        ("LOW", FRIDAY, FRIDAY, "oversold", 1, 10, False),
    ]


def test_rsi_threshold_study(spark, swings):
    result_df = studies.rsi_threshold_study(spark, swings)
    assert collect_sorted_rows(result_df.filter("horizon = 1").drop("horizon")) == [
        ("buy", 10, 1, 1, pytest.approx(1 / 50), 1),
        ("buy", 20, 2, 1, pytest.approx((1 / 50 + 20 / 46) / 2), 1),
        ("buy", 30, 3, 1, pytest.approx((1 / 50 - 5 / 51 + 20 / 46) / 3), 2 / 3),
        ("sell", 70, 3, 1, pytest.approx((-1 / 40 + 5 / 39 + 10 / 44) / 3), 2 / 3),
        ("sell", 80, 2, 1, pytest.approx((-1 / 40 + 10 / 44) / 2), 0.5),
        ("sell", 90, 1, 1, pytest.approx(-1 / 40), 0),
    ]
    assert (
        collect_sorted_rows(result_df.filter("horizon = 9"), "signals", "mean_return")
        == [(0, None)] * 6
    )


def test_factor_rank_correlation(spark, landing):
    # Friday's RSI ranks are 1.5, 1.5, 3.5 and 3.5; the forward return ranks are 1, 3, 2 and 4.
    closes = {"A": [11, 10, 8], "B": [11, 10, 11], "C": [9, 10, 9], "D": [9, 10, 12]}
    for ticker, series in closes.items():
        landing.closes(ticker, series)
    assert collect_sorted_rows(
        studies.factor_rank_correlation(spark, landing.path)
    ) == [(FRIDAY, "rsi", 4, pytest.approx(2 / (4 * 5) ** 0.5))]


def test_order_flow_by_symbol(spark, landing):
    landing.closes("DOWN", [12, 10])
    landing.closes("UP", [10, 12])
    landing.land("watchlists", [(7, "DOWN, UP")])
    cash_by_account = {1: "500", 2: "1000", 3: "1099"}
    landing.land(
        "broker_accounts",
        [(account_id, 7, cash, None) for account_id, cash in cash_by_account.items()],
    )
    landing.land(
        "broker_positions", [(1, "UP", "11", "0.05"), (2, "UP", "99", "0.049")]
    )
    assert collect_rounded_rows(risk.order_flow_by_symbol(spark, landing.path)) == [
        ("DOWN", "buy", 3, 25, 230, 4400, 0.052272727, 2),
        ("UP", "sell", 1, 11, 140.8, 4400, 0.032, 1),
    ]


@pytest.fixture
def valued(landing):
    closes = {
        "CHEAP": [12, 10],
        "CHEAP2": [9, 8],
        "DEAR": [30, 40],
        "EDGE": [15, 11, 12],
    }
    closes |= {"FAIR": [40, 20], "UNRATED": [3]}
    landing.land("watchlists", [(1, ",".join(closes))])
    for ticker, series in closes.items():
        landing.closes(ticker, series)
        value(landing, ticker, trailingEps={"EDGE": 1, "UNRATED": -1}.get(ticker, 0.5))
    return landing


def test_portfolio_band_exposure(spark, valued):
    valued.land("broker_accounts", [(1, None, "5", None), (2, None, None, None)])
    positions = {
        "CHEAP": "2",
        "CHEAP2": "0.5",
        "FAIR": "3",
        "DEAR": "-1",
        "UNRATED": "1",
        "NEW": "9",
    }
    valued.land(
        "broker_positions", [(1, ticker, qty, "0") for ticker, qty in positions.items()]
    )
    assert collect_sorted_rows(risk.portfolio_band_exposure(spark, valued.path)) == [
        (1, 5, 6, 2, 43, 20, 60, -40, 3),
        (2, None, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_value_and_rsi_screen(spark, valued):
    assert collect_sorted_rows(risk.value_and_rsi_screen(spark, valued.path)) == [
        ("CHEAP", 10, "Below", 0.2, 0, "cheap_oversold", 1),
        ("CHEAP2", 8, "Below", 0.2, 0, "cheap_oversold", 2),
        ("DEAR", 40, "Above", 0.2, 100, "dear_overbought", 1),
        ("EDGE", 12, "Below", None, 20, "neutral", 2),
        ("FAIR", 20, "Within", 0.2, 0, "neutral", 1),
    ]
