"""Test valuation rules on small inputs with known results."""

from datetime import date, timedelta

import pytest

from fairband.queries import RUN_DATE
from fairband.queries.valuation import earnings, estimates, forward_pe
from fairband.valuation import fx
from tests.support.landing import (
    RUN_DATE_EVENING,
    NAN,
    NEXT_SESSION,
    collect_sorted_rows,
)

QUARTER_ENDS = [date(2023, month, 1) - timedelta(days=1) for month in (1, 4, 7, 10)] + [
    date(2023, 12, 31),
    date(2024, 3, 31),
]


def test_one_null_quarter_invalidates_four_ttm_windows(spark, landing):
    landing.earnings("A", dict(zip(QUARTER_ENDS, [1, 2, 3, 4, 5])))
    landing.earnings("B", dict(zip(QUARTER_ENDS, [1, None, 1, 1, 1, 1])))
    assert collect_sorted_rows(
        earnings.ttm_eps(spark, landing.path), "ticker", "period_end", "ttm_eps"
    ) == [
        ("A", QUARTER_ENDS[3], 10),
        ("A", QUARTER_ENDS[4], 14),
        ("B", QUARTER_ENDS[5], 4),
    ]


def test_pe_range_excludes_negative_ttm_eps_and_forward_fills_missing_ttm_eps(
    spark, landing
):
    for ticker, last_eps in {"LOSS": -9, "HOLE": None}.items():
        landing.earnings(ticker, dict(zip(QUARTER_ENDS[1:], [1, 1, 1, 1, last_eps])))
        landing.closes(ticker, [10, 100, 80, 100, 80], last=date(2024, 1, 4))
        landing.closes(ticker, [500])
    ranges_df = (
        earnings.pe_range(spark, landing.path).filter("period = '1y'").drop("period")
    )
    assert collect_sorted_rows(ranges_df) == [
        ("HOLE", 20, 125, date(2024, 1, 2), RUN_DATE, 5),
        ("LOSS", 20, 25, date(2024, 1, 2), date(2024, 1, 1), 4),
    ]


def test_statements_and_restatements_take_effect_the_day_after_ingestion(
    spark, landing
):
    def land_statements(quarters, net_income, days_ago, seq=None):
        rows = [("A", "income", day, "Net Income", net_income) for day in quarters]
        rows += [("A", "balance", day, "Share Issued", 1.0) for day in quarters]
        landing.land(
            "quarterly_statements",
            rows,
            seq,
            at=RUN_DATE_EVENING - timedelta(days=days_ago),
        )

    land_statements(QUARTER_ENDS[:5], 1.0, days_ago=4)
    land_statements(QUARTER_ENDS[5:], NAN, days_ago=3)
    land_statements(QUARTER_ENDS[5:], 2.0, days_ago=2)
    land_statements(QUARTER_ENDS, 777.0, days_ago=2, seq=0)
    land_statements(QUARTER_ENDS, 50.0, days_ago=1)
    landing.closes("A", [100] * 5)
    assert collect_sorted_rows(
        earnings.point_in_time_pe(spark, landing.path), "date", "period_end", "pe"
    ) == [
        (date(2024, 6, 18), QUARTER_ENDS[4], 25),
        (date(2024, 6, 19), QUARTER_ENDS[4], 25),
        (date(2024, 6, 20), QUARTER_ENDS[5], 20),
        (RUN_DATE, QUARTER_ENDS[5], 0.5),
    ]


def test_stock_split_leaves_adjusted_pe_range_unchanged(spark, landing):
    split_day = date(2024, 2, 1)
    low_day = date(2024, 1, 31)
    for ticker, ratio in {"WHOLE": 1, "SPLIT": 0.5}.items():
        landing.earnings(ticker, dict(zip(QUARTER_ENDS, [1, 1, 1, 1, 1, ratio])))
        landing.closes(ticker, [80, 90 * ratio], last=split_day)
        landing.closes(ticker, [120 * ratio])
    actions = [(split_day, "split", 0.5), (split_day, "dividend", 0.9)]
    actions.append((NEXT_SESSION, "split", 0.1))
    landing.land("corporate_actions", [("SPLIT", *action) for action in actions])
    assert collect_sorted_rows(
        earnings.split_adjusted_pe_range(spark, landing.path)
    ) == [(ticker, 20, 30, low_day, RUN_DATE, 3) for ticker in ("SPLIT", "WHOLE")]


def test_reconciles_vendor_eps_with_statements(spark, landing):
    vendor_eps = {"EDGE": 5, "EUR": 8, "OFF": 5.01, "SPLIT": 2.5, "UNQUOTED": None}
    for ticker, eps in vendor_eps.items():
        landing.earnings(ticker, dict.fromkeys(QUARTER_ENDS, 1))
        landing.quote(
            ticker, trailingEps=eps, currency="EUR" if ticker == "EUR" else "USD"
        )
    landing.quote("YOUNG", trailingEps=1)
    landing.land("fx_quotes", [("EURUSD=X", RUN_DATE, 2.0)])
    landing.land("corporate_actions", [("SPLIT", QUARTER_ENDS[5], "split", 0.5)])
    result_df = earnings.trailing_eps_reconciliation(spark, landing.path)
    assert collect_sorted_rows(
        result_df, "ticker", "statement_eps", "statement_eps_usd", "status"
    ) == [
        ("EDGE", 4, 4, "agrees"),
        ("EUR", 4, 8, "currency"),
        ("OFF", 4, 4, "differs"),
        ("SPLIT", 2.5, 2.5, "agrees"),
        ("UNQUOTED", 4, 4, "missing"),
        ("YOUNG", None, None, "missing"),
    ]


def test_quartiles_interpolate_and_require_four_quarters(spark, landing):
    landing.land(
        "forward_pe_log",
        [("A", *entry) for entry in zip(QUARTER_ENDS, [10, 20, 30, 50])],
    )
    landing.land("forward_pe_log", [("A", QUARTER_ENDS[0], NAN)])
    landing.land(
        "forward_pe_log", [("B", *entry) for entry in zip(QUARTER_ENDS, [10, 20, 30])]
    )
    assert collect_sorted_rows(
        forward_pe.forward_pe_quartiles(spark, landing.path)
    ) == [
        ("A", 4, 17.5, 25, 35),
        ("B", 3, None, None, None),
    ]


def test_reverting_to_earlier_value_creates_new_version(spark, landing):
    landing.land(
        "forward_pe_log",
        [("A", QUARTER_ENDS[0], pe) for pe in [5, NAN, 5, 6, 5]],
        seq=1,
    )
    versions_df = forward_pe.forward_pe_restatements(spark, landing.path)
    columns = ("version", "forward_pe", "previous_forward_pe", "inserts", "from_seq")
    assert collect_sorted_rows(versions_df, *columns) == [
        (1, 5, None, 2, 1),
        (2, 6, 5, 1, 4),
        (3, 5, 6, 1, 5),
    ]


def test_fx_rate_prefers_direct_then_inverse_and_defaults_to_one(spark, landing):
    monday = RUN_DATE - timedelta(days=4)
    previous_friday = RUN_DATE - timedelta(days=7)
    closes = [
        ("EURUSD=X", monday, 1.1),
        ("EURUSD=X", RUN_DATE, NAN),
        ("USDEUR=X", RUN_DATE, 0.8),
        ("USDTWD=X", RUN_DATE, 32.0),
        ("USDXTS=X", RUN_DATE, 0.0),
        ("NILUSD=X", RUN_DATE, 0.0),
        ("OLDUSD=X", previous_friday, 2.0),
    ]
    expected = {
        "EUR": (1.1, "direct"),
        "TWD": (0.03125, "inverse"),
        "XTS": (1, "default"),
        "NIL": (0, "direct"),
        "OLD": (1, "default"),
        "eur": (1, "default"),
        "USD": (1, "same"),
    }
    landing.land("fx_quotes", closes)
    for currency in expected:
        landing.quote(currency, financialCurrency=currency)
    rates = estimates.fx_rates_to_usd(spark, landing.path).collect()
    assert {row.currency: (row.rate, row.rate_source) for row in rates} == expected


def test_fx_rate_supports_non_usd_target_currency(spark, landing):
    landing.land("fx_quotes", [("EURUSD=X", RUN_DATE, 1.25)])
    feeds = landing.feeds
    lookup_keys = [("USD", RUN_DATE), ("EUR", RUN_DATE)]
    input_df = spark.createDataFrame(lookup_keys, "currency string, date date")
    rates_df = fx.with_fx_rate(
        input_df, fx.scan_fx_closes(feeds), feeds.calendar, to="EUR"
    )
    assert collect_sorted_rows(rates_df.drop("date")) == [
        ("EUR", 1, "same"),
        ("USD", 0.8, "inverse"),
    ]


def test_cross_rates_use_shortest_path_and_break_ties_lexicographically(spark, landing):
    pairs = {
        "EURUSD": 2,
        "GBPUSD": 3,
        "EURSEK": 10,
        "SEKGBP": 7,
        "ISKSEK": 0.5,
        "KESUGX": 9,
    }
    landing.land(
        "fx_quotes", [(f"{pair}=X", RUN_DATE, close) for pair, close in pairs.items()]
    )
    rates_df = estimates.fx_cross_rates(spark, landing.path)
    actual = {
        row.path: row.rate
        for row in rates_df.filter(rates_df.date == RUN_DATE).collect()
    }
    expected = {"EUR>USD": 2, "GBP>USD": 3, "SEK>EUR>USD": 0.2, "ISK>SEK>EUR>USD": 0.1}
    assert actual == pytest.approx(expected)
