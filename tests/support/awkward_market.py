"""Synthetic market data with a high rate of invalid, duplicate and late-arriving rows."""

from __future__ import annotations

import json
import random
from datetime import date, timedelta

import pyarrow.parquet as pq

from fairband.queries import RUN_DATE
from tests.support.landing import (
    RUN_DATE_EVENING,
    INF,
    NAN,
    LandingZone,
    make_forward_pe_page,
    get_weekdays,
)

TICKERS = [
    "ZZVQ",
    "zzvq",
    "A&B",
    "<X>",
    "Ö.B",
    "𝔸",
    "ﬁ",
    *(f"T{n:02}" for n in range(17)),
]
CURRENCIES = ["USD", "EUR", "JPY", "GBp", "XTS", "SEK", "", None, 7]
PAIRS = [
    "EURUSD=X",
    "USDEUR=X",
    "USDJPY=X",
    "USDXTS=X",
    "EURSEK=X",
    "SEKJPY=X",
    "ISKSEK=X",
    "odd",
]
BAD_NUMBERS = [None, NAN, INF, -INF, 0.0, -1.0]
FIRST_DAY = date(2023, 5, 1)
LAST_DAY = date(2024, 6, 27)
QUARTER_ENDS = [
    date(year, month, 1) - timedelta(days=1)
    for year in range(2021, 2025)
    for month in (3, 6, 9, 12)
]
# Includes a leap day, a Sunday, and dates before and after the trading calendar's range.
QUOTE_DAYS = [
    date(2023, 4, 3),
    date(2023, 11, 30),
    date(2024, 2, 29),
    date(2024, 6, 16),
    date(2024, 6, 20),
    RUN_DATE,
    date(2024, 7, 15),
]


class _RandomDataGenerator(random.Random):
    def chance(self, probability: float) -> bool:
        return self.random() < probability

    def spoil(self, value: float, probability: float = 0.1) -> float | None:
        return self.choice(BAD_NUMBERS) if self.chance(probability) else value

    def cents(self, low: float, high: float) -> float:
        return round(self.uniform(low, high), 2)

    def versions(self) -> range:
        return range(self.choice([0, 1, 1, 1, 1, 1, 1, 1, 2, 3]))


def land_edge_case_feeds(landing: LandingZone, seed: int = 11) -> None:
    rng = _RandomDataGenerator(seed)
    days = get_weekdays(FIRST_DAY, LAST_DAY)
    sessions = [day for day in days if day >= RUN_DATE or not rng.chance(0.03)]
    landing.land("trading_sessions", [(day, RUN_DATE_EVENING) for day in sessions])
    landing.land("watchlists", _generate_watchlists(rng))
    landing.land("broker_accounts", _generate_accounts(rng))

    feeds = {
        "daily_bars": _generate_bars(rng, days),
        "corporate_actions": _generate_actions(rng),
        "quarterly_statements": _generate_statements(rng),
        "quote_payloads": _generate_payloads(rng),
        "earnings_estimates": _generate_estimates(rng),
        "fx_quotes": _generate_fx_quotes(rng, days),
        "forward_pe_pages": _generate_pages(rng),
        "forward_pe_log": _generate_forward_pe_log(rng),
        "broker_positions": _generate_positions(rng),
    }
    for table, row_generator in feeds.items():
        rows = list(row_generator)
        rng.shuffle(rows)
        first_late_index = len(rows) - len(rows) // 100 - 5
        landing.land(table, rows[:first_late_index])
        landing.land(
            table, rows[first_late_index:], at=RUN_DATE_EVENING + timedelta(days=9)
        )
        if table != "forward_pe_log":
            landed = pq.read_table(landing.folder / f"{table}.parquet")
            landing.land_table(table, landed.take(list(range(0, landed.num_rows, 7))))


def _generate_bars(rng: _RandomDataGenerator, days: list[date]):
    for ticker_index, ticker in enumerate(TICKERS):
        start = rng.choice([0, 0, 0, 0, 100, 220, 262, 290, len(days) - 3])
        end = rng.choice([len(days)] * 5 + [len(days) - 4, len(days) - 30, 150])
        missing_days = range(120, len(days) - 2) if ticker_index % 8 == 3 else ()
        halted_days = range(150, len(days)) if ticker_index % 8 == 5 else range(40, 60)
        error_rate = rng.choice([0, 0, 0.01, 0.2])
        drift = rng.choice([-0.02, 0, 0.02])
        price = rng.uniform(2, 400)
        for day_index in range(start, end):
            if day_index not in halted_days:
                price *= 1 + rng.gauss(drift if day_index > 280 else 0, 0.015)
                price *= 0.5 if rng.chance(0.003) else 1
            if day_index in missing_days or rng.chance(error_rate):
                continue
            for _ in range(8 if ticker == "ZZVQ" else rng.choice([1, 1, 1, 2])):
                volume = rng.choice([None, -5, 0] + [rng.randrange(10**8)] * 20)
                yield ticker, days[day_index], rng.spoil(
                    round(price, 2), error_rate
                ), volume
        yield ticker, date(2024, 6, 15), 1.0, 1


def _generate_actions(rng: _RandomDataGenerator):
    for ticker in TICKERS:
        days = [FIRST_DAY + timedelta(days=rng.randrange(-30, 460)) for _ in range(5)]
        for day in [*days, days[0], RUN_DATE + timedelta(days=rng.randrange(5))]:
            action_type = rng.choice(
                ["dividend", "dividend", "split", "merger", "Split"]
            )
            for _ in rng.versions():
                ratio = (
                    rng.choice([0.5, 2 / 3, 3.0])
                    if action_type == "split"
                    else rng.uniform(0.97, 1)
                )
                yield ticker, day, action_type, rng.spoil(ratio, 0.2)


def _generate_statements(rng: _RandomDataGenerator):
    line_items = [
        ("income", "Net Income"),
        ("balance", "Share Issued"),
        ("balance", "Net Income"),
    ]
    for ticker in TICKERS:
        for day in QUARTER_ENDS:
            for statement_type, line_item in line_items[2 if ticker == "T01" else 0 :]:
                low = -900 if line_item == "Net Income" else 500
                for _ in rng.versions():
                    yield ticker, statement_type, day, line_item, rng.spoil(
                        rng.cents(low, 2000), 0.04
                    )


def _generate_payloads(rng: _RandomDataGenerator):
    keys = ["trailingEps", "forwardEps", "trailingPE", "forwardPE", "trailingPegRatio"]
    edge_case_values = [None, "Infinity", "12.5", True, [1], {"raw": 2}, 0, 3]
    for ticker in TICKERS[:-1]:
        for day in QUOTE_DAYS:
            for _ in rng.versions():
                quote = {
                    key: (
                        rng.choice(edge_case_values)
                        if rng.chance(0.15)
                        else rng.cents(-1, 9)
                    )
                    for key in keys
                    if not rng.chance(0.05)
                }
                quote["financialCurrency"] = rng.choice(CURRENCIES)
                quote["currency"] = rng.choice(CURRENCIES)
                quote["previous"] = {"forwardEps": 99.0}
                payload = json.dumps(quote)
                invalid_payloads = [
                    None,
                    "",
                    "[]",
                    "null",
                    "{}",
                    payload[:-9],
                    f"{payload} x",
                    f"[{payload}]",
                ]
                yield ticker, day, (
                    rng.choice(invalid_payloads) if rng.chance(0.12) else payload
                )


def _generate_estimates(rng: _RandomDataGenerator):
    for ticker in TICKERS[:-3]:
        for day in [*QUOTE_DAYS, date(2024, 4, 1)]:
            for period in ["0q", "+1q", "0y", "+1y", "+5y", "0Q"]:
                for _ in rng.versions():
                    mean = rng.choice([0.0, 1.5, rng.cents(-1, 3)])
                    values = [
                        rng.spoil(value) for value in (mean - 0.5, mean + 0.5, mean)
                    ]
                    yield ticker, day, period, *values, 3


def _generate_fx_quotes(rng: _RandomDataGenerator, days: list[date]):
    for pair in PAIRS:
        for day in days:
            for _ in rng.versions() if rng.chance(0.4) else ():
                yield pair, day, rng.spoil(rng.uniform(0.5, 120), 0.3)


def _generate_pages(rng: _RandomDataGenerator):
    edge_case_cells = [
        "",
        "-",
        "nan",
        "1_0",
        "1,204.5",
        "12.5d",
        "14.",
        ".5",
        "<b>&nbsp;1e1</b>",
        "-3",
    ]
    for ticker in [*TICKERS, *["ZZVQ"] * 6, "UNWATCHED"]:
        for _ in rng.versions():
            labels = [f"{day:%Y-%m}" for day in rng.choices(QUARTER_ENDS, k=6)]
            labels[rng.randrange(6)] = rng.choice(
                ["", "TTM", "2024-13", "2024-3", " 2023-11\n"]
            )
            values = [
                rng.choice([rng.choice(edge_case_cells), rng.cents(5, 40)])
                for _ in labels
            ]
            page = make_forward_pe_page(labels, values)
            invalid_pages = [
                None,
                "",
                make_forward_pe_page(
                    labels, values, title="Attention Required! | Gate"
                ),
                make_forward_pe_page(["TTM"], [1]),
                page.replace("historical-quarter", "historical-year"),
                page.replace("<tr><th>Quarterly</th></tr>", ""),
                f"<!-- {page} -->",
            ]
            html = rng.choice(invalid_pages) if rng.chance(0.35) else page
            yield f"https://example.com/{ticker}", html


def _generate_forward_pe_log(rng: _RandomDataGenerator):
    for ticker in TICKERS:
        for day in QUARTER_ENDS[rng.choice([0, 0, 0, 7, 13]) :]:
            valid_values = [rng.cents(5, 40), rng.cents(5, 40)]
            for _ in range(12) if ticker == "ZZVQ" else rng.versions():
                yield ticker, day, rng.choice(valid_values * 8 + [NAN, INF, 0.0, -4.0])


def _generate_watchlists(rng: _RandomDataGenerator):
    yield from [
        (1, None),
        (2, ""),
        (3, " ,\t,"),
        (4, "UNKNOWN"),
        (5, ",".join(TICKERS[:20])),
    ]
    for list_id in range(6, 16):
        entries = rng.choices(
            [*TICKERS[2:], "", "ZZVQ", "ZZVQ"], k=rng.randrange(1, 14)
        )
        padding = ["", " ", "\u00a0", "\n", "\u3000"]
        yield list_id, ",".join(
            rng.choice(padding) + entry + rng.choice(padding) for entry in entries
        )


def _generate_accounts(rng: _RandomDataGenerator):
    edge_case_cash = [
        None,
        "",
        " 900 ",
        "0",
        "-5000",
        "1,200.00",
        "NaN",
        "1e5",
        "1e30",
        "1e999",
        "1_0",
    ]
    order = {
        "order_ref": "r",
        "symbol": "ZZVQ",
        "side": "buy",
        "qty": 3,
        "limit_price": None,
    }
    for account_id in range(60):
        cash = (
            rng.choice(edge_case_cash)
            if rng.chance(0.4)
            else str(rng.cents(10, 90_000))
        )
        list_id = rng.choice([None, 99, 5, 5, 5, rng.randrange(16), rng.randrange(16)])
        yield account_id, list_id, cash, rng.choice(
            [None, [], [order, None, order], [{}]]
        )


def _generate_positions(rng: _RandomDataGenerator):
    quantities = [None, "2.5", "-4", "0", " +7\u00a0", "9" * 20, *["15"] * 8]
    gains = [None, "", "NaN", "5e-2", "0.049", "-0.2", *["0.3"] * 6]
    for account_id in range(5, 64):
        for symbol in rng.sample([*TICKERS, "UNKNOWN"], k=rng.randrange(20)):
            yield account_id, symbol, rng.choice(quantities), rng.choice(gains)
