"""Tests for the feed readers. All payloads, pages and invalid values are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from fairband.queries import RUN_DATE
from fairband.sources import bars, pages, quotes, watchlists
from tests.support.landing import (
    NAN,
    NEXT_SESSION,
    SESSIONS,
    make_forward_pe_page,
    collect_sorted_rows,
)

PAGE = make_forward_pe_page(["2023-11", "2024-02"], [21.5, 23])
EXPECTED_ENTRIES = [("2023-11", 21.5), ("2024-02", 23.0)]
BLOCKED_PAGE = PAGE.replace("Ratios", "Attention Required!")
OTHER_PAGE = make_forward_pe_page(["2001-01"], [1])
TABLE_HEADER_HTML = '<thead id="historical-quarter"><tr><th>Quarterly</th></tr></thead>'

PAGE_CASES = {
    "plain": (PAGE, "ok", EXPECTED_ENTRIES),
    "failed fetch": (None, "failed", []),
    "empty": ("", "no_table", []),
    "blocked": (PAGE.replace("Ratios", "Attention Required! | Gate"), "blocked", []),
    "phrase in the body": (PAGE + "Attention Required!", "ok", EXPECTED_ENTRIES),
    "phrase in another case": (
        PAGE.replace("Ratios", "attention required!"),
        "ok",
        EXPECTED_ENTRIES,
    ),
    "title in a comment": (
        "<!--<title>Attention Required!</title>-->" + PAGE,
        "ok",
        EXPECTED_ENTRIES,
    ),
    "table in a comment": (f"<!-- {OTHER_PAGE} -->{PAGE}", "ok", EXPECTED_ENTRIES),
    "table in a script": (
        f"<script>if (1 < 2) '{OTHER_PAGE}'</script>{PAGE}",
        "ok",
        EXPECTED_ENTRIES,
    ),
    "comment opener in a script": (
        f"<script>'<!--'</script>{PAGE}<!-- -->",
        "ok",
        EXPECTED_ENTRIES,
    ),
    "comment opener in an attribute": (
        f'<a title="<!--">x</a>{PAGE}<!-- -->',
        "ok",
        EXPECTED_ENTRIES,
    ),
    "custom elements": (
        f"<script-loader></script-loader><style-box>{PAGE}",
        "ok",
        EXPECTED_ENTRIES,
    ),
    "comment opener before the title": (
        '<meta content="<!--">' + BLOCKED_PAGE,
        "blocked",
        [],
    ),
    "title in an attribute": (
        '<meta content="<title>Attention Required!">' + PAGE,
        "ok",
        EXPECTED_ENTRIES,
    ),
    "numbered entity in the title": (BLOCKED_PAGE.replace("!", "&#33;"), "blocked", []),
    "other entities in the title": (
        BLOCKED_PAGE.replace("d!", "&#X64&excl;"),
        "blocked",
        [],
    ),
    "longer entity in the title": (
        BLOCKED_PAGE.replace("!", "&#333;"),
        "ok",
        EXPECTED_ENTRIES,
    ),
    "escaped entity in the title": (
        BLOCKED_PAGE.replace("!", "&amp;#33;"),
        "ok",
        EXPECTED_ENTRIES,
    ),
    "second table": (PAGE + OTHER_PAGE, "ok", EXPECTED_ENTRIES),
    "first head outside a table": (TABLE_HEADER_HTML + PAGE, "no_table", []),
    "similar id": (
        PAGE.replace("historical-quarter", "historical-quarterly"),
        "no_table",
        [],
    ),
    "id on another attribute": (PAGE.replace(" id=", " data-id="), "no_table", []),
    "unquoted id": (PAGE.replace('"', ""), "ok", EXPECTED_ENTRIES),
    "upper-case tags": (
        PAGE.replace("thead", "THEAD").replace("td>", "TD>"),
        "ok",
        EXPECTED_ENTRIES,
    ),
    "inside a layout table": (
        f"<table><tr><td>x</td><td>{PAGE}</td></tr></table>",
        "ok",
        EXPECTED_ENTRIES,
    ),
    "unclosed cells": (
        PAGE.replace("</td>", "").replace("</tr>", ""),
        "ok",
        EXPECTED_ENTRIES,
    ),
    "two rows": (PAGE.replace("<tr><th>Quarterly</th></tr>", ""), "too_few_rows", []),
    "markup in cells": (
        make_forward_pe_page(
            ["\n2023&#45;11 ", "<i>2024</i>-02"],
            ['<span title="a > b">&nbsp;21.5</span><br>', "&#x32;3<!-- est --> "],
        ),
        "ok",
        EXPECTED_ENTRIES,
    ),
    "blank label shifts the rest": (
        make_forward_pe_page(["2023-11", "&nbsp;", "2024-02"], [21.5, 23, 99]),
        "ok",
        EXPECTED_ENTRIES,
    ),
    "blank value keeps its place": (
        make_forward_pe_page(
            ["2023-08", "2023-11", "2024-02", "2024-05"], ["", 21.5, 23]
        ),
        "ok",
        EXPECTED_ENTRIES,
    ),
    "no numbers": (
        make_forward_pe_page(["2023-11", "2024-02"], ["-", "inf"]),
        "no_values",
        [],
    ),
    "no months": (make_forward_pe_page(["TTM"], [9]), "no_values", [("TTM", 9.0)]),
    "very long": (
        "<p " + 'a="b" ' * 50_000 + ">" + "<i>x</i>" * 50_000 + PAGE,
        "ok",
        EXPECTED_ENTRIES,
    ),
}


def test_parse_pages_returns_values_or_failure_reason(landing):
    for name, (html, _, _) in PAGE_CASES.items():
        landing.page(name, html)
    parsed = pages.parse_pages(landing.feeds.read("forward_pe_pages")).collect()
    actual = {
        page.ticker: (
            page.outcome,
            [(v.date_text, v.forward_pe) for v in page["values"]],
        )
        for page in parsed
    }
    assert actual == {name: case[1:] for name, case in PAGE_CASES.items()}


def test_only_latest_page_per_ticker_is_flagged_for_refetch(landing):
    fetches = [
        (1, "A", None),
        (2, "A", PAGE),
        (3, "B", PAGE),
        (4, "B", None),
        (4, "B", None),
    ]
    for seq, ticker, html in fetches:
        landing.page(ticker, html, seq=seq)
    outcomes_df = pages.get_fetch_outcomes(landing.feeds.read("forward_pe_pages"))
    refetch_flags = collect_sorted_rows(outcomes_df, "ingest_seq", "refetch")
    assert refetch_flags == [(1, False), (2, False), (3, False), (4, True)]


def test_quote_measure_must_be_finite_top_level_json_number(landing):
    valid_cases = {
        '{"forwardEps": 2.5}': 2.5,
        ' {"forwardEps": 3}\n': 3.0,
        '{"forwardEps": -1.25E-7}': -1.25e-7,
        '{"forwardEps": 0.30000000000000004}': 0.30000000000000004,
        '{"forwardEps": 1' + "0" * 50 + "}": 1e50,
        '{"forwardEps": 1, "forwardEps": 2}': 2.0,
        '{"forwardEps": 1, "forwardEps": "2"}': None,
        '{"trailingPE": "Infinity", "other": {"k": 1, "k": 2}, "forwardEps": 4}': 4.0,
        '{"forwardEps": 1e999}': None,
        '{"forwardEps": true}': None,
        '{"forwardEps": [1]}': None,
        '{"FORWARDEPS": 1, "previous": {"forwardEps": 1}}': None,
        '{"seal": [], "forwardEps": 5}': 5.0,
        "{}": None,
    }
    malformed = [None, "", "null", "7", "[{}]", "{'a': 1}", '{"a": 1']
    malformed += ["{} x", "{}}", "{},{}", "{}]", '{"a": "', '{}, {"seal": "0"}]']
    malformed += ['{"forwardEps": 9}], "x": [1', '{}], "items": [{"forwardEps": 9}']
    payloads = [*valid_cases, *malformed]
    landing.land(
        "quote_payloads", [("A", RUN_DATE, payload) for payload in payloads], seq=0
    )

    parsed = quotes.parse_quotes(landing.feeds.read("quote_payloads")).collect()
    assert {
        payloads[q.ingest_seq]: q.forward_eps for q in parsed if not q.problem
    } == valid_cases
    assert {payloads[q.ingest_seq] for q in parsed if q.problem} == set(malformed)


def test_malformed_refetch_does_not_supersede_valid_quote(landing):
    landing.quote("A", forwardEps=1, financialCurrency=5, currency="GBp")
    landing.land("quote_payloads", [("A", RUN_DATE, "Too many requests")])
    info_df = quotes.extract_quote_info(landing.feeds.read("quote_payloads"))
    assert collect_sorted_rows(info_df, "forward_eps", "currency") == [(1.0, "GBp")]


def test_watchlist_positions_count_duplicates_but_not_blanks(landing):
    landing.land("watchlists", [(1, " B,,\u00a0B\t, b ,\nA"), (2, None), (3, " , ")])
    tickers_df = watchlists.get_tickers_by_watchlist(landing.feeds.read("watchlists"))
    assert collect_sorted_rows(tickers_df) == [(1, "A", 4), (1, "B", 1), (1, "b", 3)]


def test_invalid_newer_version_retracts_bar(landing):
    landing.closes("A", [10, 11, 12])
    landing.closes("A", [NAN, 13])
    assert collect_sorted_rows(bars.scan_bars(landing.feeds), "close") == [
        (10.0,),
        (13.0,),
    ]


def test_current_prices_include_stale_bars_and_exclude_future_bars(landing):
    landing.closes("FRESH", [1, 2, 3], last=NEXT_SESSION)
    landing.closes("STALE", [4, 5], last=date(2020, 3, 2))
    landing.closes("STALE", [0])
    landing.closes("LATER", [6], last=NEXT_SESSION)
    prices_df = bars.scan_current_prices(
        landing.feeds, RUN_DATE, landing.feeds.read("daily_bars")
    )
    assert collect_sorted_rows(prices_df) == [("FRESH", 2.0), ("STALE", 5.0)]


@pytest.mark.parametrize(
    ("run_date", "start", "end"),
    [
        (RUN_DATE, date(2024, 6, 10), NEXT_SESSION),
        (date(2024, 6, 22), date(2024, 6, 10), NEXT_SESSION),
        (SESSIONS[2], SESSIONS[0], SESSIONS[3]),
    ],
)
def test_report_range_covers_two_weeks_of_sessions(landing, run_date, start, end):
    range_start, range_end = landing.feeds.calendar.report_range(run_date)
    sessions_in_range = [day for day in SESSIONS if range_start <= day <= range_end]
    assert (sessions_in_range[0], sessions_in_range[-1]) == (start, end)


def test_non_session_dates_map_to_adjacent_sessions(spark, landing):
    days = [date(2018, 12, 1), SESSIONS[0], date(2019, 1, 5), date(2030, 1, 1)]
    df = spark.createDataFrame(zip(days), "date date")
    calendar = landing.feeds.calendar
    last_sessions = collect_sorted_rows(calendar.with_last_session_no(df))
    assert last_sessions == list(zip(days, [None, 0, 3, len(SESSIONS) - 1]))
    assert collect_sorted_rows(calendar.with_next_session_no(df)) == [
        (days[1], 0),
        (days[2], 4),
    ]
    assert collect_sorted_rows(
        calendar.with_session_flag(df).filter(col("is_session"))
    ) == [(days[1], True)]
