"""Helpers for writing synthetic feed files to a test landing zone."""

from __future__ import annotations

import itertools
import json
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta, timezone
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fairband.queries import RUN_DATE
from fairband.sources.feeds import SCHEMAS, Feeds

NAN, INF = float("nan"), float("inf")
NEXT_SESSION = date(2024, 6, 24)
RUN_DATE_EVENING = datetime(2024, 6, 21, 22, tzinfo=timezone.utc)


def get_weekdays(first: date, last: date) -> list[date]:
    days = (first + timedelta(days=offset) for offset in range((last - first).days + 1))
    return [day for day in days if day.weekday() < 5]


SESSIONS = get_weekdays(date(2019, 1, 1), date(2024, 7, 31))


def get_trailing_sessions(last: date, count: int) -> list[date]:
    return [day for day in SESSIONS if day <= last][-count:]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def make_forward_pe_page(
    labels: Sequence[str], values: Sequence[object], title: str = "Ratios"
) -> str:
    """Build an HTML page that matches the layout of the forward P/E site."""
    label_cells = "".join(f"<td>{label}</td>" for label in labels)
    value_cells = "".join(f"<td>{value}</td>" for value in values)
    return (
        f"<html><head><title>{title}</title></head><body><table>"
        '<thead id="historical-quarter"><tr><th>Quarterly</th></tr></thead>'
        f"<tr><td></td>{label_cells}</tr><tr><td>Forward P/E</td>{value_cells}</tr>"
        "</table></body></html>"
    )


@cache
def _arrow_schema(table: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))


class LandingZone:
    """A directory of test feeds. Each write appends a Parquet file to simulate a feed delivery."""

    def __init__(self, spark: SparkSession, folder: Path):
        self.spark = spark
        self.folder = folder
        self.path = str(folder)
        self._files = itertools.count()
        self._arrivals = itertools.count(1000)
        for table in SCHEMAS:
            (folder / f"{table}.parquet").mkdir(parents=True)
            self.land(table, [])

    @property
    def feeds(self) -> Feeds:
        return Feeds(self.spark, self.path)

    def land_table(self, table: str, rows: pa.Table) -> None:
        filename = f"{next(self._files):05}.parquet"
        pq.write_table(rows, self.folder / f"{table}.parquet" / filename)

    def land(
        self,
        table: str,
        rows: Iterable[Sequence],
        seq: int | None = None,
        at: datetime = RUN_DATE_EVENING,
    ) -> None:
        """Write rows to a feed, adding the ingestion metadata columns.

        ``ingest_seq`` starts at ``seq`` if given, and otherwise continues a shared counter.
        """
        schema = _arrow_schema(table)
        data_columns = [
            n
            for n in schema.names
            if n not in ("ingest_seq", "fetched_at", "inserted_at")
        ]
        seq_counter = self._arrivals if seq is None else itertools.count(seq)
        records = [
            dict(
                zip(data_columns, row),
                ingest_seq=next(seq_counter),
                fetched_at=at,
                inserted_at=at,
            )
            for row in rows
        ]
        self.land_table(table, pa.Table.from_pylist(records, schema))

    def with_weekday_calendar(self) -> LandingZone:
        self.land("trading_sessions", [(day, RUN_DATE_EVENING) for day in SESSIONS])
        return self

    def closes(
        self,
        ticker: str,
        closes: Sequence[float | None],
        last: date = RUN_DATE,
        **ingest_kwargs,
    ) -> None:
        """Write daily bars with volume 1,000 for sessions through ``last``; ``None`` skips a session."""
        dated_closes = zip(get_trailing_sessions(last, len(closes)), closes)
        bars = [
            (ticker, day, float(close), 1000)
            for day, close in dated_closes
            if close is not None
        ]
        self.land("daily_bars", bars, **ingest_kwargs)

    def earnings(self, ticker: str, eps_by_quarter: dict[date, float | None]) -> None:
        """Write quarterly statements that yield the given EPS, assuming 100 issued shares."""
        rows = []
        for day, eps in eps_by_quarter.items():
            rows.append((ticker, "income", day, "Net Income", eps and 100.0 * eps))
            rows.append((ticker, "balance", day, "Share Issued", 100.0))
        self.land("quarterly_statements", rows)

    def quote(
        self, ticker: str, day: date = RUN_DATE, seq: int | None = None, **payload
    ) -> None:
        self.land("quote_payloads", [(ticker, day, json.dumps(payload))], seq)

    def page(self, ticker: str, html: str | None, **ingest_kwargs) -> None:
        self.land(
            "forward_pe_pages",
            [(f"https://example.com/pe/{ticker}", html)],
            **ingest_kwargs,
        )
