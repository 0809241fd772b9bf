"""Helpers for assembling and parsing rendered HTML reports."""

from __future__ import annotations

from html.parser import HTMLParser
from itertools import groupby

from pyspark.sql import DataFrame, Row


def assemble_documents(fragments_df: DataFrame) -> list[Row]:
    """Concatenate report fragments into one document per date, as a mailer would."""
    documents = []
    for day, group in groupby(
        fragments_df.orderBy("date", "fragment").collect(), lambda row: row.date
    ):
        fragments = list(group)
        documents.append(
            Row(
                date=day,
                subject=fragments[0].subject,
                heading=fragments[0].heading,
                row_count=sum(fragment.row_count for fragment in fragments),
                tickers=",".join(
                    fragment.tickers for fragment in fragments if fragment.row_count
                ),
                html="".join(fragment.html for fragment in fragments),
            )
        )
    return documents


class ParsedReport(HTMLParser):
    """HTML parser that extracts a report's heading, column headers and cell text."""

    def __init__(self, html: str):
        super().__init__()
        self.heading = ""
        self.tables = 0
        self._rows = []
        self._text = ""
        self.feed(html)
        self.titles, *self.rows = self._rows

    def handle_starttag(self, tag, attrs):
        self._text = ""
        self.tables += tag == "table"
        if tag == "tr":
            self._rows.append([])

    def handle_data(self, data):
        self._text += data

    def handle_endtag(self, tag):
        if tag == "h2":
            self.heading = self._text
        elif tag in ("td", "th"):
            self._rows[-1].append(self._text)
