"""Extract a single table from an HTML page.

Spark's XML functions reject ordinary HTML and do not support HTML entities, so this step runs in
a pandas UDF over batches of pages.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf


@dataclass
class _TableState:
    """Parser state for one table. A row is a list of cells; a cell is a list of text fragments."""

    rows: list[list[list[str]]] = field(default_factory=list)
    open_row: list[list[str]] | None = None
    open_cell: list[str] | None = None


class _TableParser(HTMLParser):
    """Parses the table that contains the first ``thead`` with a given id.

    Rows, cells and text of a nested table are also added to its enclosing tables. As in a browser,
    a new row or cell implicitly closes the previous one.
    """

    def __init__(self, head_id: str):
        super().__init__()
        self.found: _TableState | None = None
        self._head_id = head_id
        self._head_seen = False
        self._open: list[_TableState] = []

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self._open.append(_TableState())
        elif tag == "thead" and not self._head_seen and ("id", self._head_id) in attrs:
            self._head_seen = True
            self.found = self._open[-1] if self._open else None
        elif self._open and tag in ("tr", "td", "th"):
            self.handle_endtag(tag)
            if tag == "tr":
                self._start_row()
            elif tag == "td":
                self._start_cell()

    def handle_endtag(self, tag):
        if self._open and tag == "table":
            self._open.pop()
        elif self._open and tag in ("tr", "td", "th"):
            self._open[-1].open_cell = None
            if tag == "tr":
                self._open[-1].open_row = None

    def handle_data(self, data):
        for table in self._open:
            if table.open_cell is not None:
                table.open_cell.append(data)

    def _start_row(self):
        row = self._open[-1].open_row = []
        for table in self._open:
            table.rows.append(row)

    def _start_cell(self):
        cell = self._open[-1].open_cell = []
        for table in self._open:
            if table.open_row is not None:
                table.open_row.append(cell)


def table_cells(markup: Column, head_id: str) -> Column:
    """Extract the ``td`` text, row by row, from the table containing the ``thead`` with ``head_id``.

    Returns null if the page has no such ``thead``, or if the first match is not inside a table.
    """

    def parse_page(page: str | None) -> list[list[str]] | None:
        parser = _TableParser(head_id)
        parser.feed(page or "")
        parser.close()
        if parser.found is None:
            return None
        return [["".join(cell) for cell in row] for row in parser.found.rows]

    @pandas_udf("array<array<string>>")
    def parse_pages_udf(pages: pd.Series) -> pd.Series:
        return pages.map(parse_page)

    # Marked nondeterministic only to stop the optimizer copying the UDF into filters and parsing twice.
    return parse_pages_udf.asNondeterministic()(markup)
