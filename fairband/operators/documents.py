"""Render ranked report rows as HTML documents for email."""

from __future__ import annotations

import html
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    inline,
    lit,
    size,
    sort_array,
    struct,
)

from fairband.functions.text import escape_html
from fairband.runtime import spread, estimate_task_count

ROWS_PER_FRAGMENT = 5000
# Approximate memory footprint of a rendered row, relative to a narrow row.
HTML_ROW_WEIGHT = 5
NULL_PLACEHOLDER = "n/a"
HTML_FOOTER = "</tbody>\n</table>\n</body></html>\n"


@dataclass(frozen=True)
class ReportLayout:
    """The content of a document. Subject and heading may reference its grouping columns."""

    subject: Column
    heading: Column
    cells: Mapping[str, Column]
    rank: str


def number_cell(name: str) -> Column:
    """Format a number to two decimal places, falling back to scientific notation on overflow."""
    fixed_point = col(name).try_cast("decimal(38, 2)")
    return coalesce(
        fixed_point.cast("string"), col(name).cast("string"), lit(NULL_PLACEHOLDER)
    )


def render_documents(
    df: DataFrame, by: Sequence[str], layout: ReportLayout
) -> DataFrame:
    """Render one document per group: a heading, then a table of its rows in rank order.

    Each document is a single column value, so groups must be of bounded size (e.g. a watchlist).
    """
    document = concat(_render_header(layout), "html", lit(HTML_FOOTER))
    return _add_document_labels(
        _render_table_rows(df, by, layout).withColumn("html", document), by, layout
    )


def render_document_fragments(
    df: DataFrame, layout: ReportLayout, rows_per_fragment: int = ROWS_PER_FRAGMENT
) -> DataFrame:
    """Render one market-wide document per ``date``, as fragments that can be written in parallel.

    Concatenating ``html`` in ``fragment`` order gives the document: the header at 0, the batches
    of table rows, then the footer. The document does not depend on the fragment size. Rows are
    repartitioned before rendering, since ranking leaves a whole date in one partition. The input
    is read more than once, so materialize it if it is expensive to compute.
    """
    by = ["date", "fragment"]
    fragmented = df.withColumn("fragment", ceil(col(layout.rank) / rows_per_fragment))
    header_and_footer = array(
        struct(
            lit(0).cast("bigint").alias("fragment"),
            _render_header(layout).alias("html"),
        ),
        struct((col("last") + 1).alias("fragment"), lit(HTML_FOOTER).alias("html")),
    )
    last_fragments = fragmented.groupBy("date").agg(F.max("fragment").alias("last"))
    num_tasks = estimate_task_count(df.sparkSession, df.count() * HTML_ROW_WEIGHT)
    fragments = _render_table_rows(
        spread(fragmented, num_tasks, *by), by, layout
    ).unionByName(
        last_fragments.select("date", inline(header_and_footer)),
        allowMissingColumns=True,
    )
    return _add_document_labels(
        fragments.fillna({"row_count": 0, "tickers": ""}), by, layout
    )


def _render_header(layout: ReportLayout) -> Column:
    header = "".join(f"<th>{html.escape(title)}</th>" for title in layout.cells)
    return concat(
        lit('<!DOCTYPE html>\n<html><head><meta charset="utf-8"></head><body>\n<h2>'),
        escape_html(layout.heading),
        lit(f'</h2>\n<table border="1">\n<thead><tr>{header}</tr></thead>\n<tbody>\n'),
    )


def _render_table_rows(
    df: DataFrame, by: Sequence[str], layout: ReportLayout
) -> DataFrame:
    cells = [
        coalesce(escape_html(cell.cast("string")), lit(NULL_PLACEHOLDER))
        for cell in layout.cells.values()
    ]
    row_html = concat(
        lit("<tr><td>"), concat_ws("</td><td>", *cells), lit("</td></tr>\n")
    )
    return (
        df.select(
            *by, struct(layout.rank, "ticker", row_html.alias("line")).alias("line")
        )
        .groupBy(*by)
        .agg(sort_array(collect_list("line")).alias("lines"))
        .select(
            *by,
            size("lines").cast("bigint").alias("row_count"),
            array_join("lines.ticker", ",").alias("tickers"),
            array_join("lines.line", "").alias("html"),
        )
    )


def _add_document_labels(
    df: DataFrame, by: Sequence[str], layout: ReportLayout
) -> DataFrame:
    labels = layout.subject.alias("subject"), layout.heading.alias("heading")
    return df.select(*by, *labels, "row_count", "tickers", "html")
