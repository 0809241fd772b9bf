"""Parse quarterly forward P/E values from stored web pages."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    get,
    inline,
    isnull,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    struct,
    transform,
    when,
)

from fairband.functions.dates import month_end
from fairband.functions.numbers import parse_number
from fairband.functions.text import strip, extract_ticker_from_url
from fairband.operators.key_filter import KeyFilter
from fairband.operators.lookup import lookup_join
from fairband.runtime import materialize, ensure_min_parallelism
from fairband.sources.html_table import table_cells
from fairband.sources.watchlists import get_watched_tickers

# The ID that marks the site's quarterly table, and the title of its bot-protection page.
QUARTER_HEAD_ID = "historical-quarter"
BLOCKED_TITLE = "Attention Required!"

# The table's second row holds the month labels; its third holds a caption and then the values.
LABEL_ROW, VALUE_ROW = 1, 2

OK, NOT_WATCHED = "ok", "not_watched"

# Matches the rest of a tag, allowing ">" inside quoted attribute values.
TAG_REST_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+>?"""
TAG_NAME_END_PATTERN = r"(?=[\s/>])"
# Matches comments, scripts, styles and declarations, none of which contain elements.
IGNORED_MARKUP_PATTERN = "|".join(
    [
        r"<!--.*?(?:-->|\z)",
        rf"<script{TAG_NAME_END_PATTERN}{TAG_REST_PATTERN}.*?(?:</script{TAG_NAME_END_PATTERN}[^>]*+>?|\z)",
        rf"<style{TAG_NAME_END_PATTERN}{TAG_REST_PATTERN}.*?(?:</style{TAG_NAME_END_PATTERN}[^>]*+>?|\z)",
        r"<[!?][^>]*+>?",
    ]
)
# Consume whole tags before the title so that attribute text is never mistaken for markup.
BEFORE_TITLE_PATTERN = rf"(?:[^<]++|{IGNORED_MARKUP_PATTERN}|(?!<title{TAG_NAME_END_PATTERN})<(?:/?[a-z]{TAG_REST_PATTERN})?)*+"
TITLE_PATTERN = rf"(?is)\A{BEFORE_TITLE_PATTERN}<title{TAG_REST_PATTERN}(.*?)(?:</title{TAG_NAME_END_PATTERN}|\z)"

# "!" is the only character in BLOCKED_TITLE that has a named HTML entity.
NAMED_ENTITIES = {"!": "&excl;"}


def is_blocked(html: Column) -> Column:
    """Return true if the page title contains ``BLOCKED_TITLE``, ignoring matches elsewhere."""
    blocked_pattern = "".join(map(_char_or_entity_pattern, BLOCKED_TITLE))
    return html.isNotNull() & regexp_extract(html, TITLE_PATTERN, 1).rlike(
        blocked_pattern
    )


def _char_or_entity_pattern(character: str) -> str:
    """Build a regex that matches a character or any HTML entity that encodes it."""
    code_point = ord(character)
    escaped = re.escape(character)
    numeric_entity = (
        rf"&#(?:0*{code_point}(?![0-9])|(?i:x0*{code_point:x}(?![0-9a-f])));?"
    )
    return f"(?:{escaped}|{numeric_entity}|{NAMED_ENTITIES.get(character, escaped)})"


def _strip_non_table_markup(html: Column) -> Column:
    """Remove all markup except table tags to reduce the work done by the Python parser."""
    table_tag = rf"</?(?:table|thead|tr|td|th){TAG_NAME_END_PATTERN}{TAG_REST_PATTERN}"
    return regexp_replace(
        html,
        rf"(?is)({table_tag})|{IGNORED_MARKUP_PATTERN}|</?[a-z]{TAG_REST_PATTERN}",
        "$1",
    )


def _parse_quarter_values(cells: Column) -> Column:
    """Pair labels with values by position and keep the pairs with a numeric value.

    Blank labels are removed before pairing, while blank values keep their position.
    """
    labels = array_remove(transform(get(cells, LABEL_ROW), strip), "")
    pairs = transform(
        labels,
        lambda label, index: struct(
            (index + 1).alias("position"),
            label.alias("date_text"),
            month_end(label).alias("date"),
            parse_number(get(get(cells, VALUE_ROW), index + 1)).alias("forward_pe"),
        ),
    )
    return coalesce(F.filter(pairs, lambda pair: pair.forward_pe.isNotNull()), array())


def parse_pages(pages_df: DataFrame, only: KeyFilter | None = None) -> DataFrame:
    """Return one row per distinct page with its ``values``, dated value count and ``outcome``.

    The outcome is ``ok`` or the first failure: ``failed`` (no HTML), ``blocked``, ``no_table``,
    ``too_few_rows`` or ``no_values``. Pages are deduplicated after parsing to avoid shuffling
    their HTML. If ``only`` is given, pages that do not match it are filtered out before parsing.
    """
    html = col("html")
    fetch_error = when(html.isNull(), "failed").when(is_blocked(html), "blocked")
    should_parse = col("refusal").isNull() & html.contains(QUARTER_HEAD_ID)
    dated_values = F.filter("values", lambda value: value.date.isNotNull())
    outcome = (
        when(col("refusal").isNotNull(), col("refusal"))
        .when(col("cells").isNull(), "no_table")
        .when(size("cells") <= VALUE_ROW, "too_few_rows")
        .when(col("value_count") == 0, "no_values")
        .otherwise(OK)
    )
    markup = when(should_parse, _strip_non_table_markup(html))
    selected_df = (
        only.exactly(ensure_min_parallelism(pages_df))
        if only
        else ensure_min_parallelism(pages_df)
    )
    return (
        selected_df.withColumns(
            {"ticker": extract_ticker_from_url(col("url")), "refusal": fetch_error}
        )
        .select("ingest_seq", "ticker", "refusal", markup.alias("markup"))
        .withColumn("cells", table_cells(col("markup"), QUARTER_HEAD_ID))
        .withColumn("values", _parse_quarter_values(col("cells")))
        .withColumn("value_count", size(dated_values).cast("bigint"))
        .select(
            "ingest_seq", "ticker", outcome.alias("outcome"), "value_count", "values"
        )
        .distinct()
    )


def get_page_arrivals(pages_df: DataFrame) -> DataFrame:
    """Return the ``ingest_seq`` and ``ticker`` of each distinct page without reading its HTML."""
    return pages_df.select(
        "ingest_seq", extract_ticker_from_url(col("url")).alias("ticker")
    ).distinct()


def parse_watched_pages(
    pages_df: DataFrame, arrivals_df: DataFrame, watchlists: DataFrame
) -> DataFrame:
    """Apply :func:`parse_pages` to the pages listed in ``arrivals_df``.

    Pages whose ticker is not on any watchlist are not parsed and get the outcome ``not_watched``.
    """
    watched_df = get_watched_tickers(watchlists).withColumn("is_watched", lit(True))
    flagged_df = materialize(lookup_join(arrivals_df, watched_df, ["ticker"], "left"))
    parsed_df = parse_pages(
        pages_df, KeyFilter(flagged_df.filter("is_watched").select("ingest_seq"))
    )
    unwatched_df = flagged_df.filter(isnull("is_watched")).withColumn(
        "outcome", lit(NOT_WATCHED)
    )
    return parsed_df.unionByName(
        unwatched_df.drop("is_watched"), allowMissingColumns=True
    )


def explode_page_values(parsed_df: DataFrame) -> DataFrame:
    """Explode parsed pages to one row per value; ``date`` is null if the label is not a month."""
    values_df = parsed_df.select("ingest_seq", "ticker", inline("values"))
    return values_df.select(
        "ingest_seq", "position", "ticker", "date_text", "date", "forward_pe"
    )


def get_skip_reasons(parsed_df: DataFrame) -> DataFrame:
    """Return the ``reason`` each parsed page is skipped, or null if the page is loaded."""
    return parsed_df.select(
        "ingest_seq", "ticker", nullif("outcome", lit(OK)).alias("reason")
    )


def get_fetch_outcomes(pages_df: DataFrame) -> DataFrame:
    """Return each page's outcome; ``refetch`` flags a ticker's latest page if it is not ``ok``."""
    latest_pages_df = (
        pages_df.groupBy(extract_ticker_from_url(col("url")))
        .agg(F.max("ingest_seq").alias("ingest_seq"))
        .select("ingest_seq", lit(True).alias("is_newest"))
    )
    needs_refetch = col("is_newest").isNotNull() & (col("outcome") != OK)
    return (
        parse_pages(pages_df)
        .join(latest_pages_df, "ingest_seq", "left")
        .select(
            "ingest_seq",
            "ticker",
            "outcome",
            "value_count",
            needs_refetch.alias("refetch"),
        )
    )
