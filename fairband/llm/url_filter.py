"""Allowing and blocking pages by their URL, with built-in functions only.

A few rules on hosts and paths decide first. All other URLs are held against a blocklist of any
size. A blocked Bloom filter of the list (Putze et al., "Cache-, Hash- and Space-Efficient Bloom
Filters", 2007) clears most pages where they are read. Only its possible hits are shuffled to the
list, where a hash join on the URL itself removes the false ones.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bit_or,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    isnotnull,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    trim,
    unhex,
    upper,
    when,
    xxhash64,
)

from fairband.llm.frames import ascii_lower, broadcast_if_small, unpack_row, pack_row
from fairband.runtime import get_broadcast_row_limit, materialize

ALLOW, BLOCK = "allow", "block"

URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"

# Query parameters that only say where a visitor came from.
TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid|mc_cid|mc_eid)(=|$)"

# The escapes of letters, digits and "-._~", which RFC 3986 allows everywhere as they are.
UNRESERVED_ESCAPE_PATTERN = r"(?i)%(2[de]|3[0-9]|[46][1-9a-f]|[57][0-9a]|5f|7e)"
PERCENT_ESCAPE_PATTERN = r"(?i)%[0-9a-f]{2}"

# A block is one cache line of eight 64-bit words, and a URL sets one bit in each of them.
BLOOM_BLOCK_WORDS = 8
BLOOM_BLOCK_BITS = 64 * BLOOM_BLOCK_WORDS


class Rule(NamedTuple):
    """A verdict on a host and all its subdomains, for the paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def canonicalize_url(url: Column) -> Column:
    """One spelling for the URLs of the same page, or null if there is no host.

    The scheme, user, ``www.``, default port, fragment, tracking parameters and trailing slashes
    are dropped. The host is put in lower case and the other parameters are sorted. Escapes get one
    spelling and the path's ``.`` and ``..`` are resolved, so that neither can hide a listed page.
    """
    host, path, query = (
        regexp_extract(trim(url), URL_PARTS_PATTERN, part) for part in (1, 2, 3)
    )
    host = regexp_replace(ascii_lower(host), r"^(.*@)?(www\.)?|\.?(:80|:443)?$", "")
    path = _remove_dot_segments(_normalize_percent_encoding(path))
    query = _normalize_percent_encoding(query)
    parameters = F.filter(
        split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING_PARAM_PATTERN)
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return concat(nullif(host, lit("")), concat_ws("?", rtrim(path, lit("/")), query))


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[Rule] = (),
    bits_per_url: float = 16,
) -> DataFrame:
    """Add to each page's ``url`` its ``host``, ``path``, ``rule``, ``listed`` and ``verdict``.

    The longest rule that fits gives the verdict, and of equally long ones the first. Without a
    rule, a page is blocked if its canonical URL is that of a ``url`` in the blocklist.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Such entries of
    the list, and repeated ones, have no effect, and an empty list blocks nothing. Every input row
    gives one row, with all its columns but those that the five above replace.
    """
    url = coalesce(col("url").cast("string"), lit(""))
    located = pages.select(
        pack_row(),
        ascii_lower(regexp_extract(url, URL_PARTS_PATTERN, 1)).alias("host"),
        regexp_extract(url, URL_PARTS_PATTERN, 2).alias("path"),
        canonicalize_url(url).alias("canonical"),
    )
    entries = (
        blocklist.select(canonicalize_url(url).alias("canonical")).dropna().distinct()
    )
    rule = _match_longest_rule(rules)
    results = {
        "host": col("host"),
        "path": col("path"),
        "rule": rule["name"],
        "verdict": coalesce(
            rule["verdict"], when(col("listed"), BLOCK).otherwise(ALLOW)
        ),
        "listed": col("listed"),
    }
    return unpack_row(
        _flag_blocklisted(located, materialize(entries), bits_per_url), results
    )


def build_bloom_filter(entries: DataFrame, blocks: int) -> DataFrame:
    """The filter of a table of ``canonical`` URLs: one row for each block that has a bit set."""
    words = [bit_or(bit).alias(f"word_{i}") for i, bit in enumerate(_bloom_bit_masks())]
    return entries.groupBy(_bloom_block_index(blocks).alias("block")).agg(*words)


def probe_bloom_filter(rows: DataFrame, bloom: DataFrame, blocks: int) -> DataFrame:
    """Add ``possible``, which is false only for ``canonical`` URLs that are not in the filter."""
    are_set = [
        col(f"word_{i}").bitwiseAND(bit) != 0
        for i, bit in enumerate(_bloom_bit_masks())
    ]
    possible = coalesce(
        reduce(operator.and_, are_set, isnotnull("canonical")), lit(False)
    )
    probed = rows.join(
        broadcast(bloom), _bloom_block_index(blocks) == col("block"), "left"
    )
    return probed.select(*rows.columns, possible.alias("possible"))


def _normalize_percent_encoding(text: Column) -> Column:
    def respelt(part: Column) -> Column:
        opening = substring(part, 1, 3)
        letter = unhex(substring(part, 2, 2)).cast("string")
        plain = (
            when(opening.rlike(UNRESERVED_ESCAPE_PATTERN), letter)
            .when(opening.rlike(PERCENT_ESCAPE_PATTERN), upper(opening))
            .otherwise(opening)
        )
        return concat(plain, substr(part, lit(4)))

    rewritten = array_join(transform(split(text, "(?=%)"), respelt), "")
    return when(text.contains("%"), rewritten).otherwise(text)


def _remove_dot_segments(path: Column) -> Column:
    def follow(reached: Column, segment: Column) -> Column:
        return (
            when(segment == "..", regexp_replace(reached, "/[^/]*$", ""))
            .when(segment == ".", reached)
            .otherwise(concat(reached, lit("/"), segment))
        )

    resolved = aggregate(split(substr(path, lit(2)), "/"), lit(""), follow)
    return when(path.contains("/."), resolved).otherwise(path)


def _bloom_block_index(blocks: int) -> Column:
    return pmod(xxhash64("canonical"), lit(blocks))


def _bloom_bit_masks() -> list[Column]:
    """One bit for each word of a block, chosen by six bits of a second hash."""
    return [
        expr(f"shiftleft(1L, int(shiftright(xxhash64(1, canonical), {6 * word}) & 63))")
        for word in range(BLOOM_BLOCK_WORDS)
    ]


def _flag_blocklisted(
    located: DataFrame, entries: DataFrame, bits_per_url: float
) -> DataFrame:
    # The filter never outgrows the broadcast limit. A longer list only sends more to the join.
    wanted = math.ceil(entries.count() * bits_per_url / BLOOM_BLOCK_BITS)
    blocks = max(1, min(wanted, get_broadcast_row_limit(located.sparkSession)))
    probed = probe_bloom_filter(
        located, materialize(build_bloom_filter(entries, blocks)), blocks
    )
    suspects = probed.filter("possible")
    cleared = probed.filter("NOT possible")
    # A much-repeated URL is reduced to one row before it is shuffled.
    asked = suspects.select("canonical").distinct()
    confirmed = asked.join(entries.hint("shuffle_hash"), "canonical", "semi")
    answers = broadcast_if_small(confirmed.withColumn("listed", lit(True)))
    return (
        suspects.join(answers, "canonical", "left")
        .unionByName(cleared, allowMissingColumns=True)
        .fillna({"listed": False})
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    dotted_host = concat(lit("."), "host")
    choices = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(*choices, lit(None).cast("struct<name: string, verdict: string>"))
