"""Tests for HTML-to-text extraction on synthetic pages."""

import html

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fairband.llm import queries
from fairband.llm.html_text import extract_text, render_text
from tests.llm.support import get_physical_plan, with_conflicting_columns
from tests.support.landing import collect_sorted_rows

CASES = {
    "spaces collapse": ("  a \n\t b<b>c</b> <i> d</i>&nbsp;e ", "a bc d\xa0e"),
    "blocks and paragraphs": (
        "a<div>b</div><div><p>c</p></div><h2>d</h2>e",
        "a\nb\n\nc\n\nd\n\ne",
    ),
    "line breaks": ("<br>a<br> b<br/><br>c<br>", "a\nb\n\nc"),
    "implied paragraph ends": ("<p hidden>a<p>b<div>c</div>d</p>e", "b\n\nc\nd\n\ne"),
    "entities": (
        "&lt;b&gt; &amp;amp; &#x41;&#66 &copy; &bogus;",
        "<b> &amp; AB © &bogus;",
    ),
    "stray brackets": ("1 < 2 <3 > 0", "1 < 2 <3 > 0"),
    "head": ("<!DOCTYPE html><head><title>t<p>t</title><meta x=y></head>a", "a"),
    "scripts": (
        "a<script>'</p><!--'</script >b<style>p{}</style><noscript>n</noscript>",
        "ab",
    ),
    "custom element": ("<script-loader>a</script-loader>b", "ab"),
    "comments": ("a<!-- <p>x --><!-->b<?php c ?><!-- never closed <p>d", "ab"),
    "bracket in attribute": ("<a title=\"x > y\" data-z='<p>'>a</a>", "a"),
    "hidden": (
        '<div hidden><p>x</div><p style="color:red; DISPLAY : none">y</p>z',
        "z",
    ),
    "word hidden in a value": ('<p class="hidden" title="display:none">a', "a"),
    "visibility": (
        '<p style="visibility:hidden">x<b style="visibility:visible">a</b>y',
        "a",
    ),
    "style rules": (
        "<style>.ad, #top {display: none} @media print {p {display: none}} .on {display: block}"
        '</style><p class="x ad">1<p id=top>2<p>3<span class=on>4</span>'
        '<p class=ad style="display:block">5',
        "3\n4\n\n5",
    ),
    "the open tab shows": (
        "<style>.tab.open {display: block} .tab {display: none}</style>"
        '<div class=tab>x</div><div class="open tab">a</div>',
        "a",
    ),
    "the later rule wins": (
        "<style>.off {display: none} .on {display: inline}</style>"
        '<b class="on off">a</b><b class="off on">b</b>',
        "ab",
    ),
    "ids beat classes, importance beats all": (
        "<style>#a {display: block} P.x.y {display: none} .z {display: none !important}</style>"
        '<p id=a class="x y">a<p class="x y">x<p class=z style="display: block">y',
        "a",
    ),
    "descendants and children": (
        "<style>nav i, .menu > div b {display: none}</style><nav><p><i>x</i>a</nav><i>b</i>"
        "<main class=menu><div><div><b>y</b></div></div><p><b>c</b></main>",
        "a\n\nb\n\nc",
    ),
    "classes of the body": (
        "<html class=dark><style>body, .dark > .home i {display: none}</style>"
        "<body class=home>a<i>x</i></body>",
        "a",
    ),
    "conditional rules": (
        "<style>b:hover, i + b, b[x], . {display: none}</style>"
        "<template><style>b {display: none}</style></template>"
        '<style media="screen and (max-width: 9px)">b {display: none}</style>'
        '<style media="print, screen">u {display: none}</style><b>a</b><u>x</u>',
        "a",
    ),
    "details": (
        "<details><summary>a</summary>x</details><details open>b</details>",
        "a\nb",
    ),
    "dialog and template": (
        "<dialog>x</dialog><template><p>y</template><dialog open>a",
        "a",
    ),
    "self-closing drawing": ("<svg><title/><defs/><text>a</text></svg>b", "ab"),
    "preformatted": ("a<pre>\n x  y\n\n  <b>z</b>\n</pre>b", "a\n\n x  y\n\n  z\n\nb"),
    "misnested": ("<b>a<p>b</b>c</p>d", "a\n\nbc\n\nd"),
    "nested lists": (
        "a<ol start=9><li>b<ul><li>c<br>d<li>e</ul><li hidden>x<li>f<li value=20>g</ol>h",
        "a\n\n9. b\n   * c\n     d\n   * e\n10. f\n20. g\n\nh",
    ),
    "letters": (
        "<ol type=a start=26><li>x<li>y<li type=A>z</ol>",
        "z. x\naa. y\nAB. z",
    ),
    "numerals": ("<ol type=I start=1994><li>x<li value=0>y</ol>", "MCMXCIV. x\n0. y"),
    "countdown": (
        "<ol reversed><li>a<ol><li>b</ol><li hidden>x<li>c</ol>",
        "2. a\n   1. b\n1. c",
    ),
    "styled markers": (
        "<style>.menu {list-style: none} .law {list-style: inside lower-roman}</style>"
        "<ul class=menu><li>a<ul><li>b</ul></ul><ul class=law><li>c<li>d</ul>",
        "a\n* b\n\ni. c\nii. d",
    ),
    "kept line breaks": (
        '<p style="white-space: pre-line">a  b \n c\n\n<b>d</b>',
        "a b\nc\n\nd",
    ),
    "form fields": (
        'Name<input placeholder=Who><input type=submit value="Q &amp; A">'
        "<input type=hidden value=x><input type=PASSWORD value=y><input type=radio value=z>",
        "Name Who Q & A",
    ),
    "head and foot": ("<table><tfoot><td>c<tbody><td>b<thead><th>a</table>", "a\nb\nc"),
    "definitions and quotes": (
        "<dl><dt>a<dd>b<dt>c</dl><blockquote>d",
        "a\n  b\nc\n\n  d",
    ),
    "table": (
        "<table><caption>T<tr><th>name<th>n<tr><td>x<td align=right>1<tr><td>longer<td>100",
        "T\nname    n\nx         1\nlonger  100",
    ),
    "spans": (
        "<table><tr><td colspan=2>wide cell<td>z<tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e",
        "wide cell  z\na  b       c\n   d       e",
    ),
    "implied row, stray text": (
        "<table>s<td>a<br>b<td>c<tr hidden><td>x</table>",
        "s\na  c\nb",
    ),
    "empty and wide cells": (
        "<table><tr><td>漢字<td>a<tr><td><td>b</table>",
        "漢字  a\n      b",
    ),
    "nested table": (
        "<table><td>a<td><table><tr><td>b<td>c<tr><td>d</table><td>e",
        "a  b  c  e\n   d",
    ),
    "layout table": (f"<table><td>menu<td>{'w' * 300}</table>", f"menu\n{'w' * 300}"),
}

# Each input would cause a stack overflow, out-of-memory error or timeout in a naive renderer.
PATHOLOGICAL_HTML = [
    "<div>" * 20_000,
    f"<style>p {'div > div ' * 20} {{display: none}}</style>" + "<div>" * 300,
    "<ul><li>" * 5000,
    "<table><tr><td>" * 5000,
    "<table><tr>" + "<td colspan=999999999 rowspan=999999999>" * 5000,
    "<a b='c' " * 20_000 + ">",
    "</x>" * 20_000 + "&#" + "9" * 9000 + ";",
]


@pytest.mark.parametrize("name", CASES)
def test_renders_expected_layout(name):
    page, expected = CASES[name]
    assert render_text(page) == expected


@pytest.mark.parametrize("markup", PATHOLOGICAL_HTML, ids=lambda markup: markup[:12])
def test_preserves_text_after_pathological_markup(markup):
    assert render_text(markup + "end").endswith("end")


TAGS = "p div b a ul ol li table tbody tr td caption h1 pre br dl dd blockquote option".split()


@given(st.lists(st.sampled_from([*TAGS, *(f"/{tag}" for tag in TAGS)]), max_size=40))
def test_arbitrary_visible_tags_render_each_word_exactly_once(tags):
    text = render_text("".join(f"<{tag}> w{index} " for index, tag in enumerate(tags)))
    words = [word for word in text.split() if word.startswith("w")]
    assert sorted(words) == sorted(f"w{index}" for index in range(len(tags)))


@given(st.text(st.characters(exclude_categories=["Cc", "Cs", "Cn", "Zs"])))
def test_escaped_text_round_trips(text):
    assert render_text(f"<p>{html.escape(text)}</p>") == text


def test_handles_edge_case_rows_and_conflicting_columns_without_shuffle(spark, capsys):
    long_page = "<p>word" * 100_000
    rows = [
        (None, "<p>a"),
        (1, None),
        (2, ""),
        (3, "<p>b"),
        (3, "<p>b"),
        (4, long_page),
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, html string"), "text"
    )
    expected = ["a", "", "", "b", "b", "\n\n".join(["word"] * 100_000)]
    result_df = extract_text(pages)
    assert collect_sorted_rows(result_df, "page_id", "text") == [
        (row[0], text) for row, text in zip(rows, expected)
    ]
    assert result_df.columns == pages.columns
    assert "Exchange" not in get_physical_plan(result_df, capsys)
    assert extract_text(pages.limit(0)).isEmpty()


def test_extracts_text_from_sample_crawl(spark, sample_dir):
    texts = [row.text for row in queries.page_texts(spark, sample_dir).collect()]
    assert len(texts) == 250
    assert all(
        text.startswith("* ") and "©" in text and "track(" not in text for text in texts
    )
