"""Extract the visible text of web pages, formatted as a text browser would render it."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fairband.llm import html_tree
from fairband.llm.html_lists import format_list_marker
from fairband.llm.html_style import Cascade, ComputedStyle
from fairband.llm.html_tree import Element, TreeBuilder, tag_set
from fairband.llm.words import map_texts

# Number of line breaks around an element: 1 starts a new line, 2 leaves a blank line.
MARGINS = {
    **dict.fromkeys(
        html_tree.BLOCK_TAGS
        | html_tree.TABLE_PART_TAGS
        | tag_set("legend option textarea"),
        1,
    ),
    **dict.fromkeys(html_tree.HEADING_TAGS | html_tree.LIST_TAGS, 2),
    **dict.fromkeys(tag_set("p blockquote dl figure hr pre table"), 2),
}

# Input types whose value is not rendered as text.
NON_TEXT_INPUT_TYPES = tag_set("hidden password checkbox radio file image range color")

# Render thead first and tfoot last, regardless of source order.
ROW_GROUP_ORDER = {"thead": -1, "tfoot": 1}
COLUMN_GAP = 2
# Wider tables are treated as layout tables rather than data, and their cells are stacked vertically.
MAX_TABLE_WIDTH = 240

WHITESPACE_PATTERN = re.compile(r"[\t\n\f\r ]+")


def extract_text(pages: DataFrame) -> DataFrame:
    """Extract the visible text of ``html`` into a ``text`` column, replacing any existing one.

    Block elements start new lines, paragraphs are separated by blank lines, list items get markers
    and hanging indents, and table cells are aligned in columns. Button and text field values are
    included, but passwords never are. Scripts, styles, comments and content hidden by attributes,
    inline styles or the page's style sheets are omitted.

    Null or empty HTML yields an empty string. Malformed markup is repaired and never raises. Pages
    are never truncated, and all rows and other columns are preserved. Does not trigger a shuffle.
    """

    def render_batch(pages: pa.Array) -> pa.Array:
        raw = pages.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [render_text(page.decode("utf-8-sig", "replace")) for page in raw],
            pa.string(),
        )

    return pages.withColumn("text", map_texts(render_batch, "string", col("html")))


def render_text(html: str) -> str:
    """Return the visible text of a single page."""
    tree = TreeBuilder(html.replace("\0", "").replace("\r\n", "\n"))
    flow = TextFlow(Cascade(tree.style_sheets))
    # Use <html> and <body> only for selector matching: a fully hidden page is hidden only until a
    # script runs.
    flow.add_children(tree.root, flow.cascade.context_of(tree.skeleton.values()))
    return flow.text()


@dataclass(frozen=True)
class Cell:
    """A rendered table cell spanning columns ``first`` (inclusive) to ``stop`` (exclusive)."""

    lines: list[str]
    first: int
    stop: int
    align: str


class TextFlow:
    """Text buffer for one layout box. Margins and spaces collapse and are deferred until text follows."""

    def __init__(self, cascade: Cascade, is_list_item: bool = False):
        self.cascade = cascade
        self.is_list_item = is_list_item
        self.parts: list[str] = []
        self.owed_breaks = 0
        self.owes_space = False
        self.next_number, self.step = 1, 1

    def text(self) -> str:
        """Return the text rendered so far."""
        return "".join(self.parts)

    def add_children(self, element: Element, style: ComputedStyle) -> None:
        """Render an element's children into the buffer."""
        for child in element.children:
            if not isinstance(child, str):
                self._add(child, style)
            elif style.visible:
                self._add_text(child, style.spacing)

    def _add(self, element: Element, parent_style: ComputedStyle) -> None:
        tag = element.tag
        style = self.cascade.style_of(element, parent_style)
        if style.display == "none":
            return
        margin = self._margin(tag, style.display)
        self._owe(margin)
        if tag == "br":
            self.owed_breaks += 1
        elif tag == "li":
            self._add_indented(element, style, self._marker(element, style))
        elif tag in ("blockquote", "dd"):
            self._add_indented(element, style, "  ")
        elif tag in html_tree.LIST_TAGS:
            self._add_list(element, style)
        elif tag == "input":
            self._add_input(element, style)
        elif tag == "table":
            self._add_table(element, style)
        elif tag == "details" and "open" not in element.attributes:
            summaries = [
                child for child in element.children if _get_tag(child) == "summary"
            ]
            for summary in summaries[:1]:
                self._add(summary, style)
        else:
            self.add_children(element, style)
        self._owe(margin)

    def _add_list(self, element: Element, style: ComputedStyle) -> None:
        saved_numbering = self.next_number, self.step
        default_start, self.step = 1, 1
        if "reversed" in element.attributes:
            items = (child for child in element.children if _get_tag(child) == "li")
            default_start = sum(
                self.cascade.style_of(item, style).display != "none" for item in items
            )
            self.step = -1
        self.next_number = _get_int_attribute(element, "start", default_start)
        self.add_children(element, style)
        self.next_number, self.step = saved_numbering

    def _add_input(self, element: Element, style: ComputedStyle) -> None:
        if (
            style.visible
            and element.attributes.get("type", "").lower() not in NON_TEXT_INPUT_TYPES
        ):
            label = element.attributes.get("value") or element.attributes.get(
                "placeholder", ""
            )
            self._add_text(f" {html_tree.decode(label)} ")

    def _add_text(self, text: str, spacing: str = "none") -> None:
        if spacing == "lines":
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._add_text(line)
                self.owed_breaks += 1
        elif spacing == "all":
            stripped = text.strip("\n")
            self._owe(len(text) - len(text.lstrip("\n")))
            self._write(stripped)
            self._owe(len(text) - len(text.rstrip("\n")))
            return
        if "  " in text or not text.isprintable():
            text = WHITESPACE_PATTERN.sub(" ", text)
        self.owes_space |= text.startswith(" ")
        self._write(text.strip(" "))
        self.owes_space |= text.endswith(" ")

    def _owe(self, num_breaks: int) -> None:
        self.owed_breaks = max(self.owed_breaks, num_breaks)

    def _write(self, text: str) -> None:
        if text:
            if self.parts:
                self.parts.append("\n" * self.owed_breaks or " " * self.owes_space)
            self.parts.append(text)
            self.owed_breaks, self.owes_space = 0, False

    def _margin(self, tag: str, display: str | None) -> int:
        if display is not None:
            return (
                0 if display.startswith(("inline", "contents")) else MARGINS.get(tag, 1)
            )
        return (
            1
            if self.is_list_item and tag in html_tree.LIST_TAGS
            else MARGINS.get(tag, 0)
        )

    def _marker(self, item: Element, style: ComputedStyle) -> str:
        number = _get_int_attribute(item, "value", self.next_number)
        self.next_number = number + self.step
        return format_list_marker(style.marker, number)

    def _boxed(self, element: Element, style: ComputedStyle) -> str:
        nested_flow = TextFlow(self.cascade, element.tag == "li")
        nested_flow.add_children(element, style)
        return nested_flow.text()

    def _add_indented(
        self, element: Element, style: ComputedStyle, marker: str
    ) -> None:
        if text := self._boxed(element, style):
            first, *rest = text.split("\n")
            indented = (line and " " * len(marker) + line for line in rest)
            self._write("\n".join([marker + first, *indented]))

    def _add_table(self, table: Element, style: ComputedStyle) -> None:
        rows, rowspan_ends = [], {}
        for row_index, (row, row_style) in enumerate(
            self._parts(table, style, tag_set("tr"))
        ):
            cells, column = [], 0
            for cell, cell_style in self._parts(row, row_style, html_tree.CELL_TAGS):
                while rowspan_ends.get(column, 0) > row_index:
                    column += 1
                stop = column + min(
                    max(_get_int_attribute(cell, "colspan", 1), 1), MAX_TABLE_WIDTH
                )
                end_row = row_index + _get_int_attribute(cell, "rowspan", 1)
                rowspan_ends.update(
                    dict.fromkeys(range(column, min(stop, MAX_TABLE_WIDTH)), end_row)
                )
                align = cell_style.align or cell.attributes.get("align", "").lower()
                cells.append(
                    Cell(self._boxed(cell, cell_style).split("\n"), column, stop, align)
                )
                column = stop
            rows.append(cells)
        self._owe(1)
        self._write("\n".join(_render_table_lines(rows)))

    def _parts(
        self, parent: Element, style: ComputedStyle, target_tags: frozenset[str]
    ) -> Iterator[tuple[Element, ComputedStyle]]:
        """Yield displayed rows or cells, rendering captions and misplaced content above the table."""
        for child in sorted(
            parent.children, key=lambda node: ROW_GROUP_ORDER.get(_get_tag(node), 0)
        ):
            if isinstance(child, str):
                self._add_text(child if style.visible else "")
            elif (
                child.tag not in target_tags
                and child.tag not in html_tree.ROW_GROUP_TAGS
            ):
                self._add(child, style)
            elif (child_style := self.cascade.style_of(child, style)).display != "none":
                if child.tag in target_tags:
                    yield child, child_style
                else:
                    yield from self._parts(child, child_style, target_tags)


def _render_table_lines(rows: list[list[Cell]]) -> Iterator[str]:
    cells = [cell for row in rows for cell in row if cell.lines != [""]]
    cells_by_stop: dict[int, list[Cell]] = {cell.first: [] for cell in cells}
    for cell in cells:
        cells_by_stop.setdefault(cell.stop, []).append(cell)
    offsets, width = {}, 0
    for column, group in sorted(cells_by_stop.items()):
        ends = (
            offsets[cell.first] + max(map(_display_width, cell.lines)) + COLUMN_GAP
            for cell in group
        )
        offsets[column] = width = max([width, *ends])
    if width > MAX_TABLE_WIDTH:
        yield from (line for cell in cells for line in cell.lines)
        return
    for row in rows:
        non_empty_cells = [cell for cell in row if cell.lines != [""]]
        lines = [""] * max((len(cell.lines) for cell in non_empty_cells), default=0)
        for cell in non_empty_cells:
            for i, cell_line in enumerate(cell.lines):
                padding = (
                    offsets[cell.stop]
                    - offsets[cell.first]
                    - COLUMN_GAP
                    - _display_width(cell_line)
                )
                indent = {"right": padding, "center": padding // 2}.get(cell.align, 0)
                lines[i] += (
                    " " * (offsets[cell.first] + indent - _display_width(lines[i]))
                    + cell_line
                )
        yield from (line.rstrip(" ") for line in lines)


def _display_width(text: str) -> int:
    """Return the monospace width, counting wide East Asian characters as 2 and combining marks as 0."""
    if text.isascii():
        return len(text)
    base_chars = (char for char in text if not unicodedata.combining(char))
    return sum(1 + (unicodedata.east_asian_width(char) in "WF") for char in base_chars)


def _get_tag(child: Element | str) -> str | None:
    return None if isinstance(child, str) else child.tag


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
