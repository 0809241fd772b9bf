"""Parse real-world HTML into an element tree, inferring omitted end tags."""

from __future__ import annotations

import re
from html import unescape

# As in browsers, elements beyond this depth become siblings instead of nesting further.
MAX_DEPTH = 200


def tag_set(names: str) -> frozenset[str]:
    """Split whitespace-separated tag names into a set."""
    return frozenset(names.split())


# These element categories follow the HTML standard.
VOID_TAGS = tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
RAW_TEXT_TAGS = tag_set(
    "script style title textarea xmp iframe noembed noframes noscript"
)
HEADING_TAGS = tag_set("h1 h2 h3 h4 h5 h6")
LIST_TAGS = tag_set("ul ol menu dir")
CELL_TAGS = tag_set("td th")
ROW_GROUP_TAGS = tag_set("thead tbody tfoot")
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | tag_set("tr caption colgroup")
BLOCK_TAGS = HEADING_TAGS.union(
    LIST_TAGS,
    tag_set(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption"
    ),
    tag_set(
        "figure footer form header hgroup hr li main nav p pre search section summary table xmp"
    ),
)
FOREIGN_TAGS = tag_set("svg math")
SCOPE_TAGS = CELL_TAGS | tag_set("table caption template object")
TABLE_SCOPE_TAGS = tag_set("table template")

# Rules per start tag, each a pair of (tags it implicitly closes, scope boundaries that stop the search).
PARAGRAPH_END_RULE = (tag_set("p"), SCOPE_TAGS | tag_set("button"))
IMPLIED_END_RULES = {
    **dict.fromkeys(BLOCK_TAGS, [PARAGRAPH_END_RULE]),
    **dict.fromkeys(
        HEADING_TAGS, [PARAGRAPH_END_RULE, (HEADING_TAGS, SCOPE_TAGS | BLOCK_TAGS)]
    ),
    "li": [(tag_set("li"), SCOPE_TAGS | LIST_TAGS), PARAGRAPH_END_RULE],
    **dict.fromkeys(
        tag_set("dd dt"),
        [(tag_set("dd dt"), SCOPE_TAGS | tag_set("dl")), PARAGRAPH_END_RULE],
    ),
    "option": [(tag_set("option"), tag_set("select datalist"))],
    "a": [(tag_set("a"), SCOPE_TAGS | BLOCK_TAGS)],
    **dict.fromkeys(tag_set("rt rp"), [(tag_set("rt rp"), tag_set("ruby"))]),
}

MARKUP_PATTERN = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*) ((?: [^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | = )*) >?
          | !-- (?: -?> | .*? (?: --!?> | \Z ) )
          | [!?/] [^>]* >? )""",
    re.VERBOSE | re.DOTALL,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
SCREEN_MEDIA_PATTERN = re.compile(
    r"(?:^|,)\s*(?:only\s+)?(?:all|screen)\s*(?:,|$)", re.I
)
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.I) for tag in RAW_TEXT_TAGS
}


class Element:
    """An HTML element with a tag, attributes and children (elements or decoded text nodes)."""

    def __init__(self, tag: str, attributes: dict[str, str]):
        self.tag = tag
        self.attributes = attributes
        self.children: list[Element | str] = []


class TreeBuilder:
    """Parse a page into the ``root`` element and collect its ``style_sheets``.

    ``skeleton`` holds the ``body`` and ``html`` elements, which exist even if the source omits them.
    """

    def __init__(self, html: str):
        self.root = Element("body", {})
        self.skeleton = {"body": self.root, "html": Element("html", {})}
        self.style_sheets: list[str] = []
        self.open = [self.root]
        position = 0
        while match := MARKUP_PATTERN.search(html, position):
            self._text(html[position : match.start()])
            position = match.end()
            is_end_tag, name, attr_text = match.groups()
            if name is None or (tag := name.lower()) == "head":
                continue
            if element := self.skeleton.get(tag):
                element.attributes = _parse_attributes(attr_text) | element.attributes
            elif is_end_tag:
                self._end(tag)
            elif self._start(tag, attr_text) and tag in RAW_TEXT_TAGS:
                end_match = RAW_TEXT_END_PATTERNS[tag].search(html, position)
                self._raw_text(html[position : end_match.start()])
                position = end_match.end()
        self._text(html[position:])

    def _text(self, text: str) -> None:
        if text:
            self.open[-1].children.append(decode(text))

    def _raw_text(self, text: str) -> None:
        element = self.open.pop()
        element.children.append(decode(text) if element.tag == "textarea" else text)
        is_screen_media = SCREEN_MEDIA_PATTERN.search(
            element.attributes.get("media") or "all"
        )
        if (
            element.tag == "style"
            and is_screen_media
            and not self._find({"template"}, tag_set(""))
        ):
            self.style_sheets.append(text)

    def _start(self, tag: str, attr_text: str) -> bool:
        """Handle a start tag and return whether the new element remains open."""
        for tags_to_close, boundary_tags in IMPLIED_END_RULES.get(tag, ()):
            if depth := self._find(tags_to_close, boundary_tags):
                del self.open[depth:]
        if tag in TABLE_PART_TAGS:
            self._return_to_table(tag)
        del self.open[MAX_DEPTH:]
        element = Element(tag, _parse_attributes(attr_text) if attr_text else {})
        self.open[-1].children.append(element)
        self_closing = attr_text.endswith("/") and (
            tag in FOREIGN_TAGS or self._find(FOREIGN_TAGS, BLOCK_TAGS)
        )
        if tag in VOID_TAGS or self_closing:
            return False
        self.open.append(element)
        return True

    def _return_to_table(self, tag: str) -> None:
        """Close open elements up to this table part's parent, adding an implied ``tr`` if needed."""
        parent_tags = tag_set("table")
        if tag == "tr" or tag in CELL_TAGS:
            parent_tags |= ROW_GROUP_TAGS | tag_set("tr") - {tag}
        if depth := self._find(parent_tags, TABLE_SCOPE_TAGS):
            del self.open[depth + 1 :]
            if tag in CELL_TAGS and self.open[-1].tag != "tr":
                self._start("tr", "")

    def _end(self, tag: str) -> None:
        if tag == self.open[-1].tag:
            self.open.pop()
            return
        boundary_tags = (
            TABLE_SCOPE_TAGS
            if tag in TABLE_PART_TAGS or tag in TABLE_SCOPE_TAGS
            else SCOPE_TAGS
        )
        depth = self._find(
            HEADING_TAGS if tag in HEADING_TAGS else {tag}, boundary_tags
        )
        if not depth:
            if tag in ("p", "br"):
                self.open[-1].children.append(Element(tag, {}))
        elif tag in BLOCK_TAGS or tag in TABLE_PART_TAGS or tag in SCOPE_TAGS:
            del self.open[depth:]
        else:
            # A misnested inline end tag does not close the block elements inside it.
            self.open[depth:] = [
                element for element in self.open[depth:] if element.tag in BLOCK_TAGS
            ]

    def _find(
        self, target_tags: frozenset[str] | set[str], boundary_tags: frozenset[str]
    ) -> int:
        """Return the depth of the innermost matching open element in scope, or 0 if there is none."""
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.open[depth].tag
            if tag in target_tags:
                return depth
            if tag in boundary_tags:
                break
        return 0


def _parse_attributes(text: str) -> dict[str, str]:
    """Parse attributes into a dict, keeping the first value of any duplicate name."""
    return {
        name.lower(): a or b or c
        for name, a, b, c in reversed(ATTRIBUTE_PATTERN.findall(text))
    }


def decode(text: str) -> str:
    """Unescape HTML character references."""
    if "&" not in text:
        return text
    # Python rejects integer strings with thousands of digits, which are not valid code points anyway.
    return unescape(re.sub(r"&#\d{100,};?", "\N{REPLACEMENT CHARACTER}", text))
