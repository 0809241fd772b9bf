"""A minimal CSS cascade for the properties that control text visibility and layout."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

from fairband.llm.html_tree import LIST_TAGS, RAW_TEXT_TAGS, Element, tag_set

HIDDEN_TAGS = RAW_TEXT_TAGS - tag_set("textarea xmp") | tag_set(
    "template datalist rp audio video canvas desc defs metadata annotation"
)
PREFORMATTED_TAGS = tag_set("pre textarea xmp")

SUPPORTED_PROPERTIES = (
    "display",
    "visibility",
    "white-space",
    "text-align",
    "list-style-type",
)
IS_VISIBLE = {"visible": True, "hidden": False, "collapse": False}
# Maps each white-space value to the source whitespace it preserves.
WHITESPACE_MODES = {
    **dict.fromkeys(("pre", "pre-wrap", "break-spaces"), "all"),
    **dict.fromkeys(("normal", "nowrap"), "none"),
    "pre-line": "lines",
}
# Maps the type attribute of a list or list item to its list-style-type.
LIST_TYPES = {
    "1": "decimal",
    "a": "lower-alpha",
    "A": "upper-alpha",
    "i": "lower-roman",
    "I": "upper-roman",
}

COMMENT_PATTERN = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
DECLARATION_PATTERN = re.compile(r"(?:^|;)\s*([a-z-]+)\s*:\s*([^\s;!]+)([^;]*)")
MARKER_TYPE_PATTERN = re.compile(r"disc|circle|square|decimal|(?:lower|upper)-[a-z]+")
# Type, class and ID selectors, joined by descendant or child combinators.
SUPPORTED_SELECTOR_PATTERN = re.compile(r"[\w\s.#>-]+")
SELECTOR_STEP_PATTERN = re.compile(r"([^\s>]+)\s*(>?)")
SIMPLE_SELECTOR_PATTERN = re.compile(r"[.#]?[\w-]+|[.#]")

# The simple selectors that match an element: its tag, ``.class`` and ``#id``.
SelectorSet = frozenset[str]


class ComputedStyle(NamedTuple):
    """An element's computed style. ``lineage`` holds its selector set, then its ancestors'."""

    display: str | None = None
    align: str | None = None
    visible: bool = True
    spacing: str = "none"
    marker: str = "disc"
    lineage: tuple[SelectorSet, ...] = ()


class Declaration(NamedTuple):
    """A CSS property declaration."""

    is_important: bool
    name: str
    value: str


class Rule(NamedTuple):
    """A CSS rule for elements matching ``subject``. Rules that sort later take precedence.

    ``context`` lists ancestor selectors, innermost first, each with a flag for a child combinator.
    """

    specificity: tuple[int, int, int]
    place: int
    subject: SelectorSet
    context: list[tuple[SelectorSet, bool]]
    declarations: list[Declaration]

    def fits(self, lineage: Sequence[SelectorSet]) -> bool:
        """Return whether the rule matches the first element of ``lineage``."""
        matched_indices = [0] if self.subject <= lineage[0] else []
        for selectors, is_parent in self.context:
            if not matched_indices:
                break
            candidate_indices = (
                [i + 1 for i in matched_indices]
                if is_parent
                else range(matched_indices[0] + 1, len(lineage))
            )
            matched_indices = [
                i
                for i in candidate_indices
                if i < len(lineage) and selectors <= lineage[i]
            ]
        return bool(matched_indices)


class Cascade:
    """A page's unconditional rules. Those under ``@media`` or for states such as hover are not."""

    def __init__(self, stylesheets: Iterable[str]):
        self.rules: dict[str, list[Rule]] = {}
        parsed_rules = (
            entry
            for stylesheet in stylesheets
            for entry in _parse_stylesheet(stylesheet)
        )
        for source_order, (selector, declarations) in enumerate(parsed_rules):
            steps = [
                (_parse_compound_selector(step), bool(combinator))
                for step, combinator in SELECTOR_STEP_PATTERN.findall(selector)
            ]
            prefixes = [name[0] for names, _ in steps for name in names]
            specificity = prefixes.count("#"), prefixes.count("."), len(prefixes)
            (subject, _), *context = reversed(steps)
            # IDs sort before classes and classes before tags, so min() is the most selective key.
            rule = Rule(specificity, source_order, subject, context, declarations)
            self.rules.setdefault(min(subject), []).append(rule)

    def context_of(self, ancestors: Iterable[Element]) -> ComputedStyle:
        """Return the default style inside ``ancestors``, which are ordered innermost first."""
        return ComputedStyle(
            lineage=tuple(map(_get_element_selectors, ancestors)) if self.rules else ()
        )

    def style_of(self, element: Element, parent_style: ComputedStyle) -> ComputedStyle:
        """Compute a style. Precedence: ``!important``, inline, rules, then default or inherited."""
        tag, attributes = element.tag, element.attributes
        is_closed_dialog = tag == "dialog" and "open" not in attributes
        if tag in HIDDEN_TAGS or "hidden" in attributes or is_closed_dialog:
            return ComputedStyle(display="none")
        lineage, declarations = (), []
        if self.rules:
            lineage = (_get_element_selectors(element), *parent_style.lineage)
            candidate_rules = (
                rule for name in lineage[0] for rule in self.rules.get(name, ())
            )
            for rule in sorted(rule for rule in candidate_rules if rule.fits(lineage)):
                declarations += rule.declarations
        if "style" in attributes:
            declarations += _parse_declarations(attributes["style"])
        declarations.sort(key=lambda declaration: declaration.is_important)
        properties = {name: value for _, name, value in declarations}
        default_spacing = "all" if tag in PREFORMATTED_TAGS else parent_style.spacing
        return ComputedStyle(
            properties.get("display"),
            properties.get("text-align"),
            IS_VISIBLE.get(properties.get("visibility"), parent_style.visible),
            WHITESPACE_MODES.get(properties.get("white-space"), default_spacing),
            properties.get("list-style-type") or _default_marker(element, parent_style),
            lineage,
        )


def _default_marker(element: Element, parent_style: ComputedStyle) -> str:
    if element.tag not in LIST_TAGS and element.tag != "li":
        return parent_style.marker
    tag_default = {"li": parent_style.marker, "ol": "decimal"}.get(element.tag, "disc")
    return LIST_TYPES.get(element.attributes.get("type"), tag_default)


def _get_element_selectors(element: Element) -> SelectorSet:
    classes = (f".{name}" for name in element.attributes.get("class", "").split())
    ids = (f"#{name}" for name in element.attributes.get("id", "").split())
    return frozenset([element.tag, *classes, *ids])


def _parse_compound_selector(selector: str) -> SelectorSet:
    return frozenset(
        name if name[0] in ".#" else name.lower()
        for name in SIMPLE_SELECTOR_PATTERN.findall(selector)
    )


def _parse_declarations(css: str) -> list[Declaration]:
    declarations = []
    for name, value, rest in DECLARATION_PATTERN.findall(
        COMMENT_PATTERN.sub("", css).lower()
    ):
        if name == "list-style":
            name = "list-style-type"
            value = _parse_list_style(value + rest)
        if name in SUPPORTED_PROPERTIES:
            declarations.append(Declaration("important" in rest, name, value))
    return declarations


def _parse_list_style(shorthand: str) -> str:
    tokens = shorthand.partition("!")[0].split()
    return next(
        filter(MARKER_TYPE_PATTERN.match, tokens),
        "none" if "none" in tokens else "disc",
    )


def _parse_stylesheet(stylesheet: str) -> Iterator[tuple[str, list[Declaration]]]:
    """Yield ``(selector, declarations)`` for supported top-level selectors and properties."""
    depth, selectors = 0, ""
    tokens = re.split(r"([{}])", COMMENT_PATTERN.sub("", stylesheet))
    for text, brace in zip(tokens[::2], tokens[1::2]):
        depth = depth + 1 if brace == "{" else max(depth - 1, 0)
        if brace == "{" and depth == 1:
            selectors = text.rpartition(";")[2]
        elif (
            brace == "}" and depth == 0 and (declarations := _parse_declarations(text))
        ):
            supported_selectors = filter(
                SUPPORTED_SELECTOR_PATTERN.fullmatch,
                map(str.strip, selectors.split(",")),
            )
            yield from ((selector, declarations) for selector in supported_selectors)
