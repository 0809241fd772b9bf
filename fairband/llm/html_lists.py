"""Formatting of HTML list item markers: bullets, numbers and letters."""

from __future__ import annotations

import string

ROMAN_NUMERALS = dict(
    m=1000, cm=900, d=500, cd=400, c=100, xc=90, l=50, xl=40, x=10, ix=9, v=5, iv=4, i=1
)
MAX_ROMAN = 3999


def format_list_marker(style_type: str, number: int) -> str:
    """Format an item's marker for a CSS ``list-style-type``, including the trailing space.

    Numbers outside the alphabetic or Roman range fall back to decimal, and unknown types to bullets.
    """
    if style_type == "none":
        return ""
    case, _, system = style_type.partition("-")
    if case not in ("decimal", "lower", "upper"):
        return "* "
    if system in ("alpha", "latin") and number > 0:
        label = _to_alphabetic(number)
    elif system == "roman" and 0 < number <= MAX_ROMAN:
        label = _to_roman(number)
    else:
        label = str(number)
    return f"{label.upper() if case == 'upper' else label}. "


def _to_alphabetic(number: int) -> str:
    label = ""
    while number:
        number, remainder = divmod(number - 1, len(string.ascii_lowercase))
        label = string.ascii_lowercase[remainder] + label
    return label


def _to_roman(number: int) -> str:
    label = ""
    for numeral, value in ROMAN_NUMERALS.items():
        count, number = divmod(number, value)
        label += numeral * count
    return label
