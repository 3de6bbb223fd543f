"""Trimming, case mapping and escaping of text columns."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 25 characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
    "\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
BYTE_ORDER_MARK = "\ufeff"

# HTML entities for characters that are unsafe in markup. The ampersand must come first to avoid
# double escaping.
HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#39;"}


def trim_white_space(text: Column) -> Column:
    """Strip Unicode whitespace from both ends; Spark's ``trim`` strips only ASCII spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def upper_case(text: Column) -> Column:
    """Convert to uppercase using full, locale-independent Unicode case mapping."""
    return F.collate(F.upper(F.collate(text, "UNICODE")), "UTF8_BINARY")


def lower_case(text: Column) -> Column:
    """Convert to lowercase using full, locale-independent Unicode case mapping."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")


def has_prefix(text: Column, prefix: str) -> Column:
    """Return whether the text starts with ``prefix``, ignoring case. An empty prefix never matches."""
    return (
        text.rlike(f"(?i)^{_case_insensitive_pattern(prefix)}")
        if prefix
        else F.lit(False)
    )


def matches_any_word(text: Column, *words: str) -> Column:
    """Return whether the text equals one of ``words``, ignoring case and surrounding whitespace."""
    return trim_white_space(text).rlike(
        rf"(?i)^(?:{'|'.join(map(_case_insensitive_pattern, words))})\z"
    )


def escape_html(text: Column) -> Column:
    """Escape text for use inside an HTML element or attribute."""
    for char, entity in HTML_ENTITIES.items():
        text = F.replace(text, F.lit(char), F.lit(entity))
    return text


def _case_insensitive_pattern(word: str) -> str:
    # Avoid Java's UNICODE_CASE flag, which would also match the Turkish dotless and dotted i to "i".
    return "".join(
        re.escape(char) if char.isascii() else f"(?:{char.lower()}|{char.upper()})"
        for char in word
    )
