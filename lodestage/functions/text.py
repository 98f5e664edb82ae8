"""Tokenizing and measuring lines of text with built-in column expressions.

Words are the maximal runs of Unicode letters (general category L); any other
character -- digit, underscore, apostrophe, hyphen, white space, combining
mark, emoji -- separates them.  Case and form are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expressions for one separator (a run of non-letters) and for
# one word (a run of letters).
WORD_SEPARATOR = r"[^\p{L}]+"
WORD = r"\p{L}+"

# A line is blank when every character is at or below U+0020 (the characters
# Java's String.trim strips): empty lines, spaces, tabs, vertical tab, U+001F.
BLANK_LINE = r"\A[\x00-\x20]*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def raw_tokens(line: Column | str) -> Column:
    """Split a line at separators, keeping the empty tokens they leave.

    An empty line gives one empty token; a leading or trailing separator
    gives an empty token at that end.
    """
    return F.split(_col(line), WORD_SEPARATOR, -1)


def words(line: Column | str) -> Column:
    """The non-empty tokens of a line, in order (the maximal letter runs)."""
    return F.regexp_extract_all(_col(line), F.lit(WORD), 0)


def utf16_length(line: Column | str) -> Column:
    """Line length in UTF-16 code units (a character beyond U+FFFF counts 2)."""
    return (F.octet_length(F.encode(_col(line), "UTF-16BE")) / 2).cast("bigint")


def is_blank(line: Column | str) -> Column:
    """True when the line holds only characters at or below U+0020."""
    return _col(line).rlike(BLANK_LINE)


def split_on_spaces(line: Column | str) -> Column:
    """Pieces of a line between single U+0020 spaces, empty pieces dropped."""
    return F.filter(F.split(_col(line), " ", -1), lambda t: t != F.lit(""))
