"""Rendering values as text, the way the loader's text formats expect them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_line(word: Column | str, count: Column | str) -> Column:
    """'word: count'; a NULL word prints as 'null', the count in plain digits."""
    return F.concat(F.coalesce(_col(word), F.lit("null")), F.lit(": "),
                    _col(count).cast("string"))


def double_text(value: Column | str) -> Column:
    """A double as Java prints it: '40.75', '-74.0', '1.0E-4', '1.0E7'.

    Plain notation for magnitudes from 10^-3 to below 10^7, otherwise a
    mantissa with one digit before the point and an exponent.
    """
    return _col(value).cast("double").cast("string")


def plain_integer_text(value: Column | str) -> Column:
    """An integral decimal as plain digits with a leading '-' if negative."""
    return _col(value).cast("string")


def flag_text(flag: Column | str) -> Column:
    """'True' or 'False', capitalized as Python prints booleans."""
    return F.when(_col(flag), F.lit("True")).when(~_col(flag), F.lit("False"))


def render_record(text: Column | str, number: Column | str, flag: Column | str) -> Column:
    """'text number True|False', e.g. 'test1 1 True'; NULL if any part is NULL."""
    return F.concat(_col(text), F.lit(" "), plain_integer_text(number), F.lit(" "),
                    flag_text(flag))


def unquoted_csv_line(*fields: Column) -> Column:
    """Fields joined by commas with no quoting; NULL when any field is NULL.

    ``concat_ws`` would skip NULL fields and shift the columns, so plain
    ``concat`` is used.
    """
    parts: list[Column] = []
    for i, f in enumerate(fields):
        if i:
            parts.append(F.lit(","))
        parts.append(f)
    return F.concat(*parts)


def quoted_csv_field(text: Column | str) -> Column:
    """A text wrapped in double quotes, each inner double quote doubled."""
    return F.concat(F.lit('"'), F.replace(_col(text), F.lit('"'), F.lit('""')), F.lit('"'))


def carries_unquoted(text: Column | str) -> Column:
    """True when a text can stand unquoted in a CSV line: no comma, CR or LF."""
    return ~_col(text).rlike("[,\r\n]")
