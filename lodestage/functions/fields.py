"""Field codecs: typed records <-> ordered text fields, as rows cross a stage.

Encoding keeps NULL as NULL, prints numbers as plain digits and booleans as
'true'/'false'.  Decoding is strict and explicit, per declared type:

* integer(p, s): after trimming spaces, an optional sign and at most p digits
  (with s > 0, at most s of them after a point); no exponent.
* a 64-bit count: an optional sign and digits within the bigint range.
* boolean: 'true' or 'false' in any case -- no other text reads as true.
* double: after trimming spaces, a decimal number with optional sign,
  fraction and exponent, or NaN / Infinity / -Infinity; values beyond the
  double range become infinite.
* text: kept as is; with a declared length n, at most n characters.

Every check is a column expression, so decoding runs in generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodestage.sources.schemas import DeclaredColumn, DeclaredSchema

# Whole-text patterns end in \z: Java's $ would also accept a trailing line break.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
SPECIAL_DOUBLES = ("NaN", "Infinity", "-Infinity")
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"


def encode_value(value: Column, column: DeclaredColumn) -> Column:
    """One typed value as its text field (NULL stays NULL)."""
    if column.kind == "boolean":
        return F.when(value, F.lit("true")).when(~value, F.lit("false"))
    return value.cast("string")


def encode_fields(schema: DeclaredSchema, names: Sequence[str] | None = None) -> list[Column]:
    """Text fields of a record in declared column order."""
    out = names or [f"{c.name}" for c in schema.columns]
    return [encode_value(F.col(c.name), c).alias(o) for c, o in zip(schema.columns, out)]


def _trim_spaces(field: Column) -> Column:
    return F.trim(field)


def integer_pattern(precision: int, scale: int) -> str:
    if scale == 0:
        return rf"^[+-]?[0-9]{{1,{precision}}}\z"
    whole = precision - scale
    return rf"^[+-]?([0-9]{{1,{whole}}}(\.[0-9]{{0,{scale}}})?|\.[0-9]{{1,{scale}}})\z"


def decode_value(field: Column, column: DeclaredColumn) -> tuple[Column, Column]:
    """(typed value, ok) for one non-NULL text field under a declared column."""
    kind = column.kind
    if kind == "text":
        ok = F.lit(True) if column.length is None else F.char_length(field) <= column.length
        return field, ok
    if kind == "integer":
        p, s = column.precision_scale
        t = _trim_spaces(field)
        return t.try_cast(f"decimal({p},{s})"), t.rlike(integer_pattern(p, s))
    if kind == "bigint":
        t = _trim_spaces(field)
        v = t.try_cast("bigint")
        return v, t.rlike(SIGNED_DIGITS) & v.isNotNull()
    if kind == "boolean":
        low = F.lower(field)
        return (low == "true"), low.isin("true", "false")
    if kind == "double":
        t = _trim_spaces(field)
        ok = t.rlike(DECIMAL_NUMBER) | t.isin(*SPECIAL_DOUBLES)
        return t.try_cast("double"), ok
    raise ValueError(f"cannot decode type {column.data_type}")


def decode_fields(fields: Column, schema: DeclaredSchema) -> tuple[list[Column], Column]:
    """Decode an array of text fields by position.

    Returns the typed values (named after the declared columns) and
    ``position``: 0 for a wrong field count, the 1-based first failing column,
    or NULL when the whole row decodes.
    """
    n = len(schema.columns)
    values: list[Column] = []
    fails: list[tuple[Column, int]] = []
    for i, column in enumerate(schema.columns):
        field = F.get(fields, i)
        value, ok = decode_value(field, column)
        bad = field.isNull() if not column.nullable else F.lit(False)
        bad = bad | (field.isNotNull() & ~F.coalesce(ok, F.lit(False)))
        values.append(F.when(field.isNotNull(), value).alias(column.name))
        fails.append((bad, i + 1))
    position = F.when(F.size(fields) != n, F.lit(0))
    for bad, pos in fails:
        position = position.when(bad, F.lit(pos))
    return values, position.cast("int")
