"""Caller-supplied record functions, usable alone or inside loads, unloads and streams.

A mapper is preferably written with column expressions: it then runs inside
Spark's generated code, in batch and streaming plans alike.  A function that
can only be written in Python runs through Arrow batches (``mapInArrow``),
never row by row through a Python UDF.

* one-to-one, expressions:  ``map_records(df, lambda r: {"n": r.number_column})``
* one-to-many, expressions: ``flat_map_column(df, lambda c: F.split(c, " "), "line")``
* opaque Python:            ``map_python`` / ``flat_map_python``
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string


class Fields:
    """Column accessor handed to record mappers: ``r.name`` or ``r["name"]``."""

    def __init__(self, df: DataFrame) -> None:
        self._names = set(df.columns)

    def __getattr__(self, name: str) -> Column:
        if name.startswith("_") or name not in self._names:
            raise AttributeError(name)
        return F.col(name)

    def __getitem__(self, name: str) -> Column:
        return F.col(name)


RecordMapper = Callable[[Fields], "dict[str, Column] | Sequence[Column]"]


def map_records(df: DataFrame, fn: RecordMapper) -> DataFrame:
    """Apply a one-to-one record function: exactly one output row per input row."""
    out = fn(Fields(df))
    if isinstance(out, dict):
        return df.select(*[c.alias(name) for name, c in out.items()])
    return df.select(*out)


def flat_map_column(df: DataFrame, fn: Callable[[Column], Column], col: str,
                    keys: Sequence[str] = (), pos: str | None = "pos",
                    out: str = "value") -> DataFrame:
    """Apply a one-to-many function given as an array expression over ``col``.

    Emits one row per array element with ``keys``, the element's 0-based
    index (as ``pos``, unless None) and the element (as ``out``).
    """
    arr = fn(F.col(col))
    if pos is None:
        return df.select(*keys, F.explode(arr).alias(out))
    return df.select(*keys, F.posexplode(arr).alias(pos, out))


def map_python(df: DataFrame, fn: Callable[[dict], dict], schema: StructType | str) -> DataFrame:
    """Apply an opaque Python record function (dict -> dict), in Arrow batches."""
    return _in_batches(df, lambda record: [fn(record)], schema)


def flat_map_python(df: DataFrame, fn: Callable[[Any], Iterable], col: str,
                    keys: Sequence[str], schema: StructType | str) -> DataFrame:
    """Apply an opaque Python generator to ``col``: rows of keys, index, element."""
    names = _struct(schema).fieldNames()
    return _in_batches(df.select(*keys, col), lambda record: [
        dict(zip(names, [*(record[k] for k in keys), i, piece])) for i, piece in enumerate(fn(record[col]))], schema)


def _in_batches(df: DataFrame, fn: Callable[[dict], Iterable[dict]], schema: StructType | str) -> DataFrame:
    struct = _struct(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(struct)
        for batch in batches:
            yield pa.RecordBatch.from_pylist([row for record in batch.to_pylist() for row in fn(record)], arrow)

    return df.mapInArrow(run, struct)


def _struct(schema: StructType | str) -> StructType:
    return schema if isinstance(schema, StructType) else _parse_datatype_string(schema)
