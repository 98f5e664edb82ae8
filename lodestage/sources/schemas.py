"""Declared table schemas: the JSON descriptor a load is given for its target.

A descriptor looks like::

    {"schema": [{"dataType": {"type": "text", "length": null},
                 "name": "text_column", "nullable": true}, ...]}

``dataType.type`` is ``text`` (optional ``length``), ``integer`` (``precision``,
``scale``), ``double`` or ``boolean``.  Descriptors are parsed with Spark's
JSON reader, so a whole table of them is mapped to column definitions as a
DataFrame; one table's handful of columns is then small metadata for the
driver to build DDL from.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DataType, DecimalType, DoubleType,
                               StringType, StructField, StructType, _parse_datatype_string)

DESCRIPTOR_TYPE = ("struct<schema: array<struct<dataType: struct<type: string, length: int, "
                   "precision: int, scale: int>, name: string, nullable: boolean>>>")


def spark_type_name(kind: Column, length: Column, precision: Column, scale: Column) -> Column:
    """The Spark SQL type for a declared data type, e.g. 'varchar(16)', 'decimal(38,0)'."""
    return (F.when((kind == "text") & length.isNull(), F.lit("string"))
            .when(kind == "text", F.concat(F.lit("varchar("), length.cast("string"), F.lit(")")))
            .when(kind == "integer",
                  F.concat(F.lit("decimal("), F.coalesce(precision, F.lit(38)).cast("string"),
                           F.lit(","), F.coalesce(scale, F.lit(0)).cast("string"), F.lit(")")))
            .when(kind == "double", F.lit("double"))
            .when(kind == "boolean", F.lit("boolean")))


def declared_columns(declared: DataFrame, descriptor: str = "descriptor",
                     table_name: str = "table_name") -> DataFrame:
    """(table_name, position, column_name, data_type, nullable, type_kind, length)
    for every column of every descriptor; position counts from 1."""
    parsed = declared.select(F.col(table_name).alias("table_name"),
                             F.from_json(descriptor, DESCRIPTOR_TYPE).alias("d"))
    cols = parsed.select("table_name", F.posexplode("d.schema").alias("i", "c"))
    dt = F.col("c.dataType")
    return cols.select(
        "table_name",
        (F.col("i") + 1).cast("int").alias("position"),
        F.col("c.name").alias("column_name"),
        spark_type_name(F.lower(dt["type"]), dt["length"], dt["precision"], dt["scale"])
        .alias("data_type"),
        F.coalesce(F.col("c.nullable"), F.lit(True)).alias("nullable"),
        F.lower(dt["type"]).alias("type_kind"),
        dt["length"].alias("length"),
    )


@dataclass(frozen=True)
class DeclaredColumn:
    name: str
    data_type: str          # Spark SQL type: string, varchar(n), decimal(p,s), double, boolean
    nullable: bool

    @property
    def kind(self) -> str:
        t = self.data_type
        if t == "string" or t.startswith("varchar"):
            return "text"
        if t.startswith("decimal"):
            return "integer"
        return t

    @property
    def length(self) -> int | None:
        if self.data_type.startswith("varchar("):
            return int(self.data_type[8:-1])
        return None

    @property
    def precision_scale(self) -> tuple[int, int]:
        p, s = self.data_type[8:-1].split(",")
        return int(p), int(s)

    @property
    def value_type(self) -> DataType:
        """The type values take in a DataFrame (varchar data is a string)."""
        k = self.kind
        if k == "text":
            return StringType()
        if k == "integer":
            return DecimalType(*self.precision_scale)
        if k == "double":
            return DoubleType()
        if k == "boolean":
            return BooleanType()
        return _parse_datatype_string(self.data_type)


@dataclass(frozen=True)
class DeclaredSchema:
    """The ordered columns of a declared target table."""

    columns: tuple[DeclaredColumn, ...]

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def struct(self) -> StructType:
        """Value types; every field nullable, since declared nullability is
        checked by the loader rather than trusted to the file format."""
        return StructType([StructField(c.name, c.value_type, True) for c in self.columns])

    def ddl(self) -> str:
        return ", ".join(f"`{c.name}` {c.data_type}{'' if c.nullable else ' NOT NULL'}"
                         for c in self.columns)

    def column(self, name: str) -> DeclaredColumn:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    def relaxed(self) -> "DeclaredSchema":
        """The same columns, all nullable."""
        return DeclaredSchema(tuple(DeclaredColumn(c.name, c.data_type, True) for c in self.columns))

    @staticmethod
    def from_descriptor(descriptor: str) -> "DeclaredSchema":
        """Parse one JSON descriptor (a short string) on the driver."""
        cols = []
        for entry in json.loads(descriptor)["schema"]:
            dt = entry["dataType"]
            kind = dt["type"].lower()
            if kind == "text":
                t = "string" if dt.get("length") is None else f"varchar({int(dt['length'])})"
            elif kind == "integer":
                t = f"decimal({int(dt.get('precision') or 38)},{int(dt.get('scale') or 0)})"
            elif kind in ("double", "boolean"):
                t = kind
            else:
                raise ValueError(f"unknown declared type {kind!r}")
            cols.append(DeclaredColumn(entry["name"], t, bool(entry.get("nullable", True))))
        return DeclaredSchema(tuple(cols))

    @staticmethod
    def from_struct(struct: StructType) -> "DeclaredSchema":
        return DeclaredSchema(tuple(DeclaredColumn(f.name, f.dataType.simpleString(), f.nullable)
                                    for f in struct.fields))


def declared_schema(declared: DataFrame, table_name: str) -> DeclaredSchema:
    """The declared schema of one table, read from a table of descriptors."""
    rows = (declared_columns(declared.where(F.col("table_name") == table_name))
            .select("position", "column_name", "data_type", "nullable")
            .orderBy("position").collect())
    if not rows:
        raise KeyError(f"no declared schema for {table_name}")
    return DeclaredSchema(tuple(DeclaredColumn(r.column_name, r.data_type, bool(r.nullable))
                                for r in rows))


def declared_schemas(declared: DataFrame) -> dict[str, DeclaredSchema]:
    """Every table's declared schema, read in one pass over the descriptors."""
    rows = (declared_columns(declared)
            .select("table_name", "position", "column_name", "data_type", "nullable")
            .collect())
    by_table: dict[str, list] = {}
    for r in rows:
        by_table.setdefault(r.table_name, []).append(r)
    return {name: DeclaredSchema(tuple(DeclaredColumn(r.column_name, r.data_type, bool(r.nullable))
                                       for r in sorted(cols, key=lambda r: r.position)))
            for name, cols in by_table.items()}


def read_declared(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/declared_schemas.parquet")
