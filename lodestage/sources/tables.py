"""Loading into and unloading from catalog tables through a stage.

A load always runs in the same order, so a failure never leaves the target
half-written:

1. resolve the target: it exists, or is created from its declared schema
   (create-if-needed), or the load fails before writing anything (must-exist);
2. conform the rows to the target: columns bound by name (by position only
   on request) and cast to the declared types;
3. stage them as files in a fresh folder, checking declared nullability,
   text lengths and numeric precision in the same pass -- a strict load fails
   here, a lenient one writes the failing rows, with the failing column, to a
   rejects folder beside the stage;
4. publish: an append inserts the staged files; a truncate writes them to a
   new data folder and then points the table at it, so the old rows stay
   readable until the switch and survive any failure before it.  A truncate
   staged as Parquet into a table created here skips that copy: the folder
   of validated staged rows itself becomes the table's data.

Logical names ``database.schema.table`` map to the Spark table
``<prefix>database__schema.table``; tables created here are external tables
whose data live under the warehouse root.  Staged files are kept after a
load, for a retry or an audit.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, StringType, StructField, StructType

from lodestage.functions.fields import decode_value
from lodestage.operators.mappers import map_records
from lodestage.sources.schemas import DeclaredColumn, DeclaredSchema
from lodestage.sources.stage import read_stage, write_stage


# Table property listing the declared NOT NULL columns: Parquet tables accept
# NOT NULL in their DDL without enforcing or reporting it, so the loader keeps
# the declaration itself and checks it on every load.
NOT_NULL_PROPERTY = "lodestage.not_null"
# Table property with the declared types of texts of limited length, as JSON by column:
# Spark turns these columns into plain strings when a table gets a new location.
LIMITED_TEXTS_PROPERTY = "lodestage.limited_texts"


class TableMissing(Exception):
    """The target of a must-exist load does not exist."""


class SchemaViolation(Exception):
    """A strict load met a row that breaks the declared schema."""


@dataclass
class LoadResult:
    table: str
    stage_path: str
    rejects: DataFrame | None = None


def _literal(text: str) -> str:
    """A text as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def violations(schema: DeclaredSchema) -> Column:
    """Name of the first declared column a (conformed) row breaks, else NULL.

    ``src__<name>`` holds the value before the cast, so a value that does
    not fit the declared precision (the cast gives NULL) is told apart from
    a value that was NULL to begin with.
    """
    out = F.lit(None).cast("string")
    for c in reversed(schema.columns):
        value, source = F.col(c.name), F.col(f"src__{c.name}")
        bad = F.lit(False)
        if not c.nullable:
            bad = bad | source.isNull()
        bad = bad | (source.isNotNull() & value.isNull())
        if c.length is not None:
            bad = bad | (F.char_length(value) > c.length)
        out = F.when(bad, F.lit(c.name)).otherwise(out)
    return out


def _unchanged(source: Column, kind: DataType, column: DeclaredColumn) -> Column:
    """``source`` in the column's type, or NULL if that would change the value.  Texts
    are decoded by the rules for unloaded fields."""
    if column.kind == "text" or kind == column.value_type:
        return source.try_cast(column.value_type)
    if isinstance(kind, StringType) and column.kind in ("integer", "bigint", "boolean", "double"):
        value, ok = decode_value(source, column)
        return F.when(ok, value)
    value = source.try_cast(column.value_type)
    return F.when(value.try_cast(kind) == source, value)


class Warehouse:
    """Catalog tables under one storage root, addressed by logical names."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = "") -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix

    # -- naming -----------------------------------------------------------------
    def _parts(self, name: str) -> tuple[str, str]:
        parts = name.split(".")
        db = "__".join(parts[:-1]) if len(parts) > 1 else "default"
        return f"{self.prefix}{db}", parts[-1]

    def table_id(self, name: str) -> str:
        db, table = self._parts(name)
        return f"`{db}`.`{table}`"

    def exists(self, name: str) -> bool:
        db, table = self._parts(name)
        return self.spark.catalog.tableExists(f"{db}.{table}")

    def _new_data_dir(self, name: str) -> str:
        db, table = self._parts(name)
        return f"{self.root}/{db}/{table}/data-{uuid.uuid4().hex[:12]}"

    # -- definition -----------------------------------------------------------
    def create(self, name: str, schema: DeclaredSchema,
               partition_column: str | None = None) -> bool:
        """Create the table from its declared schema if missing; True if created.

        ``partition_column`` adds a string column that partitions the table by
        load (used by streaming loads to make each micro-batch replaceable).
        """
        if self.exists(name):
            return False
        db, _ = self._parts(name)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{self.root}/{db}'")
        columns, partitioning = schema.ddl(), ""
        if partition_column:
            columns += f", `{partition_column}` string"
            partitioning = f" PARTITIONED BY (`{partition_column}`)"
        not_null = ",".join(c.name for c in schema.columns if not c.nullable)
        limited = json.dumps({c.name: c.data_type for c in schema.columns if c.length is not None})
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table_id(name)} ({columns}) "
                       f"USING parquet{partitioning} LOCATION '{self._new_data_dir(name)}' "
                       f"TBLPROPERTIES ('{NOT_NULL_PROPERTY}' = {_literal(not_null)}, "
                       f"'{LIMITED_TEXTS_PROPERTY}' = {_literal(limited)})")
        return True

    def overwrite_partition(self, rows: DataFrame, name: str, column: str, value: str) -> None:
        """Replace the rows of one partition (all other partitions untouched)."""
        view = f"lodestage_rows_{uuid.uuid4().hex[:12]}"
        rows.createOrReplaceTempView(view)
        try:
            cols = ", ".join(f"`{c}`" for c in rows.columns)
            rows.sparkSession.sql(
                f"INSERT OVERWRITE TABLE {self.table_id(name)} PARTITION (`{column}` = '{value}') "
                f"SELECT {cols} FROM {view}")
        finally:
            rows.sparkSession.catalog.dropTempView(view)

    def schema_of(self, name: str) -> DeclaredSchema:
        """The table's columns as declared (varchar lengths and NOT NULL kept)."""
        rows = self.spark.sql(f"DESCRIBE TABLE {self.table_id(name)}").collect()
        ddl = []
        for r in rows:
            if not r.col_name or r.col_name.startswith("#"):
                break
            ddl.append(r)
        props = {r.key: r.value for r in
                 self.spark.sql(f"SHOW TBLPROPERTIES {self.table_id(name)}").collect()}
        not_null = set(filter(None, props.get(NOT_NULL_PROPERTY, "").split(",")))
        limited = json.loads(props.get(LIMITED_TEXTS_PROPERTY, "{}"))
        seen, cols = set(), []
        for r in ddl:
            if r.col_name in seen:
                continue
            seen.add(r.col_name)
            cols.append(DeclaredColumn(r.col_name, limited.get(r.col_name, r.data_type), r.col_name not in not_null))
        return DeclaredSchema(tuple(cols))

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.table_id(name))

    # -- loading ----------------------------------------------------------------
    def conform(self, df: DataFrame, schema: DeclaredSchema, by_position: bool = False) -> DataFrame:
        """Target columns in declared order and type, NULL where a value does not
        fit, plus each column's value before as ``src__<name>``."""
        if by_position:
            if len(df.columns) != len(schema.columns):
                raise SchemaViolation(
                    f"{len(df.columns)} columns given for {len(schema.columns)} declared")
            sources = [F.col(f"`{c}`") for c in df.columns]
        else:
            missing = [c for c in schema.names if c not in df.columns]
            if missing:
                raise SchemaViolation(f"columns missing from the rows: {missing}")
            sources = [F.col(f"`{c}`") for c in schema.names]
        kinds = [df.select(src).schema[0].dataType for src in sources]
        typed = [_unchanged(src, kind, c).alias(c.name) for src, kind, c in zip(sources, kinds, schema.columns)]
        raw = [src.alias(f"src__{c.name}") for src, c in zip(sources, schema.columns)]
        return df.select(*typed, *raw)

    def load(self, df: DataFrame, name: str, *, mode: str = "append",
             create: str = "if_needed", schema: DeclaredSchema | None = None,
             by_position: bool = False, strict: bool = True, stage_root: str | None = None,
             stage_format: str = "parquet", mapper=None) -> LoadResult:
        """Stage ``df`` and load it into table ``name``.

        mode: 'append' adds rows; 'truncate' replaces all rows, keeping the
        table definition.  create: 'if_needed' creates a missing table from
        ``schema``; 'never' fails (creating nothing) when it is missing.
        strict: fail on the first row that breaks the declared schema;
        otherwise set such rows aside in ``LoadResult.rejects``.
        mapper: a record function (see ``operators.mappers.map_records``)
        applied to every row before it is conformed and staged.
        """
        if mapper is not None:
            df = map_records(df, mapper)
        if mode not in ("append", "truncate"):
            raise ValueError(f"unknown load mode {mode!r}")
        if not self.exists(name):
            if create == "never":
                raise TableMissing(f"table {name} does not exist")
            if schema is None:
                raise TableMissing(f"table {name} does not exist and no schema was declared")
        target_schema = schema if schema is not None else self.schema_of(name)
        if schema is not None and self.exists(name):
            existing = self.schema_of(name)
            declared = [(c.name, c.data_type.replace(" ", ""), c.nullable) for c in schema.columns]
            held = [(c.name, c.data_type.replace(" ", ""), c.nullable) for c in existing.columns
                    if c.name in schema.names]
            if held != declared:
                raise SchemaViolation(f"table {name} has columns {held}, declared {declared}")

        load_id = uuid.uuid4().hex[:12]
        stage = f"{stage_root or self.root + '/_stage'}/{self._parts(name)[1]}/load-{load_id}"
        conformed = self.conform(df, target_schema, by_position)
        checked = conformed.withColumn("_violation", violations(target_schema))
        names = target_schema.names
        rejects = None
        if strict:
            message = F.concat(F.lit(f"load into {name} breaks the declared schema at column "),
                               F.col("_violation"))
            guarded = checked.where(F.when(F.col("_violation").isNotNull(), F.raise_error(message))
                                    .otherwise(F.lit(True)))
            write_stage(guarded.select(*names), f"{stage}/rows", stage_format)
        else:
            # Counted while staging: whether any row is valid decides below
            # whether the valid rows' folder exists to become table data.
            valid_rows = Observation(f"valid_rows_{load_id}")
            originals = [F.when(F.col("_violation").isNotNull(), F.col(f"src__{n}")).alias(f"src__{n}") for n in names]
            payload = checked.select(*names, *originals, F.col("_violation").alias("failed_column__"),
                                     F.col("_violation").isNull().alias("valid__"))
            payload = payload.observe(valid_rows, F.count_if("valid__").alias("n"))
            write_stage(payload, f"{stage}/rows", stage_format, partition_by=["valid__"])
        staged_schema = target_schema.relaxed().struct
        if strict:
            staged = read_stage(self.spark, f"{stage}/rows", staged_schema, stage_format)
        else:
            sources = [StructField(f"src__{n}", conformed.schema[f"src__{n}"].dataType) for n in names]
            full = StructType(staged_schema.fields + sources + [StructField("failed_column__", StringType()),
                                                      StructField("valid__", BooleanType())])
            everything = read_stage(self.spark, f"{stage}/rows", full, stage_format)
            staged = everything.where(F.col("valid__")).select(*names)
            rejects = everything.where(~F.col("valid__")).select(
                *(F.col(f"src__{n}").alias(n) for n in names), F.col("failed_column__").alias("failed_column"))

        if not self.exists(name):
            self.create(name, target_schema)
        valid_folder = None
        if mode == "truncate" and stage_format == "parquet" and self._owned_flat(name):
            if strict:
                valid_folder = f"{stage}/rows"
            elif valid_rows.get["n"] > 0:
                valid_folder = f"{stage}/rows/valid__=true"
        if valid_folder:
            # The staged valid rows already are the new table data, checked
            # and in the table's format: switch the table to them, no copy.
            self._switch_location(name, valid_folder)
        else:
            self._publish(staged, name, mode)
        return LoadResult(self.table_id(name), stage, rejects)

    def _owned_flat(self, name: str) -> bool:
        """True for an unpartitioned table created by a Warehouse."""
        table = self.table_id(name)
        keys = {r.key for r in self.spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
        described = [r.col_name for r in self.spark.sql(f"DESCRIBE TABLE {table}").collect()]
        return NOT_NULL_PROPERTY in keys and "# Partition Information" not in described

    def _switch_location(self, name: str, folder: str) -> None:
        table = self.table_id(name)
        self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
        self.spark.sql(f"REFRESH TABLE {table}")

    def _publish(self, staged: DataFrame, name: str, mode: str) -> None:
        table = self.table_id(name)
        if mode == "append":
            staged.write.insertInto(table)
            return
        new_dir = self._new_data_dir(name)
        staged.write.mode("errorifexists").parquet(new_dir)
        self._switch_location(name, new_dir)

    def replace_rows(self, rows: DataFrame, name: str) -> None:
        """Replace a table's rows with ones that fit it already, in the order of its columns."""
        self._publish(rows, name, "truncate")

    # -- unloading --------------------------------------------------------------
    def unload(self, name: str, stage_path: str, fmt: str = "csv", mapper=None) -> DataFrame:
        """Unload the whole table to files in ``stage_path`` and read them back
        with the table's schema (a malformed file fails the read); ``mapper``,
        if given, is applied to the rows read back."""
        df = self.read(name)
        write_stage(df, stage_path, fmt)
        rows = read_stage(self.spark, stage_path, df.schema, fmt)
        return map_records(rows, mapper) if mapper is not None else rows
