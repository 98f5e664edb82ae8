"""Typed-record jobs: field codecs, rendering, staged loads and unloads.

Inputs are ``typed_records`` (text_column, number_column decimal(38,0),
boolean_column), ``unload_rows`` (positional text fields unloaded from
warehouse tables) and ``declared_schemas`` (each target table's descriptor).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lodestage.functions.fields import decode_fields as decode_expr
from lodestage.functions.fields import encode_fields as encode_expr
from lodestage.functions.render import count_line, render_record
from lodestage.operators.mappers import map_records
from lodestage.operators.words import count_differences
from lodestage.plans.text_jobs import WORD_COUNT_SQL, word_count
from lodestage.sources.merge import merge_records
from lodestage.sources.sequence import derive_test_records, sequence
from lodestage.sources.schemas import (DeclaredColumn, DeclaredSchema, declared_columns,
                                       declared_schema, declared_schemas, read_declared)
from lodestage.sources.restore import restore_tables
from lodestage.sources.stage import csv_round_trip, read_stage, write_stage
from lodestage.sources.tables import Warehouse
from lodestage.session import fresh_dir, read_input

TYPED_TABLE = "analytics.demo.typed_records"
NARROW_TABLE = "analytics.demo.typed_narrow"
WORD_COUNTS_TABLE = "analytics.text.word_counts"
RIDE_POINTS_TABLE = "analytics.mobility.ride_points"


def typed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "typed_records")


def fresh_warehouse(spark: SparkSession, purpose: str, kind: type[Warehouse] = Warehouse) -> Warehouse:
    """A warehouse with its own storage folder and table namespace."""
    root = fresh_dir(spark, purpose)
    tag = purpose.replace("-", "_")
    return kind(spark, root, prefix=f"{tag}_{root.rsplit('-', 1)[1]}_")


def unloaded_rows(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return read_input(spark, tables_dir, "unload_rows").where(F.col("source_table") == table)


# -- codecs and rendering ---------------------------------------------------------

def encode_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(text_field, number_field, boolean_field): records as text fields, NULL kept."""
    schema = declared_schema(read_declared(spark, tables_dir), TYPED_TABLE)
    return typed_records(spark, tables_dir).select(
        *encode_expr(schema, ["text_field", "number_field", "boolean_field"]))


def decode_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(file_name, row_no, text_column, number_column, boolean_column): unloaded
    typed rows that decode under the declared schema."""
    schema = declared_schema(read_declared(spark, tables_dir), TYPED_TABLE)
    values, position = decode_expr(F.col("fields"), schema)
    rows = unloaded_rows(spark, tables_dir, TYPED_TABLE)
    return (rows.select("file_name", "row_no", *values, position.alias("failed"))
            .where(F.col("failed").isNull()).drop("failed"))


def typed_unload_render(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(file_name, row_no, line): decoded typed rows printed as 'text number True|False'."""
    decoded = decode_fields(spark, tables_dir).where(F.col("text_column").isNotNull())
    return decoded.select("file_name", "row_no",
                          render_record("text_column", "number_column", "boolean_column")
                          .alias("line"))


def render_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line): records with all three columns set, as 'text number True|False'."""
    recs = typed_records(spark, tables_dir).dropna()
    return recs.select(render_record("text_column", "number_column", "boolean_column")
                       .alias("line"))


def user_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(number_column, text_length): a caller's one-to-one record function."""
    return map_records(typed_records(spark, tables_dir), number_and_text_length)


def number_and_text_length(r) -> dict:
    """Example record mapper: the number and the text's length in code points."""
    return {"number_column": r.number_column,
            "text_length": F.char_length(r.text_column).cast("int")}


WORD_COUNT_FIELDS = DeclaredSchema((DeclaredColumn("word", "string", True),
                                    DeclaredColumn("count", "bigint", False)))


def word_counts_unload_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line): unloaded word-count rows decoded to (word, 64-bit count), exported
    as 'word: count' text files and read back.  Rows that do not decode are set
    aside, with their file and row number, in a rejects folder beside the export."""
    rows = unloaded_rows(spark, tables_dir, WORD_COUNTS_TABLE)
    values, position = decode_expr(F.col("fields"), WORD_COUNT_FIELDS)
    decoded = rows.select("file_name", "row_no", *values, position.alias("failed"))
    out = fresh_dir(spark, "word-counts-export")
    write_stage(decoded.where(F.col("failed").isNotNull())
                .select("file_name", "row_no", "failed"), f"{out}/rejects")
    lines = decoded.where(F.col("failed").isNull()).select(count_line("word", "count").alias("value"))
    lines.write.text(f"{out}/lines")
    return lines.withColumnRenamed("value", "line")  # a word may hold a line break


def word_counts_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(word, stored_count, text_count): words whose count in the unloaded counts table
    differs from a fresh count of the text lines.  Rows that do not decode are left out."""
    values, position = decode_expr(F.col("fields"), WORD_COUNT_FIELDS)
    stored = unloaded_rows(spark, tables_dir, WORD_COUNTS_TABLE).select(*values, position.alias("failed"))
    return count_differences(stored.where("failed is null"), word_count(spark, tables_dir))


def ride_points_unload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(file_name, row_no, ride_id, long, lat): unloaded ride points decoded."""
    schema = declared_schema(read_declared(spark, tables_dir), RIDE_POINTS_TABLE)
    values, position = decode_expr(F.col("fields"), schema)
    rows = unloaded_rows(spark, tables_dir, RIDE_POINTS_TABLE)
    return (rows.select("file_name", "row_no", *values, position.alias("failed"))
            .where(F.col("failed").isNull()).drop("failed"))


def decode_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(source_table, file_name, row_no, position): unloaded rows that fail to
    decode under their table's declared schema, with the first failing column
    (0 for a wrong field count).

    Declared schemas are few and small metadata; each becomes one decoding
    expression, and a single pass over the unloaded rows picks the expression
    of each row's table.  Rows of tables without a declared schema are not
    reported.
    """
    schemas = declared_schemas(read_declared(spark, tables_dir))
    names = sorted(schemas)
    position = None
    for name in names:
        _, pos = decode_expr(F.col("fields"), schemas[name])
        test = F.col("source_table") == name
        position = F.when(test, pos) if position is None else position.when(test, pos)
    rows = read_input(spark, tables_dir, "unload_rows").where(F.col("source_table").isin(names))
    checked = rows.select("source_table", "file_name", "row_no", position.alias("position"))
    return checked.where(F.col("position").isNotNull())


def sequence_source(spark: SparkSession, tables_dir: str, start: int = 1) -> DataFrame:
    """(id): integers from ``start``, one per typed_records row, as generated input."""
    return sequence(spark, start, start + typed_records(spark, tables_dir).count())


def derive_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(text_column, number_column, boolean_column): ('test' + n, n, true) for each
    generated integer n."""
    return derive_test_records(sequence_source(spark, tables_dir))


# -- schemas, stages and tables ---------------------------------------------------

def declared_tables_create(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(table_name, position, column_name, data_type, nullable) of every declared
    table, after creating each missing table with those columns."""
    declared = read_declared(spark, tables_dir)
    cols = declared_columns(declared).select("table_name", "position", "column_name",
                                             "data_type", "nullable")
    wh = fresh_warehouse(spark, "declared")
    for name, schema in declared_schemas(declared).items():
        wh.create(name, schema)
    return cols


def unloaded_tables_restore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(table_name, rows_loaded, rows_rejected) for every declared or unloaded table, after
    rebuilding the declared ones from their unloaded rows."""
    schemas = declared_schemas(read_declared(spark, tables_dir))
    warehouse, stage = fresh_warehouse(spark, "restore"), fresh_dir(spark, "restore-stage")
    rejects = restore_tables(warehouse, read_input(spark, tables_dir, "unload_rows"), schemas, stage)
    counts = rejects.groupBy(F.col("source_table").alias("table_name")).agg(
        F.lit(0).cast("long").alias("loaded"), F.count("*").alias("rejected"))
    for name in schemas:
        counts = counts.union(warehouse.read(name).agg(F.lit(name), F.count("*"), F.lit(0).cast("long")))
    return counts.groupBy("table_name").agg(F.sum("loaded").alias("rows_loaded"), F.sum("rejected").alias("rows_rejected"))


def csv_stage_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records written to a CSV stage and read back with their types."""
    return csv_round_trip(typed_records(spark, tables_dir), fresh_dir(spark, "csv-stage"))


def schema_conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records conformed to the narrower declared schema; rows that do not fit its
    lengths, precision or nullability are reported in a rejects folder."""
    from lodestage.sources.tables import violations

    schema = declared_schema(read_declared(spark, tables_dir), NARROW_TABLE)
    wh = Warehouse(spark, fresh_dir(spark, "conform"))
    checked = wh.conform(typed_records(spark, tables_dir), schema).withColumn(
        "failed_column", violations(schema))
    out = fresh_dir(spark, "conform-rejects")
    write_stage(checked.where(F.col("failed_column").isNotNull())
                .select(*[F.col(f"src__{n}").alias(n) for n in schema.names], "failed_column"), out)
    return checked.where(F.col("failed_column").isNull()).select(*schema.names)


def typed_records_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed table after a replacing load of all records; rows breaking the
    declared schema go to the load's rejects instead."""
    schema = declared_schema(read_declared(spark, tables_dir), TYPED_TABLE)
    wh = fresh_warehouse(spark, "typed-load")
    result = wh.load(typed_records(spark, tables_dir), TYPED_TABLE, mode="truncate",
                     create="if_needed", schema=schema, strict=False)
    wh.load(result.rejects, f"{TYPED_TABLE}_rejects",
            schema=DeclaredSchema.from_struct(result.rejects.schema).relaxed())
    return wh.read(TYPED_TABLE)


def typed_records_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed table, restored from its unloaded rows, after new records replaced the
    rows with the same number.  Records that break the declared schema are set aside."""
    schema = declared_schema(read_declared(spark, tables_dir), TYPED_TABLE)
    wh = fresh_warehouse(spark, "typed-merge")
    wh.load(decode_fields(spark, tables_dir).select(*schema.names), TYPED_TABLE, schema=schema)
    merged = merge_records(wh, typed_records(spark, tables_dir), TYPED_TABLE, "number_column", schema)
    wh.load(merged.rejects, f"{TYPED_TABLE}_rejects",
            schema=DeclaredSchema.from_struct(merged.rejects.schema).relaxed())
    return wh.read(TYPED_TABLE)


def typed_roundtrip(spark: SparkSession, tables_dir: str, start: int = 1,
                    stop: int | None = None) -> DataFrame:
    """Records ('test<n>', n, true) for start <= n < stop, loaded under the declared
    typed schema (replacing), unloaded through a stage, decoded and rendered.

    By default ``stop`` follows the input: one record per typed_records row.
    """
    declared = read_declared(spark, tables_dir)
    schema = declared_schema(declared, TYPED_TABLE)
    if stop is None:
        stop = start + typed_records(spark, tables_dir).count()
    records = derive_test_records(sequence(spark, start, stop))
    wh = fresh_warehouse(spark, "typed-roundtrip")
    wh.load(records, TYPED_TABLE, mode="truncate", create="if_needed", schema=schema)
    unload_dir = fresh_dir(spark, "typed-unload")
    table = wh.read(TYPED_TABLE)
    write_stage(table.select(*encode_expr(schema)), unload_dir, "csv")
    text_schema = StructType([StructField(n, StringType()) for n in schema.names])
    fields = read_stage(spark, unload_dir, text_schema, "csv")
    values, position = decode_expr(F.array(*[F.col(n) for n in schema.names]), schema)
    # The table held valid records, so a row that doesn't decode was damaged on the way.
    whole = F.assert_true(position.isNull(), f"{TYPED_TABLE} was unloaded with a row that doesn't decode").isNull()
    return fields.where(whole).select(*values).select(render_record("text_column", "number_column", "boolean_column")
                          .alias("line"))


# DuckDB statements over the input tables that state what the exact record
# jobs return; the tests compare the jobs with them.
ENCODE_FIELDS_SQL = r"""
SELECT text_column AS text_field, CAST(number_column AS VARCHAR) AS number_field,
       CASE WHEN boolean_column THEN 'true' WHEN NOT boolean_column THEN 'false' END AS boolean_field
FROM typed_records
"""

DECODE_FIELDS_SQL = r"""
SELECT file_name, row_no, fields[1] AS text_column,
       CAST(trim(fields[2], ' ') AS DECIMAL(38,0)) AS number_column,
       lower(fields[3]) = 'true' AS boolean_column
FROM unload_rows
WHERE source_table = 'analytics.demo.typed_records' AND len(fields) = 3
  AND regexp_full_match(trim(fields[2], ' '), '[+-]?[0-9]{1,38}')
  AND lower(fields[3]) IN ('true', 'false')
"""

TYPED_UNLOAD_RENDER_SQL = rf"""
SELECT file_name, row_no, text_column || ' ' || CAST(number_column AS VARCHAR) || ' ' ||
       CASE WHEN boolean_column THEN 'True' ELSE 'False' END AS line
FROM ({DECODE_FIELDS_SQL}) WHERE text_column IS NOT NULL
"""

RENDER_ROWS_SQL = r"""
SELECT text_column || ' ' || CAST(number_column AS VARCHAR) || ' ' ||
       CASE WHEN boolean_column THEN 'True' ELSE 'False' END AS line
FROM typed_records
WHERE text_column IS NOT NULL AND number_column IS NOT NULL AND boolean_column IS NOT NULL
"""

USER_MAP_SQL = r"""
SELECT number_column, length(text_column)::INT AS text_length FROM typed_records
"""

WORD_COUNTS_RECONCILE_SQL = rf"""
WITH stored AS (
  SELECT fields[1] AS word, sum(TRY_CAST(trim(fields[2], ' ') AS BIGINT))::DECIMAL(38,0) AS stored_count
  FROM unload_rows
  WHERE source_table = 'analytics.text.word_counts' AND len(fields) = 2
    AND regexp_full_match(trim(fields[2], ' '), '[+-]?[0-9]+')
    AND TRY_CAST(trim(fields[2], ' ') AS BIGINT) IS NOT NULL
  GROUP BY ALL)
SELECT word, stored_count, "count" AS text_count
FROM stored FULL JOIN ({WORD_COUNT_SQL}) USING (word)
WHERE stored_count IS DISTINCT FROM "count"
"""

WORD_COUNTS_UNLOAD_EXPORT_SQL = r"""
SELECT coalesce(fields[1], 'null') || ': ' || CAST(CAST(trim(fields[2], ' ') AS BIGINT) AS VARCHAR) AS line
FROM unload_rows
WHERE source_table = 'analytics.text.word_counts' AND len(fields) = 2
  AND regexp_full_match(trim(fields[2], ' '), '[+-]?[0-9]+')
  AND TRY_CAST(trim(fields[2], ' ') AS BIGINT) IS NOT NULL
"""

def _double_ok_sql(f: str) -> str:
    return (f"({f} IS NULL OR regexp_full_match(trim({f}, ' '), "
            r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
            f" OR trim({f}, ' ') IN ('NaN', 'Infinity', '-Infinity'))")


def _double_value_sql(f: str) -> str:
    t = f"trim({f}, ' ')"
    return (f"CASE WHEN {f} IS NULL THEN NULL WHEN TRY_CAST({t} AS DOUBLE) IS NOT NULL "
            f"THEN CAST({t} AS DOUBLE) WHEN starts_with({t}, '-') THEN '-Infinity'::DOUBLE "
            f"ELSE 'Infinity'::DOUBLE END")


RIDE_POINTS_UNLOAD_SQL = f"""
SELECT file_name, row_no, fields[1] AS ride_id, {_double_value_sql('fields[2]')} AS long,
       {_double_value_sql('fields[3]')} AS lat
FROM unload_rows
WHERE source_table = 'analytics.mobility.ride_points' AND len(fields) = 3
  AND {_double_ok_sql('fields[2]')} AND {_double_ok_sql('fields[3]')}
"""

RENDER_RANGE_SQL = r"""
SELECT 'test' || n || ' ' || n || ' True' AS line
FROM range(1, 1 + (SELECT count(*) FROM typed_records)) t(n)
"""

VALID_TYPED_SQL = r"""
SELECT * FROM typed_records WHERE number_column IS NOT NULL AND boolean_column IS NOT NULL
"""

TYPED_RECORDS_MERGE_SQL = rf"""
WITH changes AS ({VALID_TYPED_SQL})
SELECT text_column, number_column, boolean_column FROM changes
UNION ALL
SELECT text_column, number_column, boolean_column FROM ({DECODE_FIELDS_SQL})
WHERE number_column NOT IN (SELECT number_column FROM changes)
"""

SCHEMA_CONFORM_SQL = r"""
SELECT text_column, CAST(number_column AS DECIMAL(18,0)) AS number_column, boolean_column
FROM typed_records
WHERE (text_column IS NULL OR length(text_column) <= 16) AND number_column IS NOT NULL
  AND abs(number_column) < 1e18
"""

TYPED_RECORDS_SQL = r"""
SELECT text_column, number_column, boolean_column FROM typed_records
"""

SEQUENCE_SOURCE_SQL = r"""
SELECT n AS id FROM range(1, 1 + (SELECT count(*) FROM typed_records)) t(n)
"""

DERIVE_RECORDS_SQL = r"""
SELECT 'test' || n AS text_column, n::DECIMAL(38,0) AS number_column, true AS boolean_column
FROM range(1, 1 + (SELECT count(*) FROM typed_records)) t(n)
"""

DECLARED_TABLES_CREATE_SQL = r"""
WITH cols AS (
  SELECT table_name, descriptor,
         unnest(range(json_array_length(descriptor, '$.schema')::BIGINT)) AS i
  FROM declared_schemas),
c AS (SELECT table_name, i, json_extract(descriptor, '$.schema[' || i || ']') AS col FROM cols)
SELECT table_name, (i + 1)::INT AS position, json_extract_string(col, '$.name') AS column_name,
  CASE json_extract_string(col, '$.dataType.type')
    WHEN 'text' THEN CASE WHEN coalesce(json_type(col, '$.dataType.length'), 'NULL') = 'NULL'
                          THEN 'string'
                          ELSE 'varchar(' || json_extract_string(col, '$.dataType.length') || ')' END
    WHEN 'integer' THEN 'decimal(' || json_extract_string(col, '$.dataType.precision') || ','
                        || json_extract_string(col, '$.dataType.scale') || ')'
    ELSE json_extract_string(col, '$.dataType.type') END AS data_type,
  json_extract(col, '$.nullable')::BOOLEAN AS nullable
FROM c
"""

DECODE_REJECTS_SQL = r"""
WITH c0 AS (
  SELECT table_name, descriptor,
         unnest(range(json_array_length(descriptor, '$.schema')::BIGINT)) AS i
  FROM declared_schemas),
cols AS (
  SELECT table_name, (i + 1)::INT AS position,
         json_extract_string(descriptor, '$.schema[' || i || '].dataType.type') AS kind,
         TRY_CAST(json_extract_string(descriptor, '$.schema[' || i || '].dataType.length') AS INT) AS len,
         TRY_CAST(json_extract_string(descriptor, '$.schema[' || i || '].dataType.precision') AS INT) AS prec,
         json_extract(descriptor, '$.schema[' || i || '].nullable')::BOOLEAN AS nullable
  FROM c0),
ncols AS (SELECT table_name, count(*) AS n FROM cols GROUP BY table_name),
r AS (SELECT u.source_table, u.file_name, u.row_no, u.fields, n.n
      FROM unload_rows u JOIN ncols n ON u.source_table = n.table_name),
fields AS (
  SELECT r.source_table, r.file_name, r.row_no, c.position, c.kind, c.len, c.prec, c.nullable,
         r.fields[c.position] AS f
  FROM r JOIN cols c ON c.table_name = r.source_table
  WHERE len(r.fields) = r.n),
failing AS (
  SELECT source_table, file_name, row_no, min(position) AS position FROM fields
  WHERE CASE WHEN f IS NULL THEN NOT nullable
             WHEN kind = 'text' THEN len IS NOT NULL AND length(f) > len
             WHEN kind = 'integer' THEN NOT regexp_full_match(trim(f, ' '), '[+-]?[0-9]{1,' || prec || '}')
             WHEN kind = 'boolean' THEN lower(f) NOT IN ('true', 'false')
             WHEN kind = 'double' THEN NOT (
                 regexp_full_match(trim(f, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 OR trim(f, ' ') IN ('NaN', 'Infinity', '-Infinity'))
        END
  GROUP BY ALL)
SELECT source_table, file_name, row_no, position::INT AS position FROM failing
UNION ALL
SELECT source_table, file_name, row_no, 0 AS position FROM r WHERE len(fields) <> n
"""

UNLOADED_TABLES_RESTORE_SQL = rf"""
WITH rejected AS (SELECT source_table, count(*) AS n FROM ({DECODE_REJECTS_SQL}) GROUP BY ALL),
unloaded AS (SELECT source_table, count(*) AS n FROM unload_rows GROUP BY ALL)
SELECT coalesce(d.table_name, u.source_table) AS table_name,
       CASE WHEN d.table_name IS NULL THEN 0 ELSE coalesce(u.n, 0) - coalesce(r.n, 0) END::BIGINT AS rows_loaded,
       CASE WHEN d.table_name IS NULL THEN u.n ELSE coalesce(r.n, 0) END::BIGINT AS rows_rejected
FROM declared_schemas d FULL JOIN unloaded u ON d.table_name = u.source_table
LEFT JOIN rejected r ON r.source_table = u.source_table
"""
