"""Restoring many tables from one collection of unloaded rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestage.functions.fields import decode_fields
from lodestage.sources.schemas import DeclaredSchema
from lodestage.sources.tables import Warehouse

PART = "restored_part"


def restore_tables(warehouse: Warehouse, unloaded: DataFrame, schemas: dict[str, DeclaredSchema],
                   stage: str) -> DataFrame:
    """Replace the rows of every table in ``schemas`` with those of ``unloaded`` (source_table,
    file_name, row_no, fields) that decode under its schema.  Missing tables are created.

    ``unloaded`` is read once: each row is decoded under its own table's schema and staged in
    that table's folder below ``stage``, a new folder.  The tables are then filled from their
    folders, one after another, and each keeps its old rows until it has its new ones.

    Returns the rows that didn't decode: source_table, file_name, row_no and the position of
    the first field at fault, which is 0 for a wrong number of fields and null for a table
    without a schema.
    """
    position, part, rows = F.lit(None).cast("int"), F.lit("rejects"), []
    for number, (name, schema) in enumerate(schemas.items()):
        values, failed = decode_fields(F.col("fields"), schema)
        here = F.col("source_table") == name
        fits = here & failed.isNull()
        position = F.when(here, failed).otherwise(position)
        part = F.when(fits, F.lit(f"table-{number}")).otherwise(part)
        rows.append(F.when(fits, F.struct(*values)).alias(f"row_{number}"))
    staged = unloaded.select("source_table", "file_name", "row_no", position.alias("position"), *rows, part.alias(PART))
    staged.write.partitionBy(PART).parquet(stage)

    stored = unloaded.sparkSession.read.schema(staged.schema).parquet(stage)
    for number, (name, schema) in enumerate(schemas.items()):
        warehouse.create(name, schema)
        warehouse.replace_rows(stored.where(F.col(PART) == f"table-{number}").select(f"row_{number}.*"), name)
    return stored.where(F.col(PART) == "rejects").select("source_table", "file_name", "row_no", "position")
