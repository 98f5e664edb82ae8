"""JDBC tables as load targets and scan sources, through Spark's JDBC data source.

* ``jdbc_scan`` reads a whole table in parallel ranges of a numeric column.
  The bounds come from the database (one ``min``/``max`` query), and Spark's
  range partitioning puts rows at or beyond the bounds in the first and last
  range, so every row is read exactly once whatever the number of ranges.
* ``jdbc_staged_load`` stages the rows as Parquet files first, validates them
  against the declared schema while staging, and only then writes the staged
  files to the database (replacing or appending).  The replace is the
  driver's truncate-and-insert: it is not one transaction, so the stage is
  kept for a retry.

Connection settings (url, user, password, driver) are passed through as
``properties``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lodestage.sources.schemas import DeclaredSchema
from lodestage.sources.stage import read_stage, write_stage
from lodestage.sources.tables import Warehouse, violations


def jdbc_scan(spark: SparkSession, url: str, table: str, column: str, num_partitions: int,
              properties: dict) -> DataFrame:
    """Read ``table`` split into ``num_partitions`` ranges of ``column``."""
    bounds = (spark.read.jdbc(url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b",
                              properties=properties).first())
    if bounds is None or bounds.lo is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=column, lowerBound=int(bounds.lo),
                           upperBound=int(bounds.hi) + 1, numPartitions=num_partitions,
                           properties=properties)


def jdbc_staged_load(df: DataFrame, url: str, table: str, schema: DeclaredSchema, stage: str,
                     properties: dict, mode: str = "truncate") -> str:
    """Stage ``df`` (validated against ``schema``) under ``stage``, then write
    the staged rows to the JDBC table; returns the stage folder."""
    from pyspark.sql import functions as F

    spark = df.sparkSession
    folder = f"{stage.rstrip('/')}/load-{uuid.uuid4().hex[:12]}"
    conformed = Warehouse(spark, stage).conform(df, schema)
    message = F.concat(F.lit(f"load into {table} breaks the declared schema at column "),
                       F.col("_violation"))
    checked = conformed.withColumn("_violation", violations(schema))
    guarded = checked.where(F.when(F.col("_violation").isNotNull(), F.raise_error(message))
                            .otherwise(F.lit(True)))
    write_stage(guarded.select(*schema.names), folder)
    staged = read_stage(spark, folder, schema.relaxed().struct)
    column_types = ", ".join(
        f"{c.name} {'VARCHAR(32672)' if c.data_type == 'string' else c.data_type.upper()}"
        for c in schema.columns)
    writer = staged.write.option("createTableColumnTypes", column_types)
    if mode == "truncate":
        writer = writer.mode("overwrite").option("truncate", "true")
    else:
        writer = writer.mode("append")
    writer.jdbc(url, table, properties=properties)
    return folder
