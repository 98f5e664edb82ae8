"""Generated inputs: an integer range and the test records derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def sequence(spark: SparkSession, start: int, stop: int) -> DataFrame:
    """(id): the integers from ``start`` up to ``stop``, exclusive, spread over
    the session's default parallelism."""
    return spark.range(start, stop)


def derive_test_records(ids: DataFrame, id_col: str = "id") -> DataFrame:
    """(text_column, number_column, boolean_column) = ('test' + n, n, true) per id."""
    n = F.col(id_col)
    return ids.select(F.concat(F.lit("test"), n.cast("string")).alias("text_column"),
                      n.cast("decimal(38,0)").alias("number_column"),
                      F.lit(True).alias("boolean_column"))
