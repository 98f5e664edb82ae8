"""Reading the result of a parameterized query in place of a whole table.

Parameters are bound as values by Spark's SQL parser (named ``:markers``),
never spliced into the text, so a value holding a quote is just a value; the
table name is bound through ``IDENTIFIER``.  Filters in the query reach the
Parquet scan like any other predicate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Staged lines of one run from a given micro-batch on.
STAGED_LINES_QUERY = """
SELECT run_id, batch_id, file_name, line_no, line
FROM IDENTIFIER(:table)
WHERE run_id = :run AND batch_id >= :min_batch
"""


def query_scan(spark: SparkSession, query: str, **params) -> DataFrame:
    """Run ``query`` with named parameters bound as values."""
    return spark.sql(query, args=params)


def busiest_run(stage_lines: DataFrame) -> str | None:
    """The run id with the most staged lines (ties: the smallest id)."""
    row = (stage_lines.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), F.asc("run_id")).select("run_id").first())
    return row.run_id if row else None
