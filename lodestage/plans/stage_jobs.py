"""Jobs over ``stage_files`` (run_id, batch_id, file_name, line_no, line, staged_at)
read as a table: audits of what a continuous load will find in its stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestage.session import read_input


def stage_replay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(run_id, batch_id, n_copies, loaded_file, n_lines): per staged micro-batch,
    how many files hold it (more than one means a replay), which file a load
    takes (the earliest staged, ties to the smallest name) and its line count.

    Lines are first reduced per file, so the per-batch step sees one row per
    file, and a batch with many lines is pre-aggregated like any other.
    """
    lines = read_input(spark, tables_dir, "stage_files")
    files = lines.groupBy("run_id", "batch_id", "file_name").agg(
        F.min("staged_at").alias("staged_at"), F.count(F.lit(1)).alias("n_lines"))
    first = F.min_by(F.struct("file_name", "n_lines"), F.struct("staged_at", "file_name"))
    per_batch = files.groupBy("run_id", "batch_id").agg(
        F.count(F.lit(1)).alias("n_copies"), first.alias("first"))
    return per_batch.select("run_id", "batch_id", "n_copies",
                            F.col("first.file_name").alias("loaded_file"),
                            F.col("first.n_lines").alias("n_lines"))


STAGE_REPLAY_REPORT_SQL = r"""
WITH files AS (
  SELECT run_id, batch_id, file_name, min(staged_at) AS staged_at, count(*)::BIGINT AS n_lines
  FROM stage_files GROUP BY ALL),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY run_id, batch_id)::BIGINT AS n_copies,
         row_number() OVER (PARTITION BY run_id, batch_id ORDER BY staged_at, file_name) AS k
  FROM files)
SELECT run_id, batch_id, n_copies, file_name AS loaded_file, n_lines FROM ranked WHERE k = 1
"""
