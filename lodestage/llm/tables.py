"""Intermediate results as tables in the folder that all machines share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lodestage.session import fresh_dir


def settle(df: DataFrame, purpose: str) -> DataFrame:
    """Compute ``df`` once and return it read back from the shared folder.

    Later steps then start from files that outlive any machine, not from the
    lineage and shuffle files of what came before.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
