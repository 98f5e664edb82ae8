"""Stages: folders of files that rows pass through between a job and a table.

CSV staging is lossless with these settings:

* every field is quoted and a quote inside a field is doubled, so commas,
  quotes, CR and LF survive (the reader runs in multi-line mode with LF as
  the record separator, which leaves CR and CRLF inside fields alone);
* NULL is written as ``\\N`` and the empty text as ``""``, so the two stay
  apart; backslashes inside texts are doubled on write and undone on read,
  so a literal ``\\N`` text does not read back as NULL;
* no trimming of leading or trailing white space on either side;
* the reader is given the schema and fails on the first malformed record.

Multi-line CSV files cannot be split between tasks, so each file is capped at
``max_rows_per_file`` rows; Parquet stages split freely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

NULL_TOKEN = r"\N"

CSV_WRITE_OPTIONS = {
    "header": "false", "quote": '"', "escape": '"', "quoteAll": "true",
    "nullValue": NULL_TOKEN, "emptyValue": '""', "lineSep": "\n", "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}

CSV_READ_OPTIONS = {
    "header": "false", "quote": '"', "escape": '"', "nullValue": NULL_TOKEN,
    "emptyValue": "", "multiLine": "true", "mode": "FAILFAST", "encoding": "UTF-8",
    # A fixed record separator also keeps the reader from rewriting CR and
    # CRLF inside quoted fields as LF.
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}

DEFAULT_MAX_ROWS_PER_FILE = 1_000_000


def _escape_texts(df: DataFrame) -> DataFrame:
    return df.select(*[
        F.replace(F.col(f.name), F.lit("\\"), F.lit("\\\\")).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in df.schema.fields])


def _unescape_texts(df: DataFrame) -> DataFrame:
    return df.select(*[
        F.replace(F.col(f.name), F.lit("\\\\"), F.lit("\\")).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in df.schema.fields])


def write_stage(df: DataFrame, path: str, fmt: str = "parquet",
                max_rows_per_file: int = DEFAULT_MAX_ROWS_PER_FILE,
                partition_by: list[str] | None = None) -> str:
    """Write rows as files under ``path`` (a fresh folder); returns ``path``."""
    writer = df
    if fmt == "csv":
        writer = _escape_texts(df)
    w = writer.write.mode("errorifexists").option("maxRecordsPerFile", max_rows_per_file)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if fmt == "csv":
        w.options(**CSV_WRITE_OPTIONS).csv(path)
    elif fmt == "parquet":
        w.parquet(path)
    else:
        raise ValueError(f"unsupported stage format {fmt!r}")
    return path


def read_stage(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read a stage folder with a declared schema (never inferred)."""
    if fmt == "csv":
        df = spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
        return _unescape_texts(df)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    raise ValueError(f"unsupported stage format {fmt!r}")


def csv_round_trip(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a CSV stage at ``path`` and read it back with its schema."""
    write_stage(df, path, "csv")
    return read_stage(df.sparkSession, path, df.schema, "csv")
