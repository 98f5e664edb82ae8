"""Text files: one row per line in, one line per row out."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestage.session import fresh_dir


def write_lines(df: DataFrame, path: str, line: str = "line", files: int | None = None) -> str:
    """Write one LF-terminated UTF-8 line per row under ``path``.

    The output is a folder of part files, unordered; ``files`` sets how many, and
    otherwise each partition gives one (no shuffle).
    """
    out = df.select(F.col(line).alias("value"))
    if files:
        out = out.repartition(files)
    out.write.mode("errorifexists").option("lineSep", "\n").text(path)
    return path


def read_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """(line): every line of the files matched by ``pattern``, blank lines kept.

    LF, CRLF and CR all end a line; a pattern matching no file is an error.
    """
    return spark.read.text(pattern).withColumnRenamed("value", "line")


SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def plain_path(uri: Column) -> Column:
    """The path of a file's URI as Spark reports it, decoded, without scheme and host."""
    return F.regexp_replace(F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B"))), SCHEME, "")


def read_matched_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """(line): every line of the files that ``pattern`` itself matches.

    Spark also reads the files inside folders that a pattern matches; those are left out.
    """
    depth = lambda path: re.sub(SCHEME, "", path).count("/")
    lines, wanted = spark.read.text(pattern), depth(pattern)
    if not any(depth(path) == wanted for path in lines.inputFiles()):
        raise FileNotFoundError(f"no file matches {pattern}")
    here = F.regexp_count(plain_path(F.col("_metadata.file_path")), F.lit("/")) == wanted
    return lines.where(here).select(F.col("value").alias("line"))


def read_numbered_lines(spark: SparkSession, pattern: str | list[str], root: str,
                        recursive: bool = False, line_sep: str | None = None) -> DataFrame:
    """(path, line_no, line) for every line of the files matched by ``pattern``.

    ``path`` is the file's path below ``root`` (with a leading '/'), and
    ``line_no`` counts from 1 within the file.  With ``recursive``, every file
    below the folders matched by ``pattern`` is read.  A large file is read in
    several splits; each split's lines are numbered locally, and the split's
    offset within its file comes from a running sum over the (few) split
    line counts, so no file is ever funneled through one task.

    The files are read once, into the shared folder, and the stored lines are numbered.
    Where a file is split depends on the cluster's size, which may change between
    two reads.
    """
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower())
    if line_sep:
        reader = reader.option("lineSep", line_sep)
    raw = reader.text(pattern).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("seq"))
    stored = fresh_dir(spark, "text-lines")
    raw.write.parquet(stored)
    raw = spark.read.schema(raw.schema).parquet(stored)
    splits = raw.groupBy("file", "block").agg(F.min("seq").alias("first_seq"),
                                              F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("file").orderBy("block")
                             .rowsBetween(Window.unboundedPreceding, -1))
    offsets = splits.select("file", "block", "first_seq",
                            F.coalesce(before, F.lit(0)).alias("offset"))
    numbered = raw.join(offsets, ["file", "block"]).select(
        "file", (F.col("offset") + F.col("seq") - F.col("first_seq") + 1).alias("line_no"), "line")
    below = F.char_length(F.regexp_replace(F.lit(root.rstrip("/")), SCHEME, "")) + 1
    return numbered.select(F.substr(plain_path(F.col("file")), below).alias("path"),
                           F.col("line_no").cast("bigint"), "line")
