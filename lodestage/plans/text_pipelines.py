"""Multi-step text pipelines: counting with side metrics, the stored-counts
round trip, and writing text files."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestage.functions.fields import decode_fields
from lodestage.functions.render import count_line
from lodestage.operators.line_stats import LineMetrics
from lodestage.operators.words import count_words
from lodestage.plans.record_jobs import WORD_COUNTS_TABLE, fresh_warehouse
from lodestage.plans.text_jobs import corpus_lines
from lodestage.session import fresh_dir
from lodestage.sources.schemas import DeclaredColumn, DeclaredSchema, declared_schema, read_declared
from lodestage.sources.stage import read_stage, write_stage
from lodestage.sources.tables import Warehouse
from lodestage.sources.textfiles import read_lines, read_matched_lines, write_lines

log = logging.getLogger("lodestage")


METRICS = ("n_lines bigint, blank_lines bigint, len_sum bigint, len_min bigint, len_max bigint, "
           "len_mean double")


def report_metrics(metrics: LineMetrics, folder: str, spark: SparkSession) -> dict:
    """Log the side metrics once and store them as JSON in ``folder``."""
    m = metrics.get()
    log.info("lines read %s, blank lines %s, line length count %s sum %s min %s max %s mean %s",
             m["n_lines"], m["blank_lines"], m["n_lines"], m["len_sum"], m["len_min"],
             m["len_max"], m["len_mean"])
    spark.createDataFrame([m], METRICS).coalesce(1).write.json(folder)
    return m


def count_words_with_metrics(lines: DataFrame, line: str = "line") -> tuple[DataFrame, LineMetrics]:
    """Word counts plus side metrics of the same pass over the lines.

    The metrics (lines read, blank lines, length count/sum/min/max/mean) are
    observed on the lines below the aggregation and become available once the
    counts have been computed; Spark merges only successful task attempts, so
    a retried task does not count its lines twice.
    """
    metrics = LineMetrics()
    return count_words(metrics.attach(lines, line), line), metrics


def word_count_with_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(word, count), with blank-line and line-length metrics from the same pass.

    The counts are written once to a Parquet folder: that pass fills the
    metrics, which are stored beside the counts, and the returned DataFrame
    reads the written counts.
    """
    counts, metrics = count_words_with_metrics(corpus_lines(spark, tables_dir).select("line"))
    out = fresh_dir(spark, "word-count-metrics")
    counts.write.parquet(f"{out}/counts")
    report_metrics(metrics, f"{out}/metrics", spark)
    return spark.read.parquet(f"{out}/counts")


# Stored counts keep the count as text, per the table's declared schema; it
# is parsed as a 64-bit integer on the way back.
READ_BACK = DeclaredSchema((DeclaredColumn("word", "string", True),
                            DeclaredColumn("count", "bigint", False)))


STORED_COUNTS = DeclaredSchema((DeclaredColumn("word", "string", True), DeclaredColumn("count", "string", True)))


def store_and_export_counts(lines: DataFrame, warehouse: Warehouse, table: str, schema: DeclaredSchema,
                            output: str | None = None) -> DataFrame:
    """(line): count the words of ``lines``, replace the rows of ``table`` with them, read the
    table back through a CSV stage, and export 'word: count' text files.

    Steps: counts with side metrics in one pass; the table is created from its
    declared schema if missing; the load stages the rows as Parquet files,
    validated while staging, and the table switches to them; the unload
    writes the table to a CSV stage and decodes it; the export writes text
    files, which are what this job returns.  They go to a new folder below ``output``, or
    beside the stage.  A stored row that doesn't decode stops the job.
    """
    spark = warehouse.spark
    counts, metrics = count_words_with_metrics(lines)
    as_text = counts.select(F.col("word"), F.col("count").cast("string").alias("count"))
    result = warehouse.load(as_text, table, mode="truncate", create="if_needed", schema=schema)
    report_metrics(metrics, f"{result.stage_path}/metrics", spark)

    unload = f"{result.stage_path}/unload"
    stored = warehouse.read(table)
    write_stage(stored, unload, "csv")
    fields = read_stage(spark, unload, stored.schema, "csv")
    values, failed = decode_fields(F.array("word", "count"), READ_BACK)
    decoded = fields.where(F.assert_true(failed.isNull(), f"{table} holds a row that is no word count").isNull())
    export = f"{output.rstrip('/')}/export-{uuid.uuid4().hex[:12]}" if output else f"{result.stage_path}/export"
    write_lines(decoded.select(*values).select(count_line("word", "count").alias("line")), export)
    return read_lines(spark, export)


def word_count_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line): the words of all text lines, by way of the stored counts table."""
    schema = declared_schema(read_declared(spark, tables_dir), WORD_COUNTS_TABLE)
    return store_and_export_counts(corpus_lines(spark, tables_dir).select("line"),
                                   fresh_warehouse(spark, "word-count-roundtrip"), WORD_COUNTS_TABLE, schema)


def text_files_word_counts(warehouse: Warehouse, pattern: str, table: str, output: str) -> DataFrame:
    """(line): count the words of the text files that ``pattern`` matches, store the counts in
    ``table`` and export them as 'word: count' lines below ``output``.

    Files in matched folders don't count, and a pattern that matches no file is an error.
    Every run replaces the table's rows and exports to a folder of its own.
    """
    return store_and_export_counts(read_matched_lines(warehouse.spark, pattern), warehouse, table, STORED_COUNTS, output)


def text_sink(spark: SparkSession, tables_dir: str, files: int = 4) -> DataFrame:
    """(line): lines without CR or LF written as LF-terminated UTF-8 text files
    under a fresh prefix, in several files, and read back."""
    lines = corpus_lines(spark, tables_dir).where(~F.col("line").rlike("[\r\n]")).select("line")
    out = fresh_dir(spark, "text-sink")
    write_lines(lines, out, files=files)
    return read_lines(spark, out)


LEGACY_COUNTS_TABLE = "analytics.text.word_counts_legacy"


def legacy_word_counts_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(word, count): word counts replacing the rows of the legacy counts table,
    whose declared schema allows words of at most 64 characters and a
    38-digit count, both required.  Longer words are set aside in the load's
    rejects instead of failing the load or being truncated."""
    declared = read_declared(spark, tables_dir)
    schema = declared_schema(declared, LEGACY_COUNTS_TABLE)
    counts = count_words(corpus_lines(spark, tables_dir).select("line"))
    wh = fresh_warehouse(spark, "legacy-counts")
    result = wh.load(counts, LEGACY_COUNTS_TABLE, mode="truncate", create="if_needed",
                     schema=schema, strict=False)
    wh.load(result.rejects, f"{LEGACY_COUNTS_TABLE}_rejects",
            schema=DeclaredSchema.from_struct(result.rejects.schema).relaxed())
    return wh.read(LEGACY_COUNTS_TABLE)
