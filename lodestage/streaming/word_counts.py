"""Word counts kept up to date as lines or files arrive.

``StreamingWordCount`` counts a stream of lines.  Each micro-batch counts its
own lines (partially aggregated like any batch count) and writes them to the
batch's own partition of a counts table; a replayed micro-batch overwrites its
partition, so restarts neither lose nor double-count lines, and no per-word
state is held by the stream.  The running counts are the per-word sums over
the partitions.  ``compact`` (run automatically after a run once enough
partitions pile up) folds all partitions so far into one base version, after
which reads sum the base and only the newer partitions.

``IncrementalWordCount`` merges the counts of newly arrived files into a
stored counts table, each file counted once.  The table and the list of
counted files live in one versioned folder; a merge writes a new version and
then points the catalog table at it, so the counts and the list always change
together, and a failed merge leaves the previous version in place.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestage.operators.words import count_words

BATCH_COLUMN = "count_batch"


class StreamingWordCount:
    """Running word counts over a stream of lines; see the module notes.

    ``compact_after``: after a run, fold the per-batch partitions into a new
    base once more than this many have accumulated since the last one (None
    leaves compaction to explicit ``compact`` calls).
    """

    def __init__(self, spark: SparkSession, root: str, compact_after: int | None = 64) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.compact_after = compact_after
        self.deltas = f"{self.root}/deltas"
        self.checkpoint = f"{self.root}/checkpoint"

    def _write_batch(self, lines: DataFrame, batch_id: int) -> None:
        (count_words(lines).write.mode("overwrite")
         .parquet(f"{self.deltas}/{BATCH_COLUMN}={batch_id:012d}"))

    def run(self, lines: DataFrame, trigger_seconds: float | None = None) -> None:
        """Count a streaming DataFrame of lines until everything available is read."""
        writer = (lines.select("line").writeStream.foreachBatch(self._write_batch)
                  .option("checkpointLocation", self.checkpoint))
        if trigger_seconds:
            q = writer.trigger(processingTime=f"{trigger_seconds} seconds").start()
            try:
                q.processAllAvailable()
            finally:
                q.stop()
        else:
            q = writer.trigger(availableNow=True).start()
            q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
        if self.compact_after is not None and self._batches_since_base() > self.compact_after:
            self.compact()

    def _batches_since_base(self) -> int:
        _, base_upto = self._base()
        try:
            newer = self._deltas().where(F.col(BATCH_COLUMN) > F.lit(base_upto))
            return newer.select(BATCH_COLUMN).distinct().count()
        except AnalysisException:
            return 0

    def _deltas(self) -> DataFrame:
        return self.spark.read.schema(f"word string, count bigint, {BATCH_COLUMN} string") \
            .parquet(self.deltas)

    def _base(self) -> tuple[DataFrame | None, str]:
        """The newest compacted version and the last batch it covers."""
        try:
            versions = self.spark.read.schema("word string, count bigint, upto string") \
                .parquet(f"{self.root}/compacted")
            upto = versions.agg(F.max("upto")).first()[0]
        except AnalysisException:
            return None, ""
        if upto is None:
            return None, ""
        return versions.where(F.col("upto") == upto).select("word", "count"), upto

    def _totals(self, upto: str | None = None) -> DataFrame:
        base, base_upto = self._base()
        newer = self._deltas().where(F.col(BATCH_COLUMN) > F.lit(base_upto))
        if upto is not None:
            newer = newer.where(F.col(BATCH_COLUMN) <= F.lit(upto))
        parts = newer.select("word", "count")
        if base is not None:
            parts = base.unionByName(parts)
        return parts.groupBy("word").agg(F.sum("count").cast("bigint").alias("count"))

    def counts(self) -> DataFrame:
        """(word, count): the running totals over all counted lines."""
        return self._totals()

    def compact(self) -> None:
        """Fold the per-batch counts written so far into a new base version.

        Meant for between runs of the stream.  The new version is named by the
        last batch it covers and becomes the base only once fully written, so
        a failed compaction leaves the previous state readable.
        """
        upto = self._deltas().agg(F.max(BATCH_COLUMN)).first()[0]
        base, base_upto = self._base()
        if upto is None or upto <= base_upto:
            return
        self._totals(upto).write.mode("errorifexists").parquet(f"{self.root}/compacted/upto={upto}")


class IncrementalWordCount:
    """A stored counts table, merged with the counts of newly arrived files."""

    def __init__(self, spark: SparkSession, root: str, table: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.table = table

    def _current(self) -> str | None:
        if not self.spark.catalog.tableExists(self.table):
            return None
        loc = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.table}") \
            .where("col_name = 'Location'").first().data_type
        return loc.rsplit("/", 1)[0]

    def counted_files(self) -> DataFrame:
        current = self._current()
        if current is None:
            return self.spark.createDataFrame([], "path string")
        return self.spark.read.schema("path string").parquet(f"{current}/files")

    def counts(self) -> DataFrame:
        return self.spark.table(self.table)

    def merge(self, lines: DataFrame, path: str = "path", line: str = "line") -> None:
        """Add the words of the files in ``lines`` not counted before."""
        done = self.counted_files()
        arriving = lines.select(F.col(path).alias("path"), F.col(line).alias("line"))
        new_lines = arriving.join(done, "path", "left_anti")
        delta = count_words(new_lines)
        current = self._current()
        version = f"{self.root}/v-{uuid.uuid4().hex[:12]}"
        if current is None:
            merged = delta
        else:
            old = self.spark.table(self.table)
            merged = (old.join(delta.withColumnRenamed("count", "added"), "word", "full_outer")
                      .select("word", (F.coalesce("count", F.lit(0)) + F.coalesce("added", F.lit(0)))
                              .cast("bigint").alias("count")))
        merged.write.parquet(f"{version}/counts")
        done.unionByName(new_lines.select("path").distinct()).write.parquet(f"{version}/files")
        if current is None:
            db = self.table.split(".")[0] if "." in self.table else None
            if db:
                self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{self.root}/{db}'")
            self.spark.sql(f"CREATE TABLE {self.table} (word string, count bigint) USING parquet "
                           f"LOCATION '{version}/counts'")
        else:
            self.spark.sql(f"ALTER TABLE {self.table} SET LOCATION '{version}/counts'")
            self.spark.sql(f"REFRESH TABLE {self.table}")
