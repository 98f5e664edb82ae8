"""Streaming ride ingest: message stream -> staged CSV files -> table.

One Structured Streaming query does it all.  Upstream of the sink, messages
already delivered (same ``msg_id``) are dropped by Spark's state store.  Each
micro-batch then, in ``foreachBatch``:

1. parses the payloads once and keeps the batch cached while it is used;
2. stages the valid rows as CSV lines under ``stage/run_id=R/batch_id=B/``,
   capped at ``max_rows_per_file`` rows per file, optionally through a fixed
   number of shards (``shard=k`` sub-folders, each with at most one file that
   is not full, however many tasks write it);
3. loads the staged files into the target table's partition for (R, B),
   binding ``latitude`` -> ``lat`` and ``longitude`` -> ``long`` by name;
4. writes invalid messages, with their reason, to the rejects table (the
   target's name with a ``_rejects`` suffix), and optional per-batch side
   outputs (load audit, per-ride partial counts,
   distinct-ride sketches).

Every write of step 2-4 overwrites the folder or partition of its own
(run, batch), so a micro-batch replayed after a crash -- Spark replays the
same offsets under the same batch id -- replaces its earlier output instead of
adding to it: the table ends as if the stream never stopped.  The run id is
drawn once per checkpoint and stored beside it, so it is stable across
restarts and distinct between queries.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lodestage.functions.render import (carries_unquoted, double_text, quoted_csv_field,
                                        unquoted_csv_line)
from lodestage.operators.mappers import map_records
from lodestage.sources.messages import parse_rides, read_message_stream
from lodestage.sources.schemas import DeclaredColumn, DeclaredSchema
from lodestage.sources.small_files import tasks_write, write_lines
from lodestage.sources.tables import Warehouse

log = logging.getLogger("lodestage.ingest")

BATCH_COLUMN = "load_batch"
REJECTS_SCHEMA = DeclaredSchema((
    DeclaredColumn("msg_id", "string", True), DeclaredColumn("publish_time", "timestamp", True),
    DeclaredColumn("payload", "string", True), DeclaredColumn("reason", "string", True)))
STAGED_SCHEMA = "ride_id string, latitude double, longitude double"
# LF as the fixed record separator keeps CR and CRLF inside quoted ids intact.
STAGE_READ_OPTIONS = {"quote": '"', "escape": '"', "multiLine": "true", "mode": "FAILFAST",
                      "lineSep": "\n",
                      "header": "false", "ignoreLeadingWhiteSpace": "false",
                      "ignoreTrailingWhiteSpace": "false", "nullValue": "\u0000",
                      # For each file the parser sets aside room for this many characters
                      # and columns; the defaults cost more than reading a small file.
                      "inputBufferSize": "16384", "maxColumns": "16"}
MAX_WRITERS = 1000
ROWS_PER_LOAD_TASK = 100_000


def stable_run_id(spark: SparkSession, checkpoint: str) -> str:
    """The run id stored with a checkpoint; drawn and stored on first use."""
    path = f"{checkpoint}/lodestage_run_id"
    try:
        row = spark.read.text(path).first()
        if row is not None:
            return row.value
    except AnalysisException:
        pass
    run_id = uuid.uuid4().hex
    spark.createDataFrame([(run_id,)], "value string").coalesce(1).write.mode("overwrite").text(path)
    return run_id


def shard_of(msg_id: str, shards: int) -> Column:
    return F.pmod(F.xxhash64(msg_id), F.lit(shards)).alias("shard")


def deal_to_writers(lines: DataFrame, shards: int, rows_per_file: int, n_lines: int) -> DataFrame:
    """(shard, value) of ``lines`` (msg_id, value), partitioned so that many tasks write each
    shard and still all its files but one are full.

    The lines of a shard are dealt to writers.  Each keeps as many as fill its files to
    the last row; what is left over from all of them goes to one more writer.
    """
    writers = max(1, min(MAX_WRITERS, n_lines // (10 * rows_per_file)) // shards)
    dealt = (lines.withColumn("shard", shard_of("msg_id", shards))
             .withColumn("writer", F.pmod(F.hash("msg_id"), F.lit(writers))))
    of_writer = Window.partitionBy("shard", "writer")
    counted = (dealt.withColumn("place", F.row_number().over(of_writer.orderBy("msg_id")))
               .withColumn("n", F.count(F.lit(1)).over(of_writer)))
    left_over = F.col("place") > F.col("n") - F.col("n") % rows_per_file
    return (counted.withColumn("writer", F.when(left_over, -1).otherwise(F.col("writer")))
            .repartition(shards * writers, "shard", "writer").select("shard", "value"))


@dataclass
class RideIngest:
    """Stage and load a ride message stream into a catalog table."""

    spark: SparkSession
    warehouse: Warehouse
    table: str
    schema: DeclaredSchema
    root: str
    quoted: bool = True
    shards: int | None = None
    max_rows_per_file: int = 1_000_000
    side_outputs: frozenset = field(default_factory=frozenset)
    dedup_watermark: str | None = None
    mapper: object = None
    stage: str | None = None
    # Whether an invalid message stops the stream, before any of its micro-batch loads.
    strict: bool = False

    def __post_init__(self) -> None:
        self.root = self.root.rstrip("/")
        self.checkpoint = f"{self.root}/checkpoint"
        # Several runs may share one stage folder; each stages under its own run id.
        self.stage = (self.stage or f"{self.root}/stage").rstrip("/")
        self.outputs = f"{self.root}/side"
        self.run_id = stable_run_id(self.spark, self.checkpoint)
        # Rows of the micro-batch that was staged last; its load takes tasks to match.
        self.n_staged = 0
        self.warehouse.create(self.table, self.schema, partition_column=BATCH_COLUMN)
        if BATCH_COLUMN not in self.warehouse.read(self.table).columns:
            raise ValueError(f"table {self.table} is not partitioned by {BATCH_COLUMN}; a "
                             "streaming load needs it to replace a replayed micro-batch")
        self.rejects_table = f"{self.table}_rejects"
        self.warehouse.create(self.rejects_table, REJECTS_SCHEMA, partition_column=BATCH_COLUMN)

    # -- the stream -------------------------------------------------------------
    def stream(self, messages: DataFrame) -> DataFrame:
        if self.dedup_watermark:
            return (messages.withWatermark("publish_time", self.dedup_watermark)
                    .dropDuplicatesWithinWatermark(["msg_id"]))
        return messages.dropDuplicates(["msg_id"])

    def start(self, messages: DataFrame, trigger_seconds: float = 3.0) -> StreamingQuery:
        return (self.stream(messages).writeStream
                .foreachBatch(self.process_batch)
                .option("checkpointLocation", self.checkpoint)
                .trigger(processingTime=f"{trigger_seconds} seconds")
                .start())

    def run(self, source: str, trigger_seconds: float = 3.0,
            max_files_per_trigger: int | None = None) -> None:
        """Ingest everything available under ``source``, then stop."""
        q = self.start(read_message_stream(self.spark, source, max_files_per_trigger),
                       trigger_seconds)
        try:
            q.processAllAvailable()
        finally:
            q.stop()
        if q.exception() is not None:
            raise q.exception()

    # -- one micro-batch --------------------------------------------------------
    def batch_tag(self, batch_id: int) -> str:
        return f"{self.run_id}-{batch_id:012d}"

    def stage_dir(self, batch_id: int) -> str:
        return f"{self.stage}/run_id={self.run_id}/batch_id={batch_id}"

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        parsed = self.to_cache(parse_rides(batch)).persist()
        try:
            self.process_parsed(parsed, batch_id)
        finally:
            parsed.unpersist()

    @property
    def loads_all_valid(self) -> bool:
        """Whether each valid message becomes a row of the table, made of its ride fields only."""
        return self.quoted and self.mapper is None

    def to_cache(self, parsed: DataFrame) -> DataFrame:
        """``parsed`` without the payload texts that no later step reads: rejects keep theirs."""
        if not self.loads_all_valid:
            return parsed
        return parsed.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))

    def process_parsed(self, parsed: DataFrame, batch_id: int) -> None:
        """Stage and load the parsed messages of a micro-batch, which are cached."""
        if self.strict:
            first = parsed.where(F.col("reason").isNotNull()).select("msg_id", "reason").first()
            if first is not None:
                raise ValueError(f"message {first.msg_id} is invalid: {first.reason}")
        # Counted while staging, for the per-batch load report.
        totals = Observation(f"ingest_{self.run_id}_{batch_id}")
        self.stage_batch(parsed.observe(totals, F.count(F.lit(1)).alias("messages"),
                                        F.count_if(F.col("reason").isNull()).alias("valid")), batch_id)
        m = totals.get
        self.n_staged = m["valid"]
        self.load_batch(batch_id)
        self.write_rejects(parsed, batch_id)
        self.write_side_outputs(parsed, batch_id)
        log.info("run %s batch %d: %d new messages, %d valid, %d invalid",
                 self.run_id, batch_id, m["messages"], m["valid"], m["messages"] - m["valid"])

    def staged_lines(self, parsed: DataFrame) -> DataFrame:
        valid = parsed.where(F.col("reason").isNull())
        if self.mapper is not None:
            # A caller's record function over (msg_id, publish_time, ride_id,
            # latitude, longitude); it must keep those columns' names.
            valid = map_records(valid, self.mapper)
        lat, lon = double_text("latitude"), double_text("longitude")
        if self.quoted:
            line = F.concat(quoted_csv_field("ride_id"), F.lit(","), lat, F.lit(","), lon)
        else:
            valid = valid.where(carries_unquoted("ride_id"))
            line = unquoted_csv_line(F.col("ride_id"), lat, lon)
        return valid.select("msg_id", line.alias("value"))

    def stage_batch(self, parsed: DataFrame, batch_id: int) -> None:
        lines, folder = self.staged_lines(parsed), self.stage_dir(batch_id)
        if not self.shards:
            lines = lines.select("value")
        elif tasks_write(self.spark, folder, self.max_rows_per_file):
            lines = lines.select(shard_of("msg_id", self.shards), "value")
        else:
            n_valid = parsed.where(F.col("reason").isNull()).count()
            lines = deal_to_writers(lines, self.shards, self.max_rows_per_file, n_valid)
        write_lines(lines, folder, self.max_rows_per_file)

    def read_staged(self, batch_id: int | None = None) -> DataFrame:
        path = self.stage_dir(batch_id) if batch_id is not None else self.stage
        opts = dict(STAGE_READ_OPTIONS)
        if self.quoted:
            return self.spark.read.schema(STAGED_SCHEMA).options(**opts).csv(path)
        opts.update(quote="\u0000", multiLine="false")
        return self.spark.read.schema(STAGED_SCHEMA).options(**opts).csv(path)

    def load_batch(self, batch_id: int) -> None:
        # Spark plans a task for every few small files, and each would write a file of the table.
        tasks = max(self.spark.sparkContext.defaultParallelism, -(-self.n_staged // ROWS_PER_LOAD_TASK))
        staged = self.read_staged(batch_id).coalesce(tasks)
        by_name = {"ride_id": F.col("ride_id"), "lat": F.col("latitude"),
                   "long": F.col("longitude")}
        rows = staged.select(*[by_name[c].alias(c) for c in self.schema.names])
        self.warehouse.overwrite_partition(rows, self.table, BATCH_COLUMN, self.batch_tag(batch_id))

    def write_rejects(self, parsed: DataFrame, batch_id: int) -> None:
        bad = parsed.where(F.col("reason").isNotNull())
        if not self.quoted:
            bad = bad.unionByName(
                parsed.where(F.col("reason").isNull() & ~carries_unquoted("ride_id"))
                .withColumn("reason", F.lit("unquotable")))
        rows = bad.select("msg_id", "publish_time", F.col("value").alias("payload"), "reason")
        self.warehouse.overwrite_partition(rows, self.rejects_table, BATCH_COLUMN,
                                           self.batch_tag(batch_id))

    def write_side_outputs(self, parsed: DataFrame, batch_id: int) -> None:
        tag = self.batch_tag(batch_id)
        valid = parsed.where(F.col("reason").isNull())
        if "per_ride" in self.side_outputs:
            (valid.groupBy("ride_id").agg(F.count(F.lit(1)).alias("n_points"),
                                          F.max("publish_time").alias("last_publish"))
             .write.mode("overwrite").parquet(f"{self.outputs}/per_ride/{BATCH_COLUMN}={tag}"))
        if "sketch" in self.side_outputs:
            (valid.agg(F.hll_sketch_agg("ride_id", 16).alias("sketch"),
                       F.count(F.lit(1)).alias("n_messages"))
             .write.mode("overwrite").parquet(f"{self.outputs}/sketch/{BATCH_COLUMN}={tag}"))
        if "audit" in self.side_outputs:
            (valid.agg(F.count(F.lit(1)).alias("n_rows"),
                       F.min("publish_time").alias("first_publish"),
                       F.max("publish_time").alias("last_publish"))
             .select(F.lit(self.run_id).alias("run_id"), F.lit(batch_id).cast("bigint").alias("batch_id"),
                     "n_rows", "first_publish", "last_publish",
                     F.current_timestamp().alias("visible_at"))
             .write.mode("overwrite").parquet(f"{self.outputs}/audit/{BATCH_COLUMN}={tag}"))

    # -- results ----------------------------------------------------------------
    def table_rows(self) -> DataFrame:
        return self.warehouse.read(self.table).select(*self.schema.names)

    def read_rejects(self) -> DataFrame:
        return self.warehouse.read(self.rejects_table).drop(BATCH_COLUMN)

    def read_side(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.outputs}/{name}").drop(BATCH_COLUMN)
