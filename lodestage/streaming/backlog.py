"""Working off a backlog of messages in bounded micro-batches, with a log of every attempt.

A file stream takes whole files, so one large file is one large micro-batch.
``slice_messages`` copies waiting files into slices of at most so many rows, each of them
once across restarts, and ``BacklogIngest`` loads one slice per micro-batch.

``BacklogIngest`` also logs each attempt at a micro-batch as it ends, failed ones included.
An attempt that ends with the whole process leaves no row.
"""

from __future__ import annotations

import time
import uuid

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lodestage.functions.messages import payload_text, with_ride_fields
from lodestage.sources.messages import read_message_stream
from lodestage.streaming.ingest import BATCH_COLUMN, RideIngest

LOG_SCHEMA = "batch_id bigint, status string, n_messages bigint, n_loaded bigint, ended_at timestamp, duration_ms bigint"
LEAST_PARTITIONS = 16


def slice_messages(spark: SparkSession, source: str, root: str, limit: int) -> str:
    """Copy the message files under ``source`` that are new since the last call to slices of
    at most ``limit`` rows, and return the folder of all slices."""
    slices = f"{root.rstrip('/')}/slices/"
    query = (read_message_stream(spark, source).writeStream.format("parquet")
             .option("maxRecordsPerFile", limit).option("path", slices)
             .option("checkpointLocation", f"{root.rstrip('/')}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return slices


class BacklogIngest(RideIngest):
    """A ride ingest that logs what each attempt at a micro-batch read and loaded."""

    def stream(self, messages: DataFrame) -> DataFrame:
        """New messages, and beside them one empty row for each delivery, so that redelivered
        messages can be counted after they are dropped."""
        new = super().stream(messages).withColumn("delivery", F.lit(False))
        return new.unionByName(messages.select(F.lit(True).alias("delivery")), allowMissingColumns=True)

    def start(self, messages: DataFrame, trigger_seconds: float = 3.0) -> StreamingQuery:
        """Start with a few partitions for each core: every micro-batch writes state files for
        every partition, which takes longer than the rows of a bounded micro-batch.  A
        restart keeps the number that its checkpoint began with."""
        key, conf = "spark.sql.shuffle.partitions", self.spark.conf
        configured = conf.get(key)
        conf.set(key, min(int(configured), max(LEAST_PARTITIONS, 3 * self.spark.sparkContext.defaultParallelism)))
        try:
            return super().start(messages, trigger_seconds)
        finally:
            conf.set(key, configured)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        began = time.monotonic()
        texts = batch.select("msg_id", "publish_time", "delivery", payload_text(F.col("data")).alias("value"))
        parsed = self.to_cache(with_ride_fields(texts)).persist()
        n_messages, n_loaded, status = 0, 0, "failed"
        try:
            counts = parsed.agg(F.count_if("delivery").alias("n_messages"),
                                F.count_if(~F.col("delivery") & F.col("reason").isNull()).alias("n_valid")).first()
            n_messages = counts.n_messages
            self.process_parsed(parsed.where("not delivery").drop("delivery"), batch_id)
            n_loaded = counts.n_valid if self.loads_all_valid else self.count_loaded(batch_id)
            status = "loaded"
        finally:
            parsed.unpersist()
            duration = int((time.monotonic() - began) * 1000)
            attempt = pa.table({"batch_id": [batch_id], "status": [status], "n_messages": [n_messages],
                                "n_loaded": [n_loaded], "duration_ms": [duration]})
            (self.spark.createDataFrame(attempt).withColumn("ended_at", F.current_timestamp()).coalesce(1)
             .write.parquet(f"{self.root}/attempts/attempt={uuid.uuid4().hex}"))

    def count_loaded(self, batch_id: int) -> int:
        """The micro-batch's rows in the table.  They are as many as its valid messages, unless
        unquoted staging left some out or a mapper changed them."""
        return self.warehouse.read(self.table).where(F.col(BATCH_COLUMN) == self.batch_tag(batch_id)).count()

    def attempts(self) -> DataFrame:
        """(batch_id, attempt, status, n_messages, n_loaded, duration_ms): the log, where
        attempts at one micro-batch count from 1."""
        try:
            log = self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/attempts")
        except AnalysisException as err:  # nothing has been attempted yet
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            log = self.spark.createDataFrame([], LOG_SCHEMA)
        order = Window.partitionBy("batch_id").orderBy("ended_at")
        return log.where("n_messages > 0").select("batch_id", F.row_number().over(order).alias("attempt"),
                                                  "status", "n_messages", "n_loaded", "duration_ms")

    def loaded_batches(self) -> DataFrame:
        """(batch_id, n_messages, n_loaded) of each micro-batch that was loaded, once."""
        return (self.attempts().where("status = 'loaded'").groupBy("batch_id")
                .agg(F.max_by("n_messages", "attempt").alias("n_messages"), F.max_by("n_loaded", "attempt").alias("n_loaded")))
