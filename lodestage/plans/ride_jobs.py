"""Ride message jobs over ``ride_messages`` (msg_id, publish_time, data).

Batch jobs decode and validate every delivered message.  Streaming jobs read
the same table as a stream of files and run the staged ingest; they return
what the stream wrote once it has drained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestage.functions.messages import payload_text, rows_where, with_string_member
from lodestage.functions.render import (carries_unquoted, double_text, quoted_csv_field,
                                        unquoted_csv_line)
from lodestage.operators.sketches import quantiles
from lodestage.operators.tracks import busiest_moments, track_summary
from lodestage.operators.words import count_per_element as count_elements
from lodestage.plans.record_jobs import RIDE_POINTS_TABLE, fresh_warehouse
from lodestage.session import fresh_dir
from lodestage.sources.messages import (parse_rides, read_message_stream, read_messages,
                                        with_text)
from lodestage.sources.schemas import declared_schema, read_declared
from lodestage.sources.snapshots import SnapshotWarehouse
from lodestage.streaming.handoff import ManifestLoad, RideStaging
from lodestage.streaming.ingest import RideIngest
from lodestage.streaming.ride_state import HourlyActivity, LatestPositions, timed_rides


def messages_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/ride_messages.parquet"


def ride_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_messages(spark, messages_path(tables_dir))


RIDE_COLUMNS = ("msg_id", "ride_id", "latitude", "longitude")


def valid_rides(spark: SparkSession, tables_dir: str, cols=RIDE_COLUMNS) -> DataFrame:
    """``cols`` of the valid messages (every delivery).  Only those columns are
    carried past the validity test, so the scan reads no more than they need."""
    parsed = parse_rides(ride_messages(spark, tables_dir)).select(*cols, "reason")
    return rows_where(parsed, F.col("reason").isNull()).drop("reason")


# -- batch ------------------------------------------------------------------------

def stringify_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(msg_id, publish_time, value): every payload decoded as UTF-8 text."""
    return with_text(ride_messages(spark, tables_dir))


def json_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(msg_id, ride_id, latitude, longitude) of every valid delivered message."""
    return valid_rides(spark, tables_dir)


def delimited_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(msg_id, line): valid messages as unquoted 'ride_id,latitude,longitude'
    lines; ids holding a comma, CR or LF cannot be carried and are left out."""
    rides = valid_rides(spark, tables_dir).where(carries_unquoted("ride_id"))
    return rides.select("msg_id", unquoted_csv_line(
        F.col("ride_id"), double_text("latitude"), double_text("longitude")).alias("line"))


def unquoted_stage_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(msg_id, ride_id): valid messages (one per msg_id) that unquoted staging
    cannot carry."""
    rides = valid_rides(spark, tables_dir).where(~carries_unquoted("ride_id"))
    return rides.select("msg_id", "ride_id").dropDuplicates(["msg_id"])


def stream_quoted_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(msg_id, line): valid messages (one per msg_id) as quoted CSV lines."""
    rides = valid_rides(spark, tables_dir).dropDuplicates(["msg_id"])
    line = F.concat(quoted_csv_field("ride_id"), F.lit(","), double_text("latitude"),
                    F.lit(","), double_text("longitude"))
    return rides.select("msg_id", line.alias("line"))


def count_per_element(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(element, count): exact count of each ride_status value (NULL when the
    payload is not an object holding a string ride_status)."""
    messages = ride_messages(spark, tables_dir)
    text = messages.select(payload_text(F.col("data")).alias("value"),
                           F.is_valid_utf8(F.col("data").cast("string")).alias("readable"))
    elements = with_string_member(text, "ride_status", "element").select(
        F.when(F.col("readable"), F.col("element")).alias("element"))
    return count_elements(elements, "element")


def ride_rejects_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(reason, n_messages, first_publish, last_publish): the quarantine in
    summary, one row per reason over distinct invalid messages."""
    parsed = parse_rides(ride_messages(spark, tables_dir))
    bad = rows_where(parsed.select("msg_id", "publish_time", "reason"),
                     F.col("reason").isNotNull()).dropDuplicates(["msg_id"])
    return bad.groupBy("reason").agg(F.count(F.lit(1)).alias("n_messages"),
                                     F.min("publish_time").alias("first_publish"),
                                     F.max("publish_time").alias("last_publish"))


def ride_event_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(p, delay_s): approximate quantiles (KLL sketch, rank error about 0.04%) of the
    delay from a ride position's event time (its ``timestamp`` member) to the
    broker's publish time, over valid distinct messages with a readable event
    time; p = 1.0 gives the exact largest delay."""
    parsed = parse_rides(ride_messages(spark, tables_dir), extra=("timestamp",))
    valid = rows_where(parsed.select("msg_id", "publish_time", "timestamp", "reason"),
                       F.col("reason").isNull()).dropDuplicates(["msg_id"])
    # Unreadable event times give NULL delays, which the aggregates skip.
    delays = valid.select(
        ((F.unix_micros("publish_time") - F.unix_micros(F.try_to_timestamp("timestamp")))
         / 1e6).alias("delay_s"))
    # The sketch keeps the exact extremes, so p = 1.0 reads the largest delay.
    known = delays.where(F.col("delay_s").isNotNull())
    qs = quantiles(known, "delay_s", [0.5, 0.9, 0.99, 0.999, 1.0], kind="double")
    return qs.select("p", F.col("value").alias("delay_s"))


# -- streaming ----------------------------------------------------------------------

def _ingest(spark: SparkSession, tables_dir: str, purpose: str, **options) -> RideIngest:
    schema = declared_schema(read_declared(spark, tables_dir), RIDE_POINTS_TABLE)
    return RideIngest(spark, fresh_warehouse(spark, purpose), RIDE_POINTS_TABLE, schema,
                      fresh_dir(spark, purpose), **{"max_rows_per_file": 100} | options)


def ride_stream_ingest(spark: SparkSession, tables_dir: str,
                       trigger_seconds: float = 3.0) -> DataFrame:
    """(ride_id, long, lat): the ride points table after streaming every message
    through the stage (3 s trigger, at most 100 rows per staged file)."""
    ingest = _ingest(spark, tables_dir, "ride-ingest")
    ingest.run(messages_path(tables_dir), trigger_seconds)
    return ingest.table_rows()


def ride_stream_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(msg_id, publish_time, payload, reason): the ingest's quarantine."""
    ingest = _ingest(spark, tables_dir, "ride-rejects")
    ingest.run(messages_path(tables_dir), 1.0)
    return ingest.read_rejects()


def stream_flush_time(spark: SparkSession, tables_dir: str,
                      trigger_seconds: float = 3.0) -> DataFrame:
    """(ride_id, latitude, longitude): every row staged by flushes on a fixed
    processing-time interval."""
    ingest = _ingest(spark, tables_dir, "flush-time")
    ingest.run(messages_path(tables_dir), trigger_seconds)
    return ingest.read_staged().select("ride_id", "latitude", "longitude")


def stream_flush_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(file_rows): rows per staged file, with one shard and 100 rows per file."""
    ingest = _ingest(spark, tables_dir, "flush-rows", shards=1, max_rows_per_file=100)
    ingest.run(messages_path(tables_dir), 1.0)
    staged = ingest.read_staged().select(F.col("_metadata.file_path").alias("f"))
    return staged.groupBy("f").agg(F.count(F.lit(1)).alias("file_rows")).select("file_rows")


def stream_shards(spark: SparkSession, tables_dir: str, shards: int = 4) -> DataFrame:
    """(shard, n_rows): rows staged through each of ``shards`` parallel writers."""
    ingest = _ingest(spark, tables_dir, "shards", shards=shards, max_rows_per_file=100)
    ingest.run(messages_path(tables_dir), 1.0)
    staged = ingest.read_staged().select(F.col("shard").cast("int").alias("shard"))
    return staged.groupBy("shard").agg(F.count(F.lit(1)).alias("n_rows"))


def ride_points_per_ride(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(ride_id, n_points, last_publish) over the ingested stream.

    Each micro-batch writes partial counts per ride; the final per-ride totals
    sum them, so a ride holding a large share of messages is pre-aggregated
    within every batch."""
    ingest = _ingest(spark, tables_dir, "per-ride", side_outputs=frozenset({"per_ride"}))
    ingest.run(messages_path(tables_dir), 1.0)
    return ingest.read_side("per_ride").groupBy("ride_id").agg(
        F.sum("n_points").cast("bigint").alias("n_points"),
        F.max("last_publish").alias("last_publish"))


def approx_distinct_rides_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(distinct_rides, n_messages): distinct ride ids estimated by merging the
    HyperLogLog sketch each micro-batch writes (relative error about 0.4%),
    and the exact number of valid distinct messages."""
    ingest = _ingest(spark, tables_dir, "distinct-rides", side_outputs=frozenset({"sketch"}))
    ingest.run(messages_path(tables_dir), 1.0)
    return ingest.read_side("sketch").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("distinct_rides"),
        F.sum("n_messages").cast("bigint").alias("n_messages"))


def stream_load_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per micro-batch: rows loaded, first and last publish time, when the rows
    became visible in the table, and the delay in seconds from the first and
    last publish to visibility."""
    ingest = _ingest(spark, tables_dir, "latency", side_outputs=frozenset({"audit"}))
    ingest.run(messages_path(tables_dir), 3.0)
    audit = ingest.read_side("audit")
    return audit.select(
        "run_id", "batch_id", "n_rows", "first_publish", "last_publish", "visible_at",
        (F.unix_micros("visible_at") - F.unix_micros("first_publish")).cast("double")
        .__truediv__(1e6).alias("max_delay_s"),
        (F.unix_micros("visible_at") - F.unix_micros("last_publish")).cast("double")
        .__truediv__(1e6).alias("min_delay_s"))


def stream_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(msg_id, publish_time, value): every delivered message read as a stream
    with a fixed schema, written by a checkpointed file sink and read back."""
    out = fresh_dir(spark, "stream-source")
    q = (with_text(read_message_stream(spark, messages_path(tables_dir)))
         .writeStream.format("parquet").option("path", f"{out}/rows")
         .option("checkpointLocation", f"{out}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(f"{out}/rows")


def ride_stage_pipe_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(ride_id, long, lat): the ride points table after one job has staged every message
    and another has loaded what was staged."""
    schema = declared_schema(read_declared(spark, tables_dir), RIDE_POINTS_TABLE)
    stage = fresh_dir(spark, "handoff-stage")
    load = ManifestLoad(spark, fresh_warehouse(spark, "handoff"), RIDE_POINTS_TABLE, schema, stage,
                        fresh_dir(spark, "handoff-load"))
    RideStaging(spark, stage, fresh_dir(spark, "handoff-staging"), max_rows_per_file=100).run(
        read_message_stream(spark, messages_path(tables_dir)))
    load.run()
    return load.table_rows()


def ride_latest_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(ride_id, event_time, long, lat): where each ride was last seen."""
    latest = LatestPositions(fresh_warehouse(spark, "positions", SnapshotWarehouse), "analytics.mobility.latest_positions",
                             fresh_dir(spark, "positions"))
    latest.run(read_message_stream(spark, messages_path(tables_dir)))
    return latest.read()


def ride_activity_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(hour, n_points, n_rides, pickups, dropoffs) by UTC hour of event time."""
    activity = HourlyActivity(fresh_warehouse(spark, "activity", SnapshotWarehouse), "analytics.mobility.ride_activity",
                              fresh_dir(spark, "activity"))
    activity.run(read_message_stream(spark, messages_path(tables_dir)))
    return activity.read()


def ride_trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(ride_id, n_points, started_at, ended_at, distance_km) of each ride, from its
    positions on the globe."""
    rides = timed_rides(ride_messages(spark, tables_dir))
    return track_summary(rides.where("lat between -90 and 90 and long between -180 and 180"), "ride_id")


def rides_under_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(hour, peak_rides, peak_at): the most rides under way at once in each hour."""
    peaks = busiest_moments(ride_trip_summary(spark, tables_dir), "started_at", "ended_at")
    return peaks.withColumnRenamed("peak", "peak_rides")


# DuckDB statement for the ride-status count: payloads that are not valid UTF-8
# or not JSON objects holding a string ride_status count under NULL.
COUNT_PER_ELEMENT_SQL = r"""
SELECT element, count(*)::BIGINT AS "count" FROM (
  SELECT CASE WHEN json_type(t) = 'OBJECT' AND json_type(t, '$.ride_status') = 'VARCHAR'
              THEN json_extract_string(t, '$.ride_status') END AS element
  FROM (SELECT CASE WHEN json_valid(s) THEN s END AS t
        FROM (SELECT try(decode(data)) AS s FROM ride_messages)))
GROUP BY element
"""
