"""Tables that follow the ride message stream: current positions, and activity by hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestage.functions.messages import event_time, rows_where
from lodestage.sources.messages import parse_rides
from lodestage.sources.schemas import DeclaredColumn, DeclaredSchema
from lodestage.sources.snapshots import KeyedTable, SnapshotWarehouse
from lodestage.streaming.handoff import drain

POSITION_SCHEMA = DeclaredSchema((
    DeclaredColumn("ride_id", "string", False), DeclaredColumn("event_time", "timestamp", False),
    DeclaredColumn("publish_time", "timestamp", False), DeclaredColumn("msg_id", "string", False),
    DeclaredColumn("long", "double", False), DeclaredColumn("lat", "double", False)))
ACTIVITY_SCHEMA = DeclaredSchema((
    DeclaredColumn("hour", "timestamp", False), DeclaredColumn("ride_id", "string", False),
    DeclaredColumn("n_points", "bigint", False), DeclaredColumn("pickups", "bigint", False),
    DeclaredColumn("dropoffs", "bigint", False)))
BATCH_COLUMN = "load_batch"


def timed_rides(messages: DataFrame) -> DataFrame:
    """The valid messages: msg_id, publish_time, event_time, ride_id, lat, long, ride_status."""
    parsed = parse_rides(messages, extra=("timestamp", "ride_status"))
    valid = rows_where(parsed.drop("value"), F.col("reason").isNull())
    return valid.select("msg_id", "publish_time", event_time("timestamp", "publish_time").alias("event_time"),
                        "ride_id", F.col("latitude").alias("lat"), F.col("longitude").alias("long"), "ride_status")


def newest_positions(rows: DataFrame) -> DataFrame:
    """The row of each ride with the latest event time; ties go to the latest publish
    time, then to the greatest msg_id."""
    newest = F.max(F.struct("event_time", "publish_time", "msg_id", "long", "lat"))
    return rows.groupBy("ride_id").agg(newest.alias("newest")).select("ride_id", "newest.*")


class LatestPositions:
    """Keeps the current position of every ride.

    The newest of two positions is the same in whatever order they come and however often,
    so redeliveries, replays and late messages need no record of what was seen.
    """

    def __init__(self, tables: SnapshotWarehouse, table: str, root: str, buckets: int = 64) -> None:
        self.positions = KeyedTable(tables, table, POSITION_SCHEMA, ["ride_id"], buckets)
        self.checkpoint = f"{root.rstrip('/')}/checkpoint"

    def run(self, messages: DataFrame) -> None:
        drain(messages, self.merge_batch, self.checkpoint)

    def merge_batch(self, messages: DataFrame, batch_id: int) -> None:
        self.positions.merge(newest_positions(timed_rides(messages)), newest_positions)

    def read(self) -> DataFrame:
        return self.positions.read().select("ride_id", "event_time", "long", "lat")


class HourlyActivity:
    """Counts positions, rides, pickups and dropoffs by hour of event time.

    Every micro-batch adds one row for each hour and ride that it has news of.  Distinct rides
    are counted when the table is read, so they are exact however late messages come, and a
    ride with many messages is one row by then.
    """

    def __init__(self, tables: SnapshotWarehouse, table: str, root: str) -> None:
        self.tables, self.table = tables, table
        self.checkpoint = f"{root.rstrip('/')}/checkpoint"
        tables.create(table, ACTIVITY_SCHEMA, partition_column=BATCH_COLUMN)

    def run(self, messages: DataFrame) -> None:
        drain(messages.dropDuplicates(["msg_id"]), self.add_batch, self.checkpoint)

    def add_batch(self, messages: DataFrame, batch_id: int) -> None:
        seconds = F.unix_seconds("event_time")
        counted = (timed_rides(messages)
                   .groupBy(F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600))).alias("hour"), "ride_id")
                   .agg(F.count("*").alias("n_points"), F.count_if(F.col("ride_status") == "pickup").alias("pickups"),
                        F.count_if(F.col("ride_status") == "dropoff").alias("dropoffs")))
        self.tables.overwrite_partition(counted, self.table, BATCH_COLUMN, f"{batch_id:012d}")

    def compact(self) -> None:
        self.tables.compact(self.table)

    def read(self) -> DataFrame:
        """(hour, n_points, n_rides, pickups, dropoffs) for every hour with a message."""
        counts = ["n_points", "pickups", "dropoffs"]
        by_ride = self.tables.read(self.table).groupBy("hour", "ride_id").agg(*[F.sum(c).alias(c) for c in counts])
        total = {c: F.sum(c).alias(c) for c in counts}
        return by_ride.groupBy("hour").agg(total["n_points"], F.count("*").alias("n_rides"), total["pickups"], total["dropoffs"])
