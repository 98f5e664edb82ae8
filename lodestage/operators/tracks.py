"""Summaries of tracks: positions in order of time, however many one track has."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

EARTH_KM = 6371.0
SLICE_SECONDS = 3600


def distance_km(a: Column, b: Column) -> Column:
    """Great-circle distance between two positions (structs with lat and long)."""
    lat_a, lat_b = F.radians(a["lat"]), F.radians(b["lat"])
    half = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(
        F.sin(F.radians(b["long"] - a["long"]) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.when(half > 1, 1.0).otherwise(half)))


def track_summary(positions: DataFrame, key: str, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """(key, n_points, started_at, ended_at, distance_km) for each track of ``positions``
    (key, event_time, lat, long); equal positions count once.

    Neighbours are ordered by event time, then latitude, then longitude.  Tracks are cut into
    slices of time.  Distances are summed within each slice, and then between the last
    position of a slice and the first of the next, so no task needs to hold a long track.
    """
    at = F.struct("event_time", "lat", "long")
    sliced = (positions.select(key, "event_time", "lat", "long")
              .withColumn("slice", F.floor(F.unix_seconds("event_time") / slice_seconds))
              .repartition(key, "slice").distinct().withColumn("at", at))
    before = F.lag("at").over(Window.partitionBy(key, "slice").orderBy("at"))
    slices = (sliced.withColumn("step", distance_km(before, F.col("at"))).groupBy(key, "slice")
              .agg(F.count("*").alias("n"), F.min("at").alias("first"), F.max("at").alias("last"), F.sum("step").alias("km")))
    gap = distance_km(F.lag("last").over(Window.partitionBy(key).orderBy("slice")), F.col("first"))
    return (slices.withColumn("gap", gap).groupBy(key)
            .agg(F.sum("n").alias("n_points"), F.min("first.event_time").alias("started_at"),
                 F.max("last.event_time").alias("ended_at"),
                 (F.coalesce(F.sum("km"), F.lit(0.0)) + F.coalesce(F.sum("gap"), F.lit(0.0))).alias("distance_km")))


def busiest_moments(spans: DataFrame, start: str, end: str, slice_seconds: int = 60) -> DataFrame:
    """(hour, peak, peak_at): how many ``spans`` of time run at once at the busiest instant of
    each UTC hour in which one starts or ends, and the earliest such instant.

    Both ends of a span belong to it.  Starts and ends are first summed for each instant.  They
    are then counted within short slices of time, on top of the spans that run when the slice
    begins.  Only one row for each slice is ever put in order as a whole.
    """
    hour, at = 3_600_000_000, F.col("at")
    first, last = F.unix_micros(start), F.unix_micros(end)
    changes = spans.select(F.explode(F.array(
        F.struct(first.alias("at"), F.lit(1).alias("change")), F.struct((last + 1).alias("at"), F.lit(-1).alias("change")),
        *[F.struct((edge - F.pmod(edge, F.lit(hour))).alias("at"), F.lit(0).alias("change")) for edge in (first, last)])).alias("c"))
    shown = changes.where("c.change = 0").select(F.col("c.at").alias("hour")).distinct()
    moments = (changes.groupBy("c.at").agg(F.sum("c.change").alias("change"))
               .withColumn("slice", F.floor(at / (slice_seconds * 1_000_000))))
    earlier = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    running = moments.groupBy("slice").agg(F.sum("change").alias("change")).select(
        "slice", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("running"))
    counted = moments.join(running, "slice").select(
        "at", (F.col("running") + F.sum("change").over(Window.partitionBy("slice").orderBy("at"))).alias("peak"))
    peaks = (counted.groupBy((at - F.pmod(at, F.lit(hour))).alias("hour"))
             .agg(F.max(F.struct("peak", (-at).alias("before"))).alias("top")))
    return peaks.join(shown, "hour").select(F.timestamp_micros("hour").alias("hour"), F.col("top.peak").alias("peak"),
                                            F.timestamp_micros(-F.col("top.before")).alias("peak_at"))
