"""Tables that follow the ride message stream, against a direct reading of the same rows."""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from lodestage.plans import ride_jobs
from lodestage.plans.record_jobs import fresh_warehouse
from lodestage.session import fresh_dir
from lodestage.sources.messages import MESSAGE_SCHEMA
from lodestage.sources.snapshots import SnapshotWarehouse
from lodestage.streaming.ride_state import HourlyActivity, LatestPositions, timed_rides
from ride_bruteforce import messages

ISO = re.compile(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)", re.ASCII)


def utc(moment):
    return moment.replace(tzinfo=timezone.utc) if moment.tzinfo is None else moment.astimezone(timezone.utc)


def valid_messages(tables_dir):
    """Valid messages, one per msg_id, with event time and status."""
    rows = {}
    for row in messages(tables_dir):
        if row["reason"] is None and row["msg_id"] not in rows:
            payload = json.loads(row["value"])
            text, row["status"] = payload.get("timestamp"), payload.get("ride_status")
            row["event"] = utc(row["publish_time"])
            if isinstance(text, str) and ISO.fullmatch(text):
                try:
                    row["event"] = utc(datetime.fromisoformat(text))
                except ValueError:
                    pass
            rows[row["msg_id"]] = row
    return list(rows.values())


@pytest.fixture(scope="module", params=["sf_small", "odd_dir"])
def case(request):
    tables_dir = request.getfixturevalue(request.param)
    return tables_dir, valid_messages(tables_dir)


def micros(column):
    return F.unix_micros(column).alias(column)


def as_micros(moment):
    return (moment - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)


def latest_directly(rows):
    newest = {}
    for r in rows:
        rank = (r["event"], utc(r["publish_time"]), r["msg_id"])
        if r["ride_id"] not in newest or rank > newest[r["ride_id"]][0]:
            newest[r["ride_id"]] = rank, r["longitude"], r["latitude"]
    return {(ride, as_micros(rank[0]), lon, lat) for ride, (rank, lon, lat) in newest.items()}


def activity_directly(rows):
    hours = defaultdict(list)
    for r in rows:
        hours[as_micros(r["event"]) // 3_600_000_000].append(r)
    status = lambda some, which: sum(r["status"] == which for r in some)
    return {(hour * 3_600_000_000, len(some), len({r["ride_id"] for r in some}), status(some, "pickup"), status(some, "dropoff"))
            for hour, some in hours.items()}


def read_activity(frame):
    return set(map(tuple, frame.select(micros("hour"), "n_points", "n_rides", "pickups", "dropoffs").collect()))


def read_positions(frame):
    return set(map(tuple, frame.select("ride_id", micros("event_time"), "long", "lat").collect()))


def test_latest_positions_and_activity_follow_the_stream(spark, case):
    tables_dir, rows = case
    got = ride_jobs.ride_latest_positions(spark, tables_dir)
    assert got.columns == ["ride_id", "event_time", "long", "lat"] and got.count() == len({r["ride_id"] for r in rows})
    assert read_positions(got) == latest_directly(rows)
    assert read_activity(ride_jobs.ride_activity_hourly(spark, tables_dir)) == activity_directly(rows)


def test_arrival_order_and_restarts_change_nothing(spark, odd_dir):
    rows = valid_messages(odd_dir)
    landing = fresh_dir(spark, "shuffled")
    ride_jobs.ride_messages(spark, odd_dir).repartition(12, F.xxhash64("msg_id", "publish_time")).write.parquet(f"{landing}/1")
    stream = lambda: spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", 3).parquet(f"{landing}/*")
    tables, root = fresh_warehouse(spark, "state-test", SnapshotWarehouse), fresh_dir(spark, "state-test")
    latest = LatestPositions(tables, "a.b.latest", f"{root}/latest")
    activity = HourlyActivity(tables, "a.b.activity", f"{root}/activity")
    latest.run(stream())
    activity.run(stream())
    ride_jobs.ride_messages(spark, odd_dir).limit(200).write.parquet(f"{landing}/2")  # delivered again
    activity.compact()
    for job in (LatestPositions(tables, "a.b.latest", f"{root}/latest"), HourlyActivity(tables, "a.b.activity", f"{root}/activity")):
        job.run(stream())
    assert read_positions(latest.read()) == latest_directly(rows)
    assert read_activity(activity.read()) == activity_directly(rows)


def distance(a, b):
    (_, lat_a, lon_a), (_, lat_b, lon_b) = a, b
    half = (math.sin(math.radians(lat_b - lat_a) / 2) ** 2 + math.cos(math.radians(lat_a)) * math.cos(math.radians(lat_b))
            * math.sin(math.radians(lon_b - lon_a) / 2) ** 2)
    return 2 * 6371 * math.asin(math.sqrt(min(1, half)))


def test_trips_match_a_walk_along_each_ride(spark, case):
    tables_dir, rows = case
    tracks = defaultdict(set)
    for r in rows:
        if abs(r["latitude"]) <= 90 and abs(r["longitude"]) <= 180:
            tracks[r["ride_id"]].add((as_micros(r["event"]), r["latitude"], r["longitude"]))
    got = ride_jobs.ride_trip_summary(spark, tables_dir).select(
        "ride_id", "n_points", micros("started_at"), micros("ended_at"), "distance_km").collect()
    assert len(got) == len(tracks)
    for r in got:
        track = sorted(tracks[r.ride_id])
        assert (r.n_points, r.started_at, r.ended_at) == (len(track), track[0][0], track[-1][0])
        assert r.distance_km == pytest.approx(sum(map(distance, track, track[1:])), rel=1e-9, abs=1e-9)


def test_peaks_match_a_count_at_every_instant(spark, case):
    tables_dir, _ = case
    spans = [tuple(r) for r in ride_jobs.ride_trip_summary(spark, tables_dir).select(micros("started_at"), micros("ended_at")).collect()]
    hour_of = lambda t: t - t % 3_600_000_000
    want = {}
    for hour in {hour_of(t) for span in spans for t in span}:
        moments = {hour} | {start for start, _ in spans if hour_of(start) == hour}
        peak, at = max((sum(a <= t <= b for a, b in spans), -t) for t in moments)
        want[hour] = (peak, -at)
    got = ride_jobs.rides_under_way(spark, tables_dir).select(micros("hour"), "peak_rides", micros("peak_at")).collect()
    assert len(got) == len(want) and {r.hour: (r.peak_rides, r.peak_at) for r in got} == want


def test_event_times_need_a_full_date_and_offset(spark):
    # Made-up timestamps, readable ones first.
    texts = ["2026-03-02T10:00:00Z", "2026-03-02T10:00:00.5+02:00", "2026-03-02T10:00:00", "2026-02-30T10:00:00Z",
             "2026-03-02 10:00:00Z", "2026-03-02T10:00:00.1234567Z", "2026-03-02T25:00:00Z", "", None, 5, {"a": 1}]
    data = [(str(k), datetime(2026, 1, 1), json.dumps({"ride_id": "r", "latitude": 1, "longitude": 2, "timestamp": t}).encode())
            for k, t in enumerate(texts)]
    frame = spark.createDataFrame(data, MESSAGE_SCHEMA)
    got = [r.late for r in timed_rides(frame).orderBy(F.col("msg_id").cast("int")).select(
        (F.col("event_time") != F.col("publish_time")).alias("late")).collect()]
    assert got == [True, True] + [False] * 9
