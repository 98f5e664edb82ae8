"""Ride message jobs against a brute-force Python reading of the same rows."""

from __future__ import annotations

import csv
import io
from collections import Counter
from datetime import datetime

import pytest

from lodestage.plans import ride_jobs as R
from lodestage.plans.record_jobs import fresh_warehouse
from lodestage.session import fresh_dir
from lodestage.sources.messages import MESSAGE_SCHEMA
from lodestage.sources.schemas import DeclaredColumn, DeclaredSchema
from lodestage.streaming.ingest import RideIngest
from ride_bruteforce import first_per_msg, java_double, messages

TABLES = ["sf_small", "odd_dir"]


@pytest.fixture(scope="module", params=TABLES)
def case(request):
    tables_dir = request.getfixturevalue(request.param)
    return tables_dir, messages(tables_dir)


def _bag(rows):
    return Counter(tuple(r) for r in rows)


def test_stringify_elements(spark, case):
    d, rows = case
    got = _bag((r.msg_id, r.value) for r in R.stringify_elements(spark, d).collect())
    assert got == _bag((r["msg_id"], r["value"]) for r in rows)


def test_json_extract(spark, case):
    d, rows = case
    got = _bag(R.json_extract(spark, d).collect())
    want = _bag((r["msg_id"], r["ride_id"], r["latitude"], r["longitude"])
                for r in rows if r["reason"] is None)
    assert got == want


def test_delimited_lines_and_rejects_cover_valid_messages(spark, case):
    d, rows = case
    valid = [r for r in rows if r["reason"] is None]
    want = _bag((r["msg_id"], f"{r['ride_id']},{java_double(r['latitude'])},"
                 f"{java_double(r['longitude'])}") for r in valid
                if not any(c in r["ride_id"] for c in ",\r\n"))
    assert _bag(R.delimited_lines(spark, d).collect()) == want
    rejects = _bag(R.unquoted_stage_rejects(spark, d).collect())
    assert rejects == _bag((r["msg_id"], r["ride_id"]) for r in first_per_msg(valid)
                           if any(c in r["ride_id"] for c in ",\r\n"))


def test_quoted_staging_parses_back(spark, case):
    d, rows = case
    valid = {r["msg_id"]: r for r in first_per_msg([r for r in rows if r["reason"] is None])}
    got = R.stream_quoted_staging(spark, d).collect()
    assert len(got) == len(valid)
    for r in got:
        rid, lat, lon = next(csv.reader(io.StringIO(r.line, newline="")))
        src = valid[r.msg_id]
        assert (rid, float(lat), float(lon)) == (src["ride_id"], src["latitude"], src["longitude"])


def test_count_per_element(spark, case):
    d, rows = case
    import json
    want = Counter()
    for r in rows:
        try:
            o = json.loads(r["value"])
        except ValueError:
            o = None
        s = o.get("ride_status") if isinstance(o, dict) else None
        want[s if isinstance(s, str) else None] += 1
    assert dict((r.element, r["count"]) for r in R.count_per_element(spark, d).collect()) == want


def test_stream_ingest_rejects_and_side_outputs(spark, case):
    d, rows = case
    firsts = first_per_msg(rows)
    valid = [r for r in firsts if r["reason"] is None]
    got = _bag(R.ride_stream_ingest(spark, d, trigger_seconds=0.5).collect())
    assert got == _bag((r["ride_id"], r["longitude"], r["latitude"]) for r in valid)
    rej = _bag((r.msg_id, r.payload, r.reason) for r in R.ride_stream_rejects(spark, d).collect())
    assert rej == _bag((r["msg_id"], r["value"], r["reason"]) for r in firsts if r["reason"])
    per_ride = {r.ride_id: r.n_points for r in R.ride_points_per_ride(spark, d).collect()}
    assert per_ride == Counter(r["ride_id"] for r in valid)
    est = R.approx_distinct_rides_stream(spark, d).collect()[0]
    assert est.n_messages == len(valid)
    assert abs(est.distinct_rides - len(per_ride)) <= 0.02 * len(per_ride)


def test_flush_rows_and_shards(spark, case):
    d, rows = case
    m = len([r for r in first_per_msg(rows) if r["reason"] is None])
    files = sorted(r.file_rows for r in R.stream_flush_rows(spark, d).collect())
    expect = [100] * (m // 100) + ([m % 100] if m % 100 else [])
    assert files == sorted(expect)
    shards = R.stream_shards(spark, d).collect()
    assert sum(r.n_rows for r in shards) == m and all(0 <= r.shard < 4 for r in shards)


def test_many_small_staged_files_load_in_few_tasks(spark):
    # Made-up messages, staged as 300 files of one row.
    data = [(str(n), datetime(2026, 3, 2), f'{{"ride_id": "r{n}", "latitude": 1.5, "longitude": {n}}}'.encode()) for n in range(300)]
    landing = fresh_dir(spark, "few-loads-landing")
    spark.createDataFrame(data, MESSAGE_SCHEMA).write.parquet(f"{landing}/1")
    schema = DeclaredSchema(tuple(DeclaredColumn(name, kind, True) for name, kind in
                                  (("ride_id", "string"), ("long", "double"), ("lat", "double"))))
    ingest = RideIngest(spark, fresh_warehouse(spark, "few-loads"), "m.r.points", schema, fresh_dir(spark, "few-loads"),
                        shards=1, max_rows_per_file=1)
    key = "spark.sql.files.maxPartitionBytes"
    configured = spark.conf.get(key)
    spark.conf.set(key, "4m")  # a task for each small file
    try:
        ingest.run(f"{landing}/*", 0.1)
    finally:
        spark.conf.set(key, configured)
    assert ingest.read_staged().select("_metadata.file_path").distinct().count() == 300
    table = ingest.warehouse.read("m.r.points")
    assert sorted(r.long for r in table.collect()) == [*range(300)]
    assert table.select("_metadata.file_path").distinct().count() <= spark.sparkContext.defaultParallelism


def test_java_double_text_matches_spark(spark):
    from pyspark.sql import functions as F
    from lodestage.functions.render import double_text
    xs = [40.75, -74.0, 1e-4, 1e7, 0.001, 9999999.0, 123456789.123, -73.78556, 0.0, 2.5e-5]
    got = [r[0] for r in spark.createDataFrame([(x,) for x in xs], "x double")
           .select(double_text(F.col("x"))).collect()]
    assert got == [java_double(x) for x in xs]


def test_rejects_by_reason(spark, case):
    d, rows = case
    want = Counter(r["reason"] for r in first_per_msg(rows) if r["reason"])
    got = {r.reason: r.n_messages for r in R.ride_rejects_by_reason(spark, d).collect()}
    assert got == want


def test_stream_source_and_flush_time_match_batch(spark, case):
    d, rows = case
    got = _bag((r.msg_id, r.value) for r in R.stream_source(spark, d).collect())
    assert got == _bag((r["msg_id"], r["value"]) for r in rows)
    staged = _bag(R.stream_flush_time(spark, d, trigger_seconds=0.5).collect())
    assert staged == _bag((r["ride_id"], r["latitude"], r["longitude"])
                          for r in first_per_msg(rows) if r["reason"] is None)


def test_stream_load_latency_covers_every_loaded_row(spark, case):
    d, rows = case
    valid = [r for r in first_per_msg(rows) if r["reason"] is None]
    audit = R.stream_load_latency(spark, d).collect()
    assert sum(r.n_rows for r in audit) == len(valid)
    assert all(r.max_delay_s >= r.min_delay_s >= 0 for r in audit)


def test_event_delay_quantiles(spark, case):
    from datetime import datetime
    import json
    d, rows = case
    delays = []
    for r in first_per_msg(rows):
        if r["reason"] is None:
            ts = json.loads(r["value"]).get("timestamp")
            if isinstance(ts, str):
                try:
                    ev = datetime.fromisoformat(ts.replace("Z", "+00:00"))
                except ValueError:
                    continue
                delays.append((r["publish_time"] - ev).total_seconds())
    delays.sort()
    n = len(delays)
    got = sorted((r.p, r.delay_s) for r in R.ride_event_delay_quantiles(spark, d).collect())
    assert got[-1] == (1.0, pytest.approx(delays[-1]))
    for p, x in got[:-1]:
        assert sum(1 for v in delays if v <= x + 1e-6) >= (p - 0.001) * n
        assert sum(1 for v in delays if v >= x - 1e-6) >= (1 - p - 0.001) * n


def test_count_per_element_matches_sql(spark, case):
    from oracle import assert_same_rows
    d, _ = case
    assert_same_rows(R.count_per_element(spark, d), d, R.COUNT_PER_ELEMENT_SQL)


def test_numeric_ride_ids_keep_their_written_form(spark):
    from lodestage.sources.messages import MESSAGE_SCHEMA, parse_rides
    # Made-up payloads with numeric, boolean and nested ids.
    payloads = [
        ('{"ride_id":1.50,"latitude":1,"longitude":2}', "1.50"),
        ('{"ride_id": 1E7, "latitude":1,"longitude":2}', "1E7"),
        ('{"meta":{"ride_id":3.0},"ride_id":-2.5e-3,"latitude":1,"longitude":2}', "-2.5e-3"),
        ('{"ride_id":578174,"latitude":1,"longitude":2}', "578174"),
        ('{"ride_id":true,"latitude":1,"longitude":2}', "true"),
        ('{"ride_id":" a ","latitude":"4.086931e+01","longitude":-7.378556e+01}', " a "),
    ]
    df = spark.createDataFrame([(str(i), None, bytearray(p.encode())) for i, (p, _) in enumerate(payloads)],
                               MESSAGE_SCHEMA)
    got = {r.msg_id: r.ride_id for r in parse_rides(df).collect()}
    assert got == {str(i): want for i, (_, want) in enumerate(payloads)}


def test_message_edge_cases(spark):
    from pyspark.sql import functions as F
    from lodestage.functions.render import double_text, unquoted_csv_line
    from lodestage.sources.messages import MESSAGE_SCHEMA, parse_rides
    # Made-up payloads: each with its expected unquoted line, or its reject reason.
    cases = [
        ('{"ride_id":"a","latitude":40.75,"longitude":-73.99,"x":1}', "a,40.75,-73.99"),
        ('{"ride_id":7,"latitude":"40.5","longitude":-74}', "7,40.5,-74.0"),
        ('{"ride_id":"b","latitude":1e-4,"longitude":1e7}', "b,1.0E-4,1.0E7"),
        ('{"ride_id":"a","latitude":null}', "missing_field"),
        ('{"Ride_Id":"a","latitude":1,"longitude":2}', "missing_field"),
        ('{"ride_id":{"a":1},"latitude":1,"longitude":2}', "bad_type"),
        ('{"ride_id":"a","latitude":true,"longitude":2}', "bad_type"),
        ('{"ride_id":"a","latitude":"4O.5","longitude":2}', "bad_type"),
        ('[{"ride_id":"a","latitude":1,"longitude":2}]', "not_object"),
        ('"text"', "not_object"),
        ("oops", "not_json"),
        ("", "not_json"),
        ('{"ride_id":"a","latitude":1,', "not_json"),
        ('{"ride_id":"a","latitude":1,"longitude":2} junk', "not_json"),
        ('[1, 2] x', "not_json"),
        ('{"ride_id":"t","latitude":1,"longitude":2} \r\n', "t,1.0,2.0"),
        ('{\n  "longitude": 2,\n  "ride_id": "p",\n  "latitude": 1\n}', "p,1.0,2.0"),
    ]
    df = spark.createDataFrame([(str(i), None, bytearray(p.encode())) for i, (p, _) in enumerate(cases)],
                               MESSAGE_SCHEMA)
    parsed = parse_rides(df).select(
        "msg_id", "reason", unquoted_csv_line(F.col("ride_id"), double_text("latitude"),
                                              double_text("longitude")).alias("line"))
    got = {r.msg_id: r.reason or r.line for r in parsed.collect()}
    assert got == {str(i): want for i, (_, want) in enumerate(cases)}
