"""Staging and loading as two jobs: stopped and repeated writes, and awkward ids."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime

import pytest

from lodestage.plans import ride_jobs
from lodestage.plans.record_jobs import fresh_warehouse
from lodestage.session import fresh_dir
from lodestage.sources.messages import MESSAGE_SCHEMA
from lodestage.sources.schemas import DeclaredColumn, DeclaredSchema
from lodestage.streaming.handoff import ManifestLoad, RideStaging
from ride_bruteforce import first_per_msg, messages

POINTS = DeclaredSchema(tuple(DeclaredColumn(name, kind, True) for name, kind in
                              (("ride_id", "string"), ("long", "double"), ("lat", "double"))))


def landed(spark, path, ids, first=0):
    # Made-up ride messages.
    data = [(str(first + k), datetime(2026, 3, 2), json.dumps({"ride_id": ride, "latitude": 1.5 + k, "longitude": 1e-4}).encode())
            for k, ride in enumerate(ids)]
    spark.createDataFrame(data, MESSAGE_SCHEMA).write.parquet(path)


@pytest.fixture
def jobs(spark):
    landing, stage = fresh_dir(spark, "handoff-landing"), fresh_dir(spark, "handoff-stage")
    roots = [fresh_dir(spark, "handoff-root") for _ in range(2)]
    tables = fresh_warehouse(spark, "handoff-test")
    stream = lambda: spark.readStream.schema(MESSAGE_SCHEMA).parquet(f"{landing}/*")
    staging = lambda: RideStaging(spark, stage, roots[0], max_rows_per_file=2)
    load = lambda: ManifestLoad(spark, tables, "m.r.points", POINTS, stage, roots[1])
    return landing, stream, staging, load


def ids(load):
    return Counter(r.ride_id for r in load.table_rows().collect())


def test_a_redone_write_loads_all_its_rows_once(spark, jobs, monkeypatch):
    landing, stream, staging, load = jobs
    first = ["a\nb", 'c,"d"', " pad ", "", "\\N", "e\r\nf", "g"]
    landed(spark, f"{landing}/1", first)
    want = Counter(None if ride in ("", "\\N") else ride for ride in first)

    def stop(*_):
        raise RuntimeError("stopped before its manifest")

    with monkeypatch.context() as patch:
        patch.setattr(RideStaging, "publish", stop)
        with pytest.raises(Exception, match="stopped before its manifest"):
            staging().run(stream())
    staging().run(stream())
    load().run()
    assert ids(load()) == want

    # A write that is published, but whose micro-batch Spark repeats all the same.
    landed(spark, f"{landing}/2", ["h", "i", "i"], first=100)
    publish = RideStaging.publish
    with monkeypatch.context() as patch:
        patch.setattr(RideStaging, "publish", lambda *args: (publish(*args), stop()))
        with pytest.raises(Exception, match="stopped before its manifest"):
            staging().run(stream())
    load().run()
    assert ids(load()) == want + Counter("hii")
    staging().run(stream())
    load().run()
    assert ids(load()) == want + Counter("hii")


def test_a_load_that_stops_is_repeated_without_a_trace(spark, jobs, monkeypatch):
    landing, stream, staging, load = jobs
    landed(spark, f"{landing}/1", ["a", "b", "c"])
    staging().run(stream())
    stopped = load()
    overwrite = stopped.warehouse.overwrite_partition

    def stop(*args):
        overwrite(*args)
        raise RuntimeError("stopped after loading")

    with monkeypatch.context() as patch:
        patch.setattr(stopped.warehouse, "overwrite_partition", stop)
        with pytest.raises(Exception, match="stopped after loading"):
            stopped.run()
    landed(spark, f"{landing}/2", ["d"], first=50)
    staging().run(stream())
    load().run()
    load().run()
    assert ids(load()) == Counter("abcd")


def test_only_files_in_a_manifest_load(spark, jobs):
    landing, stream, staging, load = jobs
    landed(spark, f"{landing}/1", ["a", "b", "c"])
    job = staging()
    job.run(stream())
    folder = spark.read.json(f"{job.stage}/manifests/*").first().file.rsplit("/", 1)[0]
    # A made-up file that no manifest names.
    spark.createDataFrame([('"x",1.0,2.0',)], "value string").write.mode("append").text(f"{job.stage}/files/{folder}")
    load().run()
    assert ids(load()) == Counter("abc")


@pytest.mark.parametrize("tables", ["sf_small", "odd_dir"])
def test_staged_and_loaded_points_equal_the_messages(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    valid = first_per_msg([r for r in messages(tables_dir) if r["reason"] is None])
    want = Counter((r["ride_id"] if r["ride_id"] not in ("", "\\N") else None, r["longitude"], r["latitude"]) for r in valid)
    assert Counter(map(tuple, ride_jobs.ride_stage_pipe_load(spark, tables_dir).collect())) == want
