"""A backlog in one file, loaded in bounded micro-batches, and the log of attempts."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime

import pytest

from lodestage.plans.record_jobs import fresh_warehouse
from lodestage.session import fresh_dir
from lodestage.sources.messages import MESSAGE_SCHEMA
from lodestage.sources.schemas import DeclaredColumn, DeclaredSchema
from lodestage.streaming.backlog import BacklogIngest, slice_messages

POINTS = DeclaredSchema(tuple(DeclaredColumn(name, kind, True) for name, kind in
                              (("ride_id", "string"), ("long", "double"), ("lat", "double"))))


def land(spark, path, numbers):
    # Made-up ride messages; every tenth lacks its position.
    data = [(str(n), datetime(2026, 3, 2), json.dumps({"ride_id": f"r{n}"} | ({"latitude": 1.5, "longitude": n / 2} if n % 10 else {})).encode())
            for n in numbers]
    spark.createDataFrame(data, MESSAGE_SCHEMA).coalesce(1).write.parquet(path)


def test_one_large_file_arrives_in_bounded_batches_across_a_restart(spark, monkeypatch):
    landing, copies, root = (fresh_dir(spark, f"backlog-{name}") for name in ("landing", "copies", "root"))
    tables = fresh_warehouse(spark, "backlog-test")
    ingest = lambda: BacklogIngest(spark, tables, "m.r.points", POINTS, root)
    assert ingest().attempts().isEmpty()
    land(spark, f"{landing}/1", [*range(1000), *range(100)])  # the last hundred are redelivered
    slices = slice_messages(spark, f"{landing}/*", copies, 400)

    def stop(*_):
        raise RuntimeError("stopped after loading")

    with monkeypatch.context() as patch:
        patch.setattr(BacklogIngest, "write_rejects", stop)
        with pytest.raises(Exception, match="stopped after loading"):
            ingest().run(slices, 0.1, max_files_per_trigger=1)
    ingest().run(slices, 0.1, max_files_per_trigger=1)
    land(spark, f"{landing}/2", range(990, 1010))
    assert slice_messages(spark, f"{landing}/*", copies, 400) == slices
    ingest().run(slices, 0.1, max_files_per_trigger=1)

    want = Counter((f"r{n}", n / 2, 1.5) for n in range(1010) if n % 10)
    assert Counter(map(tuple, ingest().table_rows().collect())) == want
    log = [tuple(r)[:5] for r in ingest().attempts().orderBy("batch_id", "attempt").collect()]
    assert log[0] == (0, 1, "failed", log[1][3], 0) and log[1][:3] == (0, 2, "loaded")
    batches = ingest().loaded_batches().orderBy("batch_id").collect()
    assert len(batches) == len(log) - 1 >= 4 and all(0 < b.n_messages <= 400 for b in batches)
    assert sum(b.n_messages for b in batches) == 1120 and sum(b.n_loaded for b in batches) == sum(want.values())
    assert tuple(batches[-1])[1:] == (20, 9)


def test_a_micro_batch_is_cached_once_and_its_table_rows_are_not_read_back(spark, monkeypatch):
    landing, root = fresh_dir(spark, "once-landing"), fresh_dir(spark, "once")
    land(spark, f"{landing}/1", [*range(30), *range(5)])
    ingest = BacklogIngest(spark, fresh_warehouse(spark, "once-test"), "m.r.points", POINTS, root)
    cached = lambda: spark.sparkContext._jsc.getPersistentRDDs().size()
    before, during, reads = cached(), [], []
    load, read = BacklogIngest.load_batch, ingest.warehouse.read
    with monkeypatch.context() as patch:
        patch.setattr(BacklogIngest, "load_batch", lambda self, batch_id: during.append(cached()) or load(self, batch_id))
        patch.setattr(ingest.warehouse, "read", lambda name: reads.append(name) or read(name))
        ingest.run(f"{landing}/*", 0.1)
    assert (during, reads) == ([before + 1], [])
    assert [tuple(r) for r in ingest.loaded_batches().collect()] == [(0, 35, 27)]
    assert sorted(r.payload for r in ingest.read_rejects().collect()) == [f'{{"ride_id": "r{n}"}}' for n in (0, 10, 20)]


def test_rows_that_unquoted_staging_leaves_out_do_not_count_as_loaded(spark):
    landing, root = fresh_dir(spark, "unquoted-landing"), fresh_dir(spark, "unquoted")
    # Made-up messages; the comma in the first id cannot be staged without quotes.
    data = [(str(n), datetime(2026, 3, 2), json.dumps({"ride_id": ride, "latitude": 1, "longitude": 2}).encode())
            for n, ride in enumerate(["a,b", "c", "d"])] + [("3", datetime(2026, 3, 2), b"")]
    spark.createDataFrame(data, MESSAGE_SCHEMA).write.parquet(f"{landing}/1")
    ingest = BacklogIngest(spark, fresh_warehouse(spark, "unquoted-test"), "m.r.points", POINTS, root, quoted=False)
    ingest.run(f"{landing}/*", 0.1)
    assert [tuple(r) for r in ingest.loaded_batches().collect()] == [(0, 4, 2)]
    assert sorted((r.msg_id, r.reason) for r in ingest.read_rejects().collect()) == [("0", "unquotable"), ("3", "not_json")]


def test_bounded_batches_keep_few_state_partitions(spark):
    landing, root = fresh_dir(spark, "few-landing"), fresh_dir(spark, "few")
    land(spark, f"{landing}/1", range(20))
    key = "spark.sql.shuffle.partitions"
    configured = spark.conf.get(key)
    spark.conf.set(key, 60)
    try:
        BacklogIngest(spark, fresh_warehouse(spark, "few-test"), "m.r.points", POINTS, root).run(f"{landing}/*", 0.1)
        assert spark.conf.get(key) == "60"
    finally:
        spark.conf.set(key, configured)
    begun = json.loads(spark.read.text(f"{root}/checkpoint/offsets/0").collect()[1].value)["conf"][key]
    assert int(begun) == max(16, 3 * spark.sparkContext.defaultParallelism) < 60
