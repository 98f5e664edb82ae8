"""Tables that change by snapshots: folded micro-batches, failed changes, and hash buckets."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lodestage.plans.record_jobs import fresh_warehouse
from lodestage.sources.schemas import DeclaredColumn, DeclaredSchema
from lodestage.sources.snapshots import KeyedTable, SnapshotWarehouse

SCHEMA = DeclaredSchema((DeclaredColumn("k", "string", True), DeclaredColumn("v", "bigint", True)))


@pytest.fixture
def tables(spark):
    return fresh_warehouse(spark, "snapshots", SnapshotWarehouse)


def rows(spark, *values):
    return spark.createDataFrame([(f"k{v}", v) for v in values], "k string, v long")


def held(tables, name="a.b.t"):
    return sorted(r.v for r in tables.read(name).collect())


def test_compaction_folds_micro_batches_once(spark, tables, monkeypatch):
    assert tables.create("a.b.t", SCHEMA, partition_column="batch")
    assert held(tables) == [] and tables.read("a.b.t").columns == ["k", "v", "batch"]
    for batch in range(6):
        tables.overwrite_partition(rows(spark, batch, batch), "a.b.t", "batch", f"run-{batch}")
    tables.overwrite_partition(rows(spark, 50), "a.b.t", "batch", "run-5")  # a replay replaces its rows
    before = [0, 0, 1, 1, 2, 2, 3, 3, 4, 4, 50]
    assert held(tables) == before
    files = lambda: tables.read("a.b.t").select("_metadata.file_path").distinct().count()
    many = files()

    def stop(*_):
        raise RuntimeError("stopped before the switch")

    with monkeypatch.context() as patch:
        patch.setattr(tables, "publish", stop)
        with pytest.raises(RuntimeError):
            tables.compact("a.b.t")
    assert (held(tables), files()) == (before, many)
    tables.compact("a.b.t")
    assert held(tables) == before and files() == 1 < many

    tables.overwrite_partition(rows(spark, 50), "a.b.t", "batch", "run-5")  # folded in: adds nothing
    assert held(tables) == before
    tables.compact("a.b.t")
    for batch in (6, 7):
        tables.overwrite_partition(rows(spark, batch), "a.b.t", "batch", f"run-{batch}")
    tables.compact("a.b.t")
    tables.overwrite_partition(rows(spark, 7), "a.b.t", "batch", "run-7")
    assert held(tables) == [0, 0, 1, 1, 2, 2, 3, 3, 4, 4, 6, 7, 50] and files() == 2


def test_compaction_reads_no_part_to_count_it(spark, tables, monkeypatch):
    tables.create("a.b.t", SCHEMA, partition_column="batch")
    for batch in range(3):
        tables.overwrite_partition(rows(spark, *range(batch)), "a.b.t", "batch", f"run-{batch}")
    parts = tables.parts("a.b.t")
    assert [part.n_rows for _, part in sorted(parts.items())] == [0, 1, 2]
    reads, read_parts = [], tables.read_parts
    monkeypatch.setattr(tables, "read_parts", lambda name, some: reads.append(len(some)) or read_parts(name, some))
    # A part that an older snapshot lists without a count is counted, the others are not.
    tables.publish("a.b.t", parts | {"run-1": parts["run-1"]._replace(n_rows=None)})
    tables.compact("a.b.t", rows_per_file=2)
    assert reads == [1, 3]
    assert held(tables) == [0, 0, 1]
    assert [part.n_rows for part in tables.parts("a.b.t").values()] == [3]
    assert tables.read("a.b.t").select("_metadata.file_path").distinct().count() == 2


def test_snapshots_without_counts_stay_readable(spark, tables):
    tables.create("a.b.t", SCHEMA, partition_column="batch")
    tables.overwrite_partition(rows(spark, 1, 2), "a.b.t", "batch", "run-0")
    old = tables.new_folder("a.b.t")
    spark.read.parquet(tables._snapshot("a.b.t")).drop("n_rows").write.parquet(old)
    spark.sql(f"ALTER TABLE {tables.table_id('a.b.t')} SET TBLPROPERTIES ('lodestage.snapshot' = '{old}')")
    assert [part.n_rows for part in tables.parts("a.b.t").values()] == [None]
    assert held(tables) == [1, 2]


def test_a_merge_rewrites_only_the_buckets_it_touches(spark, tables):
    table = KeyedTable(tables, "a.b.t", SCHEMA, ["k"], buckets=8)
    largest = lambda both: both.groupBy("k").agg(F.max("v").alias("v"))
    table.merge(rows(spark, *range(40)), largest)
    first = tables.parts("a.b.t")
    assert len(first) == 8
    table.merge(spark.createDataFrame([("k3", 100), ("k3", 7)], "k string, v long"), largest)
    table.merge(spark.createDataFrame([("k4", -1)], "k string, v long"), largest)
    table.merge(spark.createDataFrame([], "k string, v long"), largest)
    second = tables.parts("a.b.t")
    assert 1 <= sum(first[key] != second[key] for key in first) <= 2
    assert {r.k: r.v for r in table.read().collect()} == {f"k{v}": v for v in range(40)} | {"k3": 100}
