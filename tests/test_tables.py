"""Load semantics of the staged catalog loader, on small rows built here."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lodestage.plans.record_jobs import fresh_warehouse
from lodestage.session import fresh_dir
from lodestage.sources.queries import STAGED_LINES_QUERY, query_scan
from lodestage.sources.schemas import DeclaredColumn, DeclaredSchema
from lodestage.sources.tables import SchemaViolation, TableMissing, Warehouse

TYPED = DeclaredSchema.from_descriptor(
    '{"schema":[{"dataType":{"type":"text","length":null},"name":"text_column","nullable":true},'
    '{"dataType":{"type":"integer","precision":38,"scale":0},"name":"number_column","nullable":false},'
    '{"dataType":{"type":"boolean"},"name":"boolean_column","nullable":false}]}')

BIG = Decimal("9" * 38)
ROWS = [("a", Decimal(1), True), (None, Decimal(2), False), ("", Decimal("-" + "9" * 38), True),
        ("x,\"y\"\r\n\\N", BIG, False), ("a", Decimal(1), True)]
BAD = ROWS + [("bad", None, True)]
SCHEMA = "text_column string, number_column decimal(38,0), boolean_column boolean"


@pytest.fixture()
def wh(spark):
    root = fresh_dir(spark, "tables-test")
    return Warehouse(spark, root, prefix="t" + root.rsplit("-", 1)[1] + "_")


def bag(df):
    from collections import Counter
    return Counter(tuple(r) for r in df.collect())


def test_create_then_append_keeps_declared_columns(spark, wh):
    df = spark.createDataFrame(ROWS, SCHEMA)
    wh.load(df, "a.b.t", mode="append", schema=TYPED)
    wh.load(df, "a.b.t", mode="append", schema=TYPED)
    assert bag(wh.read("a.b.t")) == bag(df.union(df))
    assert [c.nullable for c in wh.schema_of("a.b.t").columns] == [True, False, False]


def test_strict_truncate_failure_keeps_old_rows(spark, wh):
    good = spark.createDataFrame(ROWS, SCHEMA)
    wh.load(good, "a.b.t", mode="truncate", schema=TYPED)
    with pytest.raises(Exception, match="number_column"):
        wh.load(spark.createDataFrame(BAD, SCHEMA), "a.b.t", mode="truncate", schema=TYPED)
    assert bag(wh.read("a.b.t")) == bag(good)


def test_lenient_load_sets_rejects_aside(spark, wh):
    res = wh.load(spark.createDataFrame(BAD, SCHEMA), "a.b.t", mode="truncate",
                  schema=TYPED, strict=False)
    assert bag(wh.read("a.b.t")) == bag(spark.createDataFrame(ROWS, SCHEMA))
    assert [(r.text_column, r.failed_column) for r in res.rejects.collect()] == [("bad", "number_column")]


def test_truncate_twice_and_empty(spark, wh):
    df = spark.createDataFrame(ROWS, SCHEMA)
    for _ in range(2):
        wh.load(df, "a.b.t", mode="truncate", schema=TYPED)
    assert bag(wh.read("a.b.t")) == bag(df)
    wh.load(df.limit(0), "a.b.t", mode="truncate", schema=TYPED)
    assert wh.read("a.b.t").count() == 0
    assert wh.read("a.b.t").columns == TYPED.names


def test_must_exist_creates_nothing(spark, wh):
    with pytest.raises(TableMissing):
        wh.load(spark.createDataFrame(ROWS, SCHEMA), "a.b.missing", create="never", schema=TYPED)
    assert not wh.exists("a.b.missing")


def test_append_binds_by_name_unless_positional(spark, wh):
    schema = DeclaredSchema.from_descriptor(
        '{"schema":[{"dataType":{"type":"text"},"name":"ride_id","nullable":true},'
        '{"dataType":{"type":"double"},"name":"long","nullable":true},'
        '{"dataType":{"type":"double"},"name":"lat","nullable":true}]}')
    wh.create("m.r.p", schema)
    rows = spark.createDataFrame([("r", -74.0, 40.5)], "ride_id string, long double, lat double")
    wh.load(rows.select("lat", "long", "ride_id"), "m.r.p", create="never")
    wh.load(rows.select("ride_id", "long", "lat"), "m.r.p", create="never", by_position=True)
    assert [tuple(r) for r in wh.read("m.r.p").collect()] == [("r", -74.0, 40.5)] * 2
    with pytest.raises(SchemaViolation):
        wh.load(rows.select("ride_id", "lat"), "m.r.p", create="never")


def test_narrow_schema_limits(spark, wh):
    narrow = DeclaredSchema.from_descriptor(
        '{"schema":[{"dataType":{"type":"text","length":3},"name":"t","nullable":true},'
        '{"dataType":{"type":"integer","precision":2,"scale":0},"name":"n","nullable":false}]}')
    rows = spark.createDataFrame([("abc", Decimal(99)), ("abcd", Decimal(1)), ("a\U0001F600b", Decimal(100))],
                                 "t string, n decimal(38,0)")
    res = wh.load(rows, "n.n.n", mode="truncate", schema=narrow, strict=False)
    assert sorted(tuple(r) for r in wh.read("n.n.n").collect()) == [("abc", Decimal(99))]
    assert sorted((r.t, r.failed_column) for r in res.rejects.collect()) == [
        ("abcd", "t"), ("a\U0001F600b", "n")]


def test_query_scan_binds_values(spark, wh):
    # Made-up staged lines for the test.
    lines = spark.createDataFrame(
        [("r1", 4, "f", 1, "a"), ("r1", 5, "f", 1, "b"), ("r1", 9, "g", 2, "c"), ("r2", 7, "h", 1, "d")],
        "run_id string, batch_id bigint, file_name string, line_no int, line string")
    wh.load(lines, "s.s.lines", schema=DeclaredSchema.from_struct(lines.schema).relaxed())
    table = wh.table_id("s.s.lines").replace("`", "")
    got = query_scan(spark, STAGED_LINES_QUERY, table=table, run="r1", min_batch=5)
    assert sorted(r.line for r in got.collect()) == ["b", "c"]
    assert query_scan(spark, STAGED_LINES_QUERY, table=table, run="r1' OR '1'='1",
                      min_batch=0).count() == 0


def test_parquet_strict_truncate_switches_to_stage(spark, wh):
    df = spark.createDataFrame(ROWS, SCHEMA)
    wh.load(df, "a.b.z", mode="truncate", schema=TYPED)
    res = wh.load(df.where("boolean_column"), "a.b.z", mode="truncate", schema=TYPED)
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {wh.table_id('a.b.z')}") \
        .where("col_name = 'Location'").first().data_type
    assert location.endswith(res.stage_path.split("/", 1)[1] + "/rows")
    assert bag(wh.read("a.b.z")) == bag(df.where("boolean_column"))
    with pytest.raises(Exception, match="number_column"):
        wh.load(spark.createDataFrame(BAD, SCHEMA), "a.b.z", mode="truncate", schema=TYPED)
    assert bag(wh.read("a.b.z")) == bag(df.where("boolean_column"))


def test_lenient_parquet_truncate_switches_to_valid_rows(spark, wh):
    res = wh.load(spark.createDataFrame(BAD, SCHEMA), "a.b.v", mode="truncate", schema=TYPED,
                  strict=False)
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {wh.table_id('a.b.v')}") \
        .where("col_name = 'Location'").first().data_type
    assert location.endswith("/rows/valid__=true")
    assert bag(wh.read("a.b.v")) == bag(spark.createDataFrame(ROWS, SCHEMA))
    assert res.rejects.count() == 1
    only_bad = spark.createDataFrame(BAD[-1:], SCHEMA)
    wh.load(only_bad, "a.b.v", mode="truncate", schema=TYPED, strict=False)
    assert wh.read("a.b.v").count() == 0


def test_malformed_stage_file_fails_the_read(spark):
    from lodestage.sources.stage import csv_round_trip, read_stage
    stage = fresh_dir(spark, "bad-stage")
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert bag(csv_round_trip(df, stage)) == bag(df)
    # A made-up damaged file: an unclosed quote and a number that is not one.
    with open(f"{stage}/part-99999-damaged.csv", "w") as h:
        h.write('"abc,"12x","true"\n"x","1","maybe"\n')
    with pytest.raises(Exception):
        read_stage(spark, stage, df.schema, "csv").collect()


def test_text_pattern_matching_nothing_is_an_error(spark):
    from lodestage.sources.textfiles import read_lines, read_numbered_lines
    missing = fresh_dir(spark, "no-files") + "/*.txt"
    with pytest.raises(Exception):
        read_lines(spark, missing).collect()
    with pytest.raises(Exception):
        read_numbered_lines(spark, missing, missing.rsplit("/", 1)[0]).collect()


def test_jdbc_load_validates_before_touching_the_database(spark):
    from lodestage.sources.jdbc import jdbc_staged_load
    bad = spark.createDataFrame(BAD, SCHEMA)
    # The URL is never contacted: the load must fail while staging.
    with pytest.raises(Exception, match="number_column"):
        jdbc_staged_load(bad, "jdbc:unreachable://nowhere", "typed_records", TYPED,
                         fresh_dir(spark, "jdbc-stage"), {"user": "nobody"})


def test_a_replaced_table_keeps_its_text_lengths(spark):
    warehouse = fresh_warehouse(spark, "lengths")
    schema = DeclaredSchema((DeclaredColumn("it's", "varchar(3)", False), DeclaredColumn("n", "bigint", True)))
    rows = spark.createDataFrame([("abc", 1), ("abcd", 2)], "`it's` string, n long")
    for _ in range(2):
        result = warehouse.load(rows, "a.b.t", mode="truncate", schema=schema, strict=False)
        assert warehouse.schema_of("a.b.t") == schema
        assert [r.n for r in warehouse.read("a.b.t").collect()] == [1] and result.rejects.count() == 1
