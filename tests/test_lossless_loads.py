"""Loads and parsers keep every value or reject it, however it is written."""

import pytest
from pyspark.sql import functions as F

from lodestage.functions.messages import with_ride_fields
from lodestage.operators.mappers import map_python
from lodestage.plans.record_jobs import RIDE_POINTS_TABLE, fresh_warehouse
from lodestage.plans.ride_jobs import messages_path
from lodestage.plans.text_pipelines import word_count_with_metrics
from lodestage.session import fresh_dir
from lodestage.sources.schemas import DeclaredColumn, DeclaredSchema, declared_schema, read_declared
from lodestage.sources.tables import SchemaViolation
from lodestage.sources.textfiles import read_numbered_lines
from lodestage.streaming.ingest import RideIngest
from lodestage.streaming.pipe import PipeLoad, parse_stage_line

RIDE = '{"ride_id":"x","latitude":1,"longitude":2}'
COUNTS = DeclaredSchema((DeclaredColumn("n", "decimal(5,0)", False), DeclaredColumn("flag", "boolean", True)))


@pytest.mark.parametrize("payload, reason, ride_id", [
    (RIDE, None, "x"), (f" {RIDE}\n", None, "x"), (RIDE + "}", "not_json", None), (RIDE + RIDE, "not_json", None),
    (f"{RIDE},{RIDE}", "not_json", None), (RIDE + ',"end"', "not_json", None), ('"x" y', "not_json", None),
    ("1 2", "not_json", None), ("", "not_json", None), ("[1]", "not_object", None), ("1", "not_object", None),
    ('{"ride_id":-0,"latitude":1,"longitude":2}', None, "-0"),
    ('{"ride_id":"a","ride_id":"b","latitude":1,"longitude":2}', None, "b")])
def test_only_whole_json_objects_are_rides(spark, payload, reason, ride_id):
    row = with_ride_fields(spark.createDataFrame([(payload,)], "value string")).first()
    assert (row.reason, row.ride_id) == (reason, ride_id)


def test_staged_ids_of_any_length_and_shape(spark):
    long_id = 'a,""b' * 40_000
    lines = [(f'"{long_id}",1,2',), ('"abc"def,1,2',)]
    rows = spark.createDataFrame(lines, "line string").select(parse_stage_line(F.col("line")).alias("p")).collect()
    assert [(r.p.ride_id, r.p.ok) for r in rows] == [(long_id.replace('""', '"'), True), ('"abc"def', True)]


def test_pipe_loads_all_that_the_ingest_stages(spark, sf_small):
    schema = declared_schema(read_declared(spark, sf_small), RIDE_POINTS_TABLE)
    ingest = RideIngest(spark, fresh_warehouse(spark, "staging"), RIDE_POINTS_TABLE, schema,
                        fresh_dir(spark, "staging"), max_rows_per_file=50, quoted=False)
    ingest.run(messages_path(sf_small), 0.5)
    pipe = PipeLoad(spark, fresh_warehouse(spark, "pipe"), RIDE_POINTS_TABLE, schema, ingest.stage,
                    fresh_dir(spark, "pipe"))
    pipe.run()
    assert ingest.table_rows().count() == pipe.table_rows().count() > 100
    assert "content" not in pipe.files().columns


def test_strict_ingest_loads_nothing_of_a_bad_batch(spark, sf_small):
    schema = declared_schema(read_declared(spark, sf_small), RIDE_POINTS_TABLE)
    ingest = RideIngest(spark, fresh_warehouse(spark, "strict"), RIDE_POINTS_TABLE, schema,
                        fresh_dir(spark, "strict"), strict=True)
    with pytest.raises(Exception, match="is invalid"):
        ingest.run(messages_path(sf_small), 0.5)
    assert ingest.table_rows().count() == 0


def test_loads_reject_values_that_a_cast_would_change(spark):
    wh = fresh_warehouse(spark, "values")
    rows = spark.createDataFrame([(1.0, "true"), (1.7, "true"), (2.0, "yes"), (1234567.0, None)], "n double, flag string")
    result = wh.load(rows, "a.b.c", schema=COUNTS, strict=False)
    assert [(int(r.n), r.flag) for r in wh.read("a.b.c").collect()] == [(1, True)]
    assert sorted((r.n, r.flag) for r in result.rejects.collect()) == [(1.7, "true"), (2.0, "yes"), (1234567.0, None)]


@pytest.mark.parametrize("column", [DeclaredColumn("n", "decimal(5,0)", True), DeclaredColumn("n", "string", False)])
def test_a_schema_cannot_override_the_table(spark, column):
    wh = fresh_warehouse(spark, "override")
    rows = spark.createDataFrame([(1, True)], "n int, flag boolean")
    wh.load(rows, "a.b.c", schema=COUNTS)
    with pytest.raises(SchemaViolation):
        wh.load(rows, "a.b.c", mode="truncate", schema=DeclaredSchema((column, COUNTS.columns[1])))
    assert wh.read("a.b.c").count() == 1


def test_python_mappers_keep_large_integers_beside_nulls(spark):
    rows = spark.createDataFrame([(9007199254740993,), (None,)], "n long")
    assert [r.n for r in map_python(rows, lambda r: r, "n decimal(38,0)").collect()] == [9007199254740993, None]


def test_file_names_come_back_as_they_are(spark, tmp_path):
    (tmp_path / "a b+c%20.txt").write_text("x\ny")
    rows = read_numbered_lines(spark, str(tmp_path), str(tmp_path), recursive=True).collect()
    assert sorted(map(tuple, rows)) == [("/a b+c%20.txt", 1, "x"), ("/a b+c%20.txt", 2, "y")]


def test_word_counts_of_an_empty_corpus(spark, tmp_path):
    spark.createDataFrame([], "path string, line_no long, line string").write.parquet(f"{tmp_path}/corpus_lines.parquet")
    assert word_count_with_metrics(spark, str(tmp_path)).count() == 0
