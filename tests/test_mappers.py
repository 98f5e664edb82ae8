"""Caller-supplied mappers alone and inside loads, unloads and streams."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from lodestage.functions.text import split_on_spaces
from lodestage.operators.mappers import (flat_map_column, flat_map_python, map_python,
                                         map_records)
from lodestage.plans.record_jobs import number_and_text_length, typed_records
from lodestage.session import fresh_dir
from lodestage.sources.schemas import DeclaredSchema
from lodestage.sources.tables import Warehouse

OUT = DeclaredSchema.from_descriptor(
    '{"schema":[{"dataType":{"type":"integer","precision":38,"scale":0},"name":"number_column","nullable":true},'
    '{"dataType":{"type":"integer","precision":10,"scale":0},"name":"text_length","nullable":true}]}')


def _expected(df):
    return Counter((r.number_column, None if r.text_column is None else len(r.text_column))
                   for r in df.collect())


def test_record_mapper_in_load_unload_and_stream(spark, odd_dir):
    records = typed_records(spark, odd_dir)
    want = _expected(records)
    assert Counter(tuple(r) for r in map_records(records, number_and_text_length).collect()) == want

    root = fresh_dir(spark, "mapper-test")
    wh = Warehouse(spark, root, prefix="m" + root.rsplit("-", 1)[1] + "_")
    wh.load(records, "a.b.mapped", mode="truncate", schema=OUT, mapper=number_and_text_length)
    assert Counter((r.number_column, r.text_length) for r in wh.read("a.b.mapped").collect()) == want

    wh.load(records, "a.b.raw", mode="truncate",
            schema=DeclaredSchema.from_struct(records.schema).relaxed(), stage_format="csv")
    unloaded = wh.unload("a.b.raw", f"{root}/unload", mapper=number_and_text_length)
    assert Counter(tuple(r) for r in unloaded.collect()) == want

    stream = spark.readStream.schema(records.schema).parquet(f"{odd_dir}/typed_records.parq[u]et")
    out = f"{root}/stream"
    q = (map_records(stream, number_and_text_length).writeStream.format("parquet")
         .option("path", out).option("checkpointLocation", f"{root}/ckpt")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    assert Counter(tuple(r) for r in spark.read.parquet(out).collect()) == want


def test_python_mappers_match_expression_mappers(spark):
    # Made-up lines for the test, with repeated, leading and trailing spaces and a tab.
    df = spark.createDataFrame([("f", 1, "a  b c "), ("f", 2, "   "), ("f", 3, "x\ty z")],
                               "path string, line_no bigint, line string")
    expr = flat_map_column(df, split_on_spaces, "line", keys=("path", "line_no"), pos="idx",
                           out="piece")
    py = flat_map_python(df, lambda s: [p for p in s.split(" ") if p], "line", ["path", "line_no"],
                         "path string, line_no bigint, idx int, piece string")
    assert sorted(map(tuple, expr.collect())) == sorted(map(tuple, py.collect()))
    lengths = map_python(df, lambda r: {"line_no": r["line_no"], "n": len(r["line"])},
                         "line_no bigint, n long")
    assert sorted(map(tuple, lengths.collect())) == [(1, 7), (2, 3), (3, 5)]
