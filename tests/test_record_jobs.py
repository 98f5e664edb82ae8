"""Record codecs, rendering, stages and loads against DuckDB statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lodestage.operators.words import count_differences
from lodestage.plans import record_jobs as R
from oracle import assert_same_rows

EXACT = [
    ("encode_fields", R.ENCODE_FIELDS_SQL),
    ("decode_fields", R.DECODE_FIELDS_SQL),
    ("typed_unload_render", R.TYPED_UNLOAD_RENDER_SQL),
    ("render_rows", R.RENDER_ROWS_SQL),
    ("user_map", R.USER_MAP_SQL),
    ("word_counts_unload_export", R.WORD_COUNTS_UNLOAD_EXPORT_SQL),
    ("word_counts_reconcile", R.WORD_COUNTS_RECONCILE_SQL),
    ("ride_points_unload", R.RIDE_POINTS_UNLOAD_SQL),
    ("csv_stage_roundtrip", "SELECT * FROM typed_records"),
    ("unloaded_tables_restore", R.UNLOADED_TABLES_RESTORE_SQL),
    ("schema_conform", R.SCHEMA_CONFORM_SQL),
    ("typed_records_load", R.VALID_TYPED_SQL),
    ("typed_records_merge", R.TYPED_RECORDS_MERGE_SQL),
    ("typed_roundtrip", R.RENDER_RANGE_SQL),
    ("sequence_source", R.SEQUENCE_SOURCE_SQL),
    ("derive_records", R.DERIVE_RECORDS_SQL),
    ("declared_tables_create", R.DECLARED_TABLES_CREATE_SQL),
    ("decode_rejects", R.DECODE_REJECTS_SQL),
]


@pytest.mark.parametrize("name,sql", EXACT, ids=[e[0] for e in EXACT])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_exact_job_matches_sql(spark, request, which, name, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(getattr(R, name)(spark, tables_dir), tables_dir, sql)


def test_count_differences_of_split_missing_and_null_words(spark):
    stored = spark.createDataFrame([("a", 1), ("a", 2), ("b", 5), (None, 3), (None, 4), ("", 1), ("A", 2 ** 63 - 1),
                                    ("A", 1)], "word string, count bigint")
    counted = spark.createDataFrame([("a", 3), ("b", 4), ("c", 1)], "word string, count bigint")
    found = {r.word: (r.stored_count, r.text_count) for r in count_differences(stored, counted).collect()}
    assert found == {"b": (5, 4), None: (7, None), "": (1, None), "A": (2 ** 63, None), "c": (None, 1)}


def test_typed_roundtrip_small_range(spark, sf_small):
    got = sorted(r.line for r in R.typed_roundtrip(spark, sf_small, 1, 3).collect())
    assert got == ["test1 1 True", "test2 2 True"]


def test_declared_tables_create(spark, sf_small):
    rows = R.declared_tables_create(spark, sf_small).collect()
    got = {(r.table_name, r.position): (r.column_name, r.data_type, r.nullable) for r in rows}
    assert got[("analytics.demo.typed_narrow", 1)] == ("text_column", "varchar(16)", True)
    assert got[("analytics.demo.typed_records", 2)] == ("number_column", "decimal(38,0)", False)
    assert got[("analytics.mobility.ride_points", 2)] == ("long", "double", True)


def test_decode_rejects_positions(spark):
    from lodestage.functions.fields import decode_fields
    from lodestage.sources.schemas import DeclaredSchema
    schema = DeclaredSchema.from_descriptor(
        '{"schema":[{"dataType":{"type":"text","length":3},"name":"t","nullable":true},'
        '{"dataType":{"type":"integer","precision":5,"scale":0},"name":"n","nullable":false},'
        '{"dataType":{"type":"double"},"name":"d","nullable":true},'
        '{"dataType":{"type":"boolean"},"name":"b","nullable":false}]}')
    cases = [(["abc", " +42 ", "1e400", "TRUE"], None), (["abcd", "1", "1", "true"], 1),
             (["a", "123456", "1", "true"], 2), (["a", "1.5", "1", "true"], 2),
             (["a", None, "1", "true"], 2), (["a", "1", "-73,9", "true"], 3),
             (["a", "1", "0x1p3", "true"], 3), (["a", "1", "", "true"], 3),
             (["a", "1", None, "yes"], 4), (["a", "1"], 0), ([None, "-7", " NaN ", "false"], None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "fields array<string>")
    values, position = decode_fields(F.col("fields"), schema)
    got = df.select(*values, position.alias("p")).collect()
    assert [r.p for r in got] == [p for _, p in cases]
    assert got[0].d == float("inf") and int(got[0].n) == 42 and got[0].b is True
    assert got[10].b is False and int(got[10].n) == -7


def test_numbers_followed_by_line_breaks_do_not_decode(spark):
    from lodestage.functions.fields import decode_fields
    from lodestage.sources.schemas import DeclaredSchema
    schema = DeclaredSchema.from_descriptor(
        '{"schema":[{"dataType":{"type":"integer","precision":5,"scale":0},"name":"n","nullable":true},'
        '{"dataType":{"type":"double"},"name":"d","nullable":true}]}')
    df = spark.createDataFrame([(["42\n", "1"],), (["42", "40.5\n"],), (["42", "40.5"],),
                                (["42\r", "1"],)], "fields array<string>")
    _, position = decode_fields(F.col("fields"), schema)
    assert [r.p for r in df.select(position.alias("p")).collect()] == [1, 2, None, 1]
