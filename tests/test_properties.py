"""Property checks on generated inputs: tokenizer, line length and field codecs."""

from __future__ import annotations

from decimal import Decimal

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lodestage.functions.fields import decode_fields, encode_fields
from lodestage.functions.text import is_blank, raw_tokens, utf16_length
from lodestage.sources.messages import from_broker_records
from lodestage.sources.schemas import DeclaredSchema

# Characters whose Unicode categories Java and Python agree on: letters of
# several scripts, combining marks, digits, punctuation, white space, control
# characters and characters beyond U+FFFF.
ALPHABET = list("aZéßЖжΩ日本語テスト") + ["́", "̈", "1", "9", "_", "'", "-", " ", "\t",
                                           "\u000b", "\u001f", " ", "　", "﻿", ",",
                                           "\"", "\\", "\U0001F600", "\U0001D400", "ﬁ"]
LINES = st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=1, max_size=40)
SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(lines=LINES)
def test_tokens_lengths_and_blanks_match_python(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = {r.i: (r.t, r.n, r.b) for r in df.select(
        "i", raw_tokens("line").alias("t"), utf16_length("line").alias("n"),
        is_blank("line").alias("b")).collect()}
    for i, s in enumerate(lines):
        tokens = regex.split(r"[^\p{L}]+", s)
        assert got[i] == (tokens, len(s.encode("utf-16-le")) // 2, all(ord(c) <= 0x20 for c in s))


TYPED = DeclaredSchema.from_descriptor(
    '{"schema":[{"dataType":{"type":"text","length":null},"name":"t","nullable":true},'
    '{"dataType":{"type":"integer","precision":38,"scale":0},"name":"n","nullable":true},'
    '{"dataType":{"type":"double"},"name":"d","nullable":true},'
    '{"dataType":{"type":"boolean"},"name":"b","nullable":true}]}')

RECORDS = st.lists(st.tuples(
    st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=20)),
    st.one_of(st.none(), st.integers(min_value=-(10 ** 38) + 1, max_value=10 ** 38 - 1).map(Decimal)),
    st.one_of(st.none(), st.floats(allow_nan=False)),
    st.one_of(st.none(), st.booleans())), min_size=1, max_size=30)


@SETTINGS
@given(rows=RECORDS)
def test_decode_undoes_encode(spark, rows):
    df = spark.createDataFrame(rows, "t string, n decimal(38,0), d double, b boolean")
    fields = df.select(F.array(*encode_fields(TYPED)).alias("f"))
    values, failed = decode_fields(F.col("f"), TYPED)
    back = fields.select(*values, failed.alias("failed")).collect()
    assert all(r.failed is None for r in back)
    assert sorted(map(repr, (tuple(r)[:4] for r in back))) == sorted(map(repr, rows))


def test_broker_records_map_to_messages(spark):
    # Made-up broker records in the layout of Spark's Kafka source.
    records = spark.createDataFrame(
        [("rides", 0, 41, bytearray(b'{"ride_id":"a"}')), ("rides", 0, 41, bytearray(b'{"ride_id":"a"}')),
         ("rides", 3, 7, bytearray(b""))],
        "topic string, partition int, offset long, value binary").withColumn(
        "timestamp", F.to_timestamp(F.lit("2026-03-02 10:00:00")))
    got = [(r.msg_id, bytes(r.data)) for r in from_broker_records(records).collect()]
    assert got == [("rides/0/41", b'{"ride_id":"a"}')] * 2 + [("rides/3/7", b"")]


STAGE_TEXT = st.one_of(
    st.none(), st.sampled_from(["", "None", "NULL", "null", "\\N", "\\\\N", "\\", '"', '""']),
    st.text(alphabet=ALPHABET + ["\r", "\n", "\\", "N", '"', ","], max_size=12))


@SETTINGS
@given(rows=st.lists(st.tuples(STAGE_TEXT, STAGE_TEXT), min_size=1, max_size=25))
def test_csv_stage_round_trip_is_lossless(spark, rows):
    import uuid

    from lodestage.session import fresh_dir
    from lodestage.sources.stage import csv_round_trip
    df = spark.createDataFrame(rows, "a string, b string")
    back = csv_round_trip(df, f"{fresh_dir(spark, 'csv-prop')}/{uuid.uuid4().hex}").collect()
    assert sorted(map(repr, (tuple(r) for r in back))) == sorted(map(repr, rows))
