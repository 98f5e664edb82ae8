"""Streaming counts, restarts, numbered text files and the staged pipe, on
small inputs written here."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from lodestage.operators.words import count_words
from lodestage.session import fresh_dir
from lodestage.sources.schemas import DeclaredSchema
from lodestage.sources.tables import Warehouse
from lodestage.sources.textfiles import read_numbered_lines
from lodestage.streaming.pipe import PipeLoad
from lodestage.streaming.word_counts import IncrementalWordCount, StreamingWordCount

LINES_SCHEMA = "path string, line_no bigint, line string"


def test_streaming_word_count_restarts_without_loss_or_double_count(spark):
    src = fresh_dir(spark, "swc-src")
    rows1 = [("f", 1, "the cat"), ("f", 2, "The cat sat")]
    rows2 = [("g", 1, "cat  dog"), ("g", 2, "")]
    spark.createDataFrame(rows1, LINES_SCHEMA).write.parquet(f"{src}/1")
    counter = StreamingWordCount(spark, fresh_dir(spark, "swc"))
    stream = lambda: spark.readStream.schema(LINES_SCHEMA).parquet(f"{src}/*")
    counter.run(stream())
    counter.run(stream())
    counter.compact()
    spark.createDataFrame(rows2, LINES_SCHEMA).write.parquet(f"{src}/2")
    counter.run(stream())
    want = {r.word: r["count"] for r in
            count_words(spark.createDataFrame(rows1 + rows2, LINES_SCHEMA)).collect()}
    assert {r.word: r["count"] for r in counter.counts().collect()} == want
    counter.compact()
    counter.compact()
    assert {r.word: r["count"] for r in counter.counts().collect()} == want


def test_incremental_word_count_skips_counted_files(spark):
    root = fresh_dir(spark, "iwc")
    counter = IncrementalWordCount(spark, root, f"iwc_{root.rsplit('-', 1)[1]}.counts")
    a = spark.createDataFrame([("a", 1, "x y"), ("b", 1, "y")], LINES_SCHEMA)
    b = spark.createDataFrame([("c", 1, "y z")], LINES_SCHEMA)
    for arrival in (a, b, a, b):
        counter.merge(arrival)
    assert dict((r.word, r["count"]) for r in counter.counts().collect()) == {"x": 1, "y": 3, "z": 1}


def test_numbered_lines_across_endings_and_splits(spark):
    root = fresh_dir(spark, "numbered")
    os.makedirs(f"{root}/d/e", exist_ok=True)
    big = [f"line {i} " + "x" * (i % 50) for i in range(3000)] + ["", " \t"]
    files = {"/d/lf.txt": ("\n", ["a", "", " b "]), "/d/e/crlf.TXT": ("\r\n", ["c", "", "d"]),
             "/d/cr.txt": ("\r", ["e", "f"]), "/d/big.txt": ("\n", big)}
    for path, (eol, lines) in files.items():
        with open(root + path, "w", encoding="utf-8", newline="") as h:
            h.write("".join(line + eol for line in lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        got = read_numbered_lines(spark, f"{root}/[d]", root, recursive=True).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = Counter((p, i + 1, line) for p, (_, ls) in files.items() for i, line in enumerate(ls))
    assert Counter((r.path, r.line_no, r.line) for r in got) == want


def test_numbered_lines_stay_when_the_cluster_changes_size(spark):
    root = fresh_dir(spark, "resized")
    (spark.range(0, 200_000, 1, 1).selectExpr("cast(id as string) as value").write.text(root))
    lines = read_numbered_lines(spark, root, root)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        row = lines.agg(F.count("*"), F.count_if(F.col("line").cast("bigint") + 1 == F.col("line_no"))).first()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert tuple(row) == (200_000, 200_000)


def test_pipe_loads_each_staged_batch_once(spark):
    schema = DeclaredSchema.from_descriptor(
        '{"schema":[{"dataType":{"type":"text"},"name":"ride_id","nullable":true},'
        '{"dataType":{"type":"double"},"name":"long","nullable":true},'
        '{"dataType":{"type":"double"},"name":"lat","nullable":true}]}')
    stage = fresh_dir(spark, "pipe-test-stage")
    root = fresh_dir(spark, "pipe-test")

    def put(run, batch, name, lines, t):
        folder = f"{stage}/run_id={run}/batch_id={batch}"
        os.makedirs(folder, exist_ok=True)
        with open(f"{folder}/{name}", "w", newline="") as h:
            h.write("".join(x + "\n" for x in lines))
        os.utime(f"{folder}/{name}", (t, t))

    # Made-up staged files: a replayed batch, quoted ids, bad and empty lines.
    put("r", 0, "a.csv", ["x,1.5,2", '"q,""1""",3 , 4\r', "bad,1", "", "\\N,5,6"], 1000)
    put("r", 0, "b.csv", ["x,1.5,2"], 2000)
    wh = Warehouse(spark, fresh_dir(spark, "pipe-wh"), prefix="p" + root.rsplit("-", 1)[1] + "_")
    pipe = PipeLoad(spark, wh, "m.r.p", schema, stage, root)
    pipe.run()
    put("r", 1, "c.csv", ["y,7,8"], 3000)
    put("r", 0, "d.csv", ["x,1.5,2"], 4000)
    # Only one trailing CR is dropped, and an empty last line is a line.
    put("r", 2, "e.csv", ["z,1,2", "w,3,4\r\r", ""], 5000)
    pipe.run()
    assert Counter(tuple(r) for r in pipe.table_rows().collect()) == Counter(
        [("x", 2.0, 1.5), ('q,"1"', 4.0, 3.0), (None, 6.0, 5.0), ("y", 8.0, 7.0), ("z", 2.0, 1.0)])
    audit = {r.file_name: (r.skipped, r.rows_loaded, r.rows_rejected) for r in pipe.read_audit().collect()}
    assert audit == {"a.csv": (False, 3, 2), "b.csv": (True, 0, 0), "c.csv": (False, 1, 0),
                     "d.csv": (True, 0, 0), "e.csv": (False, 1, 2)}
    assert sorted((r.file_name, r.line_no) for r in pipe.read_rejects().collect()) == [
        ("a.csv", 3), ("a.csv", 4), ("e.csv", 2), ("e.csv", 3)]


def test_ingest_keeps_ids_with_line_breaks_and_quotes(spark):
    from lodestage.sources.messages import MESSAGE_SCHEMA
    from lodestage.streaming.ingest import RideIngest
    import json
    schema = DeclaredSchema.from_descriptor(
        '{"schema":[{"dataType":{"type":"text"},"name":"ride_id","nullable":true},'
        '{"dataType":{"type":"double"},"name":"long","nullable":true},'
        '{"dataType":{"type":"double"},"name":"lat","nullable":true}]}')
    # Made-up ride messages with awkward ids, plus one redelivery.
    ids = ["a\r\nb", "c,d", 'q"x', " pad ", "e\rf", "g\nh"]
    msgs = [(str(i), json.dumps({"ride_id": rid, "latitude": 40.5 + i, "longitude": -74.0}).encode())
            for i, rid in enumerate(ids)]
    msgs.append(msgs[0])
    src = fresh_dir(spark, "ingest-src")
    spark.createDataFrame([(m, None, bytearray(d)) for m, d in msgs], MESSAGE_SCHEMA) \
        .withColumn("publish_time", F.current_timestamp()).write.parquet(src)
    root = fresh_dir(spark, "ingest-ids")
    wh = Warehouse(spark, fresh_dir(spark, "ingest-wh"), prefix="i" + root.rsplit("-", 1)[1] + "_")
    ingest = RideIngest(spark, wh, "m.r.p", schema, root)
    ingest.run(src, 0.5)
    got = Counter(tuple(r) for r in ingest.table_rows().collect())
    assert got == Counter((rid, -74.0, 40.5 + i) for i, rid in enumerate(ids))


def test_streaming_word_count_compacts_after_many_batches(spark):
    src = fresh_dir(spark, "swc-many")
    root = fresh_dir(spark, "swc-compact")
    rows = []
    for i in range(4):
        part = [("f%d" % i, 1, "w%d x" % i)]
        rows += part
        spark.createDataFrame(part, LINES_SCHEMA).write.parquet(f"{src}/{i}")
        counter = StreamingWordCount(spark, root, compact_after=2)
        counter.run(spark.readStream.schema(LINES_SCHEMA).option("maxFilesPerTrigger", 1)
                    .parquet(f"{src}/*"))
    assert os.path.isdir(f"{root}/compacted")
    want = {r.word: r["count"] for r in count_words(spark.createDataFrame(rows, LINES_SCHEMA)).collect()}
    assert {r.word: r["count"] for r in counter.counts().collect()} == want


def test_unquoted_ingest_sets_aside_ids_it_cannot_carry(spark):
    from lodestage.sources.messages import MESSAGE_SCHEMA
    from lodestage.streaming.ingest import RideIngest
    import json
    schema = DeclaredSchema.from_descriptor(
        '{"schema":[{"dataType":{"type":"text"},"name":"ride_id","nullable":true},'
        '{"dataType":{"type":"double"},"name":"long","nullable":true},'
        '{"dataType":{"type":"double"},"name":"lat","nullable":true}]}')
    # Made-up ride messages: plain ids, ids with a comma or a line break, and junk.
    ids = ["plain", "c,d", "e\nf", "ok-2"]
    msgs = [(str(i), json.dumps({"ride_id": rid, "latitude": 1.0 + i, "longitude": 1e-4}).encode())
            for i, rid in enumerate(ids)] + [("9", b"oops")]
    src = fresh_dir(spark, "unquoted-src")
    spark.createDataFrame([(m, None, bytearray(d)) for m, d in msgs], MESSAGE_SCHEMA) \
        .withColumn("publish_time", F.current_timestamp()).write.parquet(src)
    root = fresh_dir(spark, "unquoted")
    wh = Warehouse(spark, fresh_dir(spark, "unquoted-wh"), prefix="u" + root.rsplit("-", 1)[1] + "_")
    ingest = RideIngest(spark, wh, "m.r.p", schema, root, quoted=False)
    ingest.run(src, 0.5)
    assert sorted(tuple(r) for r in ingest.table_rows().collect()) == [
        ("ok-2", 1e-4, 4.0), ("plain", 1e-4, 1.0)]
    staged = spark.read.text(ingest.stage).where("value like 'plain%'").select("value").collect()
    assert [r.value for r in staged] == ["plain,1.0,1.0E-4"]
    assert sorted((r.msg_id, r.reason) for r in ingest.read_rejects().collect()) == [
        ("1", "unquotable"), ("2", "unquotable"), ("9", "not_json")]
