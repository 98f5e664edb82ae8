"""Files in a load stage: how many tasks write them, and how full they are."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F

from lodestage.session import fresh_dir
from lodestage.sources.small_files import disk_path, write_lines
from lodestage.streaming.ingest import deal_to_writers


def test_many_tasks_fill_the_files_of_a_shard(spark):
    lines = spark.range(12_345).select(F.col("id").cast("string").alias("msg_id"), F.col("id").cast("string").alias("value"))
    dealt = deal_to_writers(lines, 1, 10, 12_345)
    assert dealt.select(F.spark_partition_id()).distinct().count() > 8
    folder = fresh_dir(spark, "dealt")
    dealt.write.partitionBy("shard").option("maxRecordsPerFile", 10).text(folder)
    written = spark.read.text(folder)
    sizes = written.groupBy(F.col("_metadata.file_path")).count().collect()
    assert Counter(row["count"] for row in sizes) == {10: 1234, 5: 1}
    assert written.select("value").distinct().count() == 12_345


def test_few_lines_leave_one_open_file_in_each_shard(spark):
    lines = spark.range(50).select(F.col("id").cast("string").alias("msg_id"), F.lit("x").alias("value"))
    folder = fresh_dir(spark, "dealt")
    deal_to_writers(lines, 4, 10, 50).write.partitionBy("shard").option("maxRecordsPerFile", 10).text(folder)
    open_files = Counter(row.shard for row in spark.read.text(folder).groupBy("shard", "_metadata.file_path")
                         .count().where("count < 10").collect())
    assert open_files and max(open_files.values()) == 1


def test_small_files_on_a_disk_are_written_by_the_tasks_themselves(spark):
    folder = fresh_dir(spark, "small")
    lines = spark.range(1005).select((F.col("id") % 2).cast("int").alias("shard"),
                                     F.concat(F.lit('"é\r\n'), F.col("id"), F.lit('"')).alias("value"))
    write_lines(spark.range(5000).select(F.col("id").cast("string").alias("value")), folder, 10)
    write_lines(lines.coalesce(1), folder, 100)
    files = [f for f in Path(disk_path(spark, folder)).rglob("shard=*/*")]
    # Hadoop would have put a checksum file beside each.
    assert len(files) == 12 and not [f for f in files if f.name.startswith(".")]
    expected = {k: sorted(f'"é\r\n{i}"\n' for i in range(k, 1005, 2)) for k in (0, 1)}
    for k, rows in expected.items():
        text = "".join(f.read_bytes().decode() for f in sorted(files) if f.parent.name == f"shard={k}")
        assert text == "".join(rows)
    assert spark.read.option("lineSep", '"\n').text(folder).count() == 1005


def test_tasks_fill_all_files_of_a_shard_but_one(spark):
    folder = fresh_dir(spark, "filled")
    lines = spark.range(0, 1234, 1, 7).select((F.col("id") % 3).alias("shard"), F.col("id").cast("string").alias("value"))
    # A shard with fewer lines than one file takes, and one text many times over.
    few = spark.range(8).select(F.lit(3).cast("long").alias("shard"), F.lit("same").alias("value"))
    write_lines(lines.union(few), folder, 10)
    written = spark.read.text(folder)
    sizes = written.groupBy("shard", "_metadata.file_path").count().collect()
    assert Counter((row.shard, row["count"]) for row in sizes) == {
        (0, 10): 41, (0, 2): 1, (1, 10): 41, (1, 1): 1, (2, 10): 41, (2, 1): 1, (3, 8): 1}
    assert Counter(row.value for row in written.collect()) == Counter([*map(str, range(1234)), *["same"] * 8])
    write_lines(lines.where("false"), folder, 10)
    assert not [*Path(disk_path(spark, folder)).rglob("*.txt")]


def test_only_folders_on_a_disk_have_a_disk_path(spark):
    assert disk_path(spark, "/stage/a b") == disk_path(spark, "file:///stage/a b") == "/stage/a b"
    assert disk_path(spark, "s3a://bucket/stage") is None and disk_path(spark, "hdfs:/stage") is None
