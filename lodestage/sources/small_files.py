"""Writing lines to text files of few rows each.

On a local or mounted disk, Hadoop starts a process for each file it creates, to set its
permissions.  Files of a hundred rows then take longer to create than their rows take to
compute, so tasks write such files to disks themselves.  All other files, and all other
stores, are left to Spark's text writer.
"""

from __future__ import annotations

import os
import re
import uuid
from itertools import groupby, islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Tasks move their own files into place; otherwise the driver moves all of them, one by one.
# The folder may fill up gradually, so read it only after its write has ended.
WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}
FEW_ROWS = 10_000


def disk_path(spark: SparkSession, folder: str) -> str | None:
    """``folder`` as a path on a local or mounted disk; None if it lies in another store."""
    if not re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", folder):
        default = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS") or "file:///"
        return folder if default.startswith("file:") and folder.startswith("/") else None
    return re.sub("^/+", "/", folder.removeprefix("file:")) if folder.startswith("file:/") else None


def tasks_write(spark: SparkSession, folder: str, rows_per_file: int) -> bool:
    """Whether ``write_lines`` lets tasks write such files to ``folder`` themselves."""
    return rows_per_file < FEW_ROWS and disk_path(spark, folder) is not None


def write_lines(lines: DataFrame, folder: str, rows_per_file: int) -> None:
    """Replace ``folder`` by text files of at most ``rows_per_file`` of the lines (value), in
    sub-folders ``shard=k`` if the lines have a shard.  Where tasks write the files
    themselves, all files of a shard but one are full."""
    shards = [c for c in lines.columns if c == "shard"]
    if not tasks_write(lines.sparkSession, folder, rows_per_file):
        (lines.write.mode("overwrite").partitionBy(*shards).options(**WRITE_OPTIONS)
         .option("maxRecordsPerFile", rows_per_file).text(folder))
        return
    disk = disk_path(lines.sparkSession, folder)
    # Leaves an empty folder, whatever an earlier attempt wrote there.
    (lines.sparkSession.createDataFrame([], "shard int, value string")
     .write.mode("overwrite").partitionBy("shard").text(folder))

    # Named as by Spark: loads tell the files of one write from another's by this id.
    write_id = uuid.uuid4()

    def write(batches, kind: str, only_full: bool):
        """Write a task's lines to files.  With ``only_full``, those that fill none are returned."""
        task = TaskContext.get().partitionId()
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        n_files = 0
        for shard, group in groupby(rows, key=lambda row: row[:-1]):
            place = "/".join([disk, *(f"shard={k}" for k in shard)])
            os.makedirs(place, exist_ok=True)
            while some := [row[-1] for row in islice(group, rows_per_file)]:
                if only_full and len(some) < rows_per_file:
                    yield pa.RecordBatch.from_pydict({"shard": pa.array([*shard] * len(some), pa.int32()), "value": some})
                    continue
                # Readers skip names that begin with a dot.
                unfinished = f"{place}/.{uuid.uuid4().hex}"
                with open(unfinished, "w", encoding="utf-8", newline="") as file:
                    file.writelines(f"{line}\n" for line in some)
                os.replace(unfinished, f"{place}/part-{task:05d}-{write_id}-{kind}{n_files:06d}.txt")
                n_files += 1

    # In order, so that a task that runs twice writes the same files again.
    in_order = lambda df: df.sortWithinPartitions(*shards, "value")
    rest = in_order(lines.select(*(F.col(c).cast("int").alias(c) for c in shards), "value"))
    if shards:
        # Each task keeps back fewer lines than fill a file; only they move to another task.
        rest = in_order(rest.mapInArrow(lambda batches: write(batches, "c", True), rest.schema).repartition("shard"))
    (rest.mapInArrow(lambda batches: write(batches, "r" if shards else "c", False), rest.schema)
     .write.format("noop").mode("overwrite").save())
