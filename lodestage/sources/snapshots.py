"""Tables whose every change is one step: all of it is visible, or none.

The rows of such a table lie in parts, each a folder that is written once and never
changed.  A snapshot lists the parts that make up the table, and a property of the
catalog table names the current snapshot.  A change writes its new folders and a new
snapshot first, then switches that property; whatever fails before leaves the table as it
was.  One job at a time may write to a table; readers need not wait.

Streaming loads give every micro-batch a part of its own.  ``compact`` folds the parts of
many micro-batches into one of few large files, and remembers whose rows it holds: a
micro-batch that Spark repeats after a restart then adds nothing.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lodestage.sources.schemas import DeclaredSchema
from lodestage.sources.tables import Warehouse

SNAPSHOT_PROPERTY = "lodestage.snapshot"
SNAPSHOT_SCHEMA = "part string, folder string, folded string, n_rows bigint"
SNAPSHOT_COLUMNS = pa.schema([("part", pa.string()), ("folder", pa.string()), ("folded", pa.string()), ("n_rows", pa.int64())])
ROWS_PER_FILE = 10_000_000


class Part(NamedTuple):
    """Where a part's rows lie, for a compacted part the list of those folded in, and how
    many rows it has, if that was counted as they were written."""

    folder: str
    folded: str | None = None
    n_rows: int | None = None


class SnapshotWarehouse(Warehouse):
    """A ``Warehouse`` whose partitioned tables change by snapshots."""

    def _snapshot(self, name: str) -> str | None:
        properties = self.spark.sql(f"SHOW TBLPROPERTIES {self.table_id(name)}").collect()
        return next((row.value for row in properties if row.key == SNAPSHOT_PROPERTY), None)

    def parts(self, name: str) -> dict[str, Part]:
        """The parts of the current snapshot.  Compaction keeps them few."""
        snapshot = self._snapshot(name)
        if snapshot is None:
            return {}
        rows = self.spark.read.schema(SNAPSHOT_SCHEMA).parquet(snapshot).collect()
        return {row.part: Part(row.folder, row.folded, row.n_rows) for row in rows}

    def new_folder(self, name: str) -> str:
        return self._new_data_dir(name)

    def publish(self, name: str, parts: dict[str, Part]) -> None:
        """Make ``parts`` the table, in one step."""
        snapshot = self._new_data_dir(name).replace("/data-", "/snapshot-")
        rows = [{"part": part} | place._asdict() for part, place in sorted(parts.items())]
        # An Arrow table goes straight into the plan; a list of rows would start a Python worker.
        self.spark.createDataFrame(pa.Table.from_pylist(rows, SNAPSHOT_COLUMNS)).coalesce(1).write.parquet(snapshot)
        self.spark.sql(f"ALTER TABLE {self.table_id(name)} SET TBLPROPERTIES ('{SNAPSHOT_PROPERTY}' = '{snapshot}')")

    def read_parts(self, name: str, parts: dict[str, Part]) -> DataFrame:
        """The rows of some of the table's parts, with the table's columns."""
        empty = super().read(name)
        folders = [part.folder for part in parts.values()]
        return self.spark.read.schema(empty.schema).parquet(*folders) if folders else empty.where("false")

    def read(self, name: str) -> DataFrame:
        """The table as it is now; later changes don't reach the returned rows."""
        return super().read(name) if self._snapshot(name) is None else self.read_parts(name, self.parts(name))

    def overwrite_partition(self, rows: DataFrame, name: str, column: str, value: str) -> None:
        """Replace the rows of one part, unless they were folded into another."""
        parts = self.parts(name)
        folded = [part.folded for part in parts.values() if part.folded]
        if folded and not self.spark.read.schema("part string").parquet(*folded).where(F.col("part") == value).isEmpty():
            return
        folder = self.new_folder(name)
        names = [c for c in super().read(name).columns if c != column]
        written = Observation()
        (rows.select(*names, F.lit(value).alias(column)).observe(written, F.count(F.lit(1)).alias("n_rows"))
         .write.parquet(folder))
        self.publish(name, parts | {value: Part(folder, n_rows=written.get.get("n_rows"))})

    def count_parts(self, name: str, parts: dict[str, Part]) -> int:
        """The number of rows in some of the table's parts.  Only parts without a count are read."""
        uncounted = {key: part for key, part in parts.items() if part.n_rows is None}
        counted = sum(part.n_rows for part in parts.values() if part.n_rows is not None)
        return counted + (self.read_parts(name, uncounted).count() if uncounted else 0)

    def compact(self, name: str, rows_per_file: int = ROWS_PER_FILE) -> None:
        """Fold all parts that no compaction made into one of few large files.

        No row changes.  Parts that earlier compactions made stay as they are, so the work
        follows what has arrived since.
        """
        parts = self.parts(name)
        small = {key: part for key, part in parts.items() if part.folded is None}
        if len(small) < 2:
            return
        n_rows, folder = self.count_parts(name, small), self.new_folder(name)
        self.read_parts(name, small).coalesce(max(1, -(-n_rows // rows_per_file))).write.parquet(f"{folder}/rows")
        self.spark.createDataFrame(pa.table({"part": [*small]})).coalesce(1).write.parquet(f"{folder}/folded")
        self.publish(name, {key: part for key, part in parts.items() if key not in small}
                     | {f"compacted-{uuid.uuid4().hex[:12]}": Part(f"{folder}/rows", f"{folder}/folded", n_rows)})


class KeyedTable:
    """A table with one row for each key, kept in hash buckets.

    Merging rows rewrites only the buckets that hold their keys.  The folders of all
    other buckets stay.
    """

    def __init__(self, tables: SnapshotWarehouse, name: str, schema: DeclaredSchema, keys: list[str],
                 buckets: int = 64) -> None:
        self.tables, self.name, self.keys, self.buckets = tables, name, keys, buckets
        self.columns = schema.names
        tables.create(name, schema)

    def merge(self, rows: DataFrame, choose) -> None:
        """Merge ``rows`` into the table.  ``choose`` takes the stored and new rows of some
        keys together and returns one row for each key."""
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets))
        rows = rows.select(*self.columns).persist()
        try:
            touched = [str(row.bucket) for row in rows.select(bucket.alias("bucket")).distinct().collect()]
            if not touched:
                return
            parts = self.tables.parts(self.name)
            stored = self.tables.read_parts(self.name, {key: parts[key] for key in touched if key in parts})
            folder = self.tables.new_folder(self.name)
            (choose(stored.select(*self.columns).unionByName(rows)).withColumn("bucket", bucket)
             .repartition("bucket").write.partitionBy("bucket").parquet(folder))
            self.tables.publish(self.name, parts | {key: Part(f"{folder}/bucket={key}") for key in touched})
        finally:
            rows.unpersist()

    def read(self) -> DataFrame:
        return self.tables.read(self.name)
