"""Continuous loading of staged CSV ride files into a table (a "pipe").

Staged files sit under ``<stage>/run_id=<R>/batch_id=<B>/``, one or more for each
flush of a streaming run.  A file stream source picks new files up in the
order they were written; each micro-batch:

* decides which files load: a (run, batch) staged twice is a replay, and only
  the files of its earliest write (ties: smallest file name) load -- the write
  in the ledger of earlier micro-batches, or else the first among the files of
  this one;
* splits every line into fields (commas separate, except inside a field
  wrapped in double quotes, where '""' is a quote; a trailing CR is dropped);
  a line loads when it has exactly three fields and the last two are decimal
  numbers (spaces around them allowed); '\\N' or an empty id is NULL;
* appends the loaded rows to the target table by name (ride_id, lat =
  field 2, long = field 3), sets the other lines aside with their file and
  line number, and writes one audit row per file to the audit table (and,
  when one is given, the loaded files' counts to a declared audit table).

Each of those writes goes to the micro-batch's own partition or folder and
overwrites it, and the ledger of a micro-batch only counts earlier ones, so a
replayed micro-batch reproduces its output exactly: each staged batch loads
once across restarts.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestage.functions.fields import DECIMAL_NUMBER
from lodestage.sources.schemas import DeclaredColumn, DeclaredSchema
from lodestage.sources.tables import Warehouse
from lodestage.sources.textfiles import read_numbered_lines

BATCH_COLUMN = "pipe_batch"
AUDIT_SCHEMA = DeclaredSchema((
    DeclaredColumn("run_id", "string", True), DeclaredColumn("batch_id", "bigint", True),
    DeclaredColumn("file_name", "string", True), DeclaredColumn("skipped", "boolean", True),
    DeclaredColumn("rows_loaded", "bigint", True), DeclaredColumn("rows_rejected", "bigint", True)))
# One field with the comma before it; the line gets a leading comma so that
# every field, the first and empty ones included, is a non-empty match.
CSV_FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'
STAGE_PATH = r"run_id=([^/]*)/batch_id=([0-9]+)/(?:.*/)?([^/]+)$"
# Files of one write by Spark share the id in their names; any other file is a write of its own.
SPARK_WRITE = r"^part-[0-9]+-([0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})"
FILES_PER_BATCH = 10_000


def unwrap(field) -> F.Column:
    """A CSV field without its surrounding quotes, '""' read as '"'."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(field)


def parse_stage_line(line) -> F.Column:
    """struct(ride_id, lat, long, ok) for one staged line."""
    text = F.regexp_replace(line, r"\r\z", "")
    fields = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(CSV_FIELD), 1)
    f1, f2, f3 = (unwrap(F.get(fields, i)) for i in range(3))
    t2, t3 = F.trim(f2), F.trim(f3)
    ok = (F.size(fields) == 3) & t2.rlike(DECIMAL_NUMBER) & t3.rlike(DECIMAL_NUMBER)
    rid = F.when(~f1.isin("\\N", ""), f1)
    return F.struct(rid.alias("ride_id"), t2.try_cast("double").alias("lat"),
                    t3.try_cast("double").alias("long"), F.coalesce(ok, F.lit(False)).alias("ok"))


class PipeLoad:
    def __init__(self, spark: SparkSession, warehouse: Warehouse, table: str,
                 schema: DeclaredSchema, stage: str, root: str,
                 audit_table: tuple[str, DeclaredSchema] | None = None) -> None:
        self.spark = spark
        self.warehouse = warehouse
        self.table = table
        self.schema = schema
        self.stage = stage.rstrip("/")
        self.root = root.rstrip("/")
        self.checkpoint = f"{self.root}/checkpoint"
        self.ledger = f"{self.root}/ledger"
        self.rejects = f"{self.root}/rejects"
        self.audit_table = f"{table}_file_audit"
        self.declared_audit = audit_table
        for name, s in [(table, schema), (self.audit_table, AUDIT_SCHEMA)] + (
                [audit_table] if audit_table else []):
            self.warehouse.create(name, s, partition_column=BATCH_COLUMN)
            if BATCH_COLUMN not in self.warehouse.read(name).columns:
                raise ValueError(f"table {name} is not partitioned by {BATCH_COLUMN}; a "
                                 "continuous load needs it to replace a replayed micro-batch")

    def files(self) -> DataFrame:
        """Staged files as a stream: one row per file, without its content."""
        return (self.spark.readStream.format("binaryFile")
                .schema("path string, modificationTime timestamp, length bigint, content binary")
                .option("recursiveFileLookup", "true").option("maxFilesPerTrigger", FILES_PER_BATCH)
                .load(self.stage)
                .select(F.col("path").alias("file_path"), F.col("modificationTime").alias("modified")))

    def run(self) -> None:
        q = (self.files().writeStream.foreachBatch(self.process_batch)
             .option("checkpointLocation", self.checkpoint)
             .trigger(availableNow=True).start())
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()

    def _ledger_before(self, batch_id: int) -> DataFrame:
        """(run_id, batch_id, loaded): the write that earlier micro-batches loaded."""
        schema = f"run_id string, batch_id bigint, write_id string, {BATCH_COLUMN} bigint"
        try:
            ledger = self.spark.read.schema(schema).parquet(self.ledger)
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            ledger = self.spark.createDataFrame([], schema)
        return (ledger.where(F.col(BATCH_COLUMN) < batch_id)
                .groupBy("run_id", "batch_id").agg(F.min("write_id").alias("loaded")))

    def process_batch(self, files: DataFrame, batch_id: int) -> None:
        tag = f"{batch_id:012d}"
        place = [F.regexp_extract("file_path", STAGE_PATH, k) for k in (1, 2, 3)]
        located = (files.where(F.col("file_path").rlike(STAGE_PATH))
                   .select(place[0].alias("run_id"), place[1].cast("bigint").alias("batch_id"),
                           place[2].alias("file_name"), "file_path", "modified")
                   .withColumn("write_id", F.coalesce(F.nullif(F.regexp_extract("file_name", SPARK_WRITE, 1), F.lit("")),
                                                      F.col("file_name"))))
        first = located.groupBy("run_id", "batch_id").agg(
            F.min(F.struct("modified", "file_name", "write_id")).alias("first"))
        decided = (located.join(first, ["run_id", "batch_id"])
                   .join(self._ledger_before(batch_id), ["run_id", "batch_id"], "left")
                   .withColumn("skipped", F.col("write_id") != F.coalesce("loaded", "first.write_id"))
                   .drop("first", "loaded")).persist()
        try:
            # One path per file, FILES_PER_BATCH at most.
            paths = [row.file_path for row in decided.where(~F.col("skipped")).select("file_path").collect()]
            if paths:
                read = read_numbered_lines(self.spark, paths, self.stage, line_sep="\n")
            else:
                read = self.spark.createDataFrame([], "path string, line_no bigint, line string")
            line = F.make_valid_utf8("line")
            lines = read.select(F.regexp_extract("path", STAGE_PATH, 1).alias("run_id"),
                                F.regexp_extract("path", STAGE_PATH, 2).cast("bigint").alias("batch_id"),
                                F.regexp_extract("path", STAGE_PATH, 3).alias("file_name"),
                                F.col("line_no").cast("int").alias("line_no"), line.alias("line"),
                                parse_stage_line(line).alias("p")).persist()
            try:
                good = lines.where("p.ok").select("p.ride_id", "p.long", "p.lat")
                self.warehouse.overwrite_partition(
                    good.select(*self.schema.names), self.table, BATCH_COLUMN, tag)
                (lines.where(~F.col("p.ok")).select("run_id", "batch_id", "file_name", "line_no", "line")
                 .write.mode("overwrite").parquet(f"{self.rejects}/{BATCH_COLUMN}={tag}"))
                per_file = lines.groupBy("run_id", "batch_id", "file_name").agg(
                    F.count_if("p.ok").alias("rows_loaded"),
                    F.count_if(~F.col("p.ok")).alias("rows_rejected"))
                audit = (decided.select("run_id", "batch_id", "file_name", "skipped")
                         .join(per_file, ["run_id", "batch_id", "file_name"], "left")
                         .select("run_id", "batch_id", "file_name", "skipped",
                                 F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"),
                                 F.coalesce("rows_rejected", F.lit(0)).cast("bigint").alias("rows_rejected")))
                self.warehouse.overwrite_partition(audit, self.audit_table, BATCH_COLUMN, tag)
                if self.declared_audit:
                    name, declared = self.declared_audit
                    loaded = audit.where(~F.col("skipped"))
                    self.warehouse.overwrite_partition(
                        loaded.select(*[loaded[c].cast(declared.column(c).value_type).alias(c)
                                        for c in declared.names]), name, BATCH_COLUMN, tag)
                (decided.where(~F.col("skipped")).select("run_id", "batch_id", "write_id").distinct()
                 .write.mode("overwrite").parquet(f"{self.ledger}/{BATCH_COLUMN}={tag}"))
            finally:
                lines.unpersist()
        finally:
            decided.unpersist()

    def table_rows(self) -> DataFrame:
        return self.warehouse.read(self.table).select(*self.schema.names)

    def read_audit(self) -> DataFrame:
        return self.warehouse.read(self.audit_table).drop(BATCH_COLUMN)

    def read_rejects(self) -> DataFrame:
        return self.spark.read.parquet(self.rejects).drop(BATCH_COLUMN)
