"""Staging and loading as two jobs that share only a stage.

``RideStaging`` turns the message stream into CSV files.  Every write has a folder of its own,
and ends by publishing a manifest: one small file that names the write's files.
``ManifestLoad`` follows the manifests, never the folders, and appends what they name to a
table.  So

* a write that stopped halfway has no manifest, and none of its files ever loads;
* a micro-batch that was staged again after a restart has a second manifest; the load takes
  the first one it meets and passes over the other, now and after restarts.

Either job may be stopped at any step and started again, and neither needs the other to run.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestage.functions.render import double_text, quoted_csv_field
from lodestage.sources.messages import parse_rides
from lodestage.sources.schemas import DeclaredSchema
from lodestage.sources.small_files import write_lines
from lodestage.sources.tables import Warehouse
from lodestage.streaming.ingest import STAGE_READ_OPTIONS, STAGED_SCHEMA, stable_run_id

MANIFEST_SCHEMA = "run_id string, batch_id bigint, write_id string, file string"
LOAD_COLUMN = "load_batch"


def drain(rows: DataFrame, process, checkpoint: str) -> None:
    """Hand all that a stream has by now to ``process``, one micro-batch at a time."""
    query = (rows.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


class RideStaging:
    """Stages the valid messages of a stream, once for each msg_id, and loads nothing."""

    def __init__(self, spark: SparkSession, stage: str, root: str, max_rows_per_file: int = 1_000_000) -> None:
        self.spark, self.stage, self.root = spark, stage.rstrip("/"), root.rstrip("/")
        self.max_rows_per_file = max_rows_per_file
        self.checkpoint = f"{self.root}/checkpoint"
        self.run_id = stable_run_id(spark, self.checkpoint)

    def run(self, messages: DataFrame) -> None:
        drain(messages.dropDuplicates(["msg_id"]), self.stage_batch, self.checkpoint)

    def stage_batch(self, messages: DataFrame, batch_id: int) -> None:
        parsed = parse_rides(messages).persist()
        try:
            files = self.write_files(parsed.where("reason is null"), batch_id)
            (parsed.where("reason is not null").select("msg_id", "publish_time", F.col("value").alias("payload"), "reason")
             .write.mode("overwrite").parquet(f"{self.root}/rejects/batch_id={batch_id}"))
            self.publish(files, batch_id)
        finally:
            parsed.unpersist()

    def write_files(self, rides: DataFrame, batch_id: int) -> str:
        """Write the micro-batch to a new folder and return its path within the stage."""
        folder = f"run_id={self.run_id}/batch_id={batch_id}/write_id={uuid.uuid4().hex}"
        line = F.concat_ws(",", quoted_csv_field("ride_id"), double_text("latitude"), double_text("longitude"))
        write_lines(rides.select(line.alias("value")), f"{self.stage}/files/{folder}", self.max_rows_per_file)
        return folder

    def publish(self, folder: str, batch_id: int) -> None:
        """Publish the manifest of a finished write.  Its one file appears whole or not at all."""
        written = self.spark.read.format("binaryFile").load(f"{self.stage}/files/{folder}")
        name = F.substring_index("path", "/", -1)
        (written.select(F.lit(self.run_id).alias("run_id"), F.lit(batch_id).cast("bigint").alias("batch_id"),
                        F.lit(folder.rsplit("=", 1)[1]).alias("write_id"), F.concat(F.lit(f"{folder}/"), name).alias("file"))
         .coalesce(1).write.json(f"{self.stage}/manifests/{folder.replace('/', ',')}"))

    def read_rejects(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/rejects")


class ManifestLoad:
    """Appends the files that manifests name to a table, every staged micro-batch once.

    Empty ids and those that read ``\\N`` load as NULL.
    """

    def __init__(self, spark: SparkSession, warehouse: Warehouse, table: str, schema: DeclaredSchema,
                 stage: str, root: str, manifests_per_batch: int = 1000) -> None:
        self.spark, self.warehouse, self.table, self.schema = spark, warehouse, table, schema
        self.stage, self.root, self.manifests_per_batch = stage.rstrip("/"), root.rstrip("/"), manifests_per_batch
        self.ledger = f"{self.root}/ledger"
        self.run_id = stable_run_id(spark, f"{self.root}/checkpoint")
        warehouse.create(table, schema, partition_column=LOAD_COLUMN)

    def run(self) -> None:
        """Load every write published so far."""
        manifests = (self.spark.readStream.schema(MANIFEST_SCHEMA)
                     .option("maxFilesPerTrigger", self.manifests_per_batch).json(f"{self.stage}/manifests/*"))
        drain(manifests, self.load_batch, f"{self.root}/checkpoint")

    def _loaded_before(self, batch_id: int) -> DataFrame:
        schema = "run_id string, batch_id bigint, load_id bigint"
        try:
            ledger = self.spark.read.schema(schema).parquet(self.ledger)
        except AnalysisException as err:  # nothing has been loaded yet
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            ledger = self.spark.createDataFrame([], schema)
        return ledger.where(F.col("load_id") < batch_id).select("run_id", "batch_id")

    def load_batch(self, manifests: DataFrame, batch_id: int) -> None:
        staged = ["run_id", "batch_id"]
        new = manifests.join(self._loaded_before(batch_id), staged, "left_anti")
        first = new.groupBy(*staged).agg(F.min("write_id").alias("write_id"))
        chosen = new.join(first, [*staged, "write_id"]).persist()
        try:
            # One folder per write, manifests_per_batch at most; its files may be very many.
            folder, name = F.regexp_extract("file", "^(.*)/", 1), F.substring_index("file", "/", -1)
            folders = [f"{self.stage}/files/{row.folder}" for row in chosen.select(folder.alias("folder")).distinct().collect()]
            if folders:
                found = self.spark.read.schema(STAGED_SCHEMA).options(**STAGE_READ_OPTIONS).csv(folders)
                rows = found.withColumn("name", F.col("_metadata.file_name")).join(
                    chosen.select(name.alias("name")), "name", "left_semi")
            else:
                rows = self.spark.createDataFrame([], STAGED_SCHEMA)
            by_name = {"ride_id": F.when(~F.col("ride_id").isin("", "\\N"), F.col("ride_id")),
                       "lat": F.col("latitude"), "long": F.col("longitude")}
            self.warehouse.overwrite_partition(rows.select(*[by_name[name].alias(name) for name in self.schema.names]),
                                               self.table, LOAD_COLUMN, f"{self.run_id}-{batch_id:012d}")
            chosen.select(*staged).distinct().write.mode("overwrite").parquet(f"{self.ledger}/load_id={batch_id}")
        finally:
            chosen.unpersist()

    def table_rows(self) -> DataFrame:
        return self.warehouse.read(self.table).select(*self.schema.names)
