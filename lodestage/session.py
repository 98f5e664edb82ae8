"""Session-level helpers: shared scratch space and input tables.

Everything a job writes in passing (stage files, checkpoints, exported text)
goes under the folder the cluster names in ``spark.checkpoint.dir``: that
folder is shared by all executors, unlike a machine-local temporary folder.
Only a local-mode session without the setting gets a private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder, as set on the session."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # setCheckpointDir appends a random child folder; use its parent.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: lodestage needs a folder that "
            "every executor can reach for stage files and checkpoints")
    folder = tempfile.mkdtemp(prefix="lodestage-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder, named for its purpose."""
    return f"{shared_dir(spark)}/lodestage/{purpose}-{uuid.uuid4().hex[:12]}"


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the input table ``name`` (one Parquet dataset) from ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
