"""Reading broker messages (msg_id, publish_time, data) in batch or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestage.functions.messages import payload_text, with_ride_fields

MESSAGE_SCHEMA = "msg_id string, publish_time timestamp, data binary"


def file_pattern(path: str) -> str:
    """A glob matching exactly ``path``.

    A file stream source watches a folder or a pattern; a single file is
    turned into a pattern (its last character as a one-letter class) so it can
    be streamed like a folder holding only that file.
    """
    if any(ch in path for ch in "*?[{"):
        return path
    if path.endswith("/"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def read_message_stream(spark: SparkSession, path: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages arriving as Parquet files under ``path`` (a folder, file or
    pattern), read with a fixed schema."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(file_pattern(path))


def from_broker_records(records: DataFrame) -> DataFrame:
    """Messages (msg_id, publish_time, data) from a broker source's records.

    Takes the record layout of Spark's Kafka source (topic, partition,
    offset, timestamp, value): the message id is topic/partition/offset,
    which a redelivery repeats, the publish time is the record timestamp and
    the payload is the value bytes.  Works on batch and streaming reads.
    """
    msg_id = F.concat_ws("/", F.col("topic"), F.col("partition").cast("string"),
                         F.col("offset").cast("string"))
    return records.select(msg_id.alias("msg_id"), F.col("timestamp").alias("publish_time"),
                          F.col("value").alias("data"))


def with_text(messages: DataFrame) -> DataFrame:
    """(msg_id, publish_time, value): payloads decoded as UTF-8 text."""
    return messages.select("msg_id", "publish_time", payload_text(F.col("data")).alias("value"))


def parse_rides(messages: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """(msg_id, publish_time, value, [extra keys,] ride_id, latitude, longitude, reason)."""
    return with_ride_fields(with_text(messages), extra=extra)
