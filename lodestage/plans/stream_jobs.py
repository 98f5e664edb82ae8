"""Streaming text jobs over ``corpus_lines`` read as a stream of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestage.session import fresh_dir
from lodestage.sources.messages import file_pattern
from lodestage.streaming.word_counts import StreamingWordCount


def stream_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(word, count) kept per micro-batch while corpus lines stream in, read
    once the stream has drained."""
    lines = (spark.readStream.schema("path string, line_no bigint, line string")
             .parquet(file_pattern(f"{tables_dir.rstrip('/')}/corpus_lines.parquet")))
    counter = StreamingWordCount(spark, fresh_dir(spark, "stream-word-count"))
    counter.run(lines)
    return counter.counts()
