"""Runs word counting with side metrics while one task fails once; prints the
metrics and the counts as JSON.  Started in its own process by the tests, since
task retries need a session created with a retry budget."""

from __future__ import annotations

import json
import os
import sys
import tempfile

from pyspark import TaskContext
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import udf

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
from lodestage.plans.text_pipelines import count_words_with_metrics


def main() -> None:
    spark = (SparkSession.builder.master("local[2,3]").config("spark.ui.enabled", "false")
             .config("spark.sql.shuffle.partitions", "2").getOrCreate())
    spark.sparkContext.setLogLevel("OFF")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lodestage-retry-"))
    marker = sys.argv[1]

    @udf("string")
    def flaky(line):
        # Fails the first attempt of the task that reads partition 0.
        ctx = TaskContext.get()
        if ctx.partitionId() == 0 and ctx.attemptNumber() == 0 and not os.path.exists(marker):
            open(marker, "w").close()
            raise RuntimeError("made-up task failure for the test")
        return line

    # Made-up lines: words, a blank line and an emoji.
    rows = [(f"alpha beta {i % 7}",) for i in range(200)] + [("",), (" \t",), ("a\U0001F600b",)]
    lines = spark.createDataFrame(rows, "line string").repartition(4).select(
        flaky(F.col("line")).alias("line"))
    counts, metrics = count_words_with_metrics(lines)
    result = {r.word: r["count"] for r in counts.collect()}
    print(json.dumps({"metrics": metrics.get(), "counts": result}))
    spark.stop()


if __name__ == "__main__":
    main()
