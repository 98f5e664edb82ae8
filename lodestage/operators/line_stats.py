"""Line profiles: blank lines and line-length distributions.

Lengths are UTF-16 code units, the unit of Java string lengths, so a
character beyond U+FFFF counts 2.  A line is blank when it holds only
characters at or below U+0020.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from lodestage.functions.text import is_blank, utf16_length
from lodestage.operators.sketches import quantiles


def _profile(line: str) -> list[Column]:
    length = utf16_length(line)
    return [
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(is_blank(line)).alias("blank_lines"),
        F.sum(length).cast("bigint").alias("len_sum"),
        F.min(length).alias("len_min"),
        F.max(length).alias("len_max"),
    ]


def blank_line_count(lines: DataFrame, line: str = "line") -> DataFrame:
    """One row: n_lines, blank_lines.  Blank lines are counted, not removed."""
    return lines.agg(F.count(F.lit(1)).alias("n_lines"),
                     F.count_if(is_blank(line)).alias("blank_lines"))


def line_length_stats(lines: DataFrame, line: str = "line") -> DataFrame:
    """One row: n_lines, len_sum, len_min, len_max, len_mean (blank lines included)."""
    length = utf16_length(line)
    stats = lines.agg(F.count(F.lit(1)).alias("n_lines"),
                      F.sum(length).cast("bigint").alias("len_sum"),
                      F.min(length).alias("len_min"),
                      F.max(length).alias("len_max"))
    return stats.withColumn("len_mean", F.col("len_sum") / F.col("n_lines"))


def line_stats_per_file(lines: DataFrame, line: str = "line", path: str = "path") -> DataFrame:
    """Per file: n_lines, blank_lines, len_sum, len_min, len_max.

    All five are partial aggregates, so a file holding a large share of the
    lines is reduced on the map side like any other.
    """
    return lines.groupBy(path).agg(*_profile(line))


def line_length_quantiles(lines: DataFrame, probabilities=(0.5, 0.9, 0.99, 0.999),
                          line: str = "line") -> DataFrame:
    """(p, len_at_p) for each probability, rank error about 0.04% of the lines.

    Lengths go into a KLL quantile sketch per task, merged in two levels (see
    ``operators.sketches``); the answers are lengths that occur and do not
    decrease with p.
    """
    lengths = lines.select(utf16_length(line).alias("len"))
    return quantiles(lengths, "len", probabilities).select(
        "p", F.col("value").cast("bigint").alias("len_at_p"))


class LineMetrics:
    """Side metrics of a pass over lines, filled in when that pass runs.

    Backed by ``DataFrame.observe``: Spark merges the metrics of successful
    task attempts only, so retried tasks are not counted twice.
    """

    def __init__(self) -> None:
        self._observation = Observation("line_metrics")

    def attach(self, lines: DataFrame, line: str = "line") -> DataFrame:
        return lines.observe(self._observation, *_profile(line))

    def get(self) -> dict:
        """Block until the observed pass has run; then lines read, blank lines and
        the length distribution (count, sum, min, max, mean)."""
        try:
            m = dict(self._observation.get)
        except Py4JJavaError as err:  # Spark reports nothing for a plan that it knows to be empty
            if "AssertionError" not in str(err):
                raise
            m = {"n_lines": 0, "blank_lines": 0, "len_sum": 0, "len_min": None, "len_max": None}
        n = m.get("n_lines") or 0
        m["len_mean"] = (m["len_sum"] / n) if n else None
        return m
