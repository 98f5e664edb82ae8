"""Bounded-memory estimates: distinct counts, heavy hitters and quantiles.

Each keeps a fixed-size, mergeable sketch per task (HyperLogLog, a
frequent-items sketch, a KLL quantile sketch).  The sketches are merged in two
levels: tasks are grouped by partition number into at most ``MERGE_FAN_IN``
groups whose sketches are merged in parallel, and only those merged sketches
meet in the final single merge.  A plain global aggregate would instead ship
every task's buffer to one reducer, which at tens of thousands of input tasks
is the bottleneck of the whole job.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MERGE_FAN_IN = 1024


def _task_group() -> Column:
    """Group key of the first merge level: the input task's partition number,
    folded into at most MERGE_FAN_IN groups (one group per task's rows)."""
    return F.pmod(F.spark_partition_id(), F.lit(MERGE_FAN_IN)).alias("task_group")


def approx_distinct(df: DataFrame, col: str, lg_k: int = 16) -> DataFrame:
    """One row: ``distinct`` (double estimate) and ``n`` (exact row count).

    A HyperLogLog sketch with 2^lg_k registers (relative standard error about
    1.04 / 2^(lg_k/2), 0.4% at the default); NULLs are not counted.
    """
    partial = df.groupBy(_task_group()).agg(F.hll_sketch_agg(col, lg_k).alias("sketch"),
                                            F.count(F.lit(1)).alias("n"))
    return partial.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("distinct"),
        F.sum("n").cast("bigint").alias("n"))


def frequent_items(df: DataFrame, col: str, eps: float = 0.0005) -> DataFrame:
    """Items whose share of all rows may reach ``eps``, with estimated counts.

    With N rows, every item counted at least 2*eps*N times is returned, no
    item counted fewer than eps*N times is, and each ``est_count`` lies
    within eps*N of the true count.  The frequent-items sketch tracks
    16/eps items, which bounds its error (merges included) by eps*N/4;
    keeping estimates of at least 1.5*eps*N then meets both thresholds, and
    at most 1/eps items can pass, so the sketch's top ceil(1/eps) items hold
    every answer.
    """
    if not 0 < eps < 1:
        raise ValueError("eps must lie in (0, 1)")
    k = math.ceil(1 / eps)
    tracked = math.ceil(16 / eps)
    if tracked > 1_000_000:
        raise ValueError("eps below 0.000016 needs more items than a sketch can track")
    partial = df.groupBy(_task_group()).agg(
        F.expr(f"approx_top_k_accumulate({col}, {tracked})").alias("sketch"),
        F.count(F.lit(1)).alias("n"))
    summary = partial.agg(
        F.expr(f"approx_top_k_estimate(approx_top_k_combine(sketch, {tracked}), {k})").alias("top"),
        F.sum("n").alias("n"))
    return (summary.select(F.explode("top").alias("t"), "n")
            .where(F.col("t.count") >= F.lit(1.5 * eps) * F.col("n"))
            .select(F.col("t.item").alias(col), F.col("t.count").cast("bigint").alias("est_count")))


def quantiles(df: DataFrame, col: str, probabilities, k: int = 8192,
              kind: str = "bigint") -> DataFrame:
    """(p, value) for each probability, from a KLL sketch of ``col``.

    ``kind`` is 'bigint' for integer values or 'double'.  With k = 8192 the
    normalized rank error is about 0.04% at 99% confidence; the answers are
    values of the input and do not decrease with p.
    """
    if kind not in ("bigint", "double"):
        raise ValueError("kind must be 'bigint' or 'double'")
    probs = [float(p) for p in probabilities]
    value = F.col(col).cast(kind)
    partial = df.groupBy(_task_group()).agg(
        F.call_function(f"kll_sketch_agg_{kind}", value, F.lit(k)).alias("sketch"))
    merged = partial.agg(
        F.call_function(f"kll_merge_agg_{kind}", F.col("sketch"), F.lit(k)).alias("sketch"))
    values = F.call_function(f"kll_sketch_get_quantile_{kind}", F.col("sketch"),
                             F.array(*[F.lit(p) for p in probs]))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), values.alias("v"))
    return merged.select(F.explode(pairs).alias("e")).select(F.col("e.p").alias("p"),
                                                             F.col("e.v").alias("value"))
