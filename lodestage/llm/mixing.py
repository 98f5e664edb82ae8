"""Interleaving of sources so that each gets its target share throughout.

Each source is cut into blocks of equal bytes, and one block is read per slot.  With
a target weight w, block i of a source is released at slot floor(i / w) and due by
slot ceil((i + 1) / w), and of all released blocks the one due first comes next.  That
keeps every source within one block of its share at any slot (Pfair scheduling).
Slots are dealt out until the first source runs out.  The driver goes through them once,
but keeps only how far each source has come at the start of every range of slots; tasks
lay out the ranges from there.
"""

from __future__ import annotations

import heapq
import itertools
import math
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lodestage.llm.tables import settle

BLOCK_BYTES = 1 << 16
#: Slots that a task lays out at a time.
RANGE_SLOTS = 1 << 20
#: A plan of no more slots, about 20 MB, is broadcast to the documents.
BROADCAST_SLOTS = 1 << 20
GROUP_ROWS = 10_000


def pfair_schedule(weights: Sequence[float], start: int = 0, read: Sequence[int] | None = None) -> Iterator[int]:
    """The number of the source to read in each slot, without end.  Weights count in
    proportion to their sum, exactly.  To go on from slot ``start`` of a schedule, give
    the number of blocks ``read`` of each source before it."""
    if not weights or min(weights) <= 0:
        raise ValueError("each weight must be above 0")
    exact = [Fraction(weight) for weight in weights]
    scale = math.lcm(*(weight.denominator for weight in exact))
    parts = [int(weight * scale) for weight in exact]
    total = sum(parts)
    waiting = [(block * total // parts[k], k, block)  # release, source, block
               for k, block in enumerate(read or [0] * len(parts))]
    heapq.heapify(waiting)
    due: list[tuple[int, int, int]] = []
    for slot in itertools.count(start):
        while waiting and waiting[0][0] <= slot:
            _, k, block = heapq.heappop(waiting)
            heapq.heappush(due, (-(-(block + 1) * total // parts[k]), k, block))
        _, k, block = heapq.heappop(due)
        yield k
        heapq.heappush(waiting, ((block + 1) * total // parts[k], k, block + 1))


def schedule_ranges(weights: Sequence[float], blocks: Sequence[int], length: int) -> tuple[list[tuple[int, list[int]]], int]:
    """Where each range of ``length`` slots starts, with the blocks read of each source by
    then, and the slot at which a source has no more whole ``blocks``."""
    starts, read = [], [0] * len(blocks)
    for slot, k in enumerate(pfair_schedule(weights)):
        if slot % length == 0:
            starts.append((slot, read.copy()))
        if read[k] == blocks[k]:
            return starts, slot
        read[k] += 1


def planned_slots(spark: SparkSession, weights: Sequence[float], blocks: Sequence[int],
                  length: int = RANGE_SLOTS) -> tuple[DataFrame, int]:
    """The slot ``planned`` for each ``block`` of each source, numbered ``k``, until the first
    source has no more whole ``blocks``, and the number of these slots."""
    starts, ends = schedule_ranges(weights, blocks, length) if blocks else ([], 0)

    def lay_out(ranges: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for first, read in itertools.chain.from_iterable(zip(part["first"], part["read"]) for part in ranges):
            count = min(length, ends - first)
            sources = itertools.islice(pfair_schedule(weights, int(first), [int(n) for n in read]), count)
            plan = pd.DataFrame({"k": np.fromiter(sources, np.int32, count)})
            plan["block"] = plan.groupby("k").cumcount() + np.asarray(read)[plan["k"]]
            yield plan.assign(planned=np.arange(first, first + count))

    ranges = spark.createDataFrame(starts, "first long, read array<long>").repartition(max(1, len(starts)), "first")
    return ranges.mapInPandas(lay_out, "k int, block long, planned long"), ends


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float], size: Column | None = None,
                block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Give every document its place in a mix of sources with the target ``weights``.

    Returns one row per row of ``docs``: ``document`` holds its columns, and beside it
    stand ``slot`` and ``place``, which order the mix, and ``on_target``, true up to the
    slot at which the first source runs out.  Nothing is dropped or repeated: sources
    that are left go on at their own pace.  ``size`` is a document's size, by default
    its text's bytes; a document belongs to the block in which it starts.

    Sources without a weight, the null source among them, are read as one, under the
    weight of None or else the smallest weight.  Documents come in an order that depends
    on their contents only.
    """
    weights = dict(weights)
    weights.setdefault(None, min(weights.values(), default=1.0))
    names = sorted(weights, key=lambda name: (name is None, name or ""))
    size = F.octet_length("text") if size is None else size
    spark = docs.sparkSession
    streams = F.broadcast(spark.createDataFrame([(name, k) for k, name in enumerate(names) if name is not None],
                                                "weighted string, stream int"))
    known = (docs.select(F.struct("*").alias("document"), F.xxhash64(*docs.columns).alias("spread"),
                         F.coalesce(size, F.lit(0)).cast("long").alias("size"), F.col("source").alias("weighted"))
             .join(streams, "weighted", "left"))

    groups = 1 + docs.count() // GROUP_ROWS
    spread = known.select("document", F.coalesce("stream", F.lit(len(names) - 1)).alias("stream"), "size", "spread")
    spread = spread.withColumn("group", F.pmod("spread", F.lit(groups)))
    sums = settle(spread.groupBy("stream", "group").agg(F.sum("size").alias("bytes")), "source-sizes")
    earlier = Window.orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("stream", "group", F.coalesce(
        F.sum("bytes").over(earlier.partitionBy("stream")), F.lit(0)).alias("offset"))
    within = (Window.partitionBy("stream", "group").orderBy("spread")
              .rowsBetween(Window.unboundedPreceding, -1))

    # One row a source.  Sources without any bytes need no slots.
    totals = {row.stream: row.bytes for row in sums.groupBy("stream").agg(F.sum("bytes").alias("bytes")).collect() if row.bytes}
    present = sorted(totals)
    shares = [weights[names[stream]] for stream in present]
    plan, ends = planned_slots(spark, shares, [totals[stream] // block_bytes for stream in present])
    numbers = F.broadcast(spark.createDataFrame(list(enumerate(present)), "k int, stream int"))
    slots = plan.join(numbers, "k").drop("k").hint("broadcast" if ends <= BROADCAST_SLOTS else "merge")
    whole = sum(shares)
    paces = F.broadcast(spark.createDataFrame([(stream, whole / share) for stream, share in zip(present, shares)],
                                              "stream int, pace double"))
    placed = (spread.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
              .join(offsets, ["stream", "group"]).withColumn("place", F.col("offset") + F.col("before"))
              .withColumn("block", F.floor(F.col("place") / block_bytes))
              .join(slots, ["stream", "block"], "left").join(paces, "stream", "left"))
    # Blocks that the schedule doesn't reach come when they are due.
    later = F.greatest(F.lit(ends), F.ceil((F.col("block") + 1) * F.col("pace")) - 1)
    slot = F.coalesce("planned", F.when(F.col("pace").isNull(), 0).otherwise(later)).cast("long")
    return placed.select("document", slot.alias("slot"), "place", (slot < ends).alias("on_target"))


def damped_weights(docs: DataFrame, size: Column | None = None, power: float = 0.7) -> dict[str | None, float]:
    """Target weights in proportion to a power of each source's size, so that small
    sources get more than their share.  Documents without a source count as one."""
    size = F.octet_length("text") if size is None else size
    sizes = docs.groupBy("source").agg(F.sum(size).alias("size")).where("size > 0").collect()
    return {row.source: float(row["size"]) ** power for row in sizes}
