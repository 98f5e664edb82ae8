"""Removal of long byte strings that occurred earlier, by induced suffix sorting.

A byte goes if a string of ``SPAN`` bytes around it also starts earlier: in a
document with a smaller doc_id, or earlier in the same one.

Sorting every suffix of a corpus would move it many times over, so only suffixes
that can matter are sorted, next to those that they can match:

1. Every span has an anchor, the ``GRAM`` bytes in it with the least hash.  Equal
   spans have equal anchors at equal distances, so only spans whose anchor occurs
   again are looked at.  The spans of one anchor form a part of the text.
2. Equal parts collapse to the first; all spans of the others go.
3. The parts left are sorted from the anchor on by Spark's sort, a disk-backed
   merge of priority queues.  From there the order of the suffixes that start one
   byte earlier, and their common prefixes, are induced from those already known,
   byte by byte to the left.  Neighbours with a common prefix of a span are equal.
4. Where an anchor has more parts than a task should hold, its spans are halved by
   their distance from the anchor and grouped by all that each half has in common,
   again and again.  So no group is unbounded and none is cut short.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestage.llm.tables import settle
from lodestage.llm.wordhash import _BASE, _EXACT, _INVERSE, mix, powers, text_slices

SPAN = 100
GRAM = 16
#: Different parts of one anchor that are sorted in one task.
GROUP_PARTS = 20_000
BATCH_PARTS = 50_000


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The parts of each text: hash of the anchor and of the part, where the anchor
    begins, and how far before it the part's last and first spans start."""
    for batch in batches:
        done = 0
        for part in text_slices(batch["text"]):
            data, n = part.data, len(part.data)
            ids = batch["doc_id"].slice(done, part.rows)
            done += part.rows
            if n < SPAN:
                continue
            sums = np.zeros(n + 1, dtype=np.uint64)
            np.cumsum(_EXACT[data] * powers(_BASE, n), out=sums[1:])
            back = powers(_INVERSE, n)
            grams = (sums[GRAM:] - sums[:-GRAM]) * back[:n - GRAM + 1] * np.uint64(0xD1342543DE82EF95)
            low = np.uint64(0xFFFFFFFF)
            least = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
            width, window = 1, SPAN - GRAM + 1
            while 2 * width <= window:
                least = np.minimum(least[:-width], least[width:])
                width *= 2
            least = np.minimum(least[:n - SPAN + 1], least[window - width:][:n - SPAN + 1])
            owner = (least & low).astype(np.int64)
            # Spans must not cross from one text into the next.
            lengths = np.diff(part.offsets)
            inside = np.zeros(n + 1, dtype=np.int32)
            fits = lengths >= SPAN
            inside[part.offsets[:-1][fits]] += 1
            inside[part.offsets[1:][fits] - SPAN + 1] -= 1
            starts = np.flatnonzero(np.cumsum(inside)[:n - SPAN + 1])
            if not len(starts):
                continue
            new = np.flatnonzero(np.diff(owner[starts], prepend=-1))
            first, last = starts[new], starts[np.append(new[1:], len(starts)) - 1]
            anchor = owner[first]
            whole = (sums[last + SPAN] - sums[first]) * back[first]
            most, fewest = anchor - first, anchor - last
            rows = np.searchsorted(part.offsets, first, side="right") - 1
            same = mix(whole + mix((most << 8 | fewest).astype(np.uint64)))
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(rows)), pa.array(mix(grams[anchor]).view(np.int64)), pa.array(same.view(np.int64)),
                 pa.array(((anchor - part.offsets[rows]) << 16) | most << 8 | fewest)],
                names=["doc_id", "gram", "same", "place"])


PARTS = "doc_id long, gram long, same long, place long"
AT, MOST, FEWEST = "shiftright(place, 16)", "shiftright(place, 8) & 255", "place & 255"


def _bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut each part out of its text."""
    for batch in batches:
        out = []
        for doc_id, text, parts in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist(),
                                       batch["parts"].to_pylist()):
            for part in parts:
                at, most, fewest = part["place"] >> 16, part["place"] >> 8 & 255, part["place"] & 255
                out.append((doc_id, part["gram"], at, most, fewest, text[at - most:at - fewest + SPAN]))
        if out:
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*out), BODY_TYPES)], names=BODY_NAMES)


BODIES = "doc_id long, gram long, at long, most long, fewest long, body binary"
BODY_NAMES = ["doc_id", "gram", "at", "most", "fewest", "body"]
BODY_TYPES = [pa.int64()] * 5 + [pa.binary()]


def _least_between(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The least of ``values[first + 1 : last + 1]`` for each pair, first < last."""
    level = np.frexp(last - first)[1] - 1
    least = np.empty(len(first), dtype=values.dtype)
    for k in range(int(level.max(initial=-1)) + 1):
        here = np.flatnonzero(level == k)
        least[here] = np.minimum(values[first[here] + 1], values[last[here] + 1 - (1 << k)])
        values = np.minimum(values[:-(1 << k)], values[1 << k:])
    return least


def repeated_spans(group: np.ndarray, rank: np.ndarray, right: np.ndarray, left: np.ndarray,
                   most: np.ndarray, fewest: np.ndarray) -> np.ndarray:
    """Which spans of which parts occur in an earlier part of the same group.

    Parts come ordered by group and then by ``right``, their SPAN bytes from the
    anchor on; ``left[:, b]`` is the byte b before the anchor and ``rank`` tells
    which part is earlier.  Returns a part-by-distance table of booleans.
    """
    n, reach = left.shape
    found = np.zeros((n, reach), dtype=bool)
    order = np.arange(n)
    common = np.zeros(n, dtype=np.int32)  # with the part before it in the order
    alike = right[1:] == right[:-1]
    common[1:] = np.where(alike.all(axis=1), SPAN, alike.argmin(axis=1)) * (group[1:] == group[:-1])
    for distance in range(reach):
        if distance:
            key = group[order] << 8 | left[order, distance]
            step = np.flatnonzero(most[order] >= distance)
            step = step[np.argsort(key[step], kind="stable")]
            key = key[step]
            meets = np.flatnonzero(key[1:] == key[:-1])
            induced = np.zeros(len(step), dtype=np.int32)
            induced[meets + 1] = 1 + _least_between(common, step[meets], step[meets + 1])
            order, common = order[step], induced
        if not len(order):
            break
        heads = np.flatnonzero(common < SPAN)
        earliest = np.repeat(np.minimum.reduceat(rank[order], heads), np.diff(np.append(heads, len(order))))
        found[order, distance] = (rank[order] > earliest) & (fewest[order] <= distance)
    return found


def _sorted_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take parts in order of anchor and right side, whole groups at a time, and give
    the bytes to remove."""
    def solve(rows: pa.Table) -> pa.RecordBatch:
        doc_id, gram, at, most, fewest = (rows[name].to_numpy() for name in BODY_NAMES[:5])
        n, reach = len(rows), SPAN - GRAM + 1
        body = rows["body"].combine_chunks()
        ends = np.frombuffer(body.buffers()[1], dtype=np.int32)[body.offset:body.offset + n + 1].astype(np.int64)
        data = np.append(np.frombuffer(body.buffers()[2], dtype=np.uint8), np.uint8(255))
        anchors = ends[:-1] + most
        right, left = anchors[:, None] + np.arange(SPAN), anchors[:, None] - np.arange(reach)
        right = data[np.where(right < ends[1:, None], right, -1)]  # no text has the byte 255
        left = data[np.where(left >= ends[:-1, None], left, -1)]
        group = np.cumsum(np.diff(gram, prepend=gram[:1]) != 0)
        order = np.lexsort((at, doc_id))
        moved = (np.diff(doc_id[order], prepend=doc_id[order[:1]]) != 0) | (np.diff(at[order], prepend=at[order[:1]]) != 0)
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.cumsum(moved)
        found = np.zeros((n, reach + 2), dtype=np.int8)
        found[:, 1:-1] = repeated_spans(group, rank, right, left, most, fewest)
        turns = np.diff(found, axis=1)
        part, near = np.nonzero(turns == 1)
        _, far = np.nonzero(turns == -1)
        return pa.RecordBatch.from_arrays([pa.array(doc_id[part]), pa.array(at[part] - far + 1),
                                           pa.array(at[part] - near + SPAN)], names=["doc_id", "start", "end"])

    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, table]) if held is not None else table
        if len(held) >= BATCH_PARTS:
            gram = held["gram"].to_numpy()
            whole = int(np.searchsorted(gram, gram[-1]))  # the last group may go on
            if whole:
                yield solve(held.slice(0, whole))
                held = held.slice(whole)
    if held is not None and len(held):
        yield solve(held)


def _later(parts: DataFrame, start: str, end: str) -> tuple[DataFrame, DataFrame]:
    """Split parts into the first of each kind of equal ones, and what the rest lose."""
    others = [name for name in parts.columns if name not in ("gram", "same", "doc_id")]
    firsts = settle(parts.groupBy("gram", "same").agg(F.min(F.struct("doc_id", *others)).alias("first")), "firsts")
    lost = (parts.join(firsts.selectExpr("gram", "same", "struct(first.doc_id, first.place) as first"), ["gram", "same"])
            .where("struct(doc_id, place) > first")
            .select("doc_id", F.expr(start).alias("start"), F.expr(end).alias("end")))
    return firsts.select("gram", "first.*"), lost


def repeated_bytes(docs: DataFrame, group_parts: int = GROUP_PARTS) -> DataFrame:
    """The byte ranges of ``docs`` (doc_id, text) that repeat earlier text, as rows
    (doc_id, start, end) that may overlap."""
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    parts = docs.mapInArrow(_anchors, PARTS)
    again = parts.groupBy("gram").count().where("count > 1").select("gram")
    parts = settle(parts.join(again, "gram", "left_semi"), "parts")
    firsts, equal = _later(parts, f"({AT}) - ({MOST})", f"({AT}) - ({FEWEST}) + {SPAN}")
    lost = [equal]

    rivals = firsts.groupBy("gram").count().where("count > 1").select("gram")
    wanted = (firsts.join(rivals, "gram", "left_semi")
              .groupBy("doc_id").agg(F.collect_list(F.struct("gram", "place")).alias("parts")))
    bodies = settle(docs.join(wanted, "doc_id").mapInArrow(_bodies, BODIES), "bodies")
    ranges = [(0, SPAN - GRAM)]
    while True:
        sizes = bodies.groupBy("gram").agg(F.count("*").alias("size"))
        small = bodies.join(sizes.where(f"size between 2 and {group_parts}"), "gram", "left_semi")
        lost.append(small.repartition("gram")
                    .sortWithinPartitions("gram", F.expr("substring(body, cast(most as int) + 1)"))
                    .mapInArrow(_sorted_repeats, "doc_id long, start long, end long"))
        large = bodies.join(sizes.where(f"size > {group_parts}"), "gram", "left_semi")
        if large.isEmpty():
            return reduce(DataFrame.union, lost)
        ranges = [half for a, b in ranges for half in ((a, (a + b) // 2), ((a + b) // 2 + 1, b)) if half[0] <= half[1]]
        bodies, equal = _halved(large, ranges)
        lost.append(equal)


def _halved(parts: DataFrame, ranges: list[tuple[int, int]]) -> tuple[DataFrame, DataFrame]:
    """Group the spans within each range of distances by the bytes they all share."""
    spans = F.array(*(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in ranges))
    cut = "substring(body, cast(most - {0} + 1 as int), cast({0} - {1} + {2} as int))"
    halves = settle(
        parts.withColumn("range", F.explode(spans))
        .withColumns({"far": F.expr("least(most, range.b)"), "near": F.expr("greatest(fewest, range.a)")})
        .where("near <= far")
        .select("doc_id", F.col("at").alias("place"), F.expr(f"xxhash64(gram, range.a, {cut.format('range.a', 'range.b', SPAN)})").alias("gram"),
                F.col("far").alias("most"), F.col("near").alias("fewest"),
                F.expr(cut.format("far", "near", SPAN)).alias("body"))
        .withColumn("same", F.xxhash64("most", "fewest", "body")), "halves")
    firsts, lost = _later(halves, "place - most", f"place - fewest + {SPAN}")
    return firsts.withColumnRenamed("place", "at").select(*BODY_NAMES), lost


def _cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    """Each text's bytes without the listed ranges, and how many bytes and runs went."""
    out = []
    for text, places in zip(texts.cast(pa.binary()), ranges):
        text = text.as_py() or b""
        cut, pieces, removed, runs = 0, [], 0, 0
        for place in sorted(places.as_py() or ()):
            start, end = place >> 32, min(place & 0xFFFFFFFF, len(text))
            if start > cut or not runs:
                pieces.append(text[cut:start])
                runs, cut = runs + 1, start
            removed += max(0, end - cut)
            cut = max(cut, end)
        pieces.append(text[cut:])
        out.append({"n_bytes": len(text), "n_removed": removed, "n_spans": runs, "kept": b"".join(pieces),
                    "kept_text": "".join(piece.decode("utf-8", "ignore") for piece in pieces)})
    return pa.array(out, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                                    ("n_spans", pa.int64()), ("kept", pa.binary()), ("kept_text", pa.string())]))


def without_repeats(docs: DataFrame, group_parts: int = GROUP_PARTS) -> DataFrame:
    """Take from every text the bytes that repeat a SPAN of earlier text.

    Returns one row per row of ``docs``: ``document`` holds its columns, and beside it
    stand n_bytes, n_removed, n_spans (runs of removed bytes), ``kept``, the bytes left,
    and ``kept_text``, which leaves out characters of which only a part is left.  Null texts read as empty, texts
    shorter than a span stay whole, and so do rows with a null doc_id, which are not
    compared.  Rows that repeat a document's doc_id and text are not earlier than it.
    """
    lost = (repeated_bytes(docs, group_parts).groupBy("doc_id")
            .agg(F.collect_list(F.expr("shiftleft(start, 32) | end")).alias("ranges")))
    whole = docs.select(F.struct("*").alias("document"))
    cut = F.arrow_udf(_cut, "n_bytes long, n_removed long, n_spans long, kept binary, kept_text string")
    return (whole.join(lost, F.col("document.doc_id") == lost.doc_id, "left")
            .select("document", cut(F.col("document.text"), F.col("ranges")).alias("cut"))
            .select("document", "cut.*"))
