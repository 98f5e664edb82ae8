"""Importance resampling: draw the documents that read most like a target collection.

1. Words, or runs of words, are hashed into a fixed number of buckets and counted over all
   documents and over all target texts.  A bucket's gain is the logarithm of how much
   more frequent it is in the target, kept in an array with one number per bucket.
2. A document's weight is the sum of its features' gains.  Gumbel noise, drawn from a hash
   of its id, turns a draw of the highest scores into a sample without replacement
   in proportion to the weights.
3. The cutoff is found by bisection: each job counts exactly how many stored scores reach
   some thresholds.  Documents tied at the cutoff are settled by their ids, likewise.
4. Only the drawn documents are sorted, by ranges, to number them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestage.llm.tables import settle
from lodestage.llm.wordhash import TextSlice, text_slices
from lodestage.llm.wordruns import word_line

#: Letters, digits and all that is not ASCII belong to words.
LETTER_KINDS = np.ones(256, dtype=np.uint8)
LETTER_KINDS[:128] = [chr(code).isalnum() for code in range(128)]
#: Thresholds that one job counts at once: four halvings of the range.
PROBES = 15


def _buckets(texts: TextSlice, run_words: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number and bucket of every run of up to ``run_words`` words, and the words per text."""
    line = word_line(texts, LETTER_KINDS)
    found = [line.runs(width) for width in range(1, run_words + 1)]
    hashed = [np.fromiter(map(crc32, runs), np.int64, len(runs)) % buckets for _, runs in found]
    return np.concatenate([rows for rows, _ in found]), np.concatenate(hashed), line.counts


def _bucket_counts(texts: DataFrame, run_words: int, buckets: int) -> np.ndarray:
    """How often each bucket occurs in all of ``text``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for part in text_slices(batch["text"]):
                times += np.bincount(_buckets(part, run_words, buckets)[1], minlength=buckets)
        some = np.flatnonzero(times)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(times[some])], names=["bucket", "times"])

    counted = (texts.select("text").mapInArrow(count, "bucket long, times long")
               .groupBy("bucket").agg(F.sum("times").alias("times")).toArrow())  # a row a bucket at most
    out = np.zeros(buckets, dtype=np.int64)
    out[counted["bucket"].to_numpy()] = counted["times"].to_numpy()
    return out


def _gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the log of each bucket's smoothed share in the target over its share
    in the corpus, rounded down."""
    in_corpus, in_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * in_corpus / ((s + 1) * in_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def _weights(gains: np.ndarray, run_words: int):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in text_slices(batch["text"]):
                rows, index, n_words = _buckets(part, run_words, len(gains))
                weight = np.zeros(part.rows, dtype=np.int64)
                np.add.at(weight, rows, gains[index])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(at, part.rows), pa.array(n_words.astype(np.int64)),
                     pa.array(np.bincount(rows, minlength=part.rows)), pa.array(weight)],
                    names=["doc_id", "n_words", "n_features", "weight"])
                at += part.rows
    return weigh


def _gumbel(doc_id: Column, seed: int) -> Column:
    """Thousand times a Gumbel variate, rounded down, from a hash of the id."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256), 1, 8)
    chance = (F.conv(digits, 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(chance)))


def reached_by(rows: DataFrame, value: Column, wanted: int) -> int:
    """The highest whole number that ``value`` reaches in at least ``wanted`` of ``rows``.

    There must be that many rows.  Every job counts several thresholds exactly.
    """
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low < high:
        steps = sorted({low + max(1, (high - low) * k // (PROBES + 1)) for k in range(1, PROBES + 1)} | {high})
        counts = rows.agg(*[F.count_if(value >= step) for step in steps]).first()
        enough = sum(count >= wanted for count in counts)
        low, high = ([low, *steps][enough], steps[enough] - 1 if enough < len(steps) else high)
    return low


def importance_sample(docs: DataFrame, target: DataFrame, percent: int = 10, run_words: int = 1,
                      buckets: int = 10_000, min_words: int = 20, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of ``docs`` (doc_id, text), those most like ``target`` (text) first.

    Returns (doc_id, n_features, weight, score, rank), one row for each of ``docs``; rank is
    null where a document isn't drawn.  Documents of fewer than ``min_words`` words are never
    drawn, nor are rows with a null doc_id, which have no score; the texts of both count in
    the statistics.  Null and empty texts have no features and weight 0.  Rows that
    repeat a doc_id are documents of their own.  An empty target, like one with no
    words, favours no word; an empty ``docs`` gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    gains = _gains(_bucket_counts(docs, run_words, buckets), _bucket_counts(target, run_words, buckets))
    weighed = docs.mapInArrow(_weights(gains, run_words), "doc_id long, n_words long, n_features long, weight long")
    scored = settle(weighed.withColumn("score", F.col("weight") + _gumbel(F.col("doc_id"), seed)), "scores")

    eligible = scored.where((F.col("n_words") >= min_words) & F.col("doc_id").isNotNull())
    wanted = eligible.count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not wanted:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    score, smallness = F.col("score"), F.bitwise_not("doc_id")  # grows as doc_id falls
    cutoff = reached_by(eligible, score, wanted)
    tied = eligible.where(score == cutoff)
    last = reached_by(tied, smallness, wanted - eligible.where(score > cutoff).count())
    drawn = F.coalesce((F.col("n_words") >= min_words) & F.col("doc_id").isNotNull()
                       & ((score > cutoff) | ((score == cutoff) & (smallness >= last))), F.lit(False))
    return _ranked(scored.where(drawn).select(*columns), wanted).union(
        scored.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")))


def _ranked(drawn: DataFrame, wanted: int) -> DataFrame:
    """Number ``drawn`` from 1 by falling score, then doc_id.  Past ``wanted`` come only
    repeats of the last doc_id, which get no rank."""
    place = F.monotonically_increasing_id()  # the partition's number, then the row's place in it
    placed = settle(drawn.repartitionByRange(F.desc("score"), "doc_id")
                    .sortWithinPartitions(F.desc("score"), "doc_id")
                    .select("*", F.shiftright(place, 33).alias("range"), place.bitwiseAND((1 << 33) - 1).alias("place")),
                    "drawn")
    sizes = sorted(placed.groupBy("range").count().collect())  # a row a partition
    before = np.cumsum([0] + [size for _, size in sizes]).tolist()
    offsets = drawn.sparkSession.createDataFrame(
        [(number, offset) for (number, _), offset in zip(sizes, before)], "range long, before long")
    rank = F.col("before") + F.col("place") + 1
    return placed.join(F.broadcast(offsets), "range").select(
        *drawn.columns, F.when(rank <= wanted, rank).alias("rank"))
