"""Near-duplicate texts by SimHash fingerprints, searched exactly with vantage-point trees.

A text's fingerprint has 64 bits, each set if it is set in over half the hashes of the
text's four-word shingles.  Texts whose fingerprints differ in few bits are linked.

The search finds every linked pair of fingerprints:

1. Fingerprints are cut into parts, so many that two within reach of each other differ
   in at most one bit of some part.  Each part has a tree of its own.
2. Every level of a tree has a vantage point, and the distance of a fingerprint's part to it
   says which branch to take.  The leaf at the end of the branches is a shard.
3. By the triangle inequality, parts one bit apart have distances to a vantage point that
   differ by at most one; as they differ in an odd number of bits, by exactly one.  So of all
   shards only those can hold a partner whose branches are all the same, or all one
   nearer or farther.  A fingerprint lives in its own shard and visits those others, or is
   visited from there: the first vantage point decides which.
4. Within a shard, fingerprints are reached from each other: one that was reached is never
   compared with others that were.  So a shard gives fewer links than it has
   fingerprints, and a large group of near copies costs little more than its size.

A tree gets one more level each time the fingerprints grow fourfold, which balances
visits against comparisons; both grow with the power 1.5 of the number of fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lodestage.llm.components import connected_components
from lodestage.llm.tables import settle
from lodestage.llm.wordhash import WORD_KINDS, mix, text_slices
from lodestage.llm.wordruns import word_line

BITS = 64
REACH = 4
SHINGLE_WORDS = 4
SEED = 42
#: Hashes whose bits are counted at once.
COUNTED_HASHES = 1 << 14


def majority_bits(rows: np.ndarray, hashes: np.ndarray, n_rows: int) -> np.ndarray:
    """For each of ``n_rows`` texts, the bits set in over half its hashes, which come with
    their text's number and ordered by it; zero without hashes."""
    ones = np.zeros((n_rows, BITS), dtype=np.int64)
    for at in range(0, len(hashes), COUNTED_HASHES):
        some = rows[at:at + COUNTED_HASHES]
        bits = np.unpackbits(hashes[at:at + COUNTED_HASHES].astype(">u8").view(np.uint8)).reshape(-1, BITS)
        firsts = np.flatnonzero(np.diff(some, prepend=-1))
        ones[some[firsts]] += np.add.reduceat(bits, firsts, axis=0, dtype=np.int32)
    over_half = 2 * ones > np.bincount(rows, minlength=n_rows)[:, None]
    return np.packbits(over_half, axis=1).view(">u8").ravel().astype(np.uint64)


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for part in text_slices(batch["text"]):
            rows, shingles = word_line(part, WORD_KINDS).runs(SHINGLE_WORDS, whole_if_short=True)
            hashes = np.fromiter((xxh64_intdigest(shingle, SEED) for shingle in shingles), np.uint64, len(shingles))
            prints = majority_bits(rows, hashes, part.rows)
            yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(at, part.rows), pa.array(prints.view(np.int64))],
                                             names=["doc_id", "bits"])
            at += part.rows


def _branch_bits(reach: int) -> int:
    """Bits that hold a distance within a part."""
    return (BITS // (reach // 2 + 1) + 1).bit_length()


def _with_shards(prints: DataFrame, reach: int, levels: int) -> DataFrame:
    """(shard, visits, bits): every fingerprint in its own shard of each tree, and in
    those that it visits."""
    parts = reach // 2 + 1
    edges = [BITS * k // parts for k in range(parts + 1)]
    vantage = mix(np.arange(1, levels + 1, dtype=np.uint64)).view(np.int64).tolist()
    bits, step = F.col("bits"), _branch_bits(reach)

    def shard(number: int, low: int, high: int):
        mask = int(np.array([(1 << high) - (1 << low)], dtype=np.uint64).view(np.int64)[0])
        branches = [F.shiftleft(F.bit_count(bits.bitwiseXOR(F.lit(point)).bitwiseAND(F.lit(mask))).cast("long"),
                                step * level) for level, point in enumerate(vantage)]
        return sum(branches, F.lit(number).cast("long") * (1 << step * levels))

    # One farther from the first vantage point, one nearer to or farther from the others.
    moves = [sum(sign << step * level for level, sign in enumerate(signs))
             for signs in product([1], *[[-1, 1]] * (levels - 1))]
    own = prints.select(F.explode(F.array(*[shard(k, *edge) for k, edge in enumerate(zip(edges, edges[1:]))])).alias("own"), "bits")
    return own.select(F.explode(F.array(*[F.struct((F.col("own") + move).alias("shard"), F.lit(move != 0).alias("visits"))
                                          for move in [0, *moves]])).alias("at"), "bits").select("at.*", "bits")


def _reached(living: np.ndarray, visiting: np.ndarray, reach: int) -> list[tuple[int, int]]:
    """Links that connect all fingerprints of a shard that chains of pairs within ``reach``
    connect, each pair holding at least one that lives there."""
    links = []
    while len(living):
        found, living = [(living[-1], True)], living[:-1]
        while found:
            one, lives = found.pop()
            near = np.bitwise_count(living ^ one) <= reach
            if near.any():
                links += [(one, other) for other in living[near]]
                found += [(other, True) for other in living[near]]
                living = living[~near]
            if lives:
                near = np.bitwise_count(visiting ^ one) <= reach
                if near.any():
                    links += [(one, other) for other in visiting[near]]
                    found += [(other, False) for other in visiting[near]]
                    visiting = visiting[~near]
    return links


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The fingerprints that live in each shard and those that visit it, from rows in
    order of shard."""
    of, pieces = None, []
    for batch in batches:
        shard, visits = batch["shard"].to_numpy(), batch["visits"].to_numpy(zero_copy_only=False)
        bits = batch["bits"].to_numpy().view(np.uint64)
        cuts = [0, *(np.flatnonzero(np.diff(shard)) + 1).tolist(), len(shard)]
        for a, b in zip(cuts, cuts[1:]):
            if a < b and shard[a] != of:
                if pieces:
                    yield _parted(pieces)
                of, pieces = shard[a], []
            pieces.append((bits[a:b], visits[a:b]))
    if pieces:
        yield _parted(pieces)


def _parted(pieces: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    bits, visits = (np.concatenate(column) for column in zip(*pieces))
    return bits[~visits], bits[visits]


def fingerprint_links(prints: DataFrame, reach: int = REACH, levels: int | None = None) -> DataFrame:
    """Links (a, b) that connect any two of ``prints`` (bits, each once) that differ in at
    most ``reach`` bits, directly or through a chain of such pairs."""
    if levels is None:
        levels = min(60 // _branch_bits(reach), max(2, prints.count().bit_length() // 2 - 5))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for living, visiting in _shards(batches):
            links = np.array(_reached(living, visiting, reach), dtype=np.uint64).reshape(-1, 2).view(np.int64)
            if len(links):
                yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])

    return (_with_shards(prints, reach, levels).repartition("shard").sortWithinPartitions("shard")
            .mapInArrow(search, "a long, b long"))


def similar_fingerprints(docs: DataFrame, reach: int = REACH) -> DataFrame:
    """Fingerprint ``docs`` (doc_id, text) and group those linked by them.

    Returns (doc_id, fingerprint, component_id), one row for each of ``docs``: 16 hexadecimal
    digits, and the smallest doc_id that a chain of links reaches.  Texts without words, null
    ones included, have the fingerprint zero and are linked like others; a text of fewer
    than four words is one shingle.  Rows that repeat a doc_id are documents of
    their own, and one with a null doc_id names a group only if it has no other document.
    An empty ``docs`` gives no rows.
    """
    prints = settle(docs.select(F.col("doc_id").cast("long"), "text")
                    .mapInArrow(_fingerprints, "doc_id long, bits long"), "fingerprints")
    classes = settle(prints.groupBy("bits").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = connected_components(settle(fingerprint_links(classes.select("bits"), reach), "links"))
    grouped = (classes.join(roots.withColumnRenamed("node", "bits"), "bits", "left")
               .select("bits", "first", F.coalesce("root", "bits").alias("root")))
    least = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    components = grouped.join(least, "root").select("bits", "component_id")
    return prints.join(components, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
