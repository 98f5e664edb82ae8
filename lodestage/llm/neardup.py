"""Near-duplicate texts by ProbMinHash signatures, banding and exact verification.

Texts are near duplicates if their sets of five-word shingles have a Jaccard
similarity of 0.8 or more, directly or through a chain of such pairs.

1. Texts with the same shingles collapse to one, so copies cost nothing later.
2. Each remaining text gets a signature.  Every shingle sends arrivals of a Poisson
   process whose rate is its weight to random registers; a register keeps the
   shingle that arrived first, and a shingle stops once its next arrival is later
   than all registers.  Two texts agree in a register with a chance equal to the
   probability Jaccard similarity of their weighted shingles.
3. Texts that agree in all registers of a band meet in a bucket.  Most are settled by a
   comparison with the smallest text of a bucket, their hub.
4. Among the texts of a hub that are still in different groups, every text outside the
   largest group is compared with all others.
5. Two texts are linked if the shingle sets themselves are similar enough.

So every two texts that share a bucket end in one group or have been compared.  The last
comparison takes many texts at once in one task, so no table ever holds their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestage.llm.components import connected_components
from lodestage.llm.tables import settle
from lodestage.llm.wordhash import mix, shingles, text_slices, words

SIMILARITY = 0.8
BANDS, BAND_REGISTERS = 32, 6
#: Texts of one hub that are compared in one task, and texts they are compared with at once.
HUB_SHARE, HELD_TEXTS = 2000, 500


def signatures(rows: np.ndarray, hashes: np.ndarray, weights: np.ndarray, n_rows: int,
               registers: int = BANDS * BAND_REGISTERS) -> np.ndarray:
    """ProbMinHash signatures of weighted sets: for each of ``n_rows`` sets, the element
    kept by each register.  Elements come as set number, hash and weight."""
    times = np.full(n_rows * registers, np.inf)
    kept = np.zeros(n_rows * registers, dtype=np.uint64)
    clock, turn, block = np.zeros(len(hashes)), 0, 1
    while len(hashes):
        turns = np.arange(turn, turn + block, dtype=np.uint64) + np.uint64(1)
        draws = mix(hashes[:, None] + turns * np.uint64(0xD1342543DE82EF95))
        gaps = -np.log(((draws >> np.uint64(12)) + 0.5) / float(1 << 52)) / weights[:, None]
        arrivals = clock[:, None] + np.cumsum(gaps, axis=1)
        places = rows[:, None] * registers + (mix(draws) % np.uint64(registers)).astype(np.int64)
        flat, at = arrivals.ravel(), places.ravel()
        np.minimum.at(times, at, flat)
        won = np.flatnonzero(times[at] == flat)
        kept[at[won]] = hashes[won // block]
        clock = arrivals[:, -1]
        going = clock < times.reshape(n_rows, registers).max(axis=1)[rows]
        rows, hashes, weights, clock = rows[going], hashes[going], weights[going], clock[going]
        turn, block = turn + block, min(2 * block, 64)
    return kept.reshape(n_rows, registers)


def _distinct_shingles(texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and count of each distinct shingle, ordered by both."""
    rows, hashes = shingles(words(texts))
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    at = np.flatnonzero(new)
    return rows[at], hashes[at], np.diff(np.append(at, len(rows)))


def _prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two fingerprints of each text's shingle set, and its band keys."""
    for batch in batches:
        at = 0
        for part in text_slices(batch["text"]):
            rows, hashes, counts = _distinct_shingles(part)
            firsts = np.searchsorted(rows, np.arange(part.rows))
            prints = [np.add.reduceat(mix(hashes + np.uint64(k)), firsts).view(np.int64) for k in (1, 2)]
            kept = signatures(rows, hashes, 1 + np.log(counts), part.rows)
            scale = mix(np.arange(BANDS * BAND_REGISTERS, dtype=np.uint64)) | np.uint64(1)
            bands = (kept * scale).reshape(part.rows, BANDS, BAND_REGISTERS).sum(axis=2, dtype=np.uint64)
            bands = mix(bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(at, part.rows), *map(pa.array, prints),
                 pa.ListArray.from_arrays(pa.array(np.arange(part.rows + 1, dtype=np.int32) * BANDS),
                                          pa.array(bands.ravel()))],
                names=["doc_id", "print1", "print2", "bands"])
            at += part.rows


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text by its distinct shingles, as sorted 32-bit hashes, and put them last."""
    for batch in batches:
        at, others = 0, [name for name in batch.schema.names if name != "text"]
        for part in text_slices(batch["text"]):
            rows, hashes, _ = _distinct_shingles(part)
            ends = np.searchsorted(rows, np.arange(part.rows + 1)) * 4
            data = (hashes >> np.uint64(32)).astype(np.uint32)  # in order, as the hashes are
            yield pa.RecordBatch.from_arrays(
                [*(batch[name].slice(at, part.rows) for name in others),
                 pa.Array.from_buffers(pa.binary(), part.rows,
                                       [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])],
                names=[*others, "shingles"])
            at += part.rows


def _similar_to_hub(similarity: float):
    """Keep the rows that are similar to their hub, whose own row comes first."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub, of = np.zeros(0, dtype=np.uint32), None
        for batch in batches:
            keep = []
            for at, (key, doc, data) in enumerate(zip(zip(batch["hub"].to_pylist(), batch["share"].to_pylist()),
                                                      batch["doc_id"].to_pylist(), batch["shingles"])):
                mine = np.frombuffer(data.as_buffer(), dtype=np.uint32)
                if key != of:
                    hub, of = mine, key
                elif doc != key[0]:
                    small, large = sorted((mine, hub), key=len)
                    if len(small) >= similarity * len(large):
                        spots = np.minimum(np.searchsorted(large, small), len(large) - 1)
                        shared = np.count_nonzero(large[spots] == small)
                        if shared >= similarity * (len(small) + len(large) - shared):
                            keep.append(at)
            yield pa.RecordBatch.from_arrays([batch["hub"].take(pa.array(keep, pa.int64())),
                                              batch["doc_id"].take(pa.array(keep, pa.int64()))], names=["a", "b"])
    return compare


def verified_links(docs: DataFrame, links: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The ``links`` (hub, doc_id) whose texts in ``docs`` are similar enough, as (a, b).

    A hub with many links is split into shares, each with its own copy of the hub.
    """
    hubs = links.groupBy("hub").agg(F.ceil(F.count("*") / HUB_SHARE).alias("shares"))
    # Written first: where few texts are wanted, Spark then need not shuffle the others.
    wanted = (links.join(hubs, "hub")
              .select("doc_id", "hub", F.pmod(F.xxhash64("doc_id"), "shares").alias("share"))
              .union(hubs.select(F.col("hub").alias("doc_id"), "hub",
                                 F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)))))
    wanted = settle(wanted, "wanted")
    ids = settle(wanted.select("doc_id").distinct(), "wanted-ids")
    return (docs.select("doc_id", "text").join(ids, "doc_id", "left_semi").join(wanted, "doc_id")
            .mapInArrow(_sets, "doc_id long, hub long, share long, shingles binary")
            .repartition("hub", "share")
            .sortWithinPartitions("hub", "share", F.col("doc_id") != F.col("hub"), "doc_id")
            .mapInArrow(_similar_to_hub(similarity), "a long, b long"))


def _similar_across_groups(similarity: float):
    """Link the groups of similar texts.  Of the rows of each hub, part and share those to
    hold come first, and each of the others is compared with all of them at once."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, sets, groups, linked, terms = None, [], [], set(), None
        for batch in batches:
            links = []
            keys = zip(*(batch[name].to_pylist() for name in ("hub", "part", "share")))
            for key, held, root, data in zip(keys, batch["held"].to_pylist(), batch["root"].to_pylist(), batch["shingles"]):
                mine = np.frombuffer(data.as_buffer(), dtype=np.uint32)
                if key != of:
                    of, sets, groups, linked, terms = key, [], [], set(), None
                if held:
                    sets.append(mine)
                    groups.append(root)
                    continue
                if not sets:
                    continue
                if terms is None:
                    terms, places = np.unique(np.concatenate(sets), return_inverse=True)
                    sizes, roots = np.array([len(one) for one in sets]), np.array(groups)
                    firsts = np.cumsum(sizes) - sizes
                spots = np.minimum(np.searchsorted(terms, mine), len(terms) - 1)
                has = np.zeros(len(terms), dtype=np.int32)
                has[spots[terms[spots] == mine]] = 1
                shared = np.add.reduceat(has[places], firsts)
                alike = (roots != root) & (shared >= similarity * (sizes + len(mine) - shared))
                new = {(min(root, other), max(root, other)) for other in roots[alike].tolist()} - linked
                linked |= new
                links += new
            yield pa.RecordBatch.from_arrays([pa.array([a for a, _ in links], pa.int64()),
                                              pa.array([b for _, b in links], pa.int64())], names=["a", "b"])
    return compare


def links_across_groups(docs: DataFrame, candidates: DataFrame, roots: DataFrame,
                        similarity: float = SIMILARITY) -> DataFrame:
    """Links (a, b) between groups of which two texts with the same hub are similar enough.

    ``candidates`` (hub, doc_id) has the texts of each hub, and ``roots`` (node, root) the
    groups so far.  A hub's texts outside its largest group are held in parts, and each
    part meets all texts of the hub, share by share.
    """
    members = candidates.select("hub", "doc_id").union(candidates.select("hub", F.col("hub").alias("doc_id")).distinct())
    placed = settle(members.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                    .select("hub", "doc_id", F.coalesce("root", "doc_id").alias("root")), "grouped")
    split = (placed.groupBy("hub", "root").agg(F.count("*").alias("size"))
             .groupBy("hub").agg(F.max(F.struct("size", "root")).alias("main"), F.sum("size").alias("size"))
             .where("size > main.size")
             .select("hub", F.col("main.root").alias("main"), F.ceil(F.col("size") / HUB_SHARE).alias("shares"),
                     F.ceil((F.col("size") - F.col("main.size")) / HELD_TEXTS).alias("parts")))
    placed = placed.join(split, "hub")
    spread = F.xxhash64("doc_id")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    held = placed.where("root <> main").select(
        "doc_id", "root", "hub", F.pmod(spread, "parts").alias("part"), every("shares").alias("share"), F.lit(True).alias("held"))
    met = placed.select(
        "doc_id", "root", "hub", every("parts").alias("part"), F.pmod(spread, "shares").alias("share"), F.lit(False).alias("held"))
    wanted = settle(held.union(met), "wanted")
    ids = settle(wanted.select("doc_id").distinct(), "wanted-ids")
    sets = (docs.select("doc_id", "text").join(ids, "doc_id", "left_semi")
            .mapInArrow(_sets, "doc_id long, shingles binary"))
    return (sets.join(wanted, "doc_id").repartition("hub", "part", "share")
            .sortWithinPartitions("hub", "part", "share", F.col("held").desc())
            .mapInArrow(_similar_across_groups(similarity), "a long, b long"))


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Group the near duplicates of ``docs`` (doc_id, text): (doc_id, group_id).

    Every document with a doc_id gets one row; group_id is the smallest doc_id of
    its group, its own if it has no near duplicate.  Null and blank texts are copies
    of each other, and texts of fewer than five words are compared whole.  Rows that
    repeat a doc_id count as one document.  Rows with a null doc_id take no part.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    prints = settle(docs.mapInArrow(
        _prints, "doc_id long, print1 long, print2 long, bands array<long>"), "prints")
    classes = prints.groupBy("print1", "print2").agg(F.min("doc_id").alias("copy_of"))
    members = prints.join(classes, ["print1", "print2"])
    buckets = members.where("doc_id = copy_of").select("doc_id", F.explode("bands").alias("band"))
    hubs = buckets.groupBy("band").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last"))
    candidates = settle(buckets.join(hubs.where("hub < last"), "band").where("hub < doc_id")
                        .groupBy("hub", "doc_id").agg(F.count("*").alias("agreed")), "candidates")

    # Most texts are settled by the one hub they agree with most.
    likeliest = candidates.groupBy("doc_id").agg(
        F.max(F.struct("agreed", (-F.col("hub")).alias("hub"))).alias("best")).select(
        (-F.col("best.hub")).alias("hub"), "doc_id")
    links = settle(verified_links(docs, likeliest, similarity), "links")
    across = links_across_groups(docs, candidates, connected_components(links), similarity)
    links = links.union(settle(across, "links"))
    copies = members.where("doc_id <> copy_of").select(F.col("copy_of").alias("a"), F.col("doc_id").alias("b"))
    roots = connected_components(links.union(copies))
    return (docs.select("doc_id").distinct().join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", F.coalesce("root", "doc_id").alias("group_id")))
