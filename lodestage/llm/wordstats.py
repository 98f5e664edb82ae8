"""Counts of hashed words over a whole corpus, of a fixed size whatever the corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestage.llm.wordhash import WORD_KINDS, text_slices, words

BIN_BITS = 18


def bins(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BIN_BITS)).astype(np.int64)


def word_counts(docs: DataFrame, kinds: np.ndarray = WORD_KINDS) -> tuple[np.ndarray, np.ndarray]:
    """For each bin of word hashes, how often its words occur in ``text`` and in how many
    texts.  Every text of ``docs`` counts.  A word is a run of bytes of one of ``kinds``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = np.zeros((2, 1 << BIN_BITS), dtype=np.int64)
        for batch in batches:
            for part in text_slices(batch["text"]):
                found = words(part, kinds=kinds)
                at = bins(found.hashes)
                times[0] += np.bincount(at, minlength=1 << BIN_BITS)
                texts = np.unique(found.rows << BIN_BITS | at) & ((1 << BIN_BITS) - 1)
                times[1] += np.bincount(texts, minlength=1 << BIN_BITS)
        some = np.flatnonzero(times[0])
        yield pa.RecordBatch.from_arrays([pa.array(some), *(pa.array(row[some]) for row in times)],
                                         names=["bin", "times", "texts"])

    counted = (docs.select("text").mapInArrow(count, "bin long, times long, texts long")
               .groupBy("bin").agg(F.sum("times").alias("times"), F.sum("texts").alias("texts")).toArrow())
    out = np.zeros((2, 1 << BIN_BITS), dtype=np.int64)  # one row a bin at most came to the driver
    for row, name in zip(out, ("times", "texts")):
        row[counted["bin"].to_numpy()] = counted[name].to_numpy()
    return out[0], out[1]
