"""A text quality classifier: logistic regression over hashed word n-grams.

Single words and pairs of neighbouring words, with punctuation as words of its
own, are hashed into a fixed number of weights.  The weights are learnt by
follow-the-regularised-leader updates, one labelled text at a time, and a text's
score is the logistic of the sparse dot product of its n-gram counts with them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestage.llm.wordhash import WORD_AND_MARK_KINDS, TextSlice, mix, text_slices, words

WEIGHT_BITS = 18
TRAINING_TEXTS = 20_000


def _ngrams(texts: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number and weight index of every word and word pair, ordered by text,
    and the value each occurrence counts for, by text."""
    found = words(texts, fold_case=False, kinds=WORD_AND_MARK_KINDS)
    rows, h = found.rows, found.hashes
    pairs = rows[:-1] == rows[1:]
    second = mix(h[:-1] * np.uint64(3) + h[1:])[pairs]
    all_rows = np.concatenate([rows, rows[:-1][pairs]])
    index = (np.concatenate([h, second]) >> np.uint64(64 - WEIGHT_BITS)).astype(np.int64)
    order = np.argsort(all_rows, kind="stable")
    value = 1 / np.sqrt(np.maximum(1, np.bincount(all_rows, minlength=texts.rows)))
    return all_rows[order], index[order], value


@dataclass(frozen=True)
class QualityModel:
    """Learnt weights, one per hashed n-gram, and the bias."""

    weights: np.ndarray
    bias: float

    def score_column(self, text: Column) -> Column:
        """The score of a text, from 0 to 1; a null or empty text gets the bias alone."""
        weights, bias = self.weights, self.bias

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            parts = [np.zeros(0)]
            for part in text_slices(texts):
                rows, index, value = _ngrams(part)
                dots = np.bincount(rows, weights=weights[index], minlength=part.rows)
                parts.append(1 / (1 + np.exp(-np.clip(dots * value + bias, -30, 30))))
            return pa.array(np.concatenate(parts))

        return score(text)


class _Leader:
    """Follow-the-regularised-leader state: a gradient sum and a squared one per weight."""

    def __init__(self, size: int, rate: float, smooth: float, l1: float, l2: float):
        self.z, self.n = np.zeros(size), np.zeros(size)
        self.rate, self.smooth, self.l1, self.l2 = rate, smooth, l1, l2

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        shrunk = np.sign(z) * self.l1 - z
        return np.where(np.abs(z) <= self.l1, 0.0,
                        shrunk / ((self.smooth + np.sqrt(n)) / self.rate + self.l2))

    def learn(self, at: np.ndarray, values: np.ndarray, label: int) -> None:
        w = self.weights(at)
        chance = 1 / (1 + np.exp(-np.clip(w @ values, -30, 30)))
        slope = (chance - label) * values
        step = (np.sqrt(self.n[at] + slope ** 2) - np.sqrt(self.n[at])) / self.rate
        self.z[at] += slope - step * w
        self.n[at] += slope ** 2


def train_quality_model(docs: DataFrame, labels: DataFrame, max_texts: int = TRAINING_TEXTS,
                        rate: float = 0.3, smooth: float = 1.0, l1: float = 0.01,
                        l2: float = 0.1) -> QualityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality 0 or 1).

    Where more than about ``max_texts`` texts are labelled, a fixed sample of about
    that many, chosen by a hash of doc_id, is learnt from; whole texts always are.
    One task makes one pass over the sample and holds only the weights.  Labels
    that are null or of a null doc_id are passed over, and of several labels of a
    doc_id the highest counts.  With no labelled text every score is 0.5.
    """
    known = (labels.where("doc_id is not null and quality is not null")
             .groupBy("doc_id").agg(F.max("quality").alias("label")))
    share = max_texts / max(1, known.count())
    if share < 1:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    # The sample's size is bounded by max_texts, so its ids can go to every task.
    sample = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in text_slices(batch["text"]):
                rows, index, value = _ngrams(part)
                keys, counts = np.unique(rows << WEIGHT_BITS | index, return_counts=True)
                ends = np.searchsorted(keys, np.arange(part.rows + 1) << WEIGHT_BITS)
                here = batch.slice(at, part.rows)
                values = (counts * value[keys >> WEIGHT_BITS]).astype(np.float32)
                offsets = pa.array(ends.astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [here["doc_id"], here["label"].cast(pa.int32()),
                     pa.ListArray.from_arrays(offsets, pa.array((keys & ((1 << WEIGHT_BITS) - 1))
                                                                .astype(np.int32))),
                     pa.ListArray.from_arrays(offsets, pa.array(values))],
                    names=["doc_id", "label", "at", "values"])
                at += part.rows

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = 1 << WEIGHT_BITS
        leader = _Leader(size + 1, rate, smooth, l1, l2)
        for batch in batches:
            for label, at, values in zip(batch["label"].to_pylist(), batch["at"], batch["values"]):
                leader.learn(np.append(at.values.to_numpy(), size),
                             np.append(values.values.to_numpy(), 1.0), label)
        learnt = leader.weights(slice(None)).astype(np.float32)
        yield pa.RecordBatch.from_arrays([pa.array([learnt.tobytes()])], names=["weights"])

    rows = (sample.mapInArrow(features, "doc_id long, label int, at array<int>, values array<float>")
            .repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id")
            .mapInArrow(train, "weights binary").collect())
    learnt = (np.frombuffer(rows[0].weights, dtype=np.float32) if rows
              else np.zeros((1 << WEIGHT_BITS) + 1, dtype=np.float32))
    return QualityModel(learnt[:-1], float(learnt[-1]))
