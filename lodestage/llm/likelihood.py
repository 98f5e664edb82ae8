"""Masked pseudo-likelihood of texts under a small bidirectional window network.

Every word is predicted from the words on both sides of it, as if it were masked, and
the logarithms of its conditional probabilities add up to a text's score.  Words form
groups that occur in like contexts.  The network gives the probability of a word's group,
then of the word within its group.  The most frequent words have outputs of their own; the
others of a group share one, which is divided among them by their counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestage.llm.wordhash import mix, text_slices, words
from lodestage.llm.wordstats import BIN_BITS, bins

#: A power of two of groups, and in each so many words with an output of their own.
GROUPS, OWN_WORDS, HIDDEN = 64, 64, 16
OUTPUTS = OWN_WORDS + 1
CLASSES = GROUPS * OUTPUTS
#: Places of the words that a word is predicted from.
WINDOW = (-2, -1, 1, 2)
#: Numbers that describe the words found on each side of a word.
PROFILE = 8
ROUNDS, STEP, BATCH = 2, 0.1, 16384
#: Rows of a matrix that are multiplied at once.  Larger products would wake further threads
#: in every task, which wait for each other most of the time: the tasks fill the cores already.
PRODUCT_ROWS = 250
_SHAPES = ((len(WINDOW), CLASSES + 1, HIDDEN), (HIDDEN, GROUPS), (GROUPS,), (GROUPS, HIDDEN, OUTPUTS), (GROUPS, OUTPUTS))


def _unpack(weights: np.ndarray) -> list[np.ndarray]:
    ends = np.cumsum([int(np.prod(shape)) for shape in _SHAPES])
    return [part.reshape(shape) for part, shape in zip(np.split(weights, ends[:-1]), _SHAPES)]


def contexts(classes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The classes around each word; CLASSES stands beyond the ends of its text."""
    around = np.full((len(WINDOW), len(classes)), CLASSES)
    for seen, by in zip(around, WINDOW):
        a, b = max(0, -by), len(classes) - max(0, by)
        if a < b:
            same = rows[a:b] == rows[a + by:b + by]
            seen[a:b][same] = classes[a + by:b + by][same]
    return around


def _hidden(inputs: np.ndarray, around: np.ndarray) -> np.ndarray:
    """Hidden values for each context.  They lie between -1 and 1, so outputs stay small
    enough for exp."""
    return np.tanh(sum(table.take(seen, axis=0) for table, seen in zip(inputs, around)))


def _product(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """``rows @ matrix`` in one thread."""
    if len(rows) <= PRODUCT_ROWS:
        return rows @ matrix
    out = np.empty((len(rows), matrix.shape[1]), dtype=rows.dtype)
    for k in range(0, len(rows), PRODUCT_ROWS):
        np.matmul(rows[k:k + PRODUCT_ROWS], matrix, out=out[k:k + PRODUCT_ROWS])
    return out


def _summed_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``left.T @ right`` in one thread."""
    return sum(left[k:k + PRODUCT_ROWS].T @ right[k:k + PRODUCT_ROWS] for k in range(0, len(left), PRODUCT_ROWS))


def _group_order(targets: np.ndarray) -> np.ndarray:
    """An order of the words in which those of a group stand together."""
    return np.argsort((targets // OUTPUTS).astype(np.int16), kind="stable")


def _by_group(groups: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each group that occurs in sorted ``groups``, and where."""
    ends = np.cumsum(np.bincount(groups, minlength=GROUPS))
    for group, (start, end) in enumerate(zip(np.append(0, ends), ends)):
        if start < end:
            yield group, slice(start, end)


def log_chances(weights: np.ndarray, around: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """The logarithm of each target class's probability in its context."""
    inputs, outputs, bias, own_outputs, own_bias = _unpack(weights)
    order = _group_order(targets)
    hidden, (groups, places) = _hidden(inputs, around[:, order]), np.divmod(targets[order], OUTPUTS)

    def chances(logits: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        return logits[np.arange(len(chosen)), chosen] - np.log(np.einsum("ij->i", np.exp(logits)))

    logs = chances(_product(hidden, outputs) + bias, groups)
    for group, at in _by_group(groups):
        logs[at] += chances(_product(hidden[at], own_outputs[group]) + own_bias[group], places[at])
    result = np.empty_like(logs)
    result[order] = logs
    return result


def _descend(weights: np.ndarray, squares: np.ndarray, around: np.ndarray, targets: np.ndarray) -> None:
    """One step of gradient descent on a batch, in place.  ``squares`` sums the squared
    slopes of each weight so far, so that weights of rare words take steps as long as others."""
    inputs, outputs, bias, own_outputs, own_bias = _unpack(weights)
    # Not zeros_like: arrays that came with a task keep a type object of their own, which
    # makes np.add.at ten times slower.
    slopes = np.zeros(weights.shape, dtype=np.float32)
    to_inputs, to_outputs, to_bias, to_own_outputs, to_own_bias = _unpack(slopes)
    order = _group_order(targets)
    around = around[:, order]
    hidden, (groups, places) = _hidden(inputs, around), np.divmod(targets[order], OUTPUTS)

    def errors(logits: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        np.exp(logits, out=logits)
        logits /= np.einsum("ij->i", logits)[:, None]
        logits[np.arange(len(chosen)), chosen] -= 1
        return logits

    wrong = errors(_product(hidden, outputs) + bias, groups)
    back = _product(wrong, outputs.T)
    to_outputs += _summed_product(hidden, wrong)
    to_bias += wrong.sum(axis=0)
    for group, at in _by_group(groups):
        seen = hidden[at]
        wrong = errors(_product(seen, own_outputs[group]) + own_bias[group], places[at])
        back[at] += _product(wrong, own_outputs[group].T)
        to_own_outputs[group] = _summed_product(seen, wrong)
        to_own_bias[group] = wrong.sum(axis=0)
    back = (back * (1 - hidden ** 2)).ravel()
    for table, seen in zip(to_inputs, around):
        np.add.at(table.reshape(-1), (seen[:, None] * HIDDEN + np.arange(HIDDEN)).ravel(), back)
    squares += slopes ** 2
    weights -= STEP * slopes / np.sqrt(squares + 1e-6)


def word_profiles(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """For each bin of word hashes, how often its words occur in ``text``, and the sum of
    random signs of the words before and after them."""
    names = [f"side{k}" for k in range(2 * PROFILE)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = np.zeros(1 << BIN_BITS, dtype=np.int64)
        sides = np.zeros((2 * PROFILE, 1 << BIN_BITS), dtype=np.float32)
        for batch in batches:
            for part in text_slices(batch["text"]):
                found = words(part)
                at, rows = bins(found.hashes), found.rows
                times += np.bincount(at, minlength=1 << BIN_BITS)
                near, drawn = np.flatnonzero(rows[1:] == rows[:-1]), mix(found.hashes)
                for k in range(PROFILE):
                    signs = (drawn >> np.uint64(k) & np.uint64(1)).astype(np.float32) * 2 - 1
                    np.add.at(sides[k], at[near + 1], signs[near])
                    np.add.at(sides[PROFILE + k], at[near], signs[near + 1])
        some = np.flatnonzero(times)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(times[some]), *(pa.array(side[some]) for side in sides)],
                                         names=["bin", "times", *names])

    counted = (docs.select("text").mapInArrow(count, "bin long, times long, " + ", ".join(f"{name} float" for name in names))
               .groupBy("bin").agg(F.sum("times").alias("times"), *(F.sum(name).cast("float").alias(name) for name in names))
               .toArrow())
    times, sides = np.zeros(1 << BIN_BITS, dtype=np.int64), np.zeros((1 << BIN_BITS, 2 * PROFILE), dtype=np.float32)
    at = counted["bin"].to_numpy()  # one row a bin at most came to the driver
    times[at] = counted["times"].to_numpy()
    for k, name in enumerate(names):
        sides[at, k] = counted[name].to_numpy()
    return times, sides


def word_classes(times: np.ndarray, sides: np.ndarray) -> np.ndarray:
    """The class of each bin: its group, and its place among the outputs of the group.

    The most frequent words are halved again and again along the direction in which their
    contexts differ most.  Every other word joins the group with the nearest contexts.
    """
    usual = sides.sum(axis=0) / max(1, times.sum())
    vectors = (sides - times[:, None] * usual) / (times[:, None] + 2)  # a few sightings say little
    parts = [np.argsort(-times, kind="stable")[:GROUPS * OWN_WORDS]]
    while len(parts) < GROUPS:
        halves = []
        for part in parts:
            apart = vectors[part] - vectors[part].mean(axis=0)
            order = part[np.argsort(apart @ np.linalg.eigh(apart.T @ apart)[1][:, -1], kind="stable")]
            halves += [order[:len(order) // 2], order[len(order) // 2:]]
        parts = halves
    centres = np.array([np.average(vectors[part], axis=0, weights=times[part] + 1) for part in parts])
    groups = np.argmax(vectors @ centres.T - (centres ** 2).sum(axis=1) / 2, axis=1)
    classes = groups * OUTPUTS + OWN_WORDS
    for group, part in enumerate(parts):
        classes[part] = group * OUTPUTS + np.arange(OWN_WORDS)
    return classes


@dataclass(frozen=True)
class MaskedModel:
    """Network weights, and for each bin of words its class and its logarithmic share."""

    weights: np.ndarray
    classes: np.ndarray
    shares: np.ndarray

    def score_column(self, text: Column) -> Column:
        """A struct of ``n_words`` and ``log_likelihood``, both 0 for a null or blank text."""
        def score(texts: pa.Array) -> pa.Array:
            counts, sums = [np.zeros(0, dtype=np.int64)], [np.zeros(0)]
            for part in text_slices(texts):
                found = words(part)
                at, rows = bins(found.hashes), found.rows
                classes = self.classes[at]
                around, logs = contexts(classes, rows), self.shares[at].astype(np.float64)
                for k in range(0, len(at), BATCH):
                    logs[k:k + BATCH] += log_chances(self.weights, around[:, k:k + BATCH], classes[k:k + BATCH])
                counts.append(found.counts)
                sums.append(np.bincount(rows, weights=logs, minlength=part.rows))
            return pa.StructArray.from_arrays([pa.array(np.concatenate(counts)), pa.array(np.concatenate(sums))],
                                              names=["n_words", "log_likelihood"])

        return F.arrow_udf(score, "n_words long, log_likelihood double")(text)


def train_masked_model(docs: DataFrame, rounds: int = ROUNDS) -> MaskedModel:
    """Count the words of all ``docs`` (text), then train the network on every word of them.

    In each round every task trains its own copy on its texts, and the copies are averaged
    by the words they saw.  Words that the corpus lacks count as if seen once.
    """
    times, sides = word_profiles(docs)
    classes, times = word_classes(times, sides), times + 1
    totals = np.bincount(classes, weights=times, minlength=CLASSES)
    shares = np.log(times / totals[classes]).astype(np.float32)
    size = sum(int(np.prod(shape)) for shape in _SHAPES)
    weights = np.random.default_rng(0).normal(0, 0.1, size).astype(np.float32)
    # Before training, chances are the words' frequencies.
    totals = np.maximum(totals, 0.5).reshape(GROUPS, OUTPUTS)
    _unpack(weights)[2][:] = np.log(totals.sum(axis=1) / totals.sum())
    _unpack(weights)[4][:] = np.log(totals / totals.sum(axis=1, keepdims=True))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, squares, seen = weights.copy(), np.zeros_like(weights), 0
        for batch in batches:
            for part in text_slices(batch["text"]):
                found = words(part)
                targets = classes[bins(found.hashes)]
                around = contexts(targets, found.rows)
                for k in range(0, len(targets), BATCH):
                    _descend(own, squares, around[:, k:k + BATCH], targets[k:k + BATCH])
                seen += len(found.hashes)
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(own.astype(np.float64) * seen),
                                              pa.array(np.full(size, seen))], names=["place", "value", "seen"])

    for _ in range(rounds):
        mean = (docs.select("text").mapInArrow(train, "place long, value double, seen long")
                .groupBy("place").agg((F.sum("value") / F.sum("seen")).alias("value")).toArrow())
        weights = weights.copy()
        weights[mean["place"].to_numpy()] = mean["value"].to_numpy()
    return MaskedModel(weights, classes, shares)
