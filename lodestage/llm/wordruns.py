"""Runs of consecutive words as the exact bytes of their text, for hashes that others define."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from lodestage.llm.wordhash import TextSlice, words

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


@dataclass
class WordLine:
    """The words of a slice of texts, A-Z in lower case and one space apart: all their
    bytes, where each word begins and ends in them, and the words per text."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    def runs(self, width: int, whole_if_short: bool = False) -> tuple[np.ndarray, list[bytes]]:
        """Text number and text of every run of ``width`` words, ordered by text.  With
        ``whole_if_short``, a text of fewer words, but at least one, counts as one run."""
        rows = np.repeat(np.arange(len(self.counts)), self.counts)
        first = np.flatnonzero(rows[:len(rows) - width + 1] == rows[width - 1:]) if len(rows) >= width else rows[:0]
        last = first + width - 1
        if whole_if_short:
            short = np.flatnonzero((self.counts > 0) & (self.counts < width))
            ends = np.cumsum(self.counts)[short]
            first = np.concatenate([first, ends - self.counts[short]])
            order = np.argsort(first)
            first, last = first[order], np.concatenate([last, ends - 1])[order]
        data = self.data
        return rows[first], [data[a:b] for a, b in zip(self.starts[first].tolist(), self.ends[last].tolist())]


def word_line(texts: TextSlice, kinds: np.ndarray) -> WordLine:
    """The words of a slice; a word is a run of bytes of one of ``kinds``."""
    found = words(texts, kinds=kinds)
    lengths = found.ends - found.starts + 1
    ends = np.cumsum(lengths)
    data = np.full(int(lengths.sum()), ord(" "), dtype=np.uint8)
    inside = np.ones(len(data), dtype=bool)
    inside[ends - 1] = False
    data[inside] = _LOWER[texts.data[np.flatnonzero(inside) + np.repeat(found.starts - (ends - lengths), lengths - 1)]]
    return WordLine(data.tobytes(), ends - lengths, ends - 1, found.counts)
