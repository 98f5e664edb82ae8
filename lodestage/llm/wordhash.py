"""Hashes of the words and word shingles of whole Arrow batches of texts.

By default a word is a run of bytes other than ASCII white space, and ASCII
letters hash alike in either case.  A text is never cut: batches are taken in slices of whole
texts, so memory follows the slice size or the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
SLICE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

#: The kind of each byte value: 0 parts words, and a word is a run of one kind.
WORD_KINDS = np.ones(256, dtype=np.uint8)
WORD_KINDS[list(b" \t\n\r\x0b\x0c")] = 0
#: Splits words from the ASCII punctuation that touches them.
WORD_AND_MARK_KINDS = WORD_KINDS.copy()
WORD_AND_MARK_KINDS[list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")] = 2
#: Takes ASCII punctuation for white space.
BARE_WORD_KINDS = np.where(WORD_AND_MARK_KINDS == 1, 1, 0).astype(np.uint8)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64 bits (the splitmix64 finaliser)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _codes(fold_case: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64))
    if fold_case:
        codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    return codes


_FOLDED, _EXACT = _codes(True), _codes(False)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, length: int) -> np.ndarray:
    """``base`` to the powers 0, 1, 2, ... modulo 2**64, kept between calls."""
    known = _powers.get(base)
    if known is None or len(known) < length:
        known = np.full(max(length, SLICE_BYTES), base, dtype=np.uint64)
        known[0] = 1
        known = _powers[base] = np.multiply.accumulate(known)
    return known[:length]


@dataclass
class TextSlice:
    """Consecutive texts: row number of the first, their bytes end to end, and
    where each begins and ends."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """The texts of a column in slices of about ``limit`` bytes; null reads as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        end = min(max(end, first + 1), len(texts))
        yield TextSlice(first, data[offsets[first]:offsets[end]],
                        offsets[first:end + 1] - offsets[first])
        first = end


@dataclass
class Words:
    """The words of a slice in order: hash, first byte, end, and words per text."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)


def words(texts: TextSlice, fold_case: bool = True, kinds: np.ndarray = WORD_KINDS) -> Words:
    """Hash every word, a run of bytes of one of ``kinds``."""
    data = texts.data
    kind = np.zeros(len(data) + 2, dtype=np.uint8)
    kind[1:-1] = kinds[data]
    edge = kind[1:] != kind[:-1]
    edge[texts.offsets] = True
    starts = np.flatnonzero(edge & (kind[1:] > 0))
    ends = np.flatnonzero(edge & (kind[:-1] > 0))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_FOLDED if fold_case else _EXACT)[data] * powers(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(data) + 1)[starts])
    return Words(hashes, starts, ends, np.diff(np.searchsorted(starts, texts.offsets)))


def shingles(found: Words, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every run of ``width`` words, ordered by text.

    A text with fewer words, or none, counts as one shingle of all it has, so
    short texts compare equal exactly if their words do.
    """
    rows, h = found.rows, found.hashes
    scale = mix(np.arange(101, 101 + width, dtype=np.uint64)) | np.uint64(1)
    n = max(0, len(h) - width + 1)
    runs = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        runs += h[k:k + n] * scale[k]
    whole = rows[:n] == rows[width - 1:] if n else np.zeros(0, dtype=bool)
    short = np.flatnonzero(found.counts < width)
    rest = np.zeros(len(found.counts), dtype=np.uint64)
    firsts = np.cumsum(found.counts) - found.counts
    for k in range(width - 1):
        some = short[found.counts[short] > k]
        rest[some] += h[firsts[some] + k] * scale[k]
    all_rows = np.concatenate([rows[:n][whole], short])
    all_runs = mix(np.concatenate([runs[whole], rest[short]]))
    order = np.argsort(all_rows, kind="stable")
    return all_rows[order], all_runs[order]
