"""Token counts of whole texts without building token ids.

A text's tokens are the sum of those of its pre-tokens, here the runs between
ASCII white space, which no token crosses.  Each distinct pre-token is counted
once with the tokenizer and joined to the frequencies per text.  The counts known
so far stay with the task, so the corpus is neither shuffled nor tokenized whole.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lodestage.llm.wordhash import TextSlice, Words, text_slices, words

KNOWN_PIECES = 1 << 20
SLICE_BYTES = 1 << 23


def token_count(text: Column, tokenizer_file: str) -> Column:
    """The number of tokens that a ``tokenizers`` JSON file gives a whole text.

    The file is read where the job is planned and must drop white space, as
    tokenizers with word ends do.  No begin, end or padding tokens are added and
    nothing is truncated.  A null or empty text has no tokens.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pieces = _PieceCounts(tokenizer)
        for texts in batches:
            parts = [np.zeros(0, dtype=np.int64)]
            for part in text_slices(texts, SLICE_BYTES):
                found = words(part, fold_case=False)
                sums = np.zeros(len(found.hashes) + 1, dtype=np.int64)
                np.cumsum(pieces.of(part, found), out=sums[1:])
                parts.append(np.diff(sums[np.append(0, np.cumsum(found.counts))]))
            yield pa.array(np.concatenate(parts))

    return count(text)


class _PieceCounts:
    """Tokens by pre-token hash, as two parallel arrays in hash order."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.known, self.counts = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)

    def of(self, texts: TextSlice, found: Words) -> np.ndarray:
        """The tokens of each pre-token of a slice."""
        distinct, first, which = np.unique(found.hashes, return_index=True, return_inverse=True)
        fresh = ~np.isin(distinct, self.known, assume_unique=True)
        if fresh.any():
            if len(self.known) > KNOWN_PIECES:  # bounds memory; dropped pieces are counted anew
                self.known, self.counts = self.known[:0], self.counts[:0]
                fresh[:] = True
            data, at = texts.data.tobytes(), first[fresh]
            pieces = [data[a:b].decode("utf-8", "replace")
                      for a, b in zip(found.starts[at].tolist(), found.ends[at].tolist())]
            encoded = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
            known = np.concatenate([self.known, distinct[fresh]])
            counts = np.concatenate([self.counts, np.fromiter(map(len, encoded), np.int64)])
            order = np.argsort(known)
            self.known, self.counts = known[order], counts[order]
        return self.counts[np.searchsorted(self.known, distinct)][which]
