"""Alignment of two tokenizers over a corpus: where their tokens end together.

1. Documents are grouped by their full text, so each distinct text is tokenised and aligned
   once and weighs as many times as it occurs.
2. Where a token of both ends at the same byte, the two are linked, and the text is cut
   into groups.  Neither tokenizer joins text across a space that stands between two words,
   so a task aligns each distinct word once and strings the results together.
3. Links are counted per pair of ids over the corpus.  Of two tokens that end together one
   ends with the other, so there are fewer pairs than bytes in both vocabularies,
   whatever the corpus: the counts fit in every task.
4. Each text's links are looked up in the counts, and the results go to its documents.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestage.llm.tables import settle

SPACE_MARK = "▁"
#: Words that a task remembers: up to twice as many, of which the older are dropped first.
KNOWN_WORDS = 100_000
#: Words of one text that are aligned at once, and texts whose results are held at once.
BLOCK_WORDS, HELD_TEXTS = 1 << 14, 250
#: A single space between two words.
WORD_EDGE = re.compile(r" (?<=\S )(?=\S)")
_ALIGNED = ("text_key string, times long, n_a long, n_b long, n_groups long, groups_sha256 string, "
            "a array<int>, b array<int>")


#: The tokens of a word or text: how many of a and of b, its groups (as text, each ended by
#: ``;``, or the digest of a text's), and the ids of every link, a before b.  Plain tuples, as
#: the garbage collector soon leaves those alone, however many words are remembered.
Aligned = tuple[int, int, str, bytes]


def _byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable Latin-1
    characters stand for themselves, and the others follow from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in shown]
    return {chr(byte): byte for byte in shown} | {chr(256 + k): byte for k, byte in enumerate(others)}


class Aligner:
    """Aligns a byte-level tokenizer (a ``tokenizers`` JSON text) with a sentencepiece model."""

    def __init__(self, byte_level: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        self.first = Tokenizer.from_str(byte_level)
        self.first.encode_special_tokens = True  # their strings in a text are plain text
        self.first.no_truncation()
        self.first.no_padding()
        self.second = SentencePieceProcessor(model_proto=piece_model)
        letters = _byte_letters()
        pieces = [self.second.id_to_piece(id_) for id_ in range(self.second.vocab_size())]
        vocabulary = self.first.get_vocab(with_added_tokens=False)
        self.first_ids = _Ids({id_: bytes(letters[letter] for letter in token) for token, id_ in vocabulary.items()}, "|")
        self.second_ids = _Ids({id_: bytes([int(piece[3:-1], 16)]) if self.second.is_byte(id_)
                                else piece.replace(SPACE_MARK, " ").encode() for id_, piece in enumerate(pieces)}, ";")
        self.by_word = (json.loads(byte_level)["pre_tokenizer"].get("use_regex", False)
                        and not any(re.search(f"[^{SPACE_MARK}]{SPACE_MARK}", piece) for piece in pieces))
        self.known: dict[str, Aligned | None] = {}
        self.older: dict[str, Aligned | None] = {}

    def text(self, text: str) -> Aligned | None:
        """Align a text behind a space; None if the tokens of either don't spell it."""
        words = WORD_EDGE.split(text) if self.by_word else [text]  # each stands behind a space
        # Only the ends of a text may hold more space, which could join that of a neighbour.
        ends = {word for word in (words[0], words[-1]) if word[0].isspace() or word[-1].isspace()}
        digest, total_a, total_b, links = sha256(), 0, 0, []
        for at in range(0, len(words), BLOCK_WORDS):
            found = self._look_up(words[at:at + BLOCK_WORDS], ends)
            if None in found:
                return None
            n_a, n_b, groups, linked = zip(*found)
            digest.update("".join(groups)[:-1].encode() if at + BLOCK_WORDS >= len(words) else "".join(groups).encode())
            total_a, total_b = total_a + sum(n_a), total_b + sum(n_b)
            links += linked
        return total_a, total_b, digest.hexdigest(), b"".join(links)

    def _look_up(self, words: list[str], ends: set[str]) -> list[Aligned | None]:
        if len(self.known) > KNOWN_WORDS:
            self.known, self.older = {}, self.known
        known, older, fresh = self.known, self.older, []
        for word in dict.fromkeys(words):
            if word not in known:
                if word in older:
                    known[word] = older[word]
                elif word in ends:
                    known.update(zip([word], self._align([word])))
                else:
                    fresh.append(word)
        known.update(zip(fresh, self._align(fresh)))
        return list(map(known.__getitem__, words))

    def _align(self, words: list[str]) -> list[Aligned | None]:
        """Align words, each behind a space, as one text."""
        if not words:
            return []
        joined = " ".join(words)
        whole = b" " + joined.encode()
        a = self.first.encode_batch_fast([" " + joined], add_special_tokens=False)[0].ids
        b = self.second.encode(joined)
        if self.first_ids.spell(a) != whole or self.second_ids.spell(b) != whole:
            return [None] if len(words) == 1 else [found for word in words for found in self._align([word])]
        a, b = np.array(a, dtype=np.int32), np.array(b, dtype=np.int32)
        ends_a, ends_b = np.cumsum(self.first_ids.sizes[a]), np.cumsum(self.second_ids.sizes[b])
        ends, at_a, at_b = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)
        first_a, first_b = np.append(0, at_a + 1), np.append(0, at_b + 1)  # of each group

        # The ids as text, group by group: those of a, then those of b.
        group_a, group_b = np.searchsorted(ends, ends_a), np.searchsorted(ends, ends_b)
        names = np.empty(len(a) + len(b), dtype=object)
        names[np.arange(len(a)) + first_b[group_a]] = self.first_ids.names[(ends[group_a] == ends_a).astype(int), a]
        names[np.arange(len(b)) + first_a[group_b + 1]] = self.second_ids.names[(ends[group_b] == ends_b).astype(int), b]
        names = names.tolist()

        links = np.stack([a[at_a], b[at_b]], axis=1).tobytes()
        groups = np.searchsorted(ends, np.cumsum([len(word.encode()) + 1 for word in words])) + 1
        cuts = [0, *groups.tolist()]
        upto_a, upto_b = first_a[cuts].tolist(), first_b[cuts].tolist()
        return [(j - i, l - k, "".join(names[i + k:j + l]), links[8 * g:8 * h])
                for g, h, i, j, k, l in zip(cuts, cuts[1:], upto_a, upto_a[1:], upto_b, upto_b[1:])]


class _Ids:
    """A vocabulary by id: the bytes of each token, and the id as text followed by a comma
    or, in the second row, by the mark that ends a group's ids."""

    def __init__(self, tokens: dict[int, bytes], mark: str):
        self.tokens = [tokens.get(id_, b"") for id_ in range(max(tokens) + 1)]
        self.sizes = np.array([len(token) for token in self.tokens])
        self.names = np.array([[f"{id_}{end}" for id_ in range(len(self.tokens))] for end in (",", mark)], dtype=object)

    def spell(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=1)
def _aligner(byte_level: str, piece_model: bytes) -> Aligner:
    """The aligner of a Python worker, which keeps it from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Aligner(byte_level, piece_model)


def _align_texts(byte_level: str, piece_model: bytes):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_level, piece_model)
        for whole in batches:
            for at in range(0, whole.num_rows, HELD_TEXTS):
                batch = whole.slice(at, HELD_TEXTS)
                found = [aligner.text(text.as_py()) for text in batch["text"]]
                kept = batch.filter(pa.array([aligned is not None for aligned in found]))
                n_a, n_b, digests, links = zip(*filter(None, found)) if kept.num_rows else [()] * 4
                ends = np.cumsum([0, *(len(ids) // 8 for ids in links)])
                ids = np.frombuffer(b"".join(links), dtype=np.int32).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays(
                    [kept["text_key"], kept["times"], pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()),
                     pa.array(np.diff(ends)), pa.array(digests, pa.string()),
                     *(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(column.copy())) for column in ids.T)],
                    names=["text_key", "times", "n_a", "n_b", "n_groups", "groups_sha256", "a", "b"])
    return align


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How often each two ids are linked in the corpus: (a, b, links, best), where best
    says whether no other a is linked with b more often."""
    linked = aligned.select("times", F.explode(F.arrays_zip("a", "b")).alias("pair"))
    counted = linked.groupBy("pair.a", "pair.b").agg(F.sum("times").alias("links"))
    most = counted.groupBy("b").agg(F.max("links").alias("most"))
    return counted.join(most, "b").select("a", "b", "links", (F.col("links") == F.col("most")).alias("best"))


def _look_up(pairs: pa.Table):
    """Sum the counts of each text's links, and count those that are best for their b."""
    key = pairs["a"].to_numpy().astype(np.int64) << 32 | pairs["b"].to_numpy()
    order = np.argsort(key)
    key, links, best = key[order], pairs["links"].to_numpy()[order], pairs["best"].to_numpy()[order]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _aligner.cache_clear()  # a worker that aligned texts before has no more use for it
        for whole in batches:
            for at in range(0, whole.num_rows, HELD_TEXTS):
                batch = whole.slice(at, HELD_TEXTS)
                a, b = (batch[name].flatten().to_numpy() for name in ("a", "b"))
                found = np.searchsorted(key, a.astype(np.int64) << 32 | b)
                ends = np.append(0, np.cumsum(batch["n_groups"].to_numpy()))
                sums = [np.diff(np.append(0, np.cumsum(column[found], dtype=np.int64))[ends]) for column in (best, links)]
                kept = [name for name in batch.schema.names if name not in ("a", "b", "times")]
                yield pa.RecordBatch.from_arrays([*(batch[name] for name in kept), *map(pa.array, sums)],
                                                 names=[*kept, "n_best", "count_sum"])
    return look_up


def tokenizer_alignment(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Align the tokens that two tokenizers give each of ``docs`` (doc_id, text).

    ``byte_level_file`` is a ``tokenizers`` JSON file with a byte-level vocabulary (a), which
    gets every text behind a space, and ``piece_file`` a sentencepiece model (b), which adds
    the space itself.  Both are read where the job is planned.  Returns one row for each of
    ``docs``: doc_id; n_a and n_b, the tokens; n_groups, the places where both end a token,
    each of which links one of a with one of b (n_links); n_best, the links to the a that
    the corpus links most often with their b; count_sum, how often the corpus links the pairs,
    summed; and groups_sha256, the digest of the ids by group, as in ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and texts that the tokens of either don't spell exactly, have no
    tokens: zeros and an empty digest.  Rows that repeat a doc_id are documents of their own,
    and a null doc_id stays null.  An empty ``docs`` gives no rows.
    """
    with open(byte_level_file, encoding="utf-8") as file:
        byte_level = file.read()
    with open(piece_file, "rb") as file:
        piece_model = file.read()
    text_key = F.sha2("text", 256).alias("text_key")
    texts = docs.where("text <> ''").groupBy("text").agg(F.count("*").alias("times")).select(text_key, "times", "text")
    aligned = settle(texts.mapInArrow(_align_texts(byte_level, piece_model), _ALIGNED), "aligned")
    pairs = pair_counts(aligned).toArrow()  # at most one for each byte of the vocabularies
    measures = ["n_a", "n_b", "n_groups", "n_best", "count_sum"]
    measured = aligned.mapInArrow(_look_up(pairs), "text_key string, n_a long, n_b long, n_groups long, "
                                  "groups_sha256 string, n_best long, count_sum long")
    number = {name: F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in measures}
    return docs.select(F.col("doc_id").cast("long"), text_key).join(measured, "text_key", "left").select(
        "doc_id", number["n_a"], number["n_b"], number["n_groups"], number["n_groups"].alias("n_links"),
        number["n_best"], number["count_sum"], F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
