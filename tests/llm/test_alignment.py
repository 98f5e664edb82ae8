"""Tokenizer alignment against whole texts, tokenised and aligned one by one."""

import os
import random
import tracemalloc
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders

from lodestage.llm.alignment import _look_up, tokenizer_alignment

TEXT = "doc_id long, text string"
FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def tokens(first, second, text):
    """(id, bytes) of both tokenizers over a whole text, or None if they don't spell it."""
    if not text:
        return None
    whole = (" " + text).encode()
    ends, a = [], first.encode(" " + text, add_special_tokens=False)
    chars = [0]
    for c in " " + text:
        chars.append(chars[-1] + len(c.encode()))
    b = []
    for id_ in second.encode(text):
        piece = second.id_to_piece(id_)
        b.append((id_, bytes([int(piece[3:5], 16)]) if second.is_byte(id_) else piece.replace("▁", " ").encode()))
    letters = {letter: byte for letter, byte in LETTERS.items()}
    a = [(id_, bytes(letters[c] for c in token)) for id_, token in zip(a.ids, a.tokens)]
    return (a, b) if b"".join(x for _, x in a) == whole == b"".join(x for _, x in b) else None


def _letters():
    """Letters of a byte-level vocabulary, read off the tokenizer's own pre-tokenizer."""
    from tokenizers.pre_tokenizers import ByteLevel
    letters = {}
    for code in range(0x80):
        (letter, _), = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(code))
        letters[letter] = code
    for code in range(0x80, 0x800):
        (pair, _), = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(code))
        letters.update(zip(pair, chr(code).encode()))
    for code in (0x800, 0x1000, 0x2000, 0x3000, 0x4000, 0x5000, 0x6000, 0x7000, 0x8000, 0x9000, 0xA000, 0xB000, 0xC000,
                 0xD000, 0xE000, 0xF000, 0x10000, 0x40000, 0x80000, 0xC0000, 0x100000):
        (run, _), = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(code))
        letters.update(zip(run, chr(code).encode()))
    return letters


LETTERS = _letters()


def aligned_directly(docs):
    first, second = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    rows, links = [], defaultdict(list)
    for number, (_, text) in enumerate(docs):
        found = tokens(first, second, text)
        if found is None:
            rows.append((0, 0, 0, ""))
            continue
        (a, b), groups, i, j, at_a, at_b = found, [], 0, 0, 0, 0
        group_a, group_b = [], []
        while i < len(a) or j < len(b):
            if at_a <= at_b:
                group_a.append(str(a[i][0])); at_a += len(a[i][1]); i += 1
            else:
                group_b.append(str(b[j][0])); at_b += len(b[j][1]); j += 1
            if at_a == at_b:
                groups.append(",".join(group_a) + "|" + ",".join(group_b))
                links[number].append((a[i - 1][0], b[j - 1][0]))
                group_a, group_b = [], []
        rows.append((len(a), len(b), len(groups), sha256(";".join(groups).encode()).hexdigest()))
    counts = Counter(pair for pairs in links.values() for pair in pairs)
    most = defaultdict(int)
    for (_, b), count in counts.items():
        most[b] = max(most[b], count)
    return Counter((docs[k][0], n_a, n_b, n, n, sum(counts[pair] == most[pair[1]] for pair in links[k]),
                    sum(counts[pair] for pair in links[k]), groups) for k, (n_a, n_b, n, groups) in enumerate(rows))


def test_alignment_matches_whole_texts(spark):
    rng = random.Random(2)
    # Made-up scraps, some of them awkward for one tokenizer or the other.
    scraps = ["The", "tokenizer's", "naïve", "Übergrößen", "漢字かな", "данные", "x\u0085y", "　", "  ", "\n\n", "\t", "12345",
              "1e-7", "'s", "don't", "<|endoftext|>", "<s>", "<0x41>", "<unk>", "🙂🙂", "é", "\x00", "\x1c", "\xa0", "...", "a" * 90]
    texts = ["".join(rng.choice(scraps) + rng.choice(["", " ", " ", "  "]) for _ in range(rng.randint(1, 60))) for _ in range(200)]
    texts += [None, "", " ", "  x", "a▁b", texts[0], texts[0], "one long text " * 30_000]
    docs = list(enumerate(texts))
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], TEXT + ", times int").repartition(4)
    assert Counter(map(tuple, tokenizer_alignment(frame, *FILES).collect())) == aligned_directly(docs)


def test_odd_tables_are_aligned_as_defined(spark):
    docs = [(None, "a word"), (3, "a word"), (3, None)]
    frame = spark.createDataFrame(docs, TEXT)
    assert Counter(map(tuple, tokenizer_alignment(frame, *FILES).collect())) == aligned_directly(docs)
    assert tokenizer_alignment(frame.limit(0), *FILES).count() == 0
    assert {r.n_a for r in tokenizer_alignment(frame.where("text is null"), *FILES).collect()} == {0}


def test_looking_up_links_takes_less_memory_than_the_links():
    texts, links = 10_000, 200
    ids = np.tile(np.arange(links, dtype=np.int32), texts)
    lists = pa.ListArray.from_arrays(pa.array(np.arange(texts + 1, dtype=np.int32) * links), pa.array(ids))
    batch = pa.RecordBatch.from_arrays([pa.array(np.full(texts, links)), lists, lists], names=["n_groups", "a", "b"])
    every = np.arange(links, dtype=np.int32)
    look_up = _look_up(pa.table({"a": every, "b": every, "links": np.arange(links), "best": every % 2 == 0}))
    tracemalloc.start()
    try:
        sums = {(row["n_best"], row["count_sum"]) for part in look_up(iter([batch])) for row in part.to_pylist()}
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sums == {(links // 2, sum(range(links)))}
    assert peak < ids.nbytes
