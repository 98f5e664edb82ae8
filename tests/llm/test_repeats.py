"""Removal of repeated text against a direct search for every 100-byte string."""

import hashlib
import random

import pytest

from lodestage.llm import jobs
from lodestage.llm.repeats import SPAN, without_repeats


def by_search(docs):
    """For each (doc_id, text): bytes, removed bytes, runs and the bytes left."""
    first, out = {}, []
    rows = sorted((i, (t or "").encode()) for i, t in docs)
    for doc_id, text in rows:
        for p in range(len(text) - SPAN + 1):
            first.setdefault(text[p:p + SPAN], (doc_id, p))
    for doc_id, text in rows:
        gone = bytearray(len(text))
        for p in range(len(text) - SPAN + 1):
            if first[text[p:p + SPAN]] < (doc_id, p):
                gone[p:p + SPAN] = b"\1" * SPAN
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((doc_id, len(text), sum(gone), runs, bytes(b for b, g in zip(text, gone) if not g)))
    return out


def invented_texts():
    rng = random.Random(5)
    passages = ["".join(rng.choices("abcdé ", k=rng.randint(90, 400))) for _ in range(6)]
    texts = ["".join(rng.choice(passages)[rng.randint(0, 60):] if rng.random() < 0.6 else
                     "".join(rng.choices("abcdé ", k=rng.randint(1, 200))) for _ in range(rng.randint(1, 5)))
             for _ in range(40)]
    return list(enumerate(texts + [None, "", "x", "a" * 350, "ab" * 200, texts[3], texts[3], "\0" * 230], start=1))


@pytest.mark.parametrize("group_parts", [20_000, 3])
def test_removes_what_a_direct_search_finds(spark, group_parts):
    docs = invented_texts()
    got = without_repeats(spark.createDataFrame(docs, "doc_id long, text string"), group_parts)
    got = sorted((r.document.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got.collect())
    assert got == by_search(docs)


def test_rows_without_id_and_repeated_rows_stay_whole(spark):
    text = "A made-up line that is long enough to fill more than one span of one hundred bytes, " * 2
    docs = spark.createDataFrame([(None, text, 1), (7, text, 2), (7, text, 3), (8, text, 4)],
                                 "doc_id long, text string, kept int")
    got = {r.document.kept: r.n_removed for r in without_repeats(docs).collect()}
    assert got[1] == 0 and got[2] == got[3] < len(text) == got[4]


def test_no_documents(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_whole_table(spark, sf_small):
    docs = [(r.doc_id, r.text) for r in jobs.table(spark, sf_small, "documents").collect()]
    want = [(*row[:4], hashlib.sha256(row[4]).hexdigest()) for row in by_search(docs)]
    assert sorted(map(tuple, jobs.repeated_text_removal(spark, sf_small).collect())) == want
