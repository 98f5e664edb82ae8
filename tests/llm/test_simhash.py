"""SimHash groups against fingerprints and distances computed one by one."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from lodestage.llm.simhash import fingerprint_links, similar_fingerprints

TEXT = "doc_id long, text string"


def fingerprint(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\v\f\r":
        lowered = lowered.replace(space, " ")
    words = [word for word in lowered.split(" ") if word]
    shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(prints, reach):
    """The smallest index that chains of close fingerprints reach from each."""
    root = list(range(len(prints)))
    for a, one in enumerate(prints):
        for b in range(a):
            if (one ^ prints[b]).bit_count() <= reach and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return root


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    vocabulary = [f"w{k}" for k in range(500)] + ["Été", "a b", "ΩΣ"]
    base = [" ".join(rng.choices(vocabulary, k=rng.choice([5, 80, 400]))) for _ in range(40)]
    texts = list(base)
    for _ in range(160):
        words = rng.choice(base).split(" ")
        words[rng.randrange(len(words))] = rng.choice(vocabulary)
        texts.append("\t".join(words))
    texts += [None, "", " \n", "one", "ONE", "one two three", base[0].upper(), "long text " * 40_000]
    prints = [fingerprint(text) for text in texts]
    want = {(i, f"{one:016x}", root) for i, (one, root) in enumerate(zip(prints, groups(prints, 4)))}
    assert 20 < len({root for *_, root in want}) < len(texts) - 30
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], TEXT + ", bits string").repartition(4)
    assert set(map(tuple, similar_fingerprints(frame).collect())) == want


@pytest.mark.parametrize("reach, levels", [(4, 2), (4, 5), (3, 3), (6, 4)])
def test_trees_lose_no_chain_of_close_fingerprints(spark, reach, levels):
    rng = random.Random(reach * levels)
    flip = lambda one, times: one ^ sum(1 << bit for bit in rng.sample(range(64), times))
    prints = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(500):
        prints.append(flip(rng.choice(prints[-200:]), rng.randint(1, reach + 3)))
    prints = sorted(set(prints))
    signed = np.array(prints, dtype=np.uint64).view(np.int64).tolist()
    links = fingerprint_links(spark.createDataFrame([(one,) for one in signed], "bits long"), reach, levels).collect()
    index = {one: k for k, one in enumerate(signed)}
    root = list(range(len(prints)))
    for a, b in links:
        assert (prints[index[a]] ^ prints[index[b]]).bit_count() <= reach
        low, high = sorted((root[index[a]], root[index[b]]))
        root = [low if r == high else r for r in root]
    assert root == groups(prints, reach)


def test_odd_tables_are_grouped_as_defined(spark):
    docs = spark.createDataFrame([(5, "a b c d"), (5, "a b c d"), (None, "A B C D"), (None, "q r s t u v"), (9, None)], TEXT)
    got = sorted(((r.doc_id, r.component_id) for r in similar_fingerprints(docs).collect()), key=str)
    assert got == [(5, 5), (5, 5), (9, 9), (None, 5), (None, None)]
    assert similar_fingerprints(docs.limit(0)).count() == 0
