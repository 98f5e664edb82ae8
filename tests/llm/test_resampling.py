"""Importance resampling against the same draw computed document by document."""

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

from pyspark.sql import functions as F

from lodestage.llm.resampling import importance_sample, reached_by

TEXT = "doc_id long, text string"


def features(text, longest):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return words, [" ".join(words[k:k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]


def drawn_directly(docs, target, percent, longest, buckets, min_words):
    bucket = lambda feature: crc32(feature.encode()) % buckets
    s, t = (Counter(bucket(f) for text in texts for f in features(text, longest)[1])
            for texts in ([text for _, text in docs], target))
    all_s, all_t = s.total(), t.total()
    rows = []
    for doc_id, text in docs:
        words, found = features(text, longest)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (all_s + buckets) / ((s[b] + 1) * (all_t + buckets))))
                     for b in map(bucket, found))
        h = int(sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc_id, len(found), weight, score, None, len(words) >= min_words])
    able = sorted((row for row in rows if row[5]), key=lambda row: (-row[3], row[0]))
    for rank, row in enumerate(able[:len(able) * percent // 100], 1):
        row[4] = rank
    return Counter(tuple(row[:5]) for row in rows)


def test_the_draw_matches_a_direct_computation(spark):
    rng = random.Random(3)
    vocabulary = [f"w{k}" for k in range(60)] + ["Été", "ΩΣ", "x-y", "it's", "a_b", "№5", "漢字"]
    texts = [" ".join(rng.choices(vocabulary[rng.randrange(40):], k=rng.randint(0, 60))) for _ in range(300)]
    texts += [None, "", " \n", "UPPER lower " * 30_000, texts[0], texts[0]]
    docs = list(enumerate(texts, -5))
    target = [" ".join(rng.choices(vocabulary[50:], k=40)) for _ in range(9)] + [None, ""]
    frame = spark.createDataFrame([(i, t, 0, 0) for i, t in docs], TEXT + ", rank int, score int").repartition(5)
    targets = spark.createDataFrame([(t,) for t in target], "text string")
    for percent, longest, buckets in ((10, 1, 10_000), (55, 3, 97), (100, 2, 5)):
        got = importance_sample(frame, targets, percent, longest, buckets)
        assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
        assert Counter(map(tuple, got.collect())) == drawn_directly(docs, target, percent, longest, buckets, 20)


def test_odd_tables_are_drawn_from_as_defined(spark):
    text = "many words are in this text so that it may be drawn at all by those who wish for it to be here"
    docs = spark.createDataFrame([(1, text)] * 7 + [(None, text), (2, "short")], TEXT)
    nothing = spark.createDataFrame([], TEXT)
    rows = importance_sample(docs, nothing, 60).collect()
    assert sorted(r.rank for r in rows if r.rank) == [1, 2, 3, 4]
    assert len(rows) == 9 and {r.doc_id for r in rows if r.rank} == {1}
    assert [r.score for r in rows if r.doc_id is None] == [None]
    assert importance_sample(nothing, docs).count() == 0
    assert importance_sample(docs.where("doc_id = 2"), docs).collect()[0].rank is None


def test_thresholds_are_found_by_exact_counts(spark):
    rng = random.Random(8)
    values = [rng.choice([-10**12, 7, 8, 9, 10**15]) + rng.randrange(3) for _ in range(200)]
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    for wanted in (1, 2, 77, 150, 200):
        assert reached_by(rows, F.col("v"), wanted) == sorted(values)[-wanted]
