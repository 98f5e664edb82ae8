"""Corpus operations against direct computations on small rows, odd ones included."""

import os
import random
from itertools import combinations, islice

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lodestage.llm import jobs
from lodestage.llm.components import connected_components
from lodestage.llm.decontaminate import leaked_items
from lodestage.llm.licences import file_licences
from lodestage.llm.likelihood import CLASSES, OUTPUTS, WINDOW, _unpack, contexts, log_chances, train_masked_model
from lodestage.llm.mixing import damped_weights, mix_sources, pfair_schedule, planned_slots
from lodestage.llm.neardup import near_duplicates, signatures
from lodestage.llm.neighbours import nearest_neighbours
from lodestage.llm.quality import train_quality_model
from lodestage.llm.tokens import token_count

TEXT = "doc_id long, text string"
WORDS = [f"w{k}" for k in range(400)]


def prose(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


def grams(text):
    words = (text or "").lower().split()
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))}


def changed(rng, text, times):
    words = text.split()
    for _ in range(times):
        words[rng.randrange(len(words))] = rng.choice(WORDS)
    return " ".join(words)


def groups_by_all_pairs(docs):
    group = {i: i for i, _ in docs}
    sets = {i: grams(t) for i, t in docs}
    for a, b in combinations(group, 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return group


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(1)
    bases = [prose(rng, rng.randint(60, 300)) for _ in range(12)]
    texts = [changed(rng, rng.choice(bases), rng.randint(0, 8)) for _ in range(90)]
    texts += [None, "", "  \n", "one two", "ONE two", "one three", texts[0].upper()]
    docs = list(enumerate(texts))
    group = groups_by_all_pairs(docs)
    frame = spark.createDataFrame(docs + docs[:2] + [(None, "x")], TEXT)
    assert dict(map(tuple, near_duplicates(frame).collect())) == group
    assert near_duplicates(frame.limit(0)).count() == 0


def test_near_duplicates_meet_among_many_texts_that_are_almost_as_alike(spark):
    rng = random.Random(4)
    base = prose(rng, 300)
    texts = [changed(rng, base, 5) for _ in range(250)]
    texts += [changed(rng, text, 5) for text in texts[-60:]]
    docs = list(enumerate(texts))
    group = groups_by_all_pairs(docs)
    assert 100 < len(set(group.values())) < 300
    assert dict(map(tuple, near_duplicates(spark.createDataFrame(docs, TEXT)).collect())) == group


def test_signatures_agree_as_often_as_weighted_sets(spark):
    hashes = np.random.default_rng(0).integers(1, 1 << 62, 60).astype(np.uint64)
    a, b = np.arange(0, 40), np.arange(20, 60)
    wa, wb = np.linspace(1, 3, 60)[a], np.linspace(3, 1, 60)[b]
    kept = signatures(np.repeat([0, 1], 40), hashes[np.concatenate([a, b])], np.concatenate([wa, wb]), 2, 20_000)
    x, y = np.zeros(60), np.zeros(60)
    x[a], y[b] = wa, wb
    want = sum(1 / np.maximum(x / x[k], y / y[k]).sum() for k in range(20, 40))
    assert abs((kept[0] == kept[1]).mean() - want) < 0.02


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(7, 7)]
    roots = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert roots == {k: 0 for k in range(1, 41)} | {k: 100 for k in range(101, 140)}


def test_leaks_match_a_direct_search(spark):
    rng = random.Random(2)
    items = [(k, prose(rng, rng.randint(5, 60))) for k in range(20)] + [(50, "too short"), (51, None), (None, prose(rng, 9))]
    docs = [(k, " ".join([prose(rng, rng.randint(0, 900)), changed(rng, rng.choice(items[:20])[1], rng.randint(0, 2)),
                          prose(rng, 30)]).title()) for k in range(60)] + [(90, None), (91, ""), (None, items[0][1])]
    want = {(d, i): len(grams(t) & grams(text)) / len(grams(text)) for d, t in docs if d is not None
            for i, text in items[:20]}
    found = leaked_items(spark.createDataFrame(docs + docs[:1], TEXT), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id): r.containment for r in found.collect()} == {k: v for k, v in want.items() if v >= 0.8}


def test_neighbours_match_brute_force(spark):
    vectors = np.random.default_rng(3).normal(size=(600, 16)).astype(np.float32)
    vectors[5] = vectors[6] = vectors[7]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0, 2.0]), (None, [1.0] * 16)]
    frame = spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<float>")
    found = nearest_neighbours(frame, frame.where("vec_id % 20 = 7 or vec_id > 899"), 5, 250, 10).collect()
    right = 0
    for query in range(7, 600, 20):
        apart = np.sqrt(((vectors.astype(float) - vectors[query]) ** 2).sum(axis=1))
        apart[query] = np.inf
        mine = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r for r, _, _ in mine] == [1, 2, 3, 4, 5] and all(s == pytest.approx(apart[v]) for _, v, s in mine)
        right += len({v for _, v, _ in mine} & set(np.lexsort((np.arange(600), apart))[:5].tolist()))
    assert right >= 0.9 * 150 and {r.query_id for r in found} == set(range(7, 600, 20))
    assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == 7][:2] == [5, 6]


def test_schedule_stays_within_a_block_of_the_given_weights():
    for weights in ([5, 3, 2], [1 / (k + 1) for k in range(30)], [1e9, 1], [9.5] + [1] * 19, [1.0] * 700):
        order = np.fromiter(islice(pfair_schedule(weights), 50_000), int)
        for k in range(len(weights)):
            share = weights[k] / sum(weights) * np.arange(1, len(order) + 1)
            assert abs(np.cumsum(order == k) - share).max() < 1 + 1e-6


def test_mix_gives_many_sources_their_own_weights(spark):
    docs = [(k, "x" * 100, f"s{k % 600}") for k in range(6000)] + [(k, "x" * 100, "large") for k in range(6000, 9000)]
    frame = spark.createDataFrame(docs, TEXT + ", source string")
    weights = damped_weights(frame)
    assert len(weights) == 601
    rows = mix_sources(frame, weights, block_bytes=100).where("on_target").collect()
    order = [r.document.source for r in sorted(rows, key=lambda r: (r.slot, r.place))]
    assert len(order) > 5000 and [r.slot for r in sorted(rows, key=lambda r: r.slot)] == list(range(len(order)))
    for name in ("large", "s0", "s599"):
        share = weights[name] / sum(weights.values()) * np.arange(1, len(order) + 1)
        assert abs(np.cumsum([source == name for source in order]) - share).max() < 1 + 1e-6


def test_ranges_of_slots_continue_one_schedule(spark):
    weights, blocks = [0.37, 5.0, 1e-3, 2.2, 1.1], [9000, 10_000, 9000, 9000, 9000]
    plan, ends = planned_slots(spark, weights, blocks, length=700)
    rows = sorted(plan.collect(), key=lambda r: r.planned)
    assert [r.k for r in rows] == list(islice(pfair_schedule(weights), ends)) and ends > 15_000
    assert [r.block for r in rows if r.k == 1] == list(range(10_000))
    assert [r.planned for r in rows] == list(range(ends))


def test_mix_is_the_same_when_its_plan_is_too_large_to_broadcast(spark, monkeypatch):
    docs = spark.createDataFrame([(k, "x" * (k % 90), "abc"[k % 7 % 3]) for k in range(3000)], TEXT + ", source string")
    mixed = lambda: sorted((r.document.doc_id, r.slot, r.place, r.on_target)
                           for r in mix_sources(docs, {"a": 2, "b": 1, "c": 1}, block_bytes=500).collect())
    small = mixed()
    monkeypatch.setattr("lodestage.llm.mixing.BROADCAST_SLOTS", 0)
    assert mixed() == small and len(small) == 3000


def test_mix_keeps_every_document_and_its_share(spark):
    docs = [(k, "x" * 50, "abc"[k % 7 % 3]) for k in range(3000)] + [(None, None, None), (1, "", "other")]
    frame = spark.createDataFrame(docs, TEXT + ", source string").withColumn("slot", F.lit("kept"))
    rows = mix_sources(frame, {"a": 2, "b": 1, "c": 1}, block_bytes=500).collect()
    assert sorted((repr(r.document.doc_id), r.document.slot) for r in rows) == sorted((repr(d), "kept") for d, *_ in docs)
    order = [r.document.source for r in sorted(rows, key=lambda r: (r.slot, r.place)) if r.document.source in ("a", "b", "c")]
    assert 0.4 < order[:800].count("a") / 800 < 0.6
    assert set(damped_weights(frame)) == {"a", "b", "c"} and mix_sources(frame.limit(0), {"a": 1}).count() == 0


def test_token_counts_match_whole_texts(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", " \t", "Don't stop", "a b c\u0085d", "x<|endoftext|>y <|startoftext|>", "É é ΟΔΟΣ 12345",
             "日本語 😀😀", "a" * 5000, "́ lone", "one\x1ftwo\x0bthree", "word " * 3000]
    whole = [len(Tokenizer.from_file(path).encode(t or "", add_special_tokens=False)) for t in texts]
    rows = spark.createDataFrame(list(enumerate(texts)), TEXT).select("doc_id", token_count(F.col("text"), path).alias("n"))
    assert [r.n for r in rows.orderBy("doc_id").collect()] == whole


def test_quality_on_held_out_labels(spark):
    scored = jobs.quality_scores(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    labels = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "labels.parquet"))
    rows = scored.where("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.quality for r in rows) > 0.93 * len(rows)
    empty = train_quality_model(spark.createDataFrame([], TEXT), labels)
    assert [r[0] for r in spark.createDataFrame([(1, None), (2, "x")], TEXT).select(empty.score_column(F.col("text"))).collect()] == [0.5, 0.5]


def test_likelihood_prefers_the_order_it_learnt(spark):
    rng = random.Random(4)
    cycle = lambda: " ".join(WORDS[(k + rng.randrange(20)) % 20] if rng.random() < 0.1 else WORDS[k % 20] for k in range(400))
    docs = [(k, cycle()) for k in range(200)]
    model = train_masked_model(spark.createDataFrame(docs, TEXT), rounds=3)
    kept = cycle()
    mixed = " ".join(rng.sample(kept.split(), 400))
    tests = spark.createDataFrame([(1, kept), (2, mixed), (3, None), (4, " ")], TEXT)
    one, two, *blank = [r[0] for r in tests.orderBy("doc_id").select(model.score_column(F.col("text"))).collect()]
    assert one.log_likelihood > two.log_likelihood + 100 and [(b.n_words, b.log_likelihood) for b in blank] == [(0, 0), (0, 0)]
    around = contexts(np.array([3, 4, 5]), np.array([0, 0, 1]))
    assert around.T.tolist() == [[CLASSES, CLASSES, 4, CLASSES], [CLASSES, 3, CLASSES, CLASSES], [CLASSES] * 4]
    inputs, outputs, bias, own_outputs, own_bias = _unpack(model.weights)
    hidden = np.tanh(sum(inputs[k, around[k, 1]] for k in range(len(WINDOW))))
    groups, own = hidden @ outputs + bias, hidden @ own_outputs[2] + own_bias[2]
    want = groups[2] - np.log(np.exp(groups).sum()) + own[7] - np.log(np.exp(own).sum())
    assert log_chances(model.weights, around[:, 1:2], np.array([2 * OUTPUTS + 7]))[0] == pytest.approx(want, abs=1e-4)
    every = log_chances(model.weights, np.repeat(around[:, 1:2], CLASSES, axis=1), np.arange(CLASSES))
    assert np.exp(every).sum() == pytest.approx(1, abs=1e-3)


def test_likelihood_knows_the_contexts_of_rare_words(spark):
    rng = random.Random(5)
    text = lambda a, b: " ".join(f"{a} n{rng.randrange(6000)} {b} v{rng.randrange(6000)}" for _ in range(100))
    docs = [(k, text("the", "to")) for k in range(800)]
    model = train_masked_model(spark.createDataFrame(docs, TEXT))
    tests = spark.createDataFrame([(1, text("the", "to")), (2, text("to", "the"))], TEXT)
    right, swapped = [r[0].log_likelihood for r in tests.orderBy("doc_id").select(model.score_column(F.col("text"))).collect()]
    assert right > swapped + 100


def test_likelihood_learns_from_every_place_of_a_text(spark):
    rng = random.Random(6)
    text = lambda first: " ".join(["start", *(WORDS[(k + first) % 15] for k in range(15))])
    model = train_masked_model(spark.createDataFrame([(k, text(rng.randrange(15))) for k in range(6000)], TEXT).coalesce(1))
    kept = text(3).split()
    mixed = kept[:1] + rng.sample(kept[1:], 15)
    tests = spark.createDataFrame([(1, " ".join(kept)), (2, " ".join(mixed))], TEXT)
    one, two = [r[0].log_likelihood for r in tests.orderBy("doc_id").select(model.score_column(F.col("text"))).collect()]
    assert one > two + 15


def test_licences_from_texts_and_folders(spark):
    mit, apache = "x = 1\n# Released under the MIT License.\ny", "Licensed under the Apache License, Version 2.0.\n"
    files = [("a/LICENSE", apache), ("a/b/c/code.py", "plain words"), ("a/b/own.py", mit), ("a/b/LICENSE.txt", "nothing known"),
             ("z/code.py", None), ("a/d/COPYING", mit), ("a/d/e.py", ""), (None, "words"), ("top", "the license of the version")]
    found = {r.path: (r.licence, r.found_in) for r in file_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {"a/LICENSE": ("Apache-2.0", "a/LICENSE"), "a/b/c/code.py": ("Apache-2.0", "a/LICENSE"),
                     "a/b/own.py": ("MIT", "a/b/own.py"), "a/b/LICENSE.txt": ("Apache-2.0", "a/LICENSE"), "z/code.py": (None, None),
                     "a/d/COPYING": ("MIT", "a/d/COPYING"), "a/d/e.py": ("MIT", "a/d/COPYING"), None: (None, None), "top": (None, None)}


def test_a_licence_at_the_root_holds_for_all_folders_of_its_tree(spark):
    files = [("LICENSE", "Released under the MIT License."), ("src/a.py", "plain words"), ("src/b/c.py", ""), ("./d/e.py", ""),
             ("/other/f.py", "")]
    found = {r.path: r.found_in for r in file_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {path: None if path[0] == "/" else "LICENSE" for path, _ in files}


APACHE_HEADER = """Copyright 2020 The Authors

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License."""


def test_licence_headers_in_comments(spark):
    marked = lambda mark: "\n".join((mark + line).rstrip() for line in APACHE_HEADER.split("\n"))
    texts = ["/*\n" + marked(" * ") + "\n */\nint x;", marked("# ") + "\n\nx = 1", marked("// ") + "\nint y;"]
    texts += [text.replace("\n", "\r\n") for text in [*texts, APACHE_HEADER]] + [APACHE_HEADER.replace("\n", "\r")]
    files = [(f"{k}/a", text) for k, text in enumerate(texts)] + [(f"x/{k}", prose(random.Random(k), 50)) for k in range(50)]
    found = {r.path: (r.licence, r.score) for r in file_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert all(found[f"{k}/a"][0] == "Apache-2.0" and found[f"{k}/a"][1] > 0.95 for k in range(len(texts)))
    assert all(found[f"x/{k}"][0] is None for k in range(50))


def test_licences_that_differ_little(spark):
    gnu = ("This {} is free software{} you can redistribute it and/or\nmodify it under the terms of the GNU {}General Public\n"
           "License as published by the Free Software Foundation{} either\nversion {} of the License, or (at your option) any later version.")
    bsd = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the "
           "following conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice, this\n   list of "
           "conditions and the following disclaimer.\n{0}2. Redistributions in binary form must reproduce the above copyright notice,\n"
           "   this list of conditions and the following disclaimer in the documentation\n   and/or other materials provided with the distribution.\n")
    third = ("{0}3. Neither the name of the copyright holder nor the names of its\n   contributors may be used to endorse or promote products "
             "derived from\n   this software without specific prior written permission.\n")
    isc = "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted"
    texts = [("GPL-2.0", gnu.format("program", ";", "", ";", 2)), ("GPL-3.0", gnu.format("program", ":", "", ",", 3)),
             ("LGPL-2.1", gnu.format("library", ";", "Lesser ", ";", 2.1)), ("LGPL-3.0", gnu.format("library", ":", "Lesser ", ",", 3)),
             ("AGPL-3.0", gnu.format("program", ":", "Affero ", ",", 3)), ("0BSD", isc + "."),
             ("ISC", isc + ", provided that the above\ncopyright notice and this permission notice appear in all copies.")]
    texts += [(name, text.format(gap)) for gap in ("", "\n") for name, text in (("BSD-2-Clause", bsd), ("BSD-3-Clause", bsd + third))]
    files = [(f"{k}/a", text) for k, (_, text) in enumerate(texts)] + [(f"x/{k}", prose(random.Random(k), 50)) for k in range(50)]
    found = {r.path: r.licence for r in file_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert [found[f"{k}/a"] for k in range(len(texts))] == [name for name, _ in texts]


def test_licences_by_version_tag_and_choice(spark):
    texts = [("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."), ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
             ("CC-BY-3.0", "# Licensed under CC BY 3.0."), ("CC-BY-2.5", "Licensed under CC BY 2.5."),
             ("CC-BY-3.0", "This work is licensed under a Creative Commons Attribution 3.0 Unported License."),
             ("EPL-1.0", "Eclipse Public License - v 1.0"), ("EPL-2.0", "Eclipse Public License - v 2.0"),
             ("MIT", "// SPDX-License-Identifier: MIT\nint x;"), ("GPL-2.0", "/* SPDX-License-Identifier: GPL-2.0 */"),
             ("BSD-3-Clause", "# SPDX-License-Identifier: BSD-3-Clause"), (None, "# SPDX-License-Identifier: Foo-7.5"),
             ("Apache-2.0 OR MIT", "Licensed under either Apache-2.0 or MIT"),
             ("Apache-2.0 OR MIT", "// SPDX-License-Identifier: MIT OR Apache-2.0"),
             (None, "Licensed under the Apache License, Version 1.1."), (None, "Mozilla Public License Version 3.7")]
    files = [(f"{k}/a", text) for k, (_, text) in enumerate(texts)] + [(f"x/{k}", prose(random.Random(k), 50)) for k in range(50)]
    found = {r.path: r.licence for r in file_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert [found[f"{k}/a"] for k in range(len(texts))] == [name for name, _ in texts]


def test_only_licence_files_speak_for_their_folder(spark):
    mit = "Released under the MIT License."
    speak = ["LICENSE", "licence.md", "LICENSE-MIT", "LICENSE.Apache-2.0.txt", "COPYING.LESSER", "UNLICENSE", "LICENSE-2.0"]
    silent = ["license_check.py", "licenses.json", "LICENSE.py", "notices.c", "copying_files.txt"]
    files = [row for name in speak + silent for row in ((f"{name}_/{name}", mit), (f"{name}_/b/code.py", "plain words"))]
    found = {r.path: r.licence for r in file_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert {name: found[f"{name}_/b/code.py"] for name in speak + silent} == dict.fromkeys(speak, "MIT") | dict.fromkeys(silent)


@pytest.mark.parametrize("rows", [slice(None), slice(0)])
def test_pipeline_stages_take_odd_documents(spark, odd_dir, rows):
    docs = jobs.table(spark, odd_dir, "documents").limit(150)
    docs = docs.union(docs.limit(5)).union(spark.createDataFrame([(None, None, None, None, None), (-1, "", None, None, 0)], docs.schema))
    docs = docs if rows == slice(None) else docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        columns, docs = docs.columns, corpus_pipeline.settle(stage(spark, docs, odd_dir), "stage")
        assert docs.columns[:len(columns)] == columns and (docs.count() > 0) == (rows == slice(None))


def test_pipeline_stages_take_columns_named_like_their_own(spark, odd_dir):
    docs = jobs.table(spark, odd_dir, "documents").limit(60)
    extra = ["slot", "place", "on_target", "kept_text", "document", "group_id", "score"]
    docs = docs.withColumns({name: F.lit("own") for name in extra})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, corpus_pipeline.settle(stage(spark, docs, odd_dir), "stage")
        assert docs.columns == columns and docs.where("kept_text <> 'own' or slot <> 'own'").isEmpty()
    mixed = corpus_pipeline.settle(corpus_pipeline.mix(spark, docs, odd_dir), "stage")
    assert sorted(mixed.columns) == sorted(columns) and mixed.count() == docs.count()
    assert dict(mixed.dtypes)["slot"] == "bigint" and {r.document for r in mixed.collect()} == {"own"}
