"""Text jobs against DuckDB statements of the same results, and edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lodestage.operators import line_stats, words
from lodestage.plans import text_jobs as T
from oracle import assert_same_rows, rows_of_sql

EXACT = [
    ("word_count", T.WORD_COUNT_SQL),
    ("tokenize_words", T.TOKENIZE_WORDS_SQL),
    ("drop_empty_tokens", T.DROP_EMPTY_TOKENS_SQL),
    ("blank_line_count", T.BLANK_LINE_COUNT_SQL),
    ("line_length_stats", T.LINE_LENGTH_STATS_SQL),
    ("format_counts", T.FORMAT_COUNTS_SQL),
    ("word_count_per_file", T.WORD_COUNT_PER_FILE_SQL),
    ("line_stats_per_file", T.LINE_STATS_PER_FILE_SQL),
    ("top_words", T.TOP_WORDS_SQL),
    ("word_file_frequency", T.WORD_FILE_FREQUENCY_SQL),
    ("file_keywords", T.FILE_KEYWORDS_SQL),
    ("word_collocations", T.WORD_COLLOCATIONS_SQL),
    ("user_flat_map", T.USER_FLAT_MAP_SQL),
]


@pytest.mark.parametrize("name,sql", EXACT, ids=[e[0] for e in EXACT])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_exact_job_matches_sql(spark, request, which, name, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(getattr(T, name)(spark, tables_dir), tables_dir, sql)


EDGE_LINES = [
    ("The the THE", ["The", "the", "THE"], 11, False),
    ("the end.", ["the", "end"], 8, False),
    ("don't stop-me", ["don", "t", "stop", "me"], 13, False),
    ("abc123def_ghi", ["abc", "def", "ghi"], 13, False),
    ("", [], 0, True),
    (" \t", [], 2, True),
    ("\u000b\u001f", [], 2, True),
    (" ", [], 1, False),
    ("　﻿", [], 2, False),
    ("1234 !!", [], 7, False),
    ("café Straße", ["café", "Straße"], 11, False),
    ("cafés", ["cafe", "s"], 6, False),
    ("日本語 テスト", ["日本語", "テスト"], 7, False),
    ("a\U0001F600b", ["a", "b"], 4, False),
]


def _edge_df(spark):
    rows = [("f", i + 1, line) for i, (line, *_rest) in enumerate(EDGE_LINES)]
    return spark.createDataFrame(rows, "path string, line_no bigint, line string")


def test_keywords_of_files_with_ties_shared_words_and_none(spark):
    lines = [("a", "the b b c a"), ("b", "the c"), ("c", "the 12"), ("d", "the"), ("d", None)]
    found = words.file_keywords(spark.createDataFrame(lines, "path string, line string"), k=2)
    assert sorted(tuple(r) for r in found.collect()) == [
        ("a", 1, "b", 2, 2.772589), ("a", 2, "a", 1, 1.386294), ("b", 1, "c", 1, 0.693147)]
    assert words.file_keywords(spark.createDataFrame([], "path string, line string")).count() == 0


def test_edge_case_words_lengths_and_blanks(spark):
    df = _edge_df(spark)
    got = {}
    for r in words.drop_empty_tokens(df).collect():
        got.setdefault(r.line_no, []).append((r.pos, r.word))
    for i, (_line, toks, _n, _b) in enumerate(EDGE_LINES):
        assert [w for _, w in sorted(got.get(i + 1, []))] == toks
    stats = line_stats.line_stats_per_file(df).collect()[0]
    assert stats.n_lines == len(EDGE_LINES)
    assert stats.blank_lines == sum(b for *_x, b in EDGE_LINES)
    assert stats.len_sum == sum(n for _l, _t, n, _b in EDGE_LINES)
    assert stats.len_max == 13 and stats.len_min == 0


def test_raw_tokens_keep_empty_ends(spark):
    df = spark.createDataFrame([("f", 1, ""), ("f", 2, "..a."), ("f", 3, "ab")],
                               "path string, line_no bigint, line string")
    got = sorted((r.line_no, r.pos, r.token) for r in words.tokenize_words(df).collect())
    assert got == [(1, 0, ""), (2, 0, ""), (2, 1, "a"), (2, 2, ""), (3, 0, "ab")]


def test_counts_do_not_depend_on_partitioning(spark, sf_small):
    lines = T.corpus_lines(spark, sf_small)
    a = {tuple(r) for r in words.count_words(lines).collect()}
    b = {tuple(r) for r in words.count_words(lines.repartition(7, "line_no")).collect()}
    assert a == b


def test_approx_distinct_words_within_two_percent(spark, sf_mid):
    exact = rows_of_sql(sf_mid, f"SELECT count(*), sum(\"count\") FROM ({T.WORD_COUNT_SQL})")
    (n_distinct, n_words), = exact.keys()
    r = T.approx_distinct_words(spark, sf_mid).collect()[0]
    assert r.n_words == n_words
    assert abs(r.distinct_words - n_distinct) <= 0.02 * n_distinct


def _check_heavy_hitters(result, exact_counts, eps):
    n = sum(exact_counts.values())
    got = {r[0]: r[1] for r in result}
    assert len(got) == len(result)
    for word, c in exact_counts.items():
        if c >= 2 * eps * n:
            assert word in got, word
    for word, est in got.items():
        true = exact_counts.get(word, 0)
        assert true >= eps * n
        assert abs(est - true) <= eps * n


def test_approx_top_words_bounds(spark, sf_mid):
    exact = {w: c for (w, c) in rows_of_sql(sf_mid, T.WORD_COUNT_SQL).keys()}
    _check_heavy_hitters(T.approx_top_words(spark, sf_mid).collect(), exact, 0.0005)


def test_frequent_items_with_more_distinct_items_than_tracked(spark):
    from lodestage.operators.sketches import frequent_items
    # Zipf-like skew over many more distinct items than the sketch tracks.
    df = spark.range(0, 400_000).select(
        F.concat(F.lit("w"), (F.lit(200_000) / (F.col("id") % 200_000 + 1)).cast("int")
                 .cast("string"), F.lit("-"), (F.col("id") % 50_000).cast("string")).alias("word"))
    df = df.union(spark.range(0, 60_000).select(
        F.concat(F.lit("hot"), (F.col("id") % 7).cast("string")).alias("word")))
    exact = {r.word: r["count"] for r in df.groupBy("word").count().collect()}
    eps = 0.005
    _check_heavy_hitters(frequent_items(df, "word", eps).collect(), exact, eps)


def test_line_length_quantiles_rank_error(spark, sf_mid):
    lengths = sorted(r[0] for r in rows_of_sql(
        sf_mid, f"SELECT n FROM ({T.LINE_PROFILE_SQL})").elements())
    n = len(lengths)
    got = T.line_length_quantiles(spark, sf_mid).orderBy("p").collect()
    prev = -1
    for r in got:
        at_most = sum(1 for x in lengths if x <= r.len_at_p)
        at_least = sum(1 for x in lengths if x >= r.len_at_p)
        assert at_most >= (r.p - 0.001) * n
        assert at_least >= (1 - r.p - 0.001) * n
        assert r.len_at_p >= prev
        prev = r.len_at_p


def test_quantile_sketch_rank_error_beyond_sketch_capacity(spark):
    from lodestage.operators.sketches import quantiles
    n = 2_000_000
    # Skewed made-up lengths: many short values and a long tail.
    df = spark.range(0, n, numPartitions=16).select(
        ((F.col("id") * 7919 % 1000) * (F.col("id") * 104729 % 1000) % 30011).alias("len"))
    probs = [0.5, 0.9, 0.99, 0.999]
    got = sorted((r.p, r.value) for r in quantiles(df, "len", probs).collect())
    checks = df.agg(*[F.count_if(F.col("len") <= v).alias(f"le{i}") for i, (_, v) in enumerate(got)],
                    *[F.count_if(F.col("len") >= v).alias(f"ge{i}") for i, (_, v) in enumerate(got)]
                    ).collect()[0]
    for i, (p, _) in enumerate(got):
        assert checks[f"le{i}"] >= (p - 0.001) * n
        assert checks[f"ge{i}"] >= (1 - p - 0.001) * n


def test_distinct_sketch_within_two_percent_at_scale(spark):
    from lodestage.operators.sketches import approx_distinct
    n_distinct = 1_500_000
    df = spark.range(0, 3 * n_distinct, numPartitions=24).select(
        F.concat(F.lit("w"), (F.col("id") % n_distinct).cast("string")).alias("word"))
    r = approx_distinct(df, "word").collect()[0]
    assert r.n == 3 * n_distinct
    assert abs(r.distinct - n_distinct) <= 0.02 * n_distinct
